"""Date-partitioned tables, where the cost of an update scales with the affected partitions, not the full history."""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.session import configured
from wattshape.sources import files
from wattshape.sources.workspace import REPLACE, Table, Version, write_json_document

_DATE_COLUMN = "stored_date"

# Maximum concurrent partition writers per task. If a task sees more dates, Spark sorts its remaining rows.
_OPEN_FILES = 40


class DatePartitionedTable(Table):
    """A table whose versions store only rewritten partitions and reference the rest. Dates are ISO strings."""

    def __init__(self, spark: SparkSession, path: str, date_column: str = "load_date"):
        super().__init__(spark, path)
        self.dated_by = date_column

    def rewrite(
        self,
        dates: Collection[str],
        df: DataFrame,
        label: str,
        notes: Any = None,
        *,
        by_date: bool = False,
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, storing ``notes`` as metadata in the same commit.

        Set ``by_date`` to skip the shuffle and sort if ``df`` is already clustered by date, as reads of such tables are.
        """
        previous_paths = self._layout(self.current())["dates"] if self.exists() else {}
        with self.new_version(REPLACE, label) as version_dir:
            output_df = df.withColumn(_DATE_COLUMN, F.col(self.dated_by).cast("date"))
            if by_date:
                with configured(
                    df.sparkSession,
                    "spark.sql.maxConcurrentOutputFileWriters",
                    str(_OPEN_FILES),
                ):
                    output_df.write.partitionBy(_DATE_COLUMN).parquet(version_dir)
            else:
                output_df.hint("rebalance", _DATE_COLUMN).write.partitionBy(
                    _DATE_COLUMN
                ).parquet(version_dir)
            partition_paths = {
                day: previous_paths[day] for day in previous_paths.keys() - dates
            }
            for name in files.list_names(self.spark, version_dir):
                partition_paths[name.partition("=")[2]] = (
                    f"{version_dir.rpartition('/')[2]}/{name}"
                )
            layout = {
                "schema": df.schema.jsonValue(),
                "dates": partition_paths,
                "notes": notes,
            }
            write_json_document(self.spark, f"{version_dir}/_layout.json", layout)

    def on(self, dates: Collection[str], as_of: Version | None = None) -> DataFrame:
        """Read ``dates`` from the current or ``as_of`` version without listing or opening any other partition."""
        layout = self._layout(as_of or self.current())
        return self._scan_dates(layout, layout["dates"].keys() & dates)

    def notes(self, version: Version | None = None) -> Any:
        return self._layout(version or self.current())["notes"]
