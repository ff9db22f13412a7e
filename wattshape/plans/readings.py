"""Jobs that process raw meter readings."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshape.functions.columns import number
from wattshape.operators import describe, readings
from wattshape.sources import files, schemas
from wattshape.sources.csv_files import export_csv, read_csv
from wattshape.sources.tables import load_table
from wattshape.sources.workspace import Workspace


def ingest_deliveries(
    spark: SparkSession,
    deliveries_dir: str,
    out_dir: str | None = None,
    *,
    time_formats: Sequence[str] = readings.TIME_FORMATS,
) -> DataFrame:
    """Ingest CSV deliveries of readings and return row and meter counts per delivery and status.

    Each delivery is a directory whose name ends in its date. Rows are written to ``delivered_readings``,
    partitioned by status. Downstream jobs can load the usable partition from the output directory as
    ``meter_readings``, and the rejected rows as ``rejected_readings``.

    Large files are split across tasks, and a record with a line break in a malformed timestamp is still read as one
    row. Timestamps that match one of ``time_formats`` are normalized to the standard format.
    """
    folders = files.list_names(spark, deliveries_dir)
    undated_folders = [
        name for name in folders if not re.search(r"\d{4}-\d\d-\d\d$", name)
    ]
    if undated_folders:
        raise ValueError(
            f"the names of delivery folders must end in their date, unlike {undated_folders}"
        )
    raw_df = read_csv(
        spark,
        [f"{deliveries_dir}/{name}" for name in folders],
        schemas.DELIVERED_READING,
        required=StructType.fromDDL(schemas.DELIVERED_READING).names,
        aliases=schemas.READING_ALIASES,
        split=True,
        path_column="path",
    )
    folder_date = F.right(
        F.substring_index(F.substring_index("path", "/", -2), "/", 1), F.lit(10)
    ).cast("date")
    dated_df = raw_df.withColumn("received_on", folder_date).drop("path")
    validated_df = readings.with_status(
        readings.with_standard_times(dated_df, time_formats)
    )
    stored_df = (
        Workspace(spark, out_dir)
        .table(schemas.DELIVERED_TABLE)
        .replace(validated_df, partition_by=["status"])
    )
    count_exprs = [
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
    ]
    return stored_df.groupBy("received_on", "status").agg(*count_exprs)


def parse_report_times(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = "meter_readings",
    time_column: str = "reporttime",
    time_formats: Sequence[str] = (*readings.TIME_FORMATS, "yyyy/MM/dd HH:mm:ss"),
) -> DataFrame:
    """Parse each timestamp with the first matching format, to show which readings additional formats would recover."""
    parsed_df = readings.with_parsed_times(
        load_table(spark, data_dir, dataset), time_column, time_formats
    )
    return parsed_df.select(
        "user_id",
        "channelid",
        "reported_at",
        "format_no",
        number("w").alias("w"),
        "received_on",
    )


def extract_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Export the whole-home readings in a time range as CSV, for use as input to the profile jobs.

    Both bounds are inclusive. Omit a bound to leave that side of the range unbounded.
    """
    filtered_df = readings.filter_whole_home_readings(
        load_table(spark, data_dir, "meter_readings"), start, end
    )
    extract_df = filtered_df.withColumn("w", number("w"))
    export_csv(
        extract_df.drop("reported_at"),
        Workspace(spark, out_dir).export("meter_readings"),
    )
    return extract_df.select("user_id", "reported_at", "w")


def extract_study_fortnight(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``extract_readings`` for the two middle weeks of the study month."""
    return extract_readings(
        spark, data_dir, out_dir, start=datetime(2018, 7, 9), end=datetime(2018, 7, 23)
    )


def quarter_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power for each meter and 15-minute slot that has usable readings."""
    return readings.slot_means(
        readings.slot_totals(load_table(spark, data_dir, "meter_readings"))
    )


def count_reporting_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of usable readings and the approximate distinct meter count per date."""
    return readings.reporting_meters(load_table(spark, data_dir, "meter_readings"))


def power_quartiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate power quartiles per channel in a single pass over the readings."""
    return describe.approximate_quartiles(
        load_table(spark, data_dir, "meter_readings"), "w", ["channelid"]
    )
