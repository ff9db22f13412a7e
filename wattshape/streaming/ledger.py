"""Streaming state for meter readings: running totals per 15-minute interval.

Late readings are always accepted, so a watermark could never evict this state. Storing it in a date-partitioned table
rather than the executors' state store lets it grow, while each batch only reads and writes the affected partitions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshape.operators import profiles, readings
from wattshape.session import materialize
from wattshape.sources.dated import DatePartitionedTable


class Revision(NamedTuple):
    """All totals for the affected dates, before and after a batch. ``is_new`` flags inserted or updated rows."""

    dates: list[str]
    before: DataFrame
    after: DataFrame

    def revised_days(self) -> DataFrame:
        """Return cleaned profiles for meter-days with new readings. Additional readings never invalidate a day."""
        meter_days_df = profiles.aggregate_meter_days(
            self.after, is_new=F.bool_or("is_new")
        )
        return profiles.clean_days(meter_days_df.where("is_new")).drop("uuid")

    def outdated_days(self, revised_df: DataFrame) -> DataFrame:
        """Return the previous cleaned profiles for the meter-days in ``revised_df``."""
        return profiles.clean_days(
            profiles.aggregate_meter_days(self.before).join(
                revised_df, readings.DAY_KEY, "left_semi"
            )
        )


def apply_delivery(
    state_table: DatePartitionedTable, batch_df: DataFrame, batch_label: str
) -> Revision:
    """Merge a batch of raw readings into the running totals, unless ``batch_label`` is already committed."""
    if not state_table.labelled(batch_label):
        totals_df = materialize(readings.slot_totals(batch_df)).withColumn(
            "is_new", F.lit(True)
        )
        dates = sorted(
            day
            for (day,) in totals_df.selectExpr("string(load_date)").distinct().collect()
        )
        if state_table.exists():
            combined_df = totals_df.unionByName(
                state_table.on(dates).withColumn("is_new", F.lit(False))
            )
            totals_df = readings.merge_totals(combined_df, is_new=F.bool_or("is_new"))
        state_table.rewrite(dates, totals_df, batch_label, notes=dates)
    version = state_table.labelled(batch_label)
    dates = state_table.notes(version)
    before_df = (
        state_table.on(dates, state_table.numbered(version.number - 1))
        if version.number > 1
        else state_table.on([], version)
    )
    return Revision(dates, before_df, state_table.on(dates, version))
