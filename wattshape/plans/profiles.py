"""Jobs that build day and weekday profiles from meter readings."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattshape.operators import describe, profiles, readings
from wattshape.session import local_frame
from wattshape.sources import schemas
from wattshape.sources.csv_files import export_csv
from wattshape.sources.dated import DatePartitionedTable
from wattshape.sources.tables import load_table, require_columns
from wattshape.sources.workspace import Workspace

log = logging.getLogger(__name__)


def load_days(
    spark: SparkSession, data_dir: str, day_table: str | None = None
) -> DataFrame:
    """Load day profiles from ``day_table``, or compute them from the raw readings if no table is given.

    The table may store profiles as arrays or in the wide CSV format, with one column per slot.
    """
    if day_table is None:
        return profiles.day_profiles(load_table(spark, data_dir, "meter_readings"))
    days_df = load_table(spark, data_dir, day_table)
    if set(profiles.SLOT_COLUMNS) <= set(days_df.columns):
        return profiles.from_slot_columns(days_df)
    require_columns(days_df, schemas.DAY_PROFILE, day_table)
    return days_df


def build_day_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_watts: float = readings.MAX_WATTS,
    max_empty_slots: int = profiles.MAX_EMPTY_SLOTS,
    time_formats: Sequence[str] = readings.TIME_FORMATS,
    csv: bool = False,
) -> DataFrame:
    """Build a cleaned 96-slot profile for each meter day and write the result to ``day_profiles``.

    Retention metrics for each cleaning rule are collected in the same pass, logged, and saved as the
    ``cleaning_report`` document. If ``csv`` is set, the table is also exported with one column per slot.
    ``time_formats`` lists the accepted timestamp formats.
    """
    workspace = Workspace(spark, out_dir)
    observation = Observation()
    readings_df = readings.with_standard_times(
        load_table(spark, data_dir, "meter_readings"), time_formats
    )
    totals_df = readings.slot_totals(readings_df, max_watts)
    meter_days_df = profiles.with_missing_day_count(
        profiles.aggregate_meter_days(totals_df, max_empty_slots)
    )
    days_df = workspace.table("day_profiles").replace(
        profiles.clean_days(
            meter_days_df.observe(observation, *profiles.retention_aggregates())
        )
    )
    report = profiles.build_retention_report(observation.get)
    for step in report:
        log.info(
            "rule %(rule_name)s keeps %(days_after)d of %(days_before)d days", step
        )
    workspace.document("cleaning_report").save(report)
    if csv:
        export_wide(days_df, workspace, "day_profiles")
    return days_df


def build_weekday_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_table: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Write each household's mean profile and mean loads per day of the week to ``weekday_profiles``.

    If ``csv`` is set, the table is also exported with one column per slot.
    """
    workspace = Workspace(spark, out_dir)
    days_df = load_days(spark, data_dir, day_table)
    weekdays_df = workspace.table("weekday_profiles").replace(
        profiles.weekday_means(days_df)
    )
    if csv:
        export_wide(weekdays_df, workspace, "weekday_profiles")
    return weekdays_df


def export_wide(df: DataFrame, workspace: Workspace, name: str) -> str:
    """Export ``df`` as CSV, with one column per ``center`` or ``profile`` slot, and return the output directory."""
    array_column = "center" if "center" in df.columns else "profile"
    return export_csv(
        profiles.to_slot_columns(df, array_column), workspace.export(name)
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of missing 15-minute slots and the cleaning status for each meter and calendar date."""
    return profiles.expand_to_calendar_days(_load_meter_days(spark, data_dir))


def cleaning_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the meter days retained after each cleaning rule."""
    metrics = (
        profiles.with_missing_day_count(_load_meter_days(spark, data_dir))
        .agg(*profiles.retention_aggregates())
        .first()
    )
    return local_frame(
        spark,
        profiles.build_retention_report(metrics.asDict()),
        profiles.RETENTION_SCHEMA,
    )


def hourly_load(
    spark: SparkSession, data_dir: str, *, day_table: str | None = None
) -> DataFrame:
    """Downsample each cleaned meter day to 24 hourly mean loads."""
    return profiles.hourly_means(load_days(spark, data_dir, day_table))


def load_correlations(
    spark: SparkSession, data_dir: str, *, day_table: str | None = None
) -> DataFrame:
    """Compute pairwise correlations between daily peak, base and total load."""
    correlations_df = describe.compute_correlations(
        load_days(spark, data_dir, day_table), profiles.DAILY_LOAD_COLUMNS
    )
    return correlations_df.withColumnRenamed("row_count", "day_count")


def merge_late_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_until: date = date(2018, 7, 15),
    closed_before: date | None = None,
) -> DataFrame:
    """Incrementally merge late-arriving readings into ``merged_day_profiles`` and return the table.

    In a new workspace, the initial load covers deliveries up to ``first_until``. The table stores a checksum per
    delivery and reading date, and only dates with a new or changed checksum are rebuilt. This handles partial,
    out-of-order, duplicate and corrected deliveries. ``merge_action`` records whether a day has been ``inserted`` or
    ``updated`` since the initial load, or is ``untouched``.

    Computing the checksums takes one scan of the readings. Set ``closed_before`` to exclude earlier dates from that
    scan and leave their stored rows unchanged.
    """
    target = DatePartitionedTable(
        spark, f"{Workspace(spark, out_dir).root}/merged_day_profiles"
    )
    readings_df = load_table(spark, data_dir, "meter_readings", needed=["received_on"])
    checksums = {}
    if closed_before and target.exists():
        readings_df = readings_df.where(
            F.col("reporttime") >= closed_before.isoformat()
        )
        checksums = {
            key: checksum
            for key, checksum in target.notes().items()
            if key < closed_before.isoformat()
        }
    # Safe to collect: one row per (delivery date, reading date), regardless of the number of meters.
    checksum_rows = readings.delivery_checksums(readings_df).collect()
    if not target.exists():
        initial_checksums = {
            key: checksum
            for key, received_on, checksum in checksum_rows
            if received_on and received_on <= first_until
        }
        _merge_day_profiles(
            target,
            readings_df.where(F.col("received_on") <= first_until),
            initial_checksums,
            {},
        )
    checksums |= {key: checksum for key, _, checksum in checksum_rows}
    if checksums != (stored_checksums := target.notes()):
        _merge_day_profiles(target, readings_df, checksums, stored_checksums)
    return target.read()


def _merge_day_profiles(
    target: DatePartitionedTable,
    readings_df: DataFrame,
    checksums: Mapping[str, str],
    stored_checksums: Mapping[str, str],
) -> None:
    changed_keys = sorted(
        key
        for key in {*checksums, *stored_checksums}
        if checksums.get(key) != stored_checksums.get(key)
    )
    dates = sorted({key[:10] for key in changed_keys})
    report_time = F.col("reporttime")
    # The range predicate is pushed down to the file scan; the filter on the list of dates is not.
    in_range = (
        report_time.between(dates[0], f"{dates[-1]} 24") if dates else F.lit(False)
    )
    affected_df = readings_df.where(
        in_range & F.left(report_time, F.lit(10)).isin(dates)
    )
    if not target.exists():
        merged_df = profiles.day_profiles(affected_df).withColumn(
            "merge_action", F.lit("untouched")
        )
    else:
        totals_df = readings.slot_totals(
            affected_df, is_new=readings.delivery_partition_key().isin(changed_keys)
        )
        rebuilt_df = profiles.clean_days(
            profiles.aggregate_meter_days(totals_df, is_new=F.bool_or("is_new")),
            "is_new",
        )
        stored_df = target.on(dates).selectExpr(
            *readings.DAY_KEY, "merge_action", "xxhash64(profile) AS stored_hash"
        )
        action_sql = """
            CASE WHEN merge_action = 'untouched' AND (is_new OR xxhash64(profile) != stored_hash) THEN 'updated'
                 ELSE coalesce(merge_action, 'inserted') END"""
        merged_df = rebuilt_df.join(stored_df, readings.DAY_KEY, "left").withColumn(
            "merge_action", F.expr(action_sql)
        )
    target.rewrite(
        dates,
        merged_df.drop("uuid", "is_new", "stored_hash"),
        f"merge-{len(target.versions())}",
        notes=checksums,
    )


def _load_meter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.aggregate_meter_days(
        readings.slot_totals(load_table(spark, data_dir, "meter_readings"))
    )
