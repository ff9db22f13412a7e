"""Validation of raw meter readings and aggregation into 15-minute slots.

Power is summed in integer microwatts and rounded to integer centiwatts. Doubles represent these integers exactly, so
results do not depend on row order, partitioning or batch boundaries, and half-even rounding is not affected by
floating-point error.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshape.functions.columns import number
from wattshape.functions.times import (
    STANDARD_FORMAT,
    parse_strict_timestamp,
    parse_timestamp_with_format,
)

WHOLE_HOME_CHANNEL = 0
MAX_WATTS = 10_000.0
TIME_FORMATS = (STANDARD_FORMAT,)
SLOT_MINUTES = 15
SLOTS_PER_HOUR = 60 // SLOT_MINUTES
SLOTS = 24 * SLOTS_PER_HOUR

# Totals are packed into two-hour blocks (the ``stretch`` column), which shuffles 8x fewer rows than one row per slot.
SLOTS_PER_BLOCK = 8
BLOCKS_PER_DAY = SLOTS // SLOTS_PER_BLOCK

DAY_KEY = ["user_id", "load_date"]
BLOCK_KEY = [*DAY_KEY, "stretch"]


def with_parsed_times(
    readings: DataFrame, column: str, time_formats: Sequence[str]
) -> DataFrame:
    """Add ``reported_at`` and a 1-based ``format_no`` from the first matching format; both are null if none matches."""
    null_columns = {
        "reported_at": F.lit(None).cast("timestamp_ntz"),
        "format_no": F.lit(None).cast("int"),
    }
    df = readings.withColumns(null_columns)
    for format_no, time_format in enumerate(time_formats, start=1):
        df = df.withColumn(
            "reported_at",
            F.coalesce("reported_at", parse_timestamp_with_format(column, time_format)),
        )
        df = df.withColumn(
            "format_no",
            F.expr(f"coalesce(format_no, IF(reported_at IS NULL, NULL, {format_no}))"),
        )
    return df


def with_standard_times(readings: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    """Normalise ``reporttime`` so that downstream operators parse exactly the values matching ``time_formats``."""
    if tuple(time_formats) == TIME_FORMATS:
        return readings
    parsed = F.coalesce(
        *(
            parse_timestamp_with_format("reporttime", time_format)
            for time_format in time_formats
        )
    )
    unparseable = F.when(
        parse_strict_timestamp("reporttime").isNull(), F.col("reporttime")
    )
    return readings.withColumn(
        "reporttime", F.coalesce(parsed.cast("string"), unparseable)
    )


def filter_whole_home_readings(
    readings: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return whole-home readings with a valid timestamp, parsed into ``reported_at``. Both bounds are inclusive."""
    df = readings.where(F.col("channelid") == WHOLE_HOME_CHANNEL)
    # Well-formed timestamps sort lexicographically, and filtering on the raw string allows predicate pushdown.
    if start is not None:
        df = df.where(F.col("reporttime") >= start.isoformat(" "))
    if end is not None:
        df = df.where(F.col("reporttime") <= end.isoformat(" "))
    return df.withColumn("reported_at", parse_strict_timestamp("reporttime")).where(
        "reported_at IS NOT NULL"
    )


def _filter_plausible_readings(readings: DataFrame, max_watts: float) -> DataFrame:
    """Return whole-home readings with power in range. NaN is excluded because it sorts above any limit.

    ``reported_at`` is null for unparseable timestamps. Callers drop those after aggregating, because a filter here
    would make Spark parse every timestamp twice.
    """
    is_plausible = (F.col("channelid") == WHOLE_HOME_CHANNEL) & F.col("w").between(
        0.0, max_watts
    )
    return readings.where(is_plausible).withColumn(
        "reported_at", parse_strict_timestamp("reporttime")
    )


def with_status(readings: DataFrame, max_watts: float = MAX_WATTS) -> DataFrame:
    """Add the parsed ``reported_at`` and a ``status``: ``usable``, or the first validation check that failed."""
    status = (
        F.when(F.col("reported_at").isNull(), "bad_time")
        .when(F.col("user_id").isNull() | F.col("channelid").isNull(), "bad_id")
        .when(F.col("channelid") != WHOLE_HOME_CHANNEL, "other_channel")
        .when(F.col("w").isNull(), "missing_w")
        .when(~F.col("w").between(0.0, max_watts), "out_of_range")
        .otherwise("usable")
    )
    typed = readings.withColumns(
        {"w": number("w"), "reported_at": parse_strict_timestamp("reporttime")}
    )
    return typed.withColumn("status", status)


def delivery_partition_key() -> Column:
    """Build a partition key from the reading date and, if present, the delivery date."""
    return F.expr("concat_ws(' in ', left(reporttime, 10), received_on)")


def delivery_checksums(readings: DataFrame) -> DataFrame:
    """Return ``received_on`` and a ``checksum`` of the usable readings for each ``delivery_partition_key``."""
    # Sum the high and low 32 bits of the hashes separately so that billions of rows do not overflow.
    hash_sums = [
        F.sum(F.expr(bits_sql))
        for bits_sql in ("shiftright(hash, 32)", "shiftright(shiftleft(hash, 32), 32)")
    ]
    return (
        _filter_plausible_readings(readings, MAX_WATTS)
        .selectExpr(
            "received_on",
            "date(reported_at) AS reporttime",
            "xxhash64(user_id, reporttime, w) AS hash",
        )
        .groupBy("received_on", "reporttime")
        .agg(
            F.count("reporttime").alias("rows"),
            F.concat_ws(" ", F.count("*"), *hash_sums).alias("checksum"),
        )
        .where("rows > 0")
        .select(delivery_partition_key().alias("part"), "received_on", "checksum")
    )


def slot_totals(
    readings: DataFrame, max_watts: float = MAX_WATTS, is_new: Column | None = None
) -> DataFrame:
    """Aggregate usable readings by meter, date and block into per-slot ``reading_counts`` and summed ``microwatts``.

    Partial aggregation runs before the shuffle, so even a heavily skewed meter yields at most 12 rows per day and
    task. If the ``is_new`` condition is given, a column of that name flags whether any reading satisfies it.
    """
    flag_columns = [] if is_new is None else ["is_new"]
    slot_sql = (
        f"hour(reported_at) * {SLOTS_PER_HOUR} + minute(reported_at) div {SLOT_MINUTES}"
    )
    return (
        _filter_plausible_readings(
            readings.withColumns(dict.fromkeys(flag_columns, is_new)), max_watts
        )
        .selectExpr(
            "user_id",
            "date(reported_at) AS load_date",
            f"{slot_sql} AS slot",
            "rint(w * 1e6) AS power",
            *flag_columns,
        )
        .selectExpr(
            "*",
            f"int(slot div {SLOTS_PER_BLOCK}) AS stretch",
            f"slot % {SLOTS_PER_BLOCK} AS place",
        )
        .groupBy(BLOCK_KEY)
        .agg(
            _per_slot_array("count(*) FILTER (WHERE place = {at})").alias(
                "reading_counts"
            ),
            _per_slot_array("sum(power) FILTER (WHERE place = {at})").alias(
                "microwatts"
            ),
            *(F.bool_or(name).alias(name) for name in flag_columns),
        )
        .where("array_max(reading_counts) > 0")
    )


def merge_totals(totals: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Merge slot totals from multiple deliveries and compute any ``extra_aggregates``."""
    return totals.groupBy(BLOCK_KEY).agg(
        _per_slot_array("sum(reading_counts[{at}])").alias("reading_counts"),
        _per_slot_array("sum(microwatts[{at}])").alias("microwatts"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def mean_centiwatts() -> Column:
    """Return a block's mean power per slot in integer centiwatts, rounded half to even; null for empty slots."""
    return _per_slot_array(
        "rint(try_divide(microwatts[{at}], reading_counts[{at}] * 1e4))"
    )


def slot_means(totals: DataFrame) -> DataFrame:
    """Return one row per non-empty 15-minute slot with its start time, reading count and mean power."""
    since_midnight = (
        f"(stretch * {SLOTS_PER_BLOCK} + place) * INTERVAL {SLOT_MINUTES} MINUTES"
    )
    return (
        totals.select(
            *BLOCK_KEY,
            "reading_counts",
            F.posexplode(mean_centiwatts()).alias("place", "level"),
        )
        .where("level IS NOT NULL")
        .selectExpr(
            "user_id",
            f"CAST(load_date AS TIMESTAMP_NTZ) + {since_midnight} AS period_start",
            "reading_counts[place] AS reading_count",
            "level / 100 AS mean_w",
        )
    )


def _per_slot_array(sql_template: str) -> Column:
    """Build an array with one expression per slot in a block. Unlike a lambda, this supports whole-stage codegen."""
    return F.expr(
        "array("
        + ", ".join(sql_template.format(at=slot) for slot in range(SLOTS_PER_BLOCK))
        + ")"
    )


def reporting_meters(readings: DataFrame) -> DataFrame:
    """Return the usable reading count and approximate distinct meter count (about 1% error) for each date."""
    approx_meter_count = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", 14))
    return (
        _filter_plausible_readings(readings, MAX_WATTS)
        .groupBy(F.col("reported_at").cast("date").alias("load_date"))
        .agg(
            F.count("reported_at").alias("reading_count"),
            approx_meter_count.alias("meter_count"),
        )
        .where("reading_count > 0")
    )
