"""Daily load profiles (96 quarter-hour means per meter and day) and the aggregates derived from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshape.functions import vectors
from wattshape.functions.columns import number_sql, quote
from wattshape.functions.times import week_id
from wattshape.operators.readings import (
    DAY_KEY,
    SLOTS,
    SLOTS_PER_HOUR,
    SLOTS_PER_BLOCK,
    BLOCKS_PER_DAY,
    mean_centiwatts,
    slot_totals,
)

MAX_EMPTY_SLOTS = 2
WATT_SLOTS_PER_KWH = 1000 * SLOTS_PER_HOUR
WEEKDAY_KEY = ["user_id", "week_id"]
DAILY_LOAD_COLUMNS = ("max_load", "min_load", "total_load")
DAY_ID_SQL = "concat(user_id, '_', replace(string(load_date), '-'))"
SLOT_COLUMNS = tuple(f"{slot}-th" for slot in range(1, SLOTS + 1))

# Reasons for dropping a day, in evaluation order.
CLEANING_RULES = ("too_sparse", "edge_missing", "adjacent_gap")
RETENTION_SCHEMA = "step_no int, rule_name string, days_before bigint, days_after bigint, kept_percent double"

_ADJACENT_GAPS_SQL = (
    "filter(levels, (level, i) -> level IS NULL AND get(levels, i + 1) IS NULL)"
)
_INTERPOLATED_LEVELS_SQL = """
    IF(empty_slots = 0, levels,
       transform(levels, (level, i) -> coalesce(level, rint((get(levels, i - 1) + get(levels, i + 1)) / 2))))"""


def aggregate_meter_days(
    totals: DataFrame, max_empty_slots: int = MAX_EMPTY_SLOTS, **extra_aggs: Column
) -> DataFrame:
    """Aggregate slot totals per meter and date into ``levels`` (centiwatts), ``empty_slots`` and a cleaning ``status``.

    A meter has at most 12 rows of totals per day regardless of reading volume, so partitioning by meter causes no skew.
    Downstream per-meter steps, such as the weekday means, reuse this partitioning. ``extra_aggs`` are added as columns.
    """
    blocks_sql = ", ".join(
        f"coalesce(first(levels) FILTER (WHERE stretch = {block}), array_repeat(double(NULL), {SLOTS_PER_BLOCK}))"
        for block in range(BLOCKS_PER_DAY)
    )
    status_sql = f"""
        CASE WHEN empty_slots = 0 THEN 'complete'
             WHEN empty_slots > {max_empty_slots} THEN 'too_sparse'
             WHEN levels[0] IS NULL OR levels[{SLOTS - 1}] IS NULL THEN 'edge_missing'
             WHEN empty_slots > 1 AND size({_ADJACENT_GAPS_SQL}) > 0 THEN 'adjacent_gap'
             ELSE 'filled' END"""
    return (
        totals.select(
            "*",
            mean_centiwatts().alias("levels"),
            F.expr("size(array_remove(reading_counts, 0))").alias("filled_slots"),
        )
        .repartition("user_id")
        .groupBy(DAY_KEY)
        .agg(
            F.expr(f"concat({blocks_sql}) AS levels"),
            F.expr(f"int({SLOTS} - sum(filled_slots)) AS empty_slots"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .withColumn("status", F.expr(status_sql))
    )


def clean_days(meter_days: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Keep the days that pass the cleaning rules and interpolate each gap as the mean of its neighbours."""
    return (
        meter_days.where(~F.col("status").isin(*CLEANING_RULES))
        .selectExpr(
            *DAY_KEY, f"{_INTERPOLATED_LEVELS_SQL} AS levels", *passthrough_cols
        )
        .selectExpr(
            *DAY_KEY,
            f"{DAY_ID_SQL} AS uuid",
            "transform(levels, level -> level / 100) AS profile",
            "array_max(levels) / 100 AS max_load",
            "array_min(levels) / 100 AS min_load",
            f"rint(aggregate(levels, 0D, (so_far, level) -> so_far + level) / {SLOTS_PER_HOUR}) / 100 AS total_load",
            *passthrough_cols,
        )
    )


def day_profiles(readings: DataFrame) -> DataFrame:
    """Build clean daily profiles from raw readings using the default cleaning rules."""
    return clean_days(aggregate_meter_days(slot_totals(readings)))


def with_missing_day_count(meter_days: DataFrame) -> DataFrame:
    """Add ``silent_days``: the number of dates without readings between this day and the meter's next one."""
    next_date = F.lead("load_date").over(
        Window.partitionBy("user_id").orderBy("load_date")
    )
    return meter_days.withColumn(
        "silent_days", F.coalesce(F.datediff(next_date, "load_date") - 1, F.lit(0))
    )


def expand_to_calendar_days(meter_days: DataFrame) -> DataFrame:
    """Return ``empty_slots`` and ``status`` for every date from a meter's first usable reading to its last."""
    return (
        with_missing_day_count(meter_days.drop("levels"))
        .withColumn("offset", F.expr("explode(sequence(0, silent_days))"))
        .selectExpr(
            "user_id",
            "date_add(load_date, offset) AS load_date",
            f"IF(offset = 0, empty_slots, {SLOTS}) AS empty_slots",
            "IF(offset = 0, status, 'too_sparse') AS status",
        )
    )


def retention_aggregates() -> list[Column]:
    """Return the aggregate expressions over ``with_missing_day_count`` that feed ``build_retention_report``."""
    return [
        F.count("*").alias("measured"),
        F.sum("silent_days").alias("silent"),
        *(F.count_if(F.col("status") == rule).alias(rule) for rule in CLEANING_RULES),
    ]


def build_retention_report(counters: Mapping[str, int | None]) -> list[dict]:
    """Report the calendar day count before and after each cleaning rule. Missing days count against the first rule."""
    steps = []
    after = counters.get("measured") or 0
    before = after + (counters.get("silent") or 0)
    for step_no, rule in enumerate(CLEANING_RULES, start=1):
        after -= counters.get(rule) or 0
        retained_pct = 100 * after / before if before else None
        steps.append(
            {
                "step_no": step_no,
                "rule_name": rule,
                "days_before": before,
                "days_after": after,
                "kept_percent": retained_pct,
            }
        )
        before = after
    return steps


def hourly_means(days: DataFrame) -> DataFrame:
    """Downsample each daily profile to 24 rows of hourly mean power."""
    slot_sum_sql = " + ".join(
        f"profile[hour_of_day * {SLOTS_PER_HOUR} + {i}]" for i in range(SLOTS_PER_HOUR)
    )
    return days.selectExpr(
        *DAY_KEY, "profile", "explode(sequence(0, 23)) AS hour_of_day"
    ).selectExpr(
        *DAY_KEY, "hour_of_day", f"({slot_sum_sql}) / {SLOTS_PER_HOUR} AS mean_w"
    )


def weekday_means(days: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Average the profiles and daily loads per meter and day of the week, to 2 decimals, and add any ``extra_aggs``.

    A meter has one row per date, so each group collects at most 53 profiles per year of data.
    """
    centiwatt_sums_sql = f"""
        aggregate(profiles, array_repeat(0D, {SLOTS}),
                  (sums, profile) -> zip_with(sums, profile, (so_far, watts) -> so_far + rint(watts * 100)))"""
    return (
        days.groupBy("user_id", week_id("load_date").alias("week_id"))
        .agg(
            F.count("*").alias("day_count"),
            F.collect_list("profile").alias("profiles"),
            *(
                F.expr(f"sum(rint({name} * 100)) AS {name}")
                for name in DAILY_LOAD_COLUMNS
            ),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .selectExpr(
            *WEEKDAY_KEY,
            "day_count",
            f"transform({centiwatt_sums_sql}, total -> rint(total / day_count) / 100) AS profile",
            *(
                f"rint({name} / day_count) / 100 AS avg_{name}"
                for name in DAILY_LOAD_COLUMNS
            ),
            *extra_aggs,
        )
    )


def weekday_deltas(days: DataFrame, sign: int = 1) -> DataFrame:
    """Compute each day's delta to the running sums of its weekday. A ``sign`` of -1 retracts the day."""
    centiwatts_sql = f"transform(array_append(profile, total_load), watts -> {sign} * rint(watts * 100)) AS centiwatts"
    with_weekday = days.withColumn("week_id", week_id("load_date"))
    return with_weekday.selectExpr(
        *WEEKDAY_KEY, f"{sign}L AS day_count", centiwatts_sql
    )


def weekday_sums(deltas: DataFrame) -> DataFrame:
    """Sum ``weekday_deltas`` per meter and weekday. The input may also include previously computed sums."""
    sums_sql = f"""
        aggregate(collect_list(centiwatts), array_repeat(0D, {SLOTS + 1}),
                  (sums, term) -> zip_with(sums, term, (so_far, value) -> so_far + value))"""
    return deltas.groupBy(WEEKDAY_KEY).agg(
        F.sum("day_count").alias("day_count"), F.expr(sums_sql).alias("centiwatts")
    )


def weekday_means_from_sums(sums: DataFrame) -> DataFrame:
    """Derive the mean profile and total load from ``weekday_sums``, matching ``weekday_means``."""
    means = sums.withColumn(
        "means", F.expr("transform(centiwatts, total -> rint(total / day_count) / 100)")
    )
    output_exprs = (
        f"slice(means, 1, {SLOTS}) AS profile",
        f"means[{SLOTS}] AS avg_total_load",
    )
    return means.selectExpr(*WEEKDAY_KEY, "day_count", *output_exprs)


def to_slot_columns(df: DataFrame, curve_col: str = "profile") -> DataFrame:
    """Flatten a curve into the columns ``1-th`` to ``96-th``, for formats that do not support arrays."""
    slot_exprs = [
        f"{quote(curve_col)}[{i}] AS {quote(name)}"
        for i, name in enumerate(SLOT_COLUMNS)
    ]
    return df.selectExpr(
        *(
            expr
            for name in df.columns
            for expr in (slot_exprs if name == curve_col else [quote(name)])
        )
    )


def from_slot_columns(wide_df: DataFrame) -> DataFrame:
    """Rebuild daily profiles from wide format. The date column may be ``reporttime``; an empty slot fails the job."""
    profile_sql = "array(" + ", ".join(map(number_sql, SLOT_COLUMNS)) + ")"
    empty_slot_error = F.raise_error(
        F.concat_ws(" ", F.lit("empty slot in the day of meter"), *DAY_KEY)
    )
    days = wide_df.selectExpr(
        "bigint(user_id) AS user_id",
        f"date({'load_date' if 'load_date' in wide_df.columns else 'reporttime'}) AS load_date",
        f"{profile_sql} AS profile",
        *(f"double({name}) AS {name}" for name in DAILY_LOAD_COLUMNS),
    )
    validated_profile = F.when(
        vectors.is_complete("profile", SLOTS), F.col("profile")
    ).otherwise(empty_slot_error)
    return days.withColumn("profile", validated_profile)


def energy_kwh(curve: Column | str) -> Column:
    """Compute the energy in kWh of a daily curve of quarter-hour power values in watts."""
    return vectors.total(curve) / WATT_SLOTS_PER_KWH
