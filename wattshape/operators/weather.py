"""Weather station data: smoothing, city averages, daily feature vectors and household-to-source matching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattshape.functions import vectors
from wattshape.functions.columns import number_sql
from wattshape.functions.times import timestamp_literal
from wattshape.operators.ordering import ROWS_PER_CHUNK, with_sliding_columns
from wattshape.operators.scaling import group_statistics, scaled_column, scaled_vector
from wattshape.session import broadcast_if_small

MEASURES = ("temperature", "humidity")
STATION = ["city", "region"]
SOURCE = ["source_level", "city", "region"]
REPORTS_PER_DAY = 24

# Sentinel value that a station reports on sensor failure.
FAULT_VALUE = -99.0

# Station names are township names without this suffix, which means "district".
DISTRICT_SUFFIX = "區"


def parse_station_reports(weather: DataFrame) -> DataFrame:
    """Keep reports with a timestamp and a ``<city>-<region>`` area, splitting the area and converting NaN to null."""
    return weather.where("reporttime IS NOT NULL AND contains(area, '-')").selectExpr(
        "substring_index(area, '-', 1) AS city",
        "substring_index(substring_index(area, '-', 2), '-', -1) AS region",
        "reporttime",
        *(f"{number_sql(name)} AS {name}" for name in MEASURES),
    )


def reports_between(weather: DataFrame, start: date, end: date) -> DataFrame:
    """Return the parsed station reports dated between ``start`` and ``end``, both exclusive."""
    return parse_station_reports(weather.where(after(start) & before(end)))


def before(day: date) -> Column:
    return F.col("reporttime") < timestamp_literal(day)


def after(day: date) -> Column:
    return F.col("reporttime") >= timestamp_literal(day + timedelta(days=1))


def smooth(reports: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Remove spikes from station reports with a three-point rolling median.

    Each station's first report and last two reports are left unchanged and excluded from neighbouring medians.
    """

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "one_before": F.lag("reporttime", 1).over(window),
            "two_before": F.lag("reporttime", 2).over(window),
            "two_after": F.lead("reporttime", 2).over(window),
            "three_after": F.lead("reporttime", 3).over(window),
            **{f"previous_{name}": F.lag(name).over(window) for name in MEASURES},
            **{f"next_{name}": F.lead(name).over(window) for name in MEASURES},
        }

    def smoothed_sql(name: str) -> str:
        previous = f"IF(two_before IS NULL, NULL, previous_{name})"
        following = f"IF(three_after IS NULL, NULL, next_{name})"
        return f"IF(one_before IS NULL OR two_after IS NULL, {name}, {_median_sql(previous, name, following)})"

    df = with_sliding_columns(
        reports,
        STATION,
        ["reporttime", *MEASURES],
        3,
        build_lag_lead_columns,
        rows_per_chunk,
    )
    return df.selectExpr(
        *STATION,
        "reporttime",
        *(f"{smoothed_sql(name)} AS {name}" for name in MEASURES),
    )


def _median_sql(a: str, b: str, c: str) -> str:
    """Build SQL for the median of three values, ignoring nulls."""
    median_of_three = f"greatest(least({a}, {b}), least(greatest({a}, {b}), {c}))"
    null_fallback = f"(least({a}, {b}, {c}) + greatest({a}, {b}, {c})) / 2"
    return f"IF({a} + {b} + {c} IS NULL, {null_fallback}, {median_of_three})"


def _clamped_means() -> list[Column]:
    """Return each measure's mean, clamped to its min and max so float error cannot push a scaled value above 1."""
    return [
        F.expr(f"least(greatest(avg({name}), min({name})), max({name}))").alias(name)
        for name in MEASURES
    ]


def city_averages(smoothed: DataFrame) -> DataFrame:
    """Compute city means per report time, both unscaled and min-max scaled over all of the city's station values."""
    means = smoothed.groupBy("city", "reporttime").agg(
        F.count_distinct("region").alias("region_count"), *_clamped_means()
    )
    return means.join(
        broadcast_if_small(group_statistics(smoothed, MEASURES, ["city"])),
        "city",
        "left",
    ).select(
        *means.columns,
        *(scaled_column(name).alias(f"{name}_scaled") for name in MEASURES),
    )


def source_statistics(smoothed: DataFrame) -> DataFrame:
    """Compute scaling statistics of station values per station and per city. City rows have an empty ``region``."""
    levels = smoothed.selectExpr(
        "city",
        *MEASURES,
        "stack(2, 'region', region, 'city', '') AS (source_level, region)",
    )
    return group_statistics(levels, MEASURES, SOURCE)


def build_day_vectors(
    smoothed: DataFrame,
    statistics: DataFrame,
    measures: Sequence[str] = MEASURES,
    method: str = "min_max",
) -> DataFrame:
    """Build a scaled ``weather_vector`` per source and date by concatenating the 24 values of each measure.

    Only days with exactly 24 reports, 24 distinct timestamps and no nulls are included.
    """
    stations = smoothed.withColumn("source_level", F.lit("region"))
    cities = smoothed.groupBy("city", "reporttime").agg(*_clamped_means())
    series = stations.unionByName(
        cities.withColumns({"source_level": F.lit("city"), "region": F.lit("")})
    )
    day_key = [*SOURCE, "weather_date"]
    day_window = Window.partitionBy(day_key).orderBy("reporttime")

    def pivot_measure(name: str) -> Column:
        # Duplicate timestamps share a dense rank, which leaves the last element null and the day incomplete.
        element_exprs = (
            f"max({name}) FILTER (WHERE time_no = {i + 1})"
            for i in range(REPORTS_PER_DAY)
        )
        return F.expr(f"array({', '.join(element_exprs)}) AS {name}")

    complete_days = (
        series.withColumn("weather_date", F.col("reporttime").cast("date"))
        .withColumns(
            {
                "report_no": F.row_number().over(day_window),
                "time_no": F.dense_rank().over(day_window),
            }
        )
        # A 25th report already invalidates a day, so Spark does not need to shuffle any rows beyond it.
        .where(f"report_no <= {REPORTS_PER_DAY + 1}")
        .groupBy(day_key)
        .agg(F.count("*").alias("reports"), *map(pivot_measure, measures))
        .where(f"reports = {REPORTS_PER_DAY}")
    )
    return (
        complete_days.join(statistics, SOURCE, "left")
        .select(*day_key, scaled_vector(measures, method).alias("weather_vector"))
        .where(vectors.is_complete("weather_vector", len(measures) * REPORTS_PER_DAY))
    )


def standardize(smoothed: DataFrame, statistics: DataFrame) -> DataFrame:
    """Replace each measure with its z-score, using per-station statistics."""
    passthrough_columns = [name for name in smoothed.columns if name not in MEASURES]
    z_scores = [
        scaled_column(name, "standardize").alias(f"{name}_z") for name in MEASURES
    ]
    return smoothed.join(statistics, STATION, "left").select(
        *passthrough_columns, *z_scores
    )


def with_source(households: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the ``SOURCE`` columns, using the township's station and falling back to the city mean, then ``none``."""
    # One row per station, plus one per city with a null region. Keys are skewed: a city can have a third of households.
    locations = (
        reports.select(STATION)
        .dropna()
        .selectExpr("city AS _city", "explode(array(region, NULL)) AS _region")
    )
    lookup = broadcast_if_small(locations.distinct())
    stations = lookup.where("_region IS NOT NULL")
    cities = lookup.where("_region IS NULL").selectExpr("_city AS city")
    station_match_sql = (
        f"location_city = _city AND btrim(location_area, '{DISTRICT_SUFFIX}') = _region"
    )
    level_sql = "CASE WHEN _region IS NOT NULL THEN 'region' WHEN city IS NOT NULL THEN 'city' ELSE 'none' END"
    return (
        households.join(stations, F.expr(station_match_sql), "left")
        .join(cities, F.expr("location_city = city"), "left")
        .selectExpr(
            "*",
            f"{level_sql} AS source_level",
            "IF(city IS NULL, NULL, coalesce(_region, '')) AS region",
        )
        .select(*households.columns, *SOURCE)
    )


def live_city_means(weather: DataFrame) -> DataFrame:
    """Compute unsmoothed city means per report time, excluding fault values. Supports batch and streaming input."""
    means = [F.avg(F.nullif(name, F.lit(FAULT_VALUE))).alias(name) for name in MEASURES]
    return (
        parse_station_reports(weather)
        .groupBy("city", "reporttime")
        .agg(F.count("*").alias("report_count"), *means)
    )
