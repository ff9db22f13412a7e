"""Samples for group inference, each combining household features, township income and one day of weather.

Inputs are reduced to one row per household and one row per weather day before a single fan-out join, so the samples
themselves are never shuffled.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshape.functions.times import week_id
from wattshape.operators import households, joins, scaling, tax, weather
from wattshape.operators.groups import get_latest_groups
from wattshape.session import CountedFrame, materialize_counted, task_count
from wattshape.sources.schemas import HOUSEHOLD_FEATURES

SAMPLE_KEY = ["user_id", "sample_date"]

# Grouping keys for each of the three families of scaling statistics used to build samples.
STATISTICS_GROUP_KEYS = {"user": [], "tax": tax.TOWNSHIP, "weather": weather.SOURCE}

# Minimum and maximum households per task; each household expands to about a month of samples.
_HOUSEHOLDS_PER_TASK = (200, 10_000)

# About 10 MB of weather days, Spark's default broadcast threshold. Each pass over the samples rebuilds the broadcast.
MAX_BROADCAST_DAYS = 20_000


@dataclass(frozen=True)
class SampleSettings:
    """Settings for building samples. Weather is limited to dates between ``start`` and ``end``, both exclusive.

    Tax years follow the local calendar. ``context_scaling`` is the scaling method for income and weather. With
    ``refreshed_inputs``, households and labels come from the most recently refreshed workspace tables instead of the
    input survey and labels. ``reuse`` is the model name of samples already stored in the workspace: these are loaded
    instead of rebuilt, and their stored settings apply. ``products`` lists pairs of household columns that are
    multiplied into interaction features at the start of the feature vector.
    """

    start: date = date(2018, 7, 1)
    end: date = date(2018, 7, 30)
    humidity: bool = True
    tax_median: bool = True
    tax_years: tuple[int, ...] = (101, 102, 103, 104, 105)
    context_scaling: str = "min_max"
    test_users_per_group: int = 2
    household_features: tuple[str, ...] = HOUSEHOLD_FEATURES
    products: tuple[tuple[str, str], ...] = ()
    refreshed_inputs: bool = False
    reuse: str | None = None

    def __post_init__(self) -> None:
        if self.context_scaling not in scaling.METHODS:
            raise ValueError(
                f"context_scaling must be one of {sorted(scaling.METHODS)}"
            )

    @property
    def measures(self) -> tuple[str, ...]:
        return weather.MEASURES if self.humidity else ("temperature",)

    @property
    def incomes(self) -> tuple[str, ...]:
        return tax.INCOMES if self.tax_median else ("mean_income",)

    @property
    def widths(self) -> tuple[int, int, int]:
        """The number of household, tax and weather features in a sample."""
        return (
            len(self.products) + len(self.household_features),
            len(self.incomes) * len(self.tax_years),
            len(self.measures) * weather.REPORTS_PER_DAY,
        )

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> SampleSettings:
        """Build settings from their JSON representation, using defaults for missing fields."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in data.items()
        }
        values["products"] = tuple(map(tuple, data.get("products", ())))
        return cls(
            **values
            | {
                name: date.fromisoformat(data[name])
                for name in ("start", "end")
                if name in data
            }
        )


def statistics_report(
    user_stats: DataFrame, township_stats: DataFrame, weather_stats: DataFrame
) -> DataFrame:
    """Union the user, tax and weather statistics into one row per family, city, place and attribute."""
    families = [
        (user_stats, ["'user'", "''", "''"]),
        (
            scaling.unpivot_statistics(township_stats, tax.INCOMES, tax.TOWNSHIP),
            ["'tax'", "city", "township"],
        ),
        (
            scaling.unpivot_statistics(weather_stats, weather.MEASURES, weather.SOURCE),
            ["'weather_' || source_level", "city", "region"],
        ),
    ]
    report = reduce(
        DataFrame.union,
        (
            df.selectExpr(*keys, "attribute", *scaling.STATISTICS)
            for df, keys in families
        ),
    )
    return report.toDF("family", "city", "place", "attribute", *scaling.STATISTICS)


def select_holdout_users(user_groups: DataFrame, users_per_group: int) -> DataFrame:
    """Select the households most frequently labelled with each group, breaking ties by lowest ``user_id``."""
    frequency_window = Window.partitionBy("group_id").orderBy(
        F.desc("row_count"), "user_id"
    )
    return (
        user_groups.groupBy("group_id", "user_id")
        .agg(F.count("*").alias("row_count"))
        # Each task keeps only its local top N, so even a large group shuffles few rows for the final ranking.
        .withColumn("pick_no", F.row_number().over(frequency_window))
        .where(F.col("pick_no") <= users_per_group)
    )


def household_context(
    vectors: DataFrame,
    user_groups: DataFrame,
    tax_vectors: DataFrame,
    test_users_per_group: int,
) -> DataFrame:
    """Enrich household feature vectors with ``subset`` and, where available, ``weekday_groups`` and ``tax_vector``.

    The merge hint is needed because labels compress so well that Spark would broadcast them for a million households.
    """
    is_held_out = F.col("user_id").isin(
        select_holdout_users(user_groups, test_users_per_group).select("user_id")
    )
    return (
        vectors.join(
            households.collect_weekday_groups(get_latest_groups(user_groups)).hint(
                "merge"
            ),
            "user_id",
            "left",
        )
        .withColumn("subset", F.when(is_held_out, "test").otherwise("train"))
        .join(
            tax_vectors.toDF(*households.LOCATION_COLUMNS, "tax_vector"),
            households.LOCATION_COLUMNS,
            "left",
        )
    )


def filter_usable_households(context: DataFrame, reports: DataFrame) -> CountedFrame:
    """Materialise the ``household_context`` rows that have complete features and a weather source in ``reports``."""
    with_weather_source = weather.with_source(
        context.where("is_complete AND tax_vector IS NOT NULL"), reports
    )
    usable = with_weather_source.where("source_level != 'none'").select(
        _weather_source_key(),
        "user_id",
        "subset",
        "weekday_groups",
        F.concat("user_vector", "tax_vector").alias("home_vector"),
    )
    return materialize_counted(usable)


def weather_days(
    smoothed: DataFrame, statistics: DataFrame, settings: SampleSettings
) -> CountedFrame:
    """Materialise the valid day vectors of every weather source so that downstream steps can reuse them."""
    return materialize_counted(
        weather.build_day_vectors(
            smoothed, statistics, settings.measures, settings.context_scaling
        )
    )


def household_days(homes: CountedFrame, days: CountedFrame) -> DataFrame:
    """Build one sample per usable household and valid weather day. ``label`` is null if the weekday has no group.

    The result is much larger than its two materialised inputs, but cheap to recompute. Weather days are broadcast if
    they are within the threshold; otherwise the sources with the most households are salted to mitigate skew.
    """
    num_tasks = task_count(homes.rows.sparkSession, homes.size, *_HOUSEHOLDS_PER_TASK)
    day_vectors = days.rows.select(
        _weather_source_key(), "weather_date", "weather_vector"
    )
    if days.size <= MAX_BROADCAST_DAYS:
        joined = homes.rows.repartition(num_tasks, "user_id").join(
            F.broadcast(day_vectors), "source"
        )
    else:
        rows_per_salt = max(
            _HOUSEHOLDS_PER_TASK[0] // 2,
            homes.size // (joins.PIECES_PER_TASK * num_tasks),
        )
        hot_keys = joins.find_hot_keys([homes.rows], "source", rows_per_salt, num_tasks)
        joined = joins.salted_join(
            [homes.rows, day_vectors], "source", hot_keys, num_tasks
        )
    return joined.select(
        "user_id",
        F.col("weather_date").alias("sample_date"),
        "subset",
        F.element_at("weekday_groups", week_id("weather_date")).alias("label"),
        F.concat("home_vector", "weather_vector").alias("features"),
    )


def _weather_source_key() -> Column:
    """Build a single join key for a weather source. Its parts were split on hyphens, so the delimiter is safe."""
    return F.concat_ws("-", *weather.SOURCE).alias("source")


def labelled(samples: DataFrame) -> DataFrame:
    return samples.where("label IS NOT NULL")


def weekday_majority_vote(predictions: DataFrame) -> DataFrame:
    """Return the day count, label and most frequent ``predicted`` group (``group_id``) per household and weekday.

    Ties are broken by the lowest group id.
    """
    # Pack the vote count and group into one integer to allow hash aggregation; min over a struct needs two sorts.
    packed_min_sql = f"min(predicted + {2**31} - days * {2**32})"
    return (
        predictions.groupBy(
            "user_id", week_id("sample_date").alias("week_id"), "predicted"
        )
        .agg(F.count("*").alias("days"), F.max("label").alias("label"))
        .groupBy("user_id", "week_id")
        .agg(
            F.sum("days").alias("day_count"),
            F.max("label").alias("known_group_id"),
            F.expr(f"int(pmod({packed_min_sql}, {2**32}) - {2**31})").alias("group_id"),
        )
    )


def audit_sample_coverage(
    context: DataFrame, reports: DataFrame, days: DataFrame
) -> DataFrame:
    """Report each household's labelled sample count, or the first reason it has no samples.

    Counts are derived from the number of valid days per source and weekday, without building the samples.
    """
    weekday_counts_sql = ", ".join(
        f"count_if(weekday(weather_date) = {day})" for day in range(7)
    )
    valid_days = days.groupBy(weather.SOURCE).agg(
        F.expr(f"array({weekday_counts_sql})").alias("valid_days")
    )
    labelled_days_sql = " + ".join(
        f"IF(weekday_groups[{day}] IS NULL, 0, valid_days[{day}])" for day in range(7)
    )
    outcome_sql = """
        CASE WHEN weekday_groups IS NULL THEN 'no_groups'
             WHEN NOT is_complete THEN 'incomplete_features'
             WHEN tax_vector IS NULL THEN 'no_tax'
             WHEN source_level = 'none' THEN 'no_weather'
             WHEN labelled_days > 0 THEN 'used'
             ELSE 'no_valid_day' END"""
    return (
        weather.with_source(context, reports)
        .join(valid_days, weather.SOURCE, "left")
        .withColumn("labelled_days", F.expr(labelled_days_sql))
        .withColumn("outcome", F.expr(outcome_sql))
        .selectExpr(
            "user_id",
            "outcome",
            "IF(outcome = 'used', labelled_days, 0) AS sample_count",
        )
    )
