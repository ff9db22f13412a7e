"""Min-max scaling, z-score standardisation and the statistics they require.

Statistics are DataFrames so that they can be persisted and reused. Global statistics are inlined into the plan as
literals. Per-group statistics use a join rather than a window: they are partially aggregated before the shuffle, and
adaptive query execution broadcasts them if they are small and otherwise splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattshape.functions.columns import (
    double_literal_sql,
    number_sql,
    resolve_numeric_columns,
    string_array_literal,
)

STATISTICS = ("value_count", "min_value", "value_range", "mean_value", "std_value")

# The (offset, divisor) statistics for each scaling method.
METHODS = {
    "min_max": ("min_value", "value_range"),
    "standardize": ("mean_value", "std_value"),
}


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``series`` (the column index) and ``value``, converting NaN to null."""
    values_sql = f"CAST(array({', '.join(map(number_sql, columns))}) AS ARRAY<DOUBLE>)"
    return df.selectExpr(f"posexplode({values_sql}) AS (series, value)")


def _statistics_struct(value: str) -> Column:
    return F.expr(
        f"""struct(count({value}) AS value_count, min({value}) AS min_value, max({value}) - min({value}) AS value_range,
                   avg({value}) AS mean_value, stddev_samp({value}) AS std_value, max({value}) AS max_value)"""
    )


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``attribute`` with the ``STATISTICS`` and ``max_value`` of its non-missing values."""
    return (
        unpivot_values(df, columns)
        .groupBy("series")
        .agg(_statistics_struct("value").alias("found"))
        .select(
            F.get(string_array_literal(columns), "series").alias("attribute"), "found.*"
        )
    )


def overall_statistics(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Return global statistics keyed by column name, omitting columns with no values."""
    return collect_by_attribute(column_statistics(df, columns))


def collect_by_attribute(statistics: DataFrame) -> dict[str, Row]:
    """Collect ungrouped statistics (one row per column) into a dict keyed by attribute."""
    return {row.attribute: row for row in statistics.collect() if row.value_count}


def scaled_sql(
    name: str,
    statistics: Row | None,
    method: str = "min_max",
    constant: float | None = None,
) -> str:
    """Build SQL to scale a column with precomputed statistics. If the range is zero, values become ``constant``."""
    if statistics is None or not statistics.value_range > 0:
        return f"IF({number_sql(name)} IS NULL, NULL, {double_literal_sql(constant)})"
    offset, divisor = (
        double_literal_sql(statistics[statistic]) for statistic in METHODS[method]
    )
    return f"({number_sql(name)} - {offset}) / {divisor}"


def scale_columns(
    df: DataFrame, methods: Mapping[str, str], constant: float | None = None
) -> DataFrame:
    """Scale each column in ``methods`` with its method, computing all statistics in a single pass."""
    unknown = sorted(set(methods.values()) - set(METHODS))
    if unknown:
        raise ValueError(
            f"unknown scaling methods {unknown}; use one of {sorted(METHODS)}"
        )
    stats = overall_statistics(df, resolve_numeric_columns(df, methods))
    return df.withColumns(
        {
            n: F.expr(scaled_sql(n, stats.get(n), method, constant))
            for n, method in methods.items()
        }
    )


def statistics_column_name(name: str) -> str:
    """Return the name of an attribute's struct column in ``group_statistics``."""
    return f"{name}_scale"


def group_statistics(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return one row per group with a statistics struct per column. Join it to the data to use ``scaled_column``."""
    return df.groupBy(*keys).agg(
        *(
            _statistics_struct(number_sql(name)).alias(statistics_column_name(name))
            for name in columns
        )
    )


def unpivot_statistics(
    statistics: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Unpivot the output of ``group_statistics`` into the long format of ``column_statistics``."""
    pairs = ", ".join(f"'{name}', {statistics_column_name(name)}" for name in columns)
    stacked = statistics.selectExpr(
        *keys, f"stack({len(columns)}, {pairs}) AS (attribute, found)"
    )
    return stacked.select(*keys, "attribute", "found.*")


def scaled_column(name: str, method: str = "min_max") -> Column:
    """Scale a column using its joined group statistics; null if the group's range is zero."""
    return F.expr(_group_scaled_sql(name, name, method))


def scaled_vector(names: Sequence[str], method: str = "min_max") -> Column:
    """Scale array columns using their joined group statistics and concatenate them."""
    arrays = (
        f"transform({name}, value -> {_group_scaled_sql('value', name, method)})"
        for name in names
    )
    return F.expr(f"concat({', '.join(arrays)})")


def _group_scaled_sql(value: str, name: str, method: str) -> str:
    stats_col, (offset, divisor) = statistics_column_name(name), METHODS[method]
    return f"IF({stats_col}.value_range > 0, try_divide({value} - {stats_col}.{offset}, {stats_col}.{divisor}), NULL)"


def coalesce_statistics(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored statistics, falling back to ``fresh`` for groups missing from ``stored``."""
    return stored.unionByName(fresh.join(stored, list(keys), "left_anti"))


def with_stored_ranges(
    fresh: DataFrame, stored: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Override all fresh statistics except ``min_value`` with the stored ones, for groups present in ``stored``."""

    def merge_statistics(stats_col: str) -> Column:
        stored_with_fresh_min = F.col(f"stored.{stats_col}").withField(
            "min_value", F.col(f"fresh.{stats_col}.min_value")
        )
        return F.coalesce(stored_with_fresh_min, f"fresh.{stats_col}").alias(stats_col)

    joined = fresh.alias("fresh").join(stored.alias("stored"), list(keys), "left")
    return joined.select(
        *keys, *(merge_statistics(statistics_column_name(name)) for name in columns)
    )
