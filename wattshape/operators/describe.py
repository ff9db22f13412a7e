"""Data profiling for any flat table: column profiles, summary statistics, exact quantiles and plot data."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from wattshape.functions.columns import (
    double_literal_sql,
    number,
    number_sql,
    resolve_numeric_columns,
    missing_to_null_sql,
    quote,
    string_array_literal,
)
from wattshape.operators.ordering import (
    Rank,
    ValueRange,
    values_at_ranks,
    with_global_row_index,
)
from wattshape.operators.scaling import unpivot_values, overall_statistics
from wattshape.operators.splits import seeded_hash
from wattshape.session import local_frame

RANK_ERROR = 0.0002
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SUMMARY_STATISTICS = (
    "value_count",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type category, non-missing count and whether it has missing values."""
    counts_sql = ", ".join(
        f"count({missing_to_null_sql(field)})" for field in df.schema
    )
    return (
        df.agg(
            F.count("*").alias("rows"), F.expr(f"array({counts_sql})").alias("filled")
        )
        .select("rows", F.posexplode("filled").alias("position", "filled_count"))
        .select(
            F.get(string_array_literal(df.columns), "position").alias("attribute"),
            (F.col("position") + 1).alias("column_no"),
            F.get(
                string_array_literal(
                    _get_type_category(field.dataType) for field in df.schema
                ),
                "position",
            ).alias("data_type"),
            "filled_count",
            F.expr("filled_count < rows").alias("has_missing"),
        )
    )


def _get_type_category(data_type: DataType) -> str:
    categories = {IntegralType: "integer", FractionalType: "float", StringType: "text"}
    return next(
        (
            category
            for base_type, category in categories.items()
            if isinstance(data_type, base_type)
        ),
        data_type.simpleString(),
    )


def exact_quantiles(
    df: DataFrame, statistics: Mapping[str, Row], shares: Sequence[float]
) -> dict[tuple[str, float], float]:
    """Compute linearly interpolated quantiles, keyed by ``(column, probability)``.

    ``statistics`` is the output of ``overall_statistics``, and ``shares`` lists the quantile probabilities. Spark's
    built-in ``percentile`` collects every distinct value in one task; this function only collects histograms.
    """
    value_ranges = {
        name: ValueRange(series, stats.value_count, stats.min_value, stats.max_value)
        for series, (name, stats) in enumerate(statistics.items())
    }
    positions = {
        (name, q): q * (value_range.rows - 1)
        for name, value_range in value_ranges.items()
        for q in shares
    }
    adjacent_ranks = {
        (name, q): [
            Rank(value_ranges[name], round_fn(position))
            for round_fn in (math.floor, math.ceil)
        ]
        for (name, q), position in positions.items()
    }
    values_by_rank = values_at_ranks(
        unpivot_values(df, list(value_ranges)),
        itertools.chain(*adjacent_ranks.values()),
    )
    quantiles = {}
    for (name, q), position in positions.items():
        lower, upper = (values_by_rank[rank] for rank in adjacent_ranks[name, q])
        quantiles[name, q] = (
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )
    return quantiles


def sketched_quantiles(
    df: DataFrame, statistics: Mapping[str, Row], shares: Sequence[float]
) -> dict[tuple[str, float], float]:
    """Approximate ``exact_quantiles`` in a single pass, with a relative rank error of at most ``RANK_ERROR``."""
    if not statistics or not shares:
        return {}
    quantiles = df.approxQuantile(
        [quote(name) for name in statistics], list(shares), RANK_ERROR
    )
    return dict(
        zip(
            itertools.product(statistics, shares),
            itertools.chain(*quantiles),
            strict=True,
        )
    )


def compute_summary_statistics(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    statistics: Sequence[str] = SUMMARY_STATISTICS,
    exact: bool = True,
) -> DataFrame:
    """Compute summary statistics with one row per numeric column, ignoring null and NaN."""
    unknown = [name for name in statistics if name not in SUMMARY_STATISTICS]
    if unknown:
        raise ValueError(
            f"unknown statistics {unknown}; use any of {list(SUMMARY_STATISTICS)}"
        )
    columns = resolve_numeric_columns(df, columns)
    column_stats = overall_statistics(df, columns)
    probabilities = [QUARTILES[name] for name in statistics if name in QUARTILES]
    quantiles = (exact_quantiles if exact else sketched_quantiles)(
        df, column_stats, probabilities
    )

    def get_statistic(column: str, statistic: str) -> float | None:
        if column not in column_stats:
            return 0 if statistic == "value_count" else None
        return (
            quantiles[column, QUARTILES[statistic]]
            if statistic in QUARTILES
            else column_stats[column][statistic]
        )

    fields = [
        f"{name} {'bigint' if name == 'value_count' else 'double'}"
        for name in statistics
    ]
    rows = [
        (column, *(get_statistic(column, name) for name in statistics))
        for column in columns
    ]
    return local_frame(df.sparkSession, rows, ", ".join(["attribute string", *fields]))


def approximate_quartiles(
    df: DataFrame, column: str, group_by: Sequence[str], rank_error: float = RANK_ERROR
) -> DataFrame:
    """Compute a column's exact count, min and max per group, plus approximate quartiles from a one-pass sketch."""
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        df.select(*group_by, number(column).alias("value"))
        .where("value IS NOT NULL")
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias(f"min_{column}"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max("value").alias(f"max_{column}"),
        )
    )


def _bin_sql(name: str, stats: Row, num_bins: int) -> str:
    """Build SQL for a value's zero-based equal-width bin index. The maximum falls in the last bin."""
    bin_no = f"floor({num_bins} * ({number_sql(name)} - {double_literal_sql(stats.min_value)}) / {double_literal_sql(stats.value_range)})"
    return f"IF({number_sql(name)} IS NULL, NULL, {f'int(least({bin_no}, {num_bins - 1}))' if stats.value_range else 0})"


def _get_binning_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Return column statistics in the given order, skipping columns with no values."""
    stats = overall_statistics(df, resolve_numeric_columns(df, columns))
    non_finite_columns = [
        name for name, row in stats.items() if not math.isfinite(row.value_range)
    ]
    if non_finite_columns:
        raise ValueError(
            f"columns {non_finite_columns} hold infinite values and cannot be cut into equal bins"
        )
    return {name: stats[name] for name in columns if name in stats}


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Count values in ``num_bins`` equal-width bins between each column's min and max, including empty bins."""
    stats = _get_binning_stats(df, columns)
    bins_sql = ", ".join(_bin_sql(name, row, num_bins) for name, row in stats.items())

    def lookup_by_series(values: list, element_type: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{element_type}>"), "series")

    min_value = lookup_by_series([row.min_value for row in stats.values()], "double")
    value_range = lookup_by_series(
        [row.value_range for row in stats.values()], "double"
    )
    return (
        df.selectExpr(
            f"posexplode(CAST(array({bins_sql}) AS ARRAY<INT>)) AS (series, bin_no)"
        )
        .where("bin_no IS NOT NULL")
        .groupBy("series", "bin_no")
        .count()
        .groupBy("series")
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin_no, count)))").alias(
                "counts"
            )
        )
        .withColumn("bin_no", F.expr(f"explode(sequence(0, {num_bins - 1}))"))
        .select(
            lookup_by_series(list(stats), "string").alias("attribute"),
            "bin_no",
            (min_value + F.col("bin_no") * value_range / num_bins).alias("lower_edge"),
            (min_value + (F.col("bin_no") + 1) * value_range / num_bins).alias(
                "upper_edge"
            ),
            F.expr("coalesce(counts[bin_no], 0)").alias("value_count"),
        )
    )


def compute_pairwise_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute a 2D histogram with ``num_bins`` bins per axis for each pair of columns, omitting empty cells."""
    stats = _get_binning_stats(df, columns)
    bin_exprs = [
        f"{_bin_sql(name, row, num_bins)} AS bin_{i}"
        for i, (name, row) in enumerate(stats.items())
    ]
    cells_sql = ", ".join(
        f"named_struct('x', {x}, 'y', {y}, 'bin_x', bin_{x}, 'bin_y', bin_{y})"
        for x, y in itertools.combinations(range(len(stats)), 2)
    )
    return (
        df.selectExpr(*bin_exprs)
        .selectExpr(
            f"inline(CAST(array({cells_sql}) AS ARRAY<STRUCT<x INT, y INT, bin_x INT, bin_y INT>>))"
        )
        .dropna()
        .groupBy("x", "y", "bin_x", "bin_y")
        .agg(F.count("*").alias("row_count"))
        .select(*_pair_name_columns(list(stats)), "bin_x", "bin_y", "row_count")
    )


def sample_complete_rows(
    df: DataFrame,
    columns: Sequence[str],
    sample_size: int,
    seed: int,
    key: Sequence[str] = (),
) -> DataFrame:
    """Uniformly sample rows with no missing values in ``columns``. Each task emits only its top ``sample_size`` rows.

    Rows are ranked by a seeded hash of ``key``. Without a key, rows are first indexed in sorted order so that
    duplicates are sampled independently.
    """
    complete_df = df.where(
        " AND ".join(
            f"{number_sql(name)} IS NOT NULL"
            for name in resolve_numeric_columns(df, columns)
        )
    )
    value_columns = [number(name).alias(name) for name in columns]
    if not key:
        complete_df = with_global_row_index(
            complete_df.select(value_columns), list(map(quote, columns)), "_position"
        )
        key = ["_position"]
    return (
        complete_df.orderBy(seeded_hash(key, seed))
        .limit(sample_size)
        .select(value_columns)
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column pair's Pearson correlation over rows where both are present; null if either is constant."""
    if len(resolve_numeric_columns(df, columns)) < 2:
        raise ValueError("a correlation needs at least two columns")

    def build_correlation_sql(x: int, y: int) -> str:
        a, b = (f"IF(v{x} IS NULL OR v{y} IS NULL, NULL, v{i})" for i in (x, y))
        has_variance = f"min({a}) < max({a}) AND min({b}) < max({b})"
        pearson = f"greatest(-1D, least(1D, covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b}))))"
        return f"struct({x} AS x, {y} AS y, count({a}) AS row_count, IF({has_variance}, {pearson}, NULL) AS correlation)"

    pairs_sql = ", ".join(
        itertools.starmap(
            build_correlation_sql, itertools.combinations(range(len(columns)), 2)
        )
    )
    return (
        df.selectExpr(
            *(f"{number_sql(name)} AS v{i}" for i, name in enumerate(columns))
        )
        .selectExpr(f"array({pairs_sql}) AS pairs")
        .select(F.inline("pairs"))
        .select(*_pair_name_columns(list(columns)), "row_count", "correlation")
    )


def _pair_name_columns(names: list[str]) -> list[Column]:
    return [
        F.get(string_array_literal(names), axis).alias(f"attribute_{axis}")
        for axis in ("x", "y")
    ]
