"""Drop or impute missing values in any flat table. NaN and empty strings are treated as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshape.functions.columns import (
    resolve_columns,
    double_literal_sql,
    number_sql,
    resolve_numeric_columns,
    missing_to_null_sql,
)
from wattshape.operators.describe import exact_quantiles
from wattshape.operators.scaling import overall_statistics


def drop_missing(
    df: DataFrame, columns: Sequence[str] | None = None, how: str = "any"
) -> DataFrame:
    """Drop rows with missing values in ``any`` or ``all`` of the given columns, depending on ``how``."""
    if how not in ("any", "all"):
        raise ValueError(f"how must be 'any' or 'all', not {how!r}")
    predicates = [
        f"{missing_to_null_sql(df.schema[name])} IS NOT NULL"
        for name in resolve_columns(df, columns)
    ]
    return (
        df.where((" AND " if how == "any" else " OR ").join(predicates))
        if predicates
        else df
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns like ``DataFrame.drop``, but raise an error for unknown column names."""
    return df.drop(*resolve_columns(df, columns))


def fill_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill missing values in numeric columns with 0, preserving their data types."""
    fields = [df.schema[name] for name in resolve_numeric_columns(df, columns)]
    return df.withColumns(
        {
            f.name: F.expr(f"coalesce({missing_to_null_sql(f)}, 0)").cast(f.dataType)
            for f in fields
        }
    )


def fill_mean(
    df: DataFrame, columns: Sequence[str] | None = None, fallback: float | None = None
) -> DataFrame:
    """Cast numeric columns to double and impute each with its mean, or with ``fallback`` if all values are missing."""
    columns = resolve_numeric_columns(df, columns)
    stats = overall_statistics(df, columns)
    return _fill_missing(
        df,
        {
            name: stats[name].mean_value if name in stats else fallback
            for name in columns
        },
    )


def fill_median(
    df: DataFrame, columns: Sequence[str] | None = None, fallback: float | None = None
) -> DataFrame:
    """Impute missing values like ``fill_mean``, using each column's exact median."""
    columns = resolve_numeric_columns(df, columns)
    medians = exact_quantiles(df, overall_statistics(df, columns), [0.5])
    return _fill_missing(
        df, {name: medians.get((name, 0.5), fallback) for name in columns}
    )


def _fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    fill_exprs = {
        name: F.expr(f"coalesce({number_sql(name)}, {double_literal_sql(value)})")
        for name, value in fill_values.items()
    }
    return df.withColumns(fill_exprs)
