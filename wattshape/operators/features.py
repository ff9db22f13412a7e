"""Feature engineering: interaction features (products and ratios of two columns) and one-hot encoding."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshape.functions.columns import (
    resolve_columns,
    collection_literal,
    named,
    number_sql,
    resolve_numeric_columns,
    missing_to_null_sql,
)
from wattshape.session import collect_at_most

# Each category widens every encoded row. A column above this cardinality is an identifier, not a categorical feature.
MAX_CATEGORIES = 100_000


def feature_interaction_sql(left: str, right: str, operator: str) -> str:
    """Build SQL for ``left * right`` or ``left / right``.

    A single missing operand is treated as 0; if both are missing, the result is null. Division by zero returns
    infinity with the sign of ``left``, or null for 0 / 0.
    """
    a, b = (f"coalesce({number_sql(name)}, 0D)" for name in (left, right))
    sql_by_operator = {
        "*": f"{a} * {b}",
        "/": f"IF({b} = 0, {a} * double('inf'), {a} / {b})",
    }
    if operator not in sql_by_operator:
        raise ValueError(f"unknown operator {operator!r}; use '*' or '/'")
    return f"IF(coalesce({number_sql(left)}, {number_sql(right)}) IS NULL, NULL, nanvl({sql_by_operator[operator]}, NULL))"


def derive(
    df: DataFrame, left: str, right: str, operator: str, name: str | None = None
) -> DataFrame:
    """Append the product or ratio of two columns, with a default name such as ``left*right``."""
    resolve_numeric_columns(df, [left, right])
    return df.withColumn(
        name or f"{left}{operator}{right}",
        F.expr(feature_interaction_sql(left, right, operator)),
    )


def collect_categories(df: DataFrame, column: str) -> list:
    """Collect a column's distinct non-missing values in ascending order. Strings are sorted by code point."""
    (column,) = resolve_columns(df, [column])
    distinct_df = (
        df.selectExpr(f"{missing_to_null_sql(df.schema[column])} AS value")
        .dropna()
        .distinct()
    )
    return sorted(
        row.value
        for row in collect_at_most(
            distinct_df, MAX_CATEGORIES, f"categories in {column}"
        )
    )


def one_hot_vector(df: DataFrame, column: str, known: Sequence[Any]) -> Column:
    """One-hot encode a column as an array over the ``known`` categories. Other values encode as all zeros."""
    category_array = collection_literal(
        list(known), f"array<{dict(df.dtypes)[column]}>"
    )
    return F.transform(
        category_array, lambda category: category.eqNullSafe(named(column)).cast("int")
    )


def one_hot_columns(
    df: DataFrame, column: str, known: Sequence[Any] | None = None
) -> DataFrame:
    """Replace a column with one 0/1 indicator per category, appended in ``collect_categories`` order by default."""
    known = collect_categories(df, column) if known is None else known
    indicators = {
        name: named(column).eqNullSafe(F.lit(category)).cast("int")
        for name, category in zip(
            one_hot_column_names(column, known), known, strict=True
        )
    }
    return df.withColumns(indicators).drop(column)


def one_hot_column_names(column: str, known: Sequence[Any]) -> list[str]:
    """Return column names such as ``kind_0_Flat``. The index disambiguates categories that differ only by case."""
    return [f"{column}_{i}_{category}" for i, category in enumerate(known)]
