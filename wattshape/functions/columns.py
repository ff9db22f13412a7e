"""Helpers for column names, literals and missing values."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, without treating dots as nested field access."""
    return F.col(quote(name))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Convert a list or dict to a single array or map literal. ``lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    return collection_literal(list(values), "array<string>")


def double_literal_sql(value: float | None) -> str:
    """Return SQL for a double literal that preserves the full precision of ``value``."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(CAST({quote(name)} AS DOUBLE), NULL)"


def number(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return F.expr(number_sql(name))


def missing_to_null_sql(field: StructField, keep_empty_text: bool = False) -> str:
    """Return SQL that replaces NaN and, unless ``keep_empty_text``, empty strings with null, preserving the type."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"nanvl({quote(field.name)}, NULL)"
    if isinstance(field.dataType, StringType) and not keep_empty_text:
        return f"nullif({quote(field.name)}, '')"
    return quote(field.name)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            f"{missing_to_null_sql(field, keep_empty_text=True)} AS {quote(field.name)}"
            for field in df.schema
        )
    )


def resolve_columns(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    """Validate that the requested columns exist and return their names. Defaults to all columns."""
    names = df.columns if columns is None else list(columns)
    unknown = [name for name in names if name not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}; the table has {df.columns}")
    return names


def resolve_numeric_columns(
    df: DataFrame, columns: Iterable[str] | None = None
) -> list[str]:
    """Validate that the requested columns are numeric and return their names. Defaults to all numeric columns."""
    numeric = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if columns is None:
        return numeric
    names = resolve_columns(df, columns)
    non_numeric = [name for name in names if name not in numeric]
    if non_numeric:
        raise ValueError(f"columns {non_numeric} are not numeric")
    return names
