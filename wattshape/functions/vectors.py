"""Arithmetic on ``array<double>`` columns, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshape.functions.columns import collection_literal

Matrix = np.ndarray | Sequence[Sequence[float]]


def matrix_literal(matrix: Matrix) -> Column:
    """Convert a small matrix to a single literal, avoiding one expression per element."""
    return collection_literal(
        np.asarray(matrix, dtype=float).tolist(), "array<array<double>>"
    )


def total(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    return total(F.zip_with(left, right, lambda a, b: (a - b) ** 2))


def absolute_distance(left: Column | str, right: Column | str) -> Column:
    return total(F.zip_with(left, right, lambda a, b: F.abs(a - b)))


def is_complete(vector_col: str, length: int) -> Column:
    """Check that a vector has exactly ``length`` elements, all non-null. The result is never null."""
    return F.expr(
        f"coalesce(size({vector_col}) = {length} AND size(array_compact({vector_col})) = {length}, false)"
    )


def quantile(sorted_vector: Column, probability: float) -> Column:
    """Return the linearly interpolated quantile of a sorted vector."""
    position = (F.size(sorted_vector) - 1) * probability
    lower = F.get(sorted_vector, F.floor(position).cast("int"))
    upper = F.get(sorted_vector, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))
