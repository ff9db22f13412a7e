"""Random splits with exact sizes. A seeded hash of the data keeps them deterministic across reruns and task retries."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshape.functions.columns import resolve_columns, named, quote
from wattshape.operators.ordering import (
    BINS,
    compute_bin_ranges,
    locate_rank,
    values_at_ranks,
    with_global_row_index,
)

_HASH_SPACE_SIZE = 2**63


def seeded_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a non-negative hash that depends only on the values of ``columns`` and the seed."""
    values_sql = ", ".join(f"isnull({name}), {name}" for name in map(quote, columns))
    return F.expr(f"shiftrightunsigned(xxhash64({int(seed)}L, {values_sql}), 1)")


def row_key(df: DataFrame) -> list[str]:
    """Return an uploaded file's row number column as a key, or an empty list if the column is absent."""
    return ["row_no"] if "row_no" in df.columns else []


def train_test_split(
    df: DataFrame,
    test_fraction: float = 0.2,
    seed: int = 0,
    strata: Sequence[str] = (),
    key: Sequence[str] = (),
) -> DataFrame:
    """Add ``subset``: ``test`` for exactly ``test_fraction`` of the rows, rounded up, and ``train`` for the rest.

    With a ``key`` and no strata, the rows with the lowest hashes are selected without shuffling the data. Otherwise
    rows are ordered by stratum and hash, then sampled systematically. Each stratum gets its proportional count rounded
    up or down, regardless of the number of strata, and duplicate rows are assigned individually.
    """
    fraction = _to_fraction(test_fraction)
    strata = resolve_columns(df, strata)
    if (
        key
        and not strata
        and (cutoff := _find_hash_cutoff(df, fraction, seeded_hash(key, seed)))
        is not None
    ):
        return df.withColumn(
            "subset", F.when(seeded_hash(key, seed) < cutoff, "test").otherwise("train")
        )
    stratum_order = [seeded_hash(strata, seed), *map(named, strata)] if strata else []
    is_test_sql = f"pmod(-_position * {fraction.numerator}, {fraction.denominator}) < {fraction.numerator}"
    return (
        with_global_row_index(
            df, [*stratum_order, seeded_hash(df.columns, seed)], "_position"
        )
        .withColumn("subset", F.expr(f"IF({is_test_sql}, 'test', 'train')"))
        .drop("_position")
    )


def exact_sample_condition(
    df: DataFrame,
    key: Sequence[str],
    fraction: float,
    seed: int,
    label_col: str | None = None,
) -> Column:
    """Return a predicate matching exactly ``fraction`` of the rows, rounded up, stratified by ``label_col`` if given.

    Only the hash cutoff is computed, so wide rows are neither sorted nor shuffled.
    """
    exact_fraction = _to_fraction(fraction)
    return (
        _assign_bucket(
            df,
            key,
            seed,
            label_col,
            lambda num_rows, _: [math.ceil(num_rows * exact_fraction)],
        )
        == 0
    )


def assign_fold(
    df: DataFrame, key: Sequence[str], num_folds: int, seed: int, label_col: str
) -> Column:
    """Assign a stratified fold from 1 to ``num_folds``. Fold sizes differ by at most one, per label and overall."""

    def get_fold_boundaries(num_rows: int, offset: int) -> list[int]:
        sizes = [
            num_rows // num_folds + ((fold - offset) % num_folds < num_rows % num_folds)
            for fold in range(num_folds)
        ]
        return [sum(sizes[:fold]) for fold in range(1, num_folds)]

    return _assign_bucket(df, key, seed, label_col, get_fold_boundaries) + 1


def _find_hash_cutoff(
    df: DataFrame, fraction: Fraction, row_hash: Column
) -> int | None:
    """Return the hash with exactly ``fraction`` of the rows below it; None if that is all rows or hashes tie there."""
    hashes = df.select(F.lit(0).alias("series"), row_hash.alias("value"))
    bin_ranges = compute_bin_ranges(
        hashes, F.expr(f"value div {_HASH_SPACE_SIZE // BINS}")
    ).get(0, [])
    num_rows = sum(bin_range.rows for bin_range in bin_ranges)
    if (sample_size := math.ceil(num_rows * fraction)) == num_rows:
        return None
    ranks = locate_rank(bin_ranges, sample_size - 1), locate_rank(
        bin_ranges, sample_size
    )
    last_included, first_excluded = map(values_at_ranks(hashes, ranks).get, ranks)
    return first_excluded if last_included < first_excluded else None


def _assign_bucket(
    df: DataFrame,
    key: Sequence[str],
    seed: int,
    label_col: str | None,
    get_boundaries: Callable[[int, int], list[int]],
) -> Column:
    """Assign a 0-based bucket by ranking each label's rows by hash and splitting at the ``get_boundaries`` ranks."""
    series = F.col(label_col) if label_col else F.lit(0)
    row_hash = seeded_hash(key, seed)
    hashes = df.select(series.alias("series"), row_hash.alias("value"))
    boundary_ranks, offset = {}, 0
    for label, bin_ranges in compute_bin_ranges(
        hashes, F.expr(f"value div {_HASH_SPACE_SIZE // BINS}")
    ).items():
        num_rows = sum(bin_range.rows for bin_range in bin_ranges)
        boundary_ranks[label] = [
            locate_rank(bin_ranges, end)
            for end in get_boundaries(num_rows, offset)
            if end < num_rows
        ]
        offset += num_rows
    cutoffs = values_at_ranks(hashes, itertools.chain(*boundary_ranks.values()))
    bucket = F.lit(None).cast("int")
    for label, ranks in boundary_ranks.items():
        label_bucket = sum(
            ((row_hash >= cutoffs[rank]).cast("int") for rank in ranks), F.lit(0)
        )
        bucket = F.when(series == label, label_bucket).otherwise(bucket)
    return bucket


def _to_fraction(value: float) -> Fraction:
    if not 0 < value < 1:
        raise ValueError(f"a share must lie between 0 and 1, not {value}")
    return Fraction(value).limit_denominator(100_000)
