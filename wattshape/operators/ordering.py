"""Order-dependent operations that avoid processing an entire table or a hot group in a single task."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattshape.functions.columns import collection_literal, double_literal_sql
from wattshape.session import collect_at_most, materialize

# Groups with at most this many rows are not worth splitting across tasks.
ROWS_PER_CHUNK = 100_000

BINS = 2048
_MAX_SERIES = 1_000
_ROW_BITS = 33


def with_global_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a zero-based row index in global sort order. Tied rows get consecutive indices.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of the preceding partitions.
    The source partition id breaks ties, so even a very large run of duplicates is spread across many tasks.
    """
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    numbered = materialize(
        partitioned.sortWithinPartitions(*order_by)
        .withColumn(index_col, F.monotonically_increasing_id())
        .drop("_origin")
    )
    # monotonically_increasing_id stores the partition id in the upper bits and the row number in the lower bits.
    partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = list(
        itertools.accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
        )
    )
    offset = F.get(collection_literal(offsets, "array<bigint>"), partition_id)
    return numbered.withColumn(
        index_col, offset + F.col(index_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def with_sliding_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_offset: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add window columns that look at most ``max_offset`` rows back or ahead within each group.

    Groups reported by ``find_hot_groups`` are sorted and split into chunks that overlap by ``max_offset`` rows, and the
    overlap is dropped afterwards. All other groups use a regular window. Both paths give the same result.
    """
    window_columns = build_columns(Window.partitionBy(*keys).orderBy(*order_by))
    if not (hot_hashes := find_hot_groups(df, keys, rows_per_chunk)):
        return df.withColumns(window_columns)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    chunk_size = max(rows_per_chunk, 2 * max_offset)
    chunk_ids = F.expr(
        f"sequence((_position - {max_offset}) div {chunk_size}, (_position + {max_offset}) div {chunk_size})"
    )
    return (
        with_global_row_index(df.where(is_hot), [*keys, *order_by], "_position")
        .withColumn("_piece", F.explode(chunk_ids))
        .withColumns(
            build_columns(Window.partitionBy("_piece", *keys).orderBy("_position"))
        )
        .where(f"_piece = _position div {chunk_size}")
        .drop("_piece", "_position")
        .unionByName(df.where(~is_hot).withColumns(window_columns))
    )


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], rows_per_chunk: int = ROWS_PER_CHUNK
) -> list[int]:
    """Return the key hashes of the largest groups with more than ``rows_per_chunk`` rows.

    At most one group per core is returned, since no remaining group can exceed one core's share of the rows.
    """
    hot_groups = (
        df.groupBy(F.xxhash64(*keys).alias("group"))
        .count()
        .where(f"count > {rows_per_chunk}")
    )
    return [
        row.group
        for row in hot_groups.orderBy(F.desc("count")).take(
            df.sparkSession.sparkContext.defaultParallelism
        )
    ]


class ValueRange(NamedTuple):
    """A range of ``rows`` values in a series, where ``low`` and ``high`` are the observed minimum and maximum."""

    series: int
    rows: int
    low: float
    high: float


class Rank(NamedTuple):
    """A zero-based rank (``below``) among the sorted values of a range (``span``)."""

    span: ValueRange
    below: int


def compute_bin_ranges(
    values: DataFrame, bin_id: Column
) -> dict[int, list[ValueRange]]:
    """Compute a histogram of ``value`` for each ``series``, with at most ``BINS`` bins in ascending value order."""
    histogram = values.groupBy("series", bin_id).agg(
        F.count("value"), F.min("value"), F.max("value")
    )
    ranges_by_series = defaultdict(list)
    for series, _, *bin_stats in sorted(
        collect_at_most(histogram, _MAX_SERIES * BINS, "bins of series to rank")
    ):
        ranges_by_series[series].append(ValueRange(series, *bin_stats))
    return dict(ranges_by_series)


def locate_rank(spans: Sequence[ValueRange], offset: int) -> Rank:
    """Convert a zero-based offset across consecutive ranges to a rank within the range that contains it."""
    for span in spans:
        if offset < span.rows:
            return Rank(span, offset)
        offset -= span.rows
    raise RuntimeError("the table changed between two passes")


def values_at_ranks(values: DataFrame, ranks: Iterable[Rank]) -> dict[Rank, float]:
    """Return the exact value at each requested rank.

    ``values`` must have an integer ``series`` and a numeric ``value`` without NaN. The values are never sorted or
    shuffled: each pass builds an equal-width histogram of the unresolved ranges and narrows every rank to its bin.
    This usually takes two or three passes, and only the histograms are collected to the driver.
    """
    narrowed = {rank: rank for rank in ranks}
    while unresolved := {
        target: rank for target, rank in narrowed.items() if not _is_resolved(rank)
    }:
        subranges = _split_ranges(
            values, sorted({rank.span for rank in unresolved.values()})
        )
        narrowed |= {
            target: locate_rank(subranges[span], offset)
            for target, (span, offset) in unresolved.items()
        }
    return {
        target: span.high if offset else span.low
        for target, (span, offset) in narrowed.items()
    }


def _is_resolved(rank: Rank) -> bool:
    return rank.below in (0, rank.span.rows - 1) or rank.span.low == rank.span.high


def _split_ranges(
    values: DataFrame, spans: Sequence[ValueRange]
) -> dict[ValueRange, list[ValueRange]]:
    """Split each range into its non-empty bins, in ascending order."""
    when_clauses = " ".join(
        f"WHEN series = {span.series} AND value BETWEEN {_numeric_literal_sql(span.low)} AND {_numeric_literal_sql(span.high)}"
        f" THEN {i * (BINS + 1)} + {_bin_sql(span)}"
        for i, span in enumerate(spans)
    )
    binned = values.selectExpr(f"CASE {when_clauses} ELSE -1 END AS bin", "value")
    if sum(span.rows for span in spans) <= BINS:
        # At most BINS values remain, so skip the aggregation and treat each value as its own bin.
        histogram = (
            binned.where("bin >= 0").selectExpr("bin", "1", "value", "value").collect()
        )
    else:
        histogram = (
            binned.groupBy("bin")
            .agg(F.count("value"), F.min("value"), F.max("value"))
            .collect()
        )
    subranges = defaultdict(list)
    for bin_id, *bin_stats in sorted(row for row in histogram if row.bin >= 0):
        span = spans[bin_id // (BINS + 1)]
        subranges[span].append(ValueRange(span.series, *bin_stats))
    return subranges


def _bin_sql(span: ValueRange) -> str:
    """Return SQL for a monotonic bin index. The two bounds fall in different bins, so every pass makes progress."""
    width = span.high - span.low
    if math.isinf(width):
        return f"IF(value = {_numeric_literal_sql(span.low)}, 0, IF(value = {_numeric_literal_sql(span.high)}, 3, IF(value < 0, 1, 2)))"
    return f"floor((value - {_numeric_literal_sql(span.low)}) / {double_literal_sql(width)} * {BINS})"


def _numeric_literal_sql(value: float) -> str:
    return f"{value}L" if isinstance(value, int) else double_literal_sql(value)
