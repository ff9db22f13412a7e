"""Corpus-wide aggregates for every word window of every text, shuffling only a few bytes per window.

This is equivalent to ``sum(value) OVER (PARTITION BY fingerprint)``, or ``min``, with one row per word in the corpus.
Using a Spark row per window would shuffle several times the corpus size, so the texts are hash-partitioned into blocks
instead. Each block pre-aggregates its windows and sends one packed request to each fingerprint bucket. The bucket
aggregates all requests and responds to each in its original order, so no positions need to be shuffled. Even a hot key
reaches its bucket only once per block.

The number of buckets equals the number of blocks, so a bucket holds about as many windows as a block, regardless of
corpus size. Requests get smaller as the corpus grows, down to one window each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wattshape.llm import ragged
from wattshape.llm.frames import Columns, ddl_to_arrow_schema, limit_arrow_batch_size
from wattshape.llm.words import pack_leading_bytes, combine_hashes
from wattshape.session import shuffle_partition_count

BLOCK_BYTES = 1 << 22

_REQUEST_SCHEMA = "bucket int, sender int, tags binary, values binary"
_RESPONSE_SCHEMA = "bucket int, sender int, values binary"


class WindowBatch(NamedTuple):
    """The windows of a block: two fingerprints and a row of values each, plus any context ``finalize_block`` needs.

    The high 32 bits of ``routes`` select the bucket, and the low bytes of ``tags`` identify the window within it.
    """

    routes: np.ndarray
    tags: np.ndarray
    values: np.ndarray
    context: tuple = ()


@dataclass(frozen=True)
class WindowAggregator:
    """Aggregates ``columns`` integer values per window with the ``combine`` ufunc.

    The bucket count grows with the corpus, which keeps the per-window collision probability near
    ``2 ** (20 - 8 * tag_bytes)``. With 8-byte tags it stays below 1e-9 at 100 TB.
    """

    combine: np.ufunc
    tag_bytes: int
    columns: int = 1

    def questions(
        self, windows: WindowBatch, sender: pa.Scalar, buckets: int
    ) -> pa.Table:
        """Build one request per bucket, containing its distinct windows and their pre-aggregated values."""
        groups, bucket_order, bucket_ids = _sort_by_bucket(windows, buckets)
        tags = windows.tags[groups.firsts()[bucket_order]]
        offsets = ragged.find_run_offsets(bucket_ids)
        return pa.table(
            {
                "bucket": pa.array(bucket_ids[offsets[:-1]], pa.int32()),
                "sender": pa.repeat(sender, len(offsets) - 1),
                "tags": ragged.to_binaries(
                    np.ndarray(len(tags), f"V{self.tag_bytes}", tags, strides=(8,)),
                    offsets,
                ),
                "values": ragged.to_binaries(
                    groups.combined(self.combine, windows.values)[bucket_order], offsets
                ),
            }
        )

    def totals(
        self, windows: WindowBatch, responses: pa.Table, buckets: int
    ) -> np.ndarray:
        """Unpack the bucket responses into one aggregate row per window, in the original window order."""
        groups, bucket_order, _ = _sort_by_bucket(windows, buckets)
        totals = np.empty((len(bucket_order), self.columns), np.int64)
        totals[bucket_order] = self.values(responses.sort_by("bucket"))[0]
        return groups.spread(totals)

    def tags(self, messages: pa.Table) -> np.ndarray:
        packed, _ = ragged.from_arrow(messages["tags"], np.uint8)
        return pack_leading_bytes(
            b"".join([packed.data, bytes(8)]),
            slice(0, len(packed), self.tag_bytes),
            self.tag_bytes,
        )

    def values(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values, offsets = ragged.from_arrow(messages["values"], np.int64)
        return values.reshape(-1, self.columns), offsets // self.columns


def aggregate_corpus_windows(
    aggregator: WindowAggregator,
    texts: DataFrame,
    text_bytes: int,
    extract_windows: Callable[[pa.Table], WindowBatch],
    finalize_block: Callable[[pa.Table, WindowBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``finalize_block`` to each block of distinct ``texts``, its windows and their corpus-wide aggregates."""
    n_blocks = max(1, math.ceil(text_bytes / BLOCK_BYTES))
    arrow_schema = ddl_to_arrow_schema(schema)
    tasks = min(n_blocks, shuffle_partition_count(texts.sparkSession))
    keyed_texts = texts.withColumn(
        "sender", F.pmod(F.xxhash64(*texts.columns), F.lit(n_blocks)).cast("int")
    )
    blocks = keyed_texts.repartitionById(tasks, "sender").distinct().groupBy("sender")

    def build_requests(block: pa.Table) -> pa.Table:
        return aggregator.questions(
            extract_windows(block), block["sender"][0], n_blocks
        )

    def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        windows = extract_windows(block)
        return pa.table(
            dict(
                finalize_block(
                    block, windows, aggregator.totals(windows, responses, n_blocks)
                )
            ),
            arrow_schema,
        )

    responses = _aggregate_requests(
        aggregator, blocks.applyInArrow(build_requests, _REQUEST_SCHEMA), tasks
    )
    return blocks.cogroup(responses).applyInArrow(apply_responses, schema)


def deduplicate_within_batches(texts: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, so that a heavily duplicated row cannot skew a block."""
    limit_arrow_batch_size(texts.sparkSession)

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.to_batches()

    return texts.mapInArrow(deduplicate, texts.schema)


def _aggregate_requests(
    aggregator: WindowAggregator, requests: DataFrame, tasks: int
) -> GroupedData:
    """Aggregate the requests in each bucket and return the responses grouped by sender."""

    def aggregate_bucket(bucket_requests: pa.Table) -> pa.Table:
        groups, (values, offsets) = _KeyGroups.of(
            aggregator.tags(bucket_requests)
        ), aggregator.values(bucket_requests)
        totals = groups.spread(groups.combined(aggregator.combine, values))
        return bucket_requests.select(["bucket", "sender"]).append_column(
            "values", ragged.to_binaries(totals, offsets)
        )

    return _group_round_robin(
        _group_round_robin(requests, tasks, "bucket").applyInArrow(
            aggregate_bucket, _RESPONSE_SCHEMA
        ),
        tasks,
        "sender",
    )


class _KeyGroups(NamedTuple):
    """A sort-based grouping: the indices that sort the keys, and the offsets of each group in that order."""

    order: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> _KeyGroups:
        order = np.argsort(keys)
        return cls(order, ragged.find_run_offsets(keys[order]))

    def firsts(self) -> np.ndarray:
        return self.order[self.bounds[:-1]]

    def combined(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        totals = values.take(self.firsts(), axis=0)
        sizes = np.diff(self.bounds)
        multi_row_groups = np.flatnonzero(sizes > 1)
        group_values = values.take(
            self.order[
                ragged.concat_ranges(
                    self.bounds[multi_row_groups], sizes[multi_row_groups]
                )
            ],
            axis=0,
        )
        totals[multi_row_groups] = combine.reduceat(
            group_values, ragged.lengths_to_offsets(sizes[multi_row_groups])[:-1]
        )
        return totals

    def spread(self, totals: np.ndarray) -> np.ndarray:
        group_ids = np.empty(len(self.order), np.intp)
        group_ids[self.order] = ragged.offsets_to_segment_ids(self.bounds)
        return totals.take(group_ids, axis=0)


def _sort_by_bucket(
    windows: WindowBatch, buckets: int
) -> tuple[_KeyGroups, np.ndarray, np.ndarray]:
    """Group windows by tag; return the groups, the indices that sort them by bucket, and the sorted bucket ids."""
    groups = _KeyGroups.of(windows.tags)
    shift = np.uint64(32)
    bucket_ids = (
        (windows.routes[groups.firsts()] >> shift) * np.uint64(buckets) >> shift
    ).view(np.int64)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    return groups, order, bucket_ids[order]


def _group_round_robin(df: DataFrame, tasks: int, id_col: str) -> GroupedData:
    """Group by ``id_col``, assigning groups to partitions round-robin, since hashing so few keys would cause skew."""
    return df.repartitionById(tasks, id_col).groupBy(id_col)
