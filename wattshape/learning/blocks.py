"""Run NumPy code over the Arrow batches of a DataFrame.

A block is a batch of rows stored as a dict of arrays. Columns of fixed-length vectors are stored as matrices.
"""

from __future__ import annotations

import itertools
import pickle
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Block = dict[str, np.ndarray]

# Maximum number of partial results that a task or a driver collect receives.
FAN_IN = 32

_PARTIAL_RESULT_SCHEMA = "part int, payload binary"

# Buffered results spill to a temporary file above this size.
_MAX_BUFFER_BYTES = 8 << 20


def make_numpy_udf(
    func: Callable[..., np.ndarray | Block], return_type: str
) -> Callable[..., Column]:
    """Wrap a NumPy function as an Arrow UDF. A matrix result becomes an array column and a dict becomes a struct.

    On large tables, use ``map_vectors`` if the result has more than one number per row.
    """

    def run(*columns: pa.Array) -> pa.Array:
        return _to_arrow(func(*map(_to_numpy, columns)))

    return F.arrow_udf(run, return_type)


def map_vectors(
    df: DataFrame, vector_col: str, func: Callable[[np.ndarray], Block], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to ``vector_col`` as a matrix and replace that column with those declared in ``result_ddl``."""
    passthrough_schema = df.drop(vector_col).schema.toNullable()
    result_schema = StructType.fromDDL(result_ddl)

    def transform_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        result = func(_to_numpy(batch[vector_col]))
        result_columns = {name: _to_arrow(result[name]) for name in result_schema.names}
        return pa.record_batch(
            {name: batch[name] for name in passthrough_schema.names} | result_columns
        )

    return df.mapInArrow(
        lambda batches: buffer_results(map(transform_batch, filter(len, batches))),
        StructType([*passthrough_schema, *result_schema]),
    )


def buffer_results(results: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all of a task's results before yielding any, so that its input is fully consumed first.

    A task that writes large output while still receiving wide rows fills its connection to the executor in both
    directions, which can cause a deadlock.
    """
    with tempfile.SpooledTemporaryFile(_MAX_BUFFER_BYTES) as buffer:
        for batch in results:
            pickle.dump(batch, buffer, pickle.HIGHEST_PROTOCOL)
        end = buffer.tell()
        buffer.seek(0)
        while buffer.tell() < end:
            yield pickle.load(buffer)


@contextmanager
def packed(
    df: DataFrame, prepare: Callable[[Block], Block] = dict, most_rows: int = 10_000
) -> Iterator[DataFrame]:
    """Cache ``df`` as serialized blocks, so that repeated passes skip the conversion from rows.

    Each block has at most ``most_rows`` rows and is preprocessed with ``prepare``. The cache keeps its lineage, so
    blocks are recomputed if an executor is lost.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, most_rows)
            for batch in batches
            for offset in range(0, len(batch), most_rows)
        )
        for block in _iter_blocks(slices):
            yield pa.record_batch(
                {"_block": pa.array([pickle.dumps(prepare(block))], pa.binary())}
            )

    cached = df.mapInArrow(
        lambda batches: buffer_results(pack(batches)), "_block binary"
    )
    cached.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield cached
    finally:
        cached.unpersist()


def add(left: Any, right: Any) -> Any:
    """Recursively add two results with the same structure: numbers and arrays, or lists, tuples and dicts of them."""
    if isinstance(left, dict):
        return {
            **left,
            **{
                key: add(left[key], value) if key in left else value
                for key, value in right.items()
            },
        }
    if isinstance(left, (list, tuple)):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def reduce_blocks(
    df: DataFrame,
    func: Callable[[Block], Any],
    combine: Callable[[Any, Any], Any] = add,
) -> Any:
    """Apply ``func`` to every block and combine the results. Return None if there are no rows."""
    return reduce_partitions(
        df, lambda blocks: reduce(combine, map(func, blocks)), combine
    )


def reduce_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Block]], Any],
    combine: Callable[[Any, Any], Any] = add,
) -> Any:
    """Apply ``func`` to the blocks of every non-empty partition and tree-reduce the results.

    Results are always combined in partition order, so floating-point sums are deterministic.
    """

    def serialize_partial(partition_id: int, result: Any) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "payload": [pickle.dumps(result)],
            }
        )

    def merge_partials(partials: pa.Table) -> Any:
        sorted_payloads = (partials["payload"][i] for i in np.argsort(partials["part"]))
        return reduce(
            combine, (pickle.loads(payload.as_buffer()) for payload in sorted_payloads)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = _iter_blocks(batches)
        if (first := next(blocks, None)) is not None:
            yield serialize_partial(
                TaskContext.get().partitionId(), func(itertools.chain([first], blocks))
            )

    def aggregate_branch(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [serialize_partial(key[0].as_py(), merge_partials(partials))]
        )

    partials = df.mapInArrow(aggregate_partition, _PARTIAL_RESULT_SCHEMA)
    num_partitions = partials.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = -(-num_partitions // FAN_IN)
        branches = partials.withColumn(
            "branch", F.expr(f"part div {FAN_IN}")
        ).repartition(num_partitions, "branch")
        partials = branches.groupBy("branch").applyInArrow(
            aggregate_branch, _PARTIAL_RESULT_SCHEMA
        )
    collected = partials.toArrow()
    return merge_partials(collected) if collected.num_rows else None


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        if batch.schema.names == ["_block"]:
            yield from (pickle.loads(value.as_buffer()) for value in batch["_block"])
        elif batch.num_rows:
            yield {name: _to_numpy(batch[name]) for name in batch.schema.names}


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return _to_numpy(column.flatten()).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def _to_arrow(values: np.ndarray | Block) -> pa.Array:
    if isinstance(values, dict):
        return pa.StructArray.from_arrays(
            [_to_arrow(field) for field in values.values()], list(values)
        )
    if values.ndim == 2:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
    return pa.array(values)
