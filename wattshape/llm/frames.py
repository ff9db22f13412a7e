"""Helpers for adding result columns to document DataFrames that may have arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshape.llm import ragged
from wattshape.session import materialize, with_shuffle_cleanup

Columns = Mapping[str, np.ndarray | pa.Array | list]
Model = TypeVar("Model")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"

# Sized so that the arrays derived from one batch of text fit in the CPU cache.
BATCH_BYTES = 1 << 18


def document_key() -> Column:
    """Build a join key that tolerates duplicate or null ids. Rows with the same id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def settled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files."""
    return materialize(with_shuffle_cleanup(df))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns."""
    temp_col = unique_column_name(df, "_fields")
    packed = df.withColumn(temp_col, struct)
    return packed.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in packed.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the fields of the struct returned by ``build_output``.

    ``results`` must have at most one row per ``document_key``, stored in its ``key`` column. ``build_output`` receives
    a struct of the remaining columns, which is null for unmatched documents.
    """
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    packed = results.select(
        F.col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, document_key()).join(packed, key_col, "left")
    return expand_struct(joined, build_output(F.col(result_col))).drop(
        key_col, result_col
    )


def compute_arrow_struct(
    spark: SparkSession,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *inputs: Column | str,
    portion: int = BATCH_BYTES,
) -> Column:
    """Build a struct column by applying ``batch_fn`` to Arrow batches of ``inputs``; no other column leaves the JVM.

    Each batch holds about ``portion`` bytes or list elements of the first input.
    """
    limit_arrow_batch_size(spark)
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_in_chunks(rows: pa.Array) -> pa.Array:
        chunks = split_batches([pa.RecordBatch.from_struct_array(rows)], portion)
        return pa.concat_arrays(
            [
                pa.record_batch(dict(batch_fn(chunk)), arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer re-evaluating it for each filter.
    return F.arrow_udf(
        apply_in_chunks, StructType.fromDDL(schema)
    ).asNondeterministic()(F.struct(*inputs))


def map_arrow_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    portion: int = BATCH_BYTES,
) -> DataFrame:
    """Map ``batch_fn`` over Arrow batches that each hold about ``portion`` bytes of the first column."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(dict(batch_fn(chunk)), arrow_schema)
            for chunk in split_batches(batches, portion)
        )

    return df.mapInArrow(apply_in_chunks, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Otherwise Arrow's memory pool retains its peak allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[0].type)
            else pc.binary_length
        )
        for row_slice in ragged.iter_batch_slices(
            length_fn(batch[0]).fill_null(0).to_numpy(), target_size
        ):
            yield batch[row_slice]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless it is already configured. Spark's default suits narrow rows, not long texts."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def broadcast(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of bounded size to the executors and return a getter for use in tasks."""
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**broadcast_fields.value)
