"""Count tokens per document in flat token files that have no index, only a separator after each document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshape.llm.binary_files import open_file
from wattshape.llm.frames import ddl_to_arrow_schema, settled
from wattshape.session import task_count

# The prefix scan runs within groups of this many blocks and then across groups, so no task gets an entire large file.
BLOCKS_PER_GROUP = 1 << 10

_SCANNED_BLOCKS_SCHEMA = "path string, block bigint, file_tokens bigint, is_last boolean, separators array<bigint>"


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document in ``files`` (``path``, ``length``), each a flat array of NumPy ``dtype`` token ids.

    Each block of ``block_tokens`` tokens is scanned independently, and a prefix scan supplies the number of preceding
    documents and the start of the current one. The output columns are ``path``, ``doc_index`` and ``start`` (zero-based
    within the file), ``n_tokens`` (excluding the separator) and ``terminated`` (false for trailing tokens after the
    last separator of a file).

    Two consecutive separators produce an empty document. A document may span any number of blocks, but not multiple
    files. Empty files and rows with nulls are skipped, duplicate paths are read once, and other columns are ignored.
    Trailing bytes that do not form a complete token id are not counted.
    """
    itemsize = np.dtype(dtype).itemsize
    file_sizes = (
        files.where("path IS NOT NULL")
        .groupBy("path")
        .agg(F.expr(f"max(length) DIV {itemsize} AS file_tokens"))
    )
    non_empty_files = file_sizes.where("file_tokens > 0").withColumn(
        "last", F.expr(f"(file_tokens - 1) DIV {block_tokens}")
    )
    n_partitions = task_count(
        files.sparkSession,
        non_empty_files.agg(F.expr("sum(last + 1)")).first()[0] or 0,
        1,
        32,
    )
    blocks = non_empty_files.withColumn(
        "block", F.expr("explode(sequence(0L, last))")
    ).repartition(n_partitions)

    def find_separators(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = row["block"] * block_tokens
            n_tokens = min(block_tokens, row["file_tokens"] - start)
            with open_file(row["path"]) as file:
                token_ids = np.frombuffer(
                    file.read_at(n_tokens * itemsize, start * itemsize), dtype, n_tokens
                )
            row |= {
                "is_last": row["block"] == row["last"],
                "separators": start + np.flatnonzero(token_ids == separator),
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    arrow_schema = ddl_to_arrow_schema(_SCANNED_BLOCKS_SCHEMA)
    scanned_blocks = settled(blocks.mapInArrow(find_separators, _SCANNED_BLOCKS_SCHEMA))
    boundaries_expr = "concat(array(previous), separators, IF(is_last, array(file_tokens), array())) AS edges"
    spans_expr = "transform(slice(edges, 2, size(edges)), (end, at) -> (edges[at] + 1 AS start, end))"
    return (
        scanned_blocks.join(_compute_block_carryover(scanned_blocks), ["path", "block"])
        .selectExpr("path", "file_tokens", "documents", boundaries_expr)
        .selectExpr(
            "path", "file_tokens", "documents", f"posexplode({spans_expr}) AS (at, doc)"
        )
        .where("doc.start < file_tokens")
        .selectExpr(
            "path",
            "documents + at AS doc_index",
            "doc.start",
            "doc.end - doc.start AS n_tokens",
            "doc.end < file_tokens AS terminated",
        )
    )


def _compute_block_carryover(scanned_blocks: DataFrame) -> DataFrame:
    """Return, per block, the number of preceding separators in its file and the position of the last one (or -1)."""
    block_stats = scanned_blocks.selectExpr(
        "path",
        "block",
        f"block DIV {BLOCKS_PER_GROUP} AS group",
        "size(separators) AS found",
        "try_element_at(separators, -1) AS last",
    )
    group_stats = block_stats.groupBy("path", "group").agg(
        F.sum("found").alias("found"), F.max("last").alias("last")
    )

    def exclusive_scan(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys[:-1])
            .orderBy(keys[-1])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = F.struct(
            F.sum("found").over(window).alias("found"),
            F.max("last").over(window).alias("last"),
        )
        return df.select(*keys, totals.alias(output_col))

    block_prefix = exclusive_scan(block_stats, "near", "path", "group", "block")
    group_prefix = exclusive_scan(group_stats, "far", "path", "group")
    joined = block_prefix.join(group_prefix, ["path", "group"])
    doc_count_expr = "coalesce(near.found, 0) + coalesce(far.found, 0) AS documents"
    return joined.selectExpr(
        "path", "block", doc_count_expr, "coalesce(near.last, far.last, -1) AS previous"
    )
