"""SentencePiece encoding and decoding of a corpus, with oversized documents distributed across tasks.

A document's tokenization is a path through the lattice defined in ``pieces``. Documents longer than a chunk are split
at arbitrary offsets, even mid-word. Each chunk yields a transfer matrix of the best path scores from every piece that
can cover its entry boundary to every piece that can cover its exit boundary. Max-plus products of these matrices
determine the pieces at all boundaries, and each chunk then computes its own segment of the path. Token ids do not
depend on the chunk size.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.llm import ragged
from wattshape.llm.frames import (
    Columns,
    broadcast,
    compute_arrow_struct,
    document_key,
    map_arrow_batches,
    expand_struct,
    join_document_results,
)
from wattshape.llm.pieces import (
    LatticeEdges,
    PieceModel,
    find_best_state_path,
    to_code_points,
)
from wattshape.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger batches benefit more from repeated words but use more memory.
_ENCODING_BATCH_BYTES = 1 << 22

# This code point is unassigned in Unicode, so no piece can span it.
_SENTINEL_CHAR = "\U0010ffff"

_KEY_SCHEMA = "key struct<doc_id bigint, text_hash bigint>"
# ``entry`` and ``exit`` are the boundaries' character offsets in ``text``, which extends one piece length past both.
_CHUNKS_SCHEMA = f"{_KEY_SCHEMA}, chunk int, text string, entry int, exit int"


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from any file system, defaulting to ``DEFAULT_MODEL`` in the local ``TOKENIZER_DIR``."""
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).resolve().as_uri()
    return PieceModel.from_bytes(files.read_bytes(spark, path))


def encode(
    docs: DataFrame, model: PieceModel, chunk_chars: int = 1 << 15, verify: bool = False
) -> DataFrame:
    """Tokenize each document, adding ``token_ids`` (without BOS or EOS tokens) and ``n_tokens``.

    If ``verify`` is set, also add ``round_trip``: whether the ids decode to the exact text, treating null as empty.

    Null and empty texts produce no tokens. Out-of-vocabulary characters use byte fallback if the model supports it;
    otherwise each run of them becomes one unknown token. Ties go to the path with the longer last piece, except at
    chunk boundaries. Rows are encoded independently, and only those longer than ``chunk_chars`` are shuffled.
    """
    spark = docs.sparkSession
    get_model = broadcast(docs.sparkSession, model)
    is_oversized = F.coalesce(F.octet_length("text") > chunk_chars, F.lit(False))
    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )

    def build_output(texts: pa.Array, ids: pa.ListArray) -> Columns:
        ids = get_model().with_unknown_runs_merged(ids)
        verification = (
            {"round_trip": pc.equal(get_model().decode(ids), texts.fill_null(""))}
            if verify
            else {}
        )
        return {"token_ids": ids, "n_tokens": ids.value_lengths(), **verification}

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return build_output(
            batch["text"], get_model().encode(get_model().normalize(batch["text"]))
        )

    def build_chunked_output(result: Column) -> Column:
        ids = F.coalesce(result.token_ids, F.array()).alias("ids")
        return compute_arrow_struct(
            spark,
            lambda batch: build_output(batch["text"], batch["ids"]),
            schema,
            "text",
            ids,
        )

    regular_df = expand_struct(
        docs.where(~is_oversized),
        compute_arrow_struct(
            spark, encode_batch, schema, "text", portion=_ENCODING_BATCH_BYTES
        ),
    )
    chunked_df = _scan(
        docs.where(is_oversized), get_model, max(chunk_chars, 2 * model.longest)
    )
    return regular_df.union(
        join_document_results(
            docs.where(is_oversized), chunked_df, build_chunked_output
        )
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null and empty lists decode to an empty string.

    This inverts ``encode`` up to the model's normalization, which also treats U+2581 as a space.
    """
    get_model = broadcast(encoded_df.sparkSession, model)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"decoded": get_model().decode(batch["token_ids"])}

    return expand_struct(
        encoded_df,
        compute_arrow_struct(
            encoded_df.sparkSession, decode_batch, "decoded string", "token_ids"
        ),
    )


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Run ``encode`` with the round-trip check that a corpus should pass before training."""
    return encode(docs, model, verify=True)


def transfer_matrix(
    model: PieceModel, text: str, entry: int, exit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best entry-to-exit state scores, up to a constant, and how far each exit state extends past ``exit``.

    A boundary's states are the pieces that cover the character before it. An ``entry`` of 0 marks the start of the
    document.
    """
    text, exit = _trim_chunk_interior(model, text, entry, exit)
    chars, offsets = to_code_points(pa.array([text]))
    edges = model.lattice(chars, offsets)
    entry_edges, exit_edges = (
        np.flatnonzero((edges.starts < pos) & (pos <= edges.ends))
        for pos in (entry, exit)
    )

    # Copy the lattice once per entry state, pruned so that every path starts with that state's piece.
    origins = edges.starts[entry_edges] if entry else np.zeros(1, np.intp)
    edge_mask = edges.starts >= (edges.ends[entry_edges] if entry else origins)[:, None]
    edge_mask[np.arange(len(entry_edges)), entry_edges] = True
    state_idx, edge_idx = np.nonzero(edge_mask)
    offsets = ragged.lengths_to_offsets(len(chars) - origins)
    shifts = (offsets[:-1] - origins)[state_idx]
    copied_edges = LatticeEdges(
        edges.starts[edge_idx] + shifts,
        edges.ends[edge_idx] + shifts,
        edges.pieces[edge_idx],
    )
    path_scores = np.full(edge_mask.shape, -np.inf)
    path_scores[edge_mask] = model.forward(copied_edges, offsets)[0]
    # Subtract the entry piece's score, which the previous chunk already counted.
    entry_scores = model.scores[edges.pieces[entry_edges]][:, None] if entry else 0.0
    return (
        path_scores[:, exit_edges]
        - np.where(np.isfinite(entry_scores), entry_scores, 0.0),
        edges.ends[exit_edges] - exit,
    )


def _trim_chunk_interior(
    model: PieceModel, text: str, entry: int, exit: int
) -> tuple[str, int]:
    """Drop the text between the first and last positions no piece spans, as it adds the same score to every path."""
    positions = range(entry + 1, exit - model.longest)

    def is_split_point(pos: int) -> bool:
        return not model.joinable[
            text[pos].encode()[0] << 8 | text[pos - 1].encode()[-1]
        ]

    if (first := next(filter(is_split_point, positions), None)) is None:
        return text, exit
    last = next(filter(is_split_point, reversed(positions)))
    return text[:first] + _SENTINEL_CHAR + text[last:], exit - (last - first) + 1


def _scan(
    oversized_df: DataFrame, get_model: Callable[[], PieceModel], chunk_chars: int
) -> DataFrame:
    """Encode documents in chunks and return the ``token_ids`` of each distinct document."""

    def split_into_chunks(batch: pa.RecordBatch) -> Columns:
        overlap, records = get_model().longest, []
        for row_idx, text in enumerate(
            get_model().normalize(batch["text"]).to_pylist()
        ):
            for chunk_idx, start in enumerate(range(0, len(text), chunk_chars)):
                context_start = max(0, start - overlap)
                end = min(len(text), start + chunk_chars)
                records.append(
                    (
                        row_idx,
                        chunk_idx,
                        text[context_start : end + overlap],
                        start - context_start,
                        end - context_start,
                    )
                )
        row_indices, *columns = ([record[i] for record in records] for i in range(5))
        named_columns = zip(("chunk", "text", "entry", "exit"), columns, strict=True)
        return {
            "key": batch["key"].take(pa.array(row_indices, pa.int64())),
            **dict(named_columns),
        }

    def compute_transfer_matrices(batch: pa.RecordBatch) -> Columns:
        cached_transfer_matrix = cache(partial(transfer_matrix, get_model()))
        results = [
            cached_transfer_matrix(row["text"], row["entry"], row["exit"])
            for row in batch.to_pylist()
        ]
        weights, overhangs = zip(
            *((matrix.ravel(), overhang) for matrix, overhang in results), strict=True
        )
        return {
            "key": batch["key"],
            "chunk": batch["chunk"],
            "weights": list(weights),
            "overhangs": list(overhangs),
        }

    def resolve_boundaries(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        weights = table["weights"].to_pylist()
        overhangs = table["overhangs"].to_pylist()
        matrices = [
            np.reshape(flat, (-1, len(ends)))
            for flat, ends in zip(weights, overhangs, strict=True)
        ]
        states = find_best_state_path([*matrices, np.zeros((len(overhangs[-1]), 1))])[
            1:-1
        ]
        past_exit = [ends[state] for ends, state in zip(overhangs, states, strict=True)]
        boundary_offsets = {"past_entry": [0, *past_exit[:-1]], "past_exit": past_exit}
        return pa.table(
            {"key": table["key"], "chunk": table["chunk"], **boundary_offsets}
        )

    def encode_segments(batch: pa.RecordBatch) -> Columns:
        return {
            "key": batch["key"],
            "chunk": batch["chunk"],
            "ids": get_model().encode(batch["text"]),
        }

    chunks_df = map_arrow_batches(
        oversized_df.select("text", document_key().alias("key")),
        split_into_chunks,
        _CHUNKS_SCHEMA,
    )
    chunks_df = chunks_df.dropDuplicates(["key", "chunk"])
    matrices_df = map_arrow_batches(
        chunks_df.select("text", "key", "chunk", "entry", "exit"),
        compute_transfer_matrices,
        f"{_KEY_SCHEMA}, chunk int, weights array<double>, overhangs array<bigint>",
    )
    boundaries_df = matrices_df.groupBy("key").applyInArrow(
        resolve_boundaries,
        f"{_KEY_SCHEMA}, chunk int, past_entry bigint, past_exit bigint",
    )
    segment_sql = "substring(text, int(entry + past_entry + 1), int(exit + past_exit - entry - past_entry)) AS text"
    segments_df = chunks_df.join(boundaries_df, ["key", "chunk"]).selectExpr(
        segment_sql, "key", "chunk"
    )
    encoded_df = map_arrow_batches(
        segments_df,
        encode_segments,
        f"{_KEY_SCHEMA}, chunk int, ids array<int>",
        _ENCODING_BATCH_BYTES,
    )
    return encoded_df.groupBy("key").agg(
        F.expr("flatten(sort_array(collect_list((chunk, ids))).ids) AS token_ids")
    )
