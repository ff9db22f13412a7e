"""Substring deduplication: remove passages that occur in an earlier document, found by doubling the window length.

A window can only repeat if both its halves do, so each level scans only the spans that the previous level found to be
duplicated, and the candidate set shrinks until it is empty. Among identical spans, only the earliest advances to the
next level, since the others are already known to be duplicates at every window length that fits in them.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshape.llm import ragged
from wattshape.llm.frames import (
    Columns,
    compute_arrow_struct,
    document_key,
    settled,
    join_document_results,
)
from wattshape.llm.tally import (
    WindowAggregator,
    WindowBatch,
    aggregate_corpus_windows,
    deduplicate_within_batches,
)
from wattshape.llm.words import TextBuffer, window_hashes
from wattshape.session import run_concurrently

# Below ``min_words``, a window only has to occur twice, and a rare hash collision just keeps an extra candidate.
_WINDOW_COUNT_AGGREGATOR = WindowAggregator(np.add, tag_bytes=4)
# From ``min_words`` up, compute each window's minimum document id and the bitwise complement of its maximum.
_FIRST_LAST_AGGREGATOR = WindowAggregator(np.minimum, tag_bytes=8, columns=2)

# Exceeds the word count of any text.
_LENGTH_SENTINEL = 1 << 31

# Words ``start`` to ``end`` of a document: a candidate for the next level if ``text`` is set, else a confirmed match.
_SPANS_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint, length bigint, text string"
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, longest_repeat bigint, clean_text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    first_words: int = 7,
    max_words: int | None = None,
    keep_layout: bool = True,
) -> DataFrame:
    """Remove every word in a window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the original input. Window
    lengths double from ``first_words``, always include ``min_words``, and continue until no window repeats or
    ``max_words`` is exceeded. Adds ``n_words``, ``n_removed``, ``longest_repeat`` (the largest of those lengths at
    which the document matches an earlier one, or 0) and ``clean_text``. If ``keep_layout`` is false, ``clean_text`` is
    the remaining words joined by single spaces.

    A null text has no words and stays null. Documents with a null id are excluded from matching, and repeats within a
    document or between rows with the same id are ignored. Each text is loaded in full by one task, regardless of size.
    """
    matches = _find_duplicate_spans(
        docs,
        _get_window_lengths(first_words, min_words, max_words or _LENGTH_SENTINEL // 2),
        min_words,
    )
    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    by_document = matches.groupBy(F.struct("doc_id", "text_hash").alias("key"))

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        words = TextBuffer.of(batch["text"]).words()
        spans, longest = batch["found"].flatten()
        offsets = words.bounds[spans.value_parent_indices().to_numpy()]
        is_removed = ragged.spans_to_mask(
            *(offsets + endpoint.to_numpy() for endpoint in spans.flatten().flatten()),
            len(words),
        )
        n_removed = ragged.segment_sums(is_removed, words.bounds)
        clean_text = (
            words.without(is_removed) if keep_layout else words.joined(~is_removed)
        )
        return {
            "n_words": words.counts(),
            "n_removed": n_removed,
            "longest_repeat": longest.fill_null(0),
            "clean_text": pc.if_else(batch["text"].is_valid(), clean_text, None),
        }

    def build_result(doc_matches: Column) -> Column:
        return compute_arrow_struct(
            docs.sparkSession,
            remove_spans,
            _RESULT_SCHEMA,
            "text",
            doc_matches.alias("found"),
        )

    return join_document_results(
        docs, by_document.agg(spans, F.max("length").alias("longest")), build_result
    )


def _find_duplicate_spans(
    docs: DataFrame, lengths: list[int], min_words: int
) -> DataFrame:
    """Return the word spans whose windows of ``length`` >= ``min_words`` also occur in an earlier document."""
    keyed_docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        document_key().alias("key"), "text"
    )
    doc_spans = keyed_docs.selectExpr("key.*", "0L AS start", "text")
    candidates = deduplicate_within_batches(doc_spans)
    text_bytes = _count_text_bytes(doc_spans)
    match_dfs = [
        doc_spans.limit(0).selectExpr(
            "doc_id", "text_hash", "start", "0L AS end", "0L AS length"
        )
    ]
    for length, next_length in pairwise([*lengths, _LENGTH_SENTINEL]):
        if not text_bytes:
            break
        level_df = settled(
            _process_level(
                candidates,
                text_bytes,
                length,
                max(next_length, min_words),
                decides=length >= min_words,
            )
        )
        level_df = settled(_resolve_exact_duplicates(level_df, lengths))
        candidates = level_df.where("text IS NOT NULL").drop("end", "length")
        # Materialize the matches separately so that Spark can release a level as soon as the next one is computed.
        matches = level_df.where("text IS NULL").drop("text")
        text_bytes, materialized = run_concurrently(
            docs.sparkSession,
            partial(_count_text_bytes, candidates),
            partial(settled, matches),
        )
        match_dfs.append(materialized)
    return reduce(DataFrame.union, match_dfs)


def _get_window_lengths(first_words: int, min_words: int, max_words: int) -> list[int]:
    lengths = [min(first_words, min_words)]
    while lengths[-1] < min_words:
        lengths.append(min(2 * lengths[-1], min_words))
    while 2 * lengths[-1] <= max_words:
        lengths.append(2 * lengths[-1])
    return lengths


def _resolve_exact_duplicates(level_df: DataFrame, lengths: list[int]) -> DataFrame:
    """Mark each candidate identical to one in an earlier document as a match at the largest window length that fits."""
    candidates = level_df.where("text IS NOT NULL").withColumn(
        "digest", F.unhex(F.sha1("text"))
    )
    id_ranges = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    max_length = F.array_max(
        F.filter(F.lit(lengths), lambda length: length <= F.col("end") - F.col("start"))
    )
    resolved = candidates.join(
        settled(id_ranges.where("first < last")), "digest", "left"
    ).withColumns(
        {
            "text": F.when(~is_duplicate, F.col("text")),
            "length": F.when(is_duplicate, max_length).otherwise(F.col("length")),
        }
    )
    return resolved.select(level_df.columns).union(level_df.where("text IS NULL"))


def _process_level(
    spans_df: DataFrame, text_bytes: int, length: int, next_length: int, decides: bool
) -> DataFrame:
    """Return the candidate spans of at least ``next_length`` words and, if ``decides``, this level's matches."""

    def extract_windows(block: pa.Table) -> WindowBatch:
        words = TextBuffer.of(block["text"]).words()
        (starts, row_indices), hashes = words.windows(length), words.hashes()
        tags = window_hashes(hashes, length)[starts]
        if not decides:
            return WindowBatch(
                tags,
                tags,
                np.ones((len(tags), 1), np.int64),
                (words, starts, row_indices),
            )
        doc_ids = block["doc_id"].to_numpy()[row_indices]
        routes = window_hashes(~hashes, length)[starts]
        return WindowBatch(
            routes,
            tags,
            np.column_stack([doc_ids, ~doc_ids]),
            (words, starts, row_indices),
        )

    def build_spans(
        block: pa.Table, windows: WindowBatch, totals: np.ndarray
    ) -> Columns:
        words, starts, row_indices = windows.context

        def merge_windows(mask: np.ndarray, min_length: int) -> np.ndarray:
            positions, rows = starts[mask], row_indices[mask]
            offsets = ragged.find_run_offsets(
                positions - np.arange(len(positions)) + rows
            )
            spans = np.stack(
                [
                    rows[offsets[:-1]],
                    positions[offsets[:-1]],
                    positions[offsets[1:] - 1] + length,
                ]
            )
            return spans[:, spans[2] - spans[1] >= min_length]

        candidates = merge_windows(
            totals[:, 0] != ~totals[:, 1] if decides else totals[:, 0] > 1, next_length
        )
        matches = merge_windows(decides & (totals[:, 0] < windows.values[:, 0]), length)
        span_rows, span_starts, span_ends = np.hstack([candidates, matches])
        shift = block["start"].to_numpy()[span_rows] - words.bounds[span_rows]
        texts = words.texts.excerpts(
            words.starts[candidates[1]], words.ends[candidates[2] - 1]
        )
        return {
            "doc_id": block["doc_id"].take(span_rows),
            "text_hash": block["text_hash"].take(span_rows),
            "start": span_starts + shift,
            "end": span_ends + shift,
            "length": np.full(len(span_rows), length),
            "text": pa.concat_arrays([texts, pa.nulls(matches.shape[1], pa.string())]),
        }

    return aggregate_corpus_windows(
        _FIRST_LAST_AGGREGATOR if decides else _WINDOW_COUNT_AGGREGATOR,
        spans_df,
        text_bytes,
        extract_windows,
        build_spans,
        _SPANS_SCHEMA,
    )


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
