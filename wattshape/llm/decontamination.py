"""Detect benchmark contamination in training documents and remove the matching passages or documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshape.llm import ragged
from wattshape.llm.frames import (
    Columns,
    broadcast,
    compute_arrow_struct,
    document_key,
    map_arrow_batches,
    settled,
    expand_struct,
    join_document_results,
)
from wattshape.llm.words import ALPHANUMERIC, TextBuffer, WordSpans, window_hashes

_HITS_SCHEMA = "key struct<doc_id bigint, text_hash bigint>, hit_words array<bigint>, item_ids array<string>"
_RESULT_SCHEMA = "n_words bigint, n_hit bigint, item_ids array<string>, contaminated boolean, clean_text string"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 1 << 24,
) -> DataFrame:
    """Flag documents that share ``window`` consecutive words with a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case. An item shorter than
    ``window`` is a single window. Hash matches are verified word by word. Adds ``n_words``, ``n_hit`` (words covered by
    a match), ``item_ids`` (distinct, as sorted strings), ``contaminated``, and ``clean_text`` (the text with matched
    words removed).

    The benchmark is indexed and broadcast in chunks of at most ``broadcast_bytes`` of text, or one oversized item. A
    single chunk needs one pass over the documents and no shuffle; multiple chunks need one pass each, plus a join.

    Null and empty texts have no words in either input, and null text stays null. Items with a null id still match but
    are omitted from ``item_ids``. Duplicate items count once. Each row is evaluated on its text alone, untruncated.
    """
    spark = docs.sparkSession
    chunks = _chunk_benchmark(benchmark, broadcast_bytes)
    first_chunks = list(islice(chunks, 2))
    indexes = (
        broadcast(spark, WindowIndex.of(items, window))
        for items in chain(first_chunks, chunks)
    )
    if len(first_chunks) == 1:
        get_index = next(indexes)

        def scan_batch(rows: pa.RecordBatch) -> Columns:
            words = _tokenize_words(rows["text"])
            return _build_result_columns(rows["text"], words, *get_index().find(words))

        return expand_struct(
            docs, compute_arrow_struct(spark, scan_batch, _RESULT_SCHEMA, "text")
        )

    hits = reduce(
        DataFrame.union, (settled(_find_hits(docs, get_index)) for get_index in indexes)
    )
    hits_by_doc = hits.groupBy("key").agg(
        F.flatten(F.collect_set("hit_words")).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    return join_document_results(
        docs,
        hits_by_doc,
        lambda doc_hits: compute_arrow_struct(
            spark, _apply_hits, _RESULT_SCHEMA, "text", doc_hits.alias("found")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``mark_contamination``, leaving the rest unchanged."""
    marked = mark_contamination(
        docs.select("doc_id", "text", F.struct("*").alias("row")), benchmark, **options
    )
    return marked.where("NOT contaminated").select("row.*")


@dataclass(frozen=True)
class WindowIndex:
    """Hash-sorted index of distinct word windows, each with its offset in ``words`` and the items containing it."""

    words: pa.StringArray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: pa.ListArray
    item_ids: pa.StringArray
    # One single-hash Bloom filter per window length, indexed by the low hash bits, to skip lookups that cannot match.
    sieves: dict[int, np.ndarray]

    @classmethod
    def of(cls, items: list[tuple[str | None, str]], window: int) -> WindowIndex:
        ids, texts = (
            pa.array([item[i] for item in items], pa.string()) for i in range(2)
        )
        words = _tokenize_words(texts)
        word_strings = words.strings()
        word_hashes = words.hashes()
        window_sizes = np.minimum(words.counts(), window)
        window_counts = np.where(window_sizes > 0, words.counts() - window_sizes + 1, 0)
        starts = ragged.concat_ranges(words.bounds[:-1], window_counts)
        item_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        hashes = np.zeros(len(starts), np.uint64)
        bloom_filters = {}
        for length in np.unique(window_sizes[window_sizes > 0]).tolist():
            length_mask = window_sizes[item_indices] == length
            hashes[length_mask] = window_hashes(word_hashes, length)[
                starts[length_mask]
            ]
            bloom_filters[length] = np.zeros(
                8 << int(length_mask.sum()).bit_length(), bool
            )
            bloom_filters[length][
                _hash_to_slots(hashes[length_mask], bloom_filters[length])
            ] = True

        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        item_indices = item_indices[order]
        lengths = window_sizes[item_indices]
        duplicates = 1 + np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (lengths[1:] == lengths[:-1])
        )
        duplicates = duplicates[
            _word_spans_equal(
                word_strings,
                starts[duplicates],
                word_strings,
                starts[duplicates - 1],
                lengths[duplicates],
            )
        ]
        unique_indices = np.delete(np.arange(len(hashes)), duplicates)
        item_ids = ids.drop_null().unique().sort()
        posting_lists = ragged.to_lists(
            pc.index_in(ids, item_ids).fill_null(-1).take(item_indices),
            np.append(unique_indices, len(hashes)),
        )
        return cls(
            word_strings,
            hashes[unique_indices],
            starts[unique_indices],
            lengths[unique_indices],
            posting_lists,
            item_ids,
            bloom_filters,
        )

    def find(self, words: WordSpans) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words covered by a matching window, and the matching item ids for each text."""
        starts, entries = self._candidates(words.hashes())
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        is_match = starts + self.lengths[entries] <= words.bounds[doc_indices + 1]
        if is_match.any():
            candidate_starts = starts[is_match]
            candidate_entries = entries[is_match]
            is_match[is_match] = _word_spans_equal(
                words.strings(),
                candidate_starts,
                self.words,
                self.starts[candidate_entries],
                self.lengths[candidate_entries],
            )
        starts = starts[is_match]
        entries = entries[is_match]
        doc_indices = doc_indices[is_match]
        hit_mask = ragged.spans_to_mask(
            starts, starts + self.lengths[entries], len(words)
        )

        doc_indices, entries = _distinct_pairs(doc_indices, entries)
        item_indices, offsets = ragged.from_arrow(self.items.take(entries))
        doc_indices, item_indices = _distinct_pairs(
            doc_indices[ragged.offsets_to_segment_ids(offsets)][item_indices >= 0],
            item_indices[item_indices >= 0],
        )
        return hit_mask, ragged.to_lists(
            self.item_ids.take(item_indices),
            np.searchsorted(doc_indices, np.arange(len(words.bounds))),
        )

    def _candidates(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return hash matches as a 2 x N array: window start offsets in row 0 and index entries in row 1."""
        candidates = [np.zeros((2, 0), np.int64)]
        for length, bloom_filter in self.sieves.items():
            hashes = window_hashes(word_hashes, length)
            starts = np.flatnonzero(bloom_filter[_hash_to_slots(hashes, bloom_filter)])
            low, high = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            candidates.append(
                np.stack(
                    [
                        np.repeat(starts, high - low),
                        ragged.concat_ranges(low, high - low),
                    ]
                )
            )
        return np.concatenate(candidates, axis=1)


def _chunk_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    items = benchmark.where("text IS NOT NULL").selectExpr(
        "string(item_id)", "text", "octet_length(text)"
    )
    chunk, chunk_bytes = [], 0
    for item_id, text, text_bytes in items.toLocalIterator():
        if chunk and chunk_bytes + text_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += max(text_bytes, 1)
    yield chunk


def _find_hits(docs: DataFrame, get_index: Callable[[], WindowIndex]) -> DataFrame:
    def scan_batch(rows: pa.RecordBatch) -> Columns:
        words = _tokenize_words(rows["text"])
        hit_mask, item_ids = get_index().find(words)
        offsets = ragged.lengths_to_offsets(ragged.segment_sums(hit_mask, words.bounds))
        hit_words = ragged.to_lists(
            ragged.concat_ranges(0, words.counts())[hit_mask], offsets
        )
        return {"key": rows["key"], "hit_words": hit_words, "item_ids": item_ids}

    return map_arrow_batches(
        docs.select("text", document_key().alias("key")), scan_batch, _HITS_SCHEMA
    ).where("size(hit_words) > 0")


def _apply_hits(rows: pa.RecordBatch) -> Columns:
    words = _tokenize_words(rows["text"])
    hit_words, item_ids = rows["found"].flatten()
    positions, offsets = ragged.from_arrow(hit_words)
    hit_mask = np.zeros(len(words), bool)
    hit_mask[positions + words.bounds[ragged.offsets_to_segment_ids(offsets)]] = True
    return _build_result_columns(rows["text"], words, hit_mask, item_ids.fill_null([]))


def _build_result_columns(
    texts: pa.Array, words: WordSpans, hit_mask: np.ndarray, item_ids: pa.ListArray
) -> Columns:
    n_hit = ragged.segment_sums(hit_mask, words.bounds)
    return {
        "n_words": words.counts(),
        "n_hit": n_hit,
        "item_ids": item_ids,
        "contaminated": n_hit > 0,
        "clean_text": pc.if_else(
            n_hit > 0,
            replace(words, texts=TextBuffer.of(texts)).without(hit_mask),
            texts,
        ),
    }


def _tokenize_words(texts: pa.Array) -> WordSpans:
    return TextBuffer.of(texts, lower=True).words(ALPHANUMERIC)


def _hash_to_slots(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(bloom_filter) - 1)


def _word_spans_equal(
    left: pa.Array,
    at: np.ndarray,
    right: pa.Array,
    right_at: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    mismatches = pc.not_equal(
        left.take(ragged.concat_ranges(at, lengths)),
        right.take(ragged.concat_ranges(right_at, lengths)),
    )
    return (
        ragged.segment_sums(
            mismatches.to_numpy(zero_copy_only=False),
            ragged.lengths_to_offsets(lengths),
        )
        == 0
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((first << 32) + second), 1 << 32)
