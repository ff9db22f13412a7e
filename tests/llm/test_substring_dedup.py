from __future__ import annotations

import hashlib
import random

import pytest

from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_preserves_extra_columns,
    to_multiset,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from wattshape.llm import jobs, tally
from wattshape.llm.substring_dedup import remove_repeated_passages


def find_duplicate_window_starts(rows, length):
    """Return, for each row, the start offsets of windows that also occur in a document with a smaller id."""
    tokenized = [
        (doc_id, words_of(text) if doc_id is not None else []) for doc_id, text in rows
    ]
    windows = [
        [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for _, words in tokenized
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(tokenized, windows, strict=True):
        min_doc_ids.update(
            {
                window: min(doc_id, min_doc_ids.get(window, doc_id))
                for window in doc_windows
            }
        )
    return [
        [i for i, window in enumerate(doc_windows) if min_doc_ids[window] < row[0]]
        for row, doc_windows in zip(rows, windows)
    ]


def brute_force_substring_dedup(rows):
    longest_repeats, length = [0] * len(rows), 13
    while any(duplicate_starts := find_duplicate_window_starts(rows, length)):
        longest_repeats, length = [
            length if starts else previous
            for previous, starts in zip(longest_repeats, duplicate_starts, strict=True)
        ], 2 * length
    for (doc_id, text), starts, longest_repeat in zip(
        rows, find_duplicate_window_starts(rows, 13), longest_repeats, strict=True
    ):
        words, removed_indices = words_of(text), {
            start + offset for start in starts for offset in range(13)
        }
        clean_text = text and " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), clean_text, longest_repeat


@pytest.mark.parametrize("first_words", [2, 7])
def test_substring_dedup_matches_brute_force(frame, monkeypatch, first_words):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 6_000)
    rng = random.Random(0)
    source_words = generate_text(0, 300).split()

    def concat_random_passages():
        starts = (rng.randrange(260) for _ in range(rng.randint(1, 4)))
        return rng.choice([" ", "\n ", "\t"]).join(
            w
            for start in starts
            for w in source_words[start : start + rng.randint(5, 40)]
        )

    rows = [
        (rng.randrange(-20, 60), concat_random_passages()) for _ in range(70)
    ] + make_edge_case_rows()
    rows += [
        (None, rows[0][1]),
        (70, "go " * 40),
        (71, "go " * 12),
        (72, "go " * 13),
        (73, "Go " * 13),
    ]
    docs_df = frame(DOCS_SCHEMA, rows).repartition(3)
    cleaned_df = remove_repeated_passages(
        docs_df, first_words=first_words, keep_layout=False
    )
    assert to_multiset(
        cleaned_df, "doc_id", "n_words", "n_removed", "clean_text", "longest_repeat"
    ) == to_multiset(brute_force_substring_dedup(rows))


def test_preserves_whitespace_in_long_document(frame):
    passage = generate_text(1, 30)
    unique_text = generate_text(2, 100_000)
    rows = [(1, passage), (2, f" {unique_text}\n\n{passage} The\tend\n"), (3, None)]
    cleaned_df = remove_repeated_passages(frame(DOCS_SCHEMA, rows), max_words=13)
    assert to_multiset(cleaned_df, "clean_text", "longest_repeat") == to_multiset(
        [(passage, 0), (f" {unique_text}\n\nThe\tend\n", 13), (None, 0)]
    )


def test_handles_empty_input_and_preserves_extra_columns(frame):
    assert remove_repeated_passages(frame(DOCS_SCHEMA, [])).collect() == []
    assert_preserves_extra_columns(
        remove_repeated_passages, frame(DOCS_SCHEMA, make_edge_case_rows()), "n_words"
    )


def test_deduplicate_passages_job_matches_brute_force(spark, small):
    rows = [
        tuple(row)
        for row in spark.read.parquet(f"{small}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ]
    expected = (
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest(), row[4])
        for row in brute_force_substring_dedup(rows)
    )
    assert to_multiset(jobs.deduplicate_passages(spark, small), "*") == to_multiset(
        expected
    )
