from __future__ import annotations

import random

from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_preserves_extra_columns,
    to_multiset,
    make_edge_case_rows,
    words_of,
)
from tests.support import get_executed_plan
from wattshape.llm import jobs
from wattshape.llm.line_dedup import remove_repeated_lines


def brute_force_line_dedup(rows, window_size=3):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = [] if text is None else text.split("\n")
        nonblank, removed = [i for i, line in enumerate(lines) if words_of(line)], set()
        for indices in (
            nonblank[i : i + window_size]
            for i in range(len(nonblank) - window_size + 1)
        ):
            if (content := tuple(lines[i] for i in indices)) in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        clean_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (doc_id, len(lines), len(removed), clean_text)
    return to_multiset(results[row] for row in rows)


def test_matches_brute_force_on_heavily_duplicated_lines(frame):
    rng = random.Random(1)
    lines = ["a", "b", "c", "d", "A", "a ", "a\r", "", " "]
    rows = [
        (i, "\n".join(rng.choices(lines, k=rng.randint(1, 14)))) for i in range(80)
    ] + make_edge_case_rows()
    rows += [rows[5], (None, rows[7][1])]
    for window_size in (1, 3):
        cleaned = remove_repeated_lines(
            frame(DOCS_SCHEMA, rows).repartition(3), window_size
        )
        assert to_multiset(
            cleaned, "doc_id", "n_lines", "n_removed", "clean_text"
        ) == brute_force_line_dedup(rows, window_size)


def test_overlapping_windows_merge_into_spans(frame):
    docs = frame(
        DOCS_SCHEMA, [(2, "new\na\nb\n\nc\nd\nown\na\nb\nc"), (1, "a\nb\nc\nd")]
    )
    first, second = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert (first.removed_spans, first.clean_text) == ([], "a\nb\nc\nd")
    assert (list(map(tuple, second.removed_spans)), second.clean_text) == (
        [(1, 6), (7, 10)],
        "new\nown",
    )


def test_deduplicates_lines_across_documents_with_same_id(frame):
    cleaned = remove_repeated_lines(
        frame(DOCS_SCHEMA, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert to_multiset(cleaned, "n_removed") == to_multiset([(0,), (3,)])


def test_handles_long_document_with_many_duplicate_spans(frame):
    rows = [(1, "\n".join(f"a\nb\nc\n{i}" for i in range(30_000)))]
    cleaned = remove_repeated_lines(frame(DOCS_SCHEMA, rows))
    assert to_multiset(
        cleaned, "doc_id", "n_lines", "n_removed", "clean_text"
    ) == brute_force_line_dedup(rows)


def test_handles_empty_input_and_extra_columns(frame):
    assert remove_repeated_lines(frame(DOCS_SCHEMA, [])).collect() == []
    assert_preserves_extra_columns(
        remove_repeated_lines, frame(DOCS_SCHEMA, make_edge_case_rows()), "n_removed"
    )


def test_report_matches_brute_force_without_python_udfs(spark, small):
    rows = [
        tuple(row)
        for row in spark.read.parquet(f"{small}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ]
    report = jobs.deduplicate_lines(spark, small)
    assert to_multiset(
        report, "doc_id", "n_lines", "n_removed", "text"
    ) == brute_force_line_dedup(rows)
    assert not any(
        node in get_executed_plan(report) for node in ("Python", "Arrow", "Window")
    )
