from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_preserves_extra_columns,
    to_multiset,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, get_executed_plan, query_duckdb, write_table
from wattshape.llm import decontamination, jobs, jobs_sql
from wattshape.llm.decontamination import (
    WindowIndex,
    drop_contaminated,
    mark_contamination,
)
from wattshape.llm.words import ALPHANUMERIC, TextBuffer

BENCHMARK_SCHEMA = "item_id bigint, text string"
LONG = generate_text(1, 25).split()
OTHER = generate_text(2, 12).split()
BENCHMARK_ITEMS = [
    (10, " ".join(LONG)),
    (9, " ".join(LONG[5:17])),
    (9, " ".join(LONG[5:17])),
    (3, "Two, WORDS"),
    (None, " ".join(OTHER)),
    (4, None),
    (5, "?!"),
]
ROWS = [
    (1, f"Start: {'-'.join(LONG[3:20])}.\nEnd"),
    (2, " ".join(LONG[:9])),
    (3, " ".join(LONG[9:18])),
    (4, "two words, TWO_words and two"),
    (5, "words " + " ".join(OTHER)),
    (6, generate_text(6, 60_000) + " " + " ".join(LONG[15:])),
    *make_edge_case_rows(),
]


def brute_force_contamination(rows, items):
    def split_words(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[i : i + 10], set()).add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        spans = (
            (i, i + size)
            for size in set(map(len, ngram_index))
            for i in range(len(words) - size + 1)
        )
        matched_spans = [span for span in spans if words[slice(*span)] in ngram_index]
        matched_positions = {i for span in matched_spans for i in range(*span)}
        item_ids = {
            str(item_id)
            for span in matched_spans
            for item_id in ngram_index[words[slice(*span)]] - {None}
        }
        yield doc_id, len(words), len(matched_positions), sorted(item_ids), bool(
            matched_positions
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 200])
def test_matches_brute_force_with_single_or_chunked_broadcast(frame, broadcast_bytes):
    marked = mark_contamination(
        frame(DOCS_SCHEMA, ROWS),
        frame(BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        broadcast_bytes=broadcast_bytes,
    )
    assert to_multiset(
        marked, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == to_multiset(brute_force_contamination(ROWS, BENCHMARK_ITEMS))


def test_removes_only_contaminated_spans(frame):
    marked = mark_contamination(
        frame(DOCS_SCHEMA, ROWS), frame(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    rows = marked.collect()
    assert [row.clean_text for row in rows if row.doc_id in (1, 4)] == [
        "Start: End",
        "and two",
    ]
    assert all(row.clean_text == row.text for row in rows if not row.contaminated)
    assert "Exchange" not in get_executed_plan(marked)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, length: np.zeros_like(hashes[length - 1 :]),
    )
    index = WindowIndex.of([("1", "a b"), ("2", "c d"), ("3", "a b")], 10)
    match_mask, item_ids = index.find(
        TextBuffer.of(pa.array(["a c d", "a b b"])).words(ALPHANUMERIC)
    )
    assert match_mask.tolist() == [False, True, True, True, True, False]
    assert item_ids.to_pylist() == [["2"], ["1", "3"]]


def test_handles_empty_input_and_extra_columns(frame):
    docs = frame(DOCS_SCHEMA, ROWS[:5] + make_edge_case_rows())
    items = frame(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    assert mark_contamination(frame(DOCS_SCHEMA, []), items).collect() == []
    assert (
        drop_contaminated(docs, frame(BENCHMARK_SCHEMA, [])).collect() == docs.collect()
    )
    assert to_multiset(drop_contaminated(docs, items), "*") == to_multiset(
        ROWS[1:3] + make_edge_case_rows()
    )
    assert_preserves_extra_columns(
        lambda df: mark_contamination(df, items), docs, "n_hit"
    )


def test_report_matches_reference_sql(spark, small, tmp_path):
    write_table(
        tmp_path / "documents.parquet", DOCS_SCHEMA, ROWS[:5] + make_edge_case_rows()
    )
    write_table(tmp_path / "benchmark.parquet", BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    for data_dir in (small, str(tmp_path)):
        assert_same_rows(
            jobs.report_contamination(spark, data_dir),
            query_duckdb(data_dir, jobs_sql.CONTAMINATION),
        )
