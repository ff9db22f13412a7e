from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_preserves_extra_columns,
    to_multiset,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import get_test_data_dir
from wattshape.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_quality_model,
    fit_platt_scaling,
)
from wattshape.sources.tables import load_tables

LABELS_SCHEMA = "doc_id bigint, quality int"
METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture
def untrained(frame):
    return fit_quality_model(frame(DOCS_SCHEMA, []), frame(LABELS_SCHEMA, []))


def test_metrics_match_brute_force(frame, untrained):
    repeated_text = generate_text(1, 9)
    rows = [
        (1, f"{repeated_text} {generate_text(2, 42)} {repeated_text}"),
        (2, f"{repeated_text} {generate_text(3, 41)}\n{repeated_text}"),
        (3, "<a> #1 é|\n\n \n \n<a> #1 é|\n<a> #1 é|\r\n<a> #1 é|"),
        (4, "go " * 9),
        (5, generate_text(4, 19)),
        (6, generate_text(4, 20)),
        (7, generate_text(5, 100_000)),
        *make_edge_case_rows(),
    ]
    assessed = assess_quality(frame(DOCS_SCHEMA, rows), untrained)
    assert to_multiset(assessed, *METRIC_COLUMNS) == to_multiset(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert assessed.where("kept = base_failed").isEmpty()


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark):
    docs, labels = load_tables(
        spark, get_test_data_dir("sf0.01"), "documents", "labels"
    )
    model = fit_quality_model(docs, labels.where("doc_id % 3 != 0"))
    rows = (
        assess_quality(docs, model)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert sum(not row.quality for row in rows) >= 5
    assert np.mean([row.kept == bool(row.quality) for row in rows]) >= 0.98
    assert np.mean([(row.quality_score - row.quality) ** 2 for row in rows]) < 0.02


def test_platt_scaling_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(0.5 * margins - 1)))
    assert fit_platt_scaling(margins, labels.astype(float)) == pytest.approx(
        (0.5, -1), abs=0.05
    )


def test_training_ignores_invalid_labels_and_respects_max_examples(frame):
    docs = frame(
        DOCS_SCHEMA,
        [(i, generate_text(i, 30)) for i in range(10)]
        + [(10, None), (3, generate_text(3, 30))],
    )
    labels = [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 0),
        (10, 0),
        (99, 0),
        (2, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert fit_quality_model(
        docs, frame(LABELS_SCHEMA, labels)
    ).intercept == pytest.approx(np.log(4))
    assert fit_quality_model(
        docs, frame(LABELS_SCHEMA, labels[6:]), max_examples=2
    ).intercept == pytest.approx(np.log(3))


def test_handles_empty_input_and_extra_columns(frame, untrained):
    docs = frame(DOCS_SCHEMA, make_edge_case_rows())
    assert assess_quality(frame(DOCS_SCHEMA, []), untrained).collect() == []
    assert to_multiset(drop_low_quality(docs, untrained), "*") == to_multiset(
        row for row in make_edge_case_rows() if len(words_of(row[1])) >= 20
    )
    assert_preserves_extra_columns(
        lambda df: assess_quality(df, untrained), docs, "kept"
    )
