from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_preserves_extra_columns,
    to_multiset,
    make_edge_case_rows,
)
from tests.support import get_test_data_dir
from wattshape.llm import jobs
from wattshape.llm.language_id import fit_language_id_model, identify_languages
from wattshape.sources.tables import load_table

EXAMPLES_SCHEMA = "text string, lang string"

# Synthetic syllables. The first three languages differ by only one syllable.
SYLLABLES = {
    "da": ("og", "det", "en", "kø"),
    "no": ("og", "det", "en", "kje"),
    "sv": ("og", "det", "en", "ckä"),
    "it": ("zi", "one", "lla", "gli"),
    "xx": ("жи", "ло", "ба", "ще"),
}


def generate_language_text(language, seed, n_words=30):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture
def examples(frame):
    rows = [
        (generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    return frame(
        EXAMPLES_SCHEMA,
        [*rows, *rows[:3], (None, "fr"), ("123", "fr"), ("unlabelled", None)],
    )


def test_distinguishes_similar_languages_within_family(frame, examples):
    model = fit_language_id_model(examples, max_examples=25)
    assert model.families == {
        "germanic": ["da", "no", "sv"],
        "romance": ["it"],
        "xx": ["xx"],
    }
    assert len(model.weights) == 3 + 3
    held_out = [
        (generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(100, 120)
    ]
    held_out.append(
        (
            generate_language_text("it", 0, 300)
            + " "
            + generate_language_text("sv", 0, 100_000),
            "sv",
        )
    )
    for row in identify_languages(frame(EXAMPLES_SCHEMA, held_out), model).collect():
        assert (
            row.lang_pred == row.lang
            and row.lang in model.families[row.family]
            and 0.5 < row.score <= 1
        )
    assert np.array_equal(
        fit_language_id_model(examples.repartition(5), max_examples=25).weights,
        model.weights,
    )


def test_texts_without_letters_are_undetermined(frame):
    docs = frame(
        DOCS_SCHEMA,
        [(1, None), (2, ""), (3, "12 + ½ = 😀"), (None, "語"), (None, "語")],
    )
    monolingual_model = fit_language_id_model(frame(EXAMPLES_SCHEMA, [("abc", "en")]))
    assert to_multiset(
        identify_languages(docs, monolingual_model), "lang_pred", "score"
    ) == to_multiset([("und", 0)] * 3 + [("en", 1)] * 2)


def test_handles_empty_input_and_extra_columns(frame):
    untrained = fit_language_id_model(frame(EXAMPLES_SCHEMA, []))
    docs = frame(DOCS_SCHEMA, make_edge_case_rows())
    assert set(
        to_multiset(identify_languages(docs, untrained), "lang_pred", "score")
    ) == {("und", 0)}
    assert identify_languages(frame(DOCS_SCHEMA, []), untrained).collect() == []
    assert_preserves_extra_columns(
        lambda df: identify_languages(df, untrained), docs, "score"
    )


def test_report_is_accurate_on_held_out_documents(spark):
    data_dir = get_test_data_dir("sf0.01")
    rows = (
        jobs.predict_languages(spark, data_dir)
        .join(load_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
