from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from wattshape.llm import jobs, ragged, recurrent
from wattshape.llm.lm_scoring import TrainingConfig, score_documents
from wattshape.llm.recurrent import END, RecurrentNetwork

TINY_NETWORK = RecurrentNetwork(embedding=3, hidden=4, classes=3, class_size=2)
SHORT_TRAINING_CONFIG = TrainingConfig(stages=2, shard_tokens=1000, updates=4)


def make_random_weights():
    return np.random.default_rng(0).normal(
        0, 0.7, len(TINY_NETWORK.initial(np.ones(TINY_NETWORK.symbols)))
    )


def compute_log_likelihoods(weights, sequences):
    offsets = ragged.lengths_to_offsets(list(map(len, sequences)))
    return TINY_NETWORK.log_likelihoods(
        weights, np.concatenate(sequences).astype(np.uint16), offsets
    )


def test_backpropagation_matches_finite_differences():
    weights = make_random_weights()
    targets = np.array([[1, 4, END, 5, 2], [3, 3, 2, 1, 1]]).T
    inputs = np.vstack([[END, END], targets[:-1]])
    loss_mask = np.arange(10).reshape(5, 2) < 9
    gradient, _ = TINY_NETWORK.gradient(
        weights, inputs, targets, loss_mask, np.ones((TINY_NETWORK.hidden, 2))
    )

    def loss(perturbed_weights):
        return -compute_log_likelihoods(
            perturbed_weights, [[1, 4, END], [5, 2], [3, 3, 2, 1]]
        ).sum()

    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_next_token_probabilities_sum_to_one():
    prefix_log_prob, *extended_log_probs = compute_log_likelihoods(
        make_random_weights(),
        [[2, 5], *([2, 5, symbol] for symbol in range(TINY_NETWORK.symbols))],
    )
    assert np.exp(extended_log_probs - prefix_log_prob).sum() == pytest.approx(1)


def test_hidden_state_is_preserved_across_windows(monkeypatch):
    sequences = [
        np.random.default_rng(length).integers(1, TINY_NETWORK.symbols, length)
        for length in (300, 1, 41, 41)
    ]
    expected = compute_log_likelihoods(make_random_weights(), sequences)
    monkeypatch.setattr(recurrent, "_TOKENS_AT_ONCE", 7)
    assert compute_log_likelihoods(make_random_weights(), sequences) == pytest.approx(
        expected
    )


def test_counts_match_brute_force_and_scores_are_independent_of_partitioning_and_broadcast(
    frame,
):
    rows = (
        [(i, generate_text(i, 200).title()) for i in range(30)]
        + [(31, generate_text(31, 12_000))]
        + make_edge_case_rows()
    )
    tokenized_docs = [[*words_of(lowercase_ascii(text)), None] for _, text in rows]
    counts = Counter(
        token
        for row, doc in zip(rows, tokenized_docs)
        if row[0] is not None and row[0] % 3
        for token in doc
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sorted(
        (
            len(doc),
            sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in doc),
            sum(t in counts for t in doc),
        )
        for doc in tokenized_docs
    )
    docs = frame(DOCS_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in (*CONFLICTING_COLUMN_NAMES, "training", "score")}
    )
    scores = []
    for df, broadcast_words in ((docs, 100_000), (docs.repartition(5), 0)):
        scored = score_documents(
            df,
            F.col("doc_id") % 3 != 0,
            schedule=SHORT_TRAINING_CONFIG,
            broadcast_words=broadcast_words,
        )
        actual = sorted(
            scored.select(
                "n_tokens", "base_score", "n_known", "train_tokens", "score"
            ).collect()
        )
        assert np.array(actual)[:, :3] == pytest.approx(np.array(expected), rel=1e-12)
        assert {row.train_tokens for row in actual} == {counts.total()}
        scores.append(sorted(row.score for row in actual))
    assert scores[0] == pytest.approx(scores[1], rel=1e-5) and max(scores[0]) < 0


def test_handles_empty_input_and_empty_training_set(frame):
    assert (
        score_documents(
            frame(DOCS_SCHEMA, []), F.lit(True), schedule=SHORT_TRAINING_CONFIG
        ).collect()
        == []
    )
    row = score_documents(
        frame(DOCS_SCHEMA, [(1, "a b")]), F.lit(False), schedule=SHORT_TRAINING_CONFIG
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        pytest.approx(0),
    )
    assert row.perplexity == pytest.approx(RecurrentNetwork().symbols, rel=1e-4)


def test_rnn_outperforms_unigram_baseline_on_held_out_documents(spark, small):
    held_out = jobs.score_fluency(spark, small).where("held_out")
    assert (
        held_out.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0] > 0.05
    )
