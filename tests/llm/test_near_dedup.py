from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_preserves_extra_columns,
    to_multiset,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from wattshape.llm import jobs, near_dedup, tally
from wattshape.llm.components import connected_components
from wattshape.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from wattshape.llm.weighted_minhash import WeightedMinHashSampler


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(rows):
    """Compute near-duplicate clusters from all-pairs weighted Jaccard similarity."""
    distinct = sorted(
        {row for row in rows if row[1] is not None},
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    tokenized_docs = [words_of(lowercase_ascii(text)) for _, text in distinct]
    term_freqs = [
        Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
        for words in tokenized_docs
    ]
    doc_freq = Counter(shingle for tf in term_freqs for shingle in tf)
    base = len(distinct) + 1
    vectors = [
        Counter({key: n * (2 - math.log(doc_freq[key], base)) for key, n in tf.items()})
        for tf in term_freqs
    ]
    edges = [
        (src, dst)
        for (src, left), (dst, right) in itertools.combinations(enumerate(vectors), 2)
        if left.keys() & right.keys()
        and (left & right).total() >= 0.8 * (left | right).total()
    ]
    representatives = {
        distinct[i]: distinct[root]
        for i, root in brute_force_components(range(len(distinct)), edges).items()
    }
    return to_multiset(
        (row[0], representatives.get(row, row)[0], representatives.get(row, row) != row)
        for row in rows
    )


def families():
    """Generate near duplicates by repeated copying and mutation, so similarities straddle the threshold."""
    rng, texts = random.Random(0), []
    for seed in range(4):
        variants = [generate_text(seed, 100).split()]
        for variant_idx in range(40):
            words = list(rng.choice(variants))
            for edit_idx in range(rng.randint(0, 3)):
                words[rng.randrange(100)] = f"w{variant_idx}x{edit_idx}"
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("small_pieces", [False, True])
def test_clusters_match_brute_force(frame, monkeypatch, small_pieces):
    if small_pieces:
        monkeypatch.setattr(tally, "BLOCK_BYTES", 20_000)
        monkeypatch.setattr(near_dedup, "STAR_LOAD", 1_500)
        monkeypatch.setattr(near_dedup, "TILE_LOAD", 1_500)
    rows = [
        *families(),
        (800, "Two words"),
        (801, "two\nWORDS"),
        (802, "two"),
        (803, ""),
        *make_edge_case_rows(),
    ]
    rows.append((None, rows[0][1]))
    marked = mark_near_duplicates(frame(DOCS_SCHEMA, rows).repartition(3))
    assert to_multiset(
        marked, "doc_id", "class_id", "is_duplicate"
    ) == brute_force_near_dedup(rows)


def test_keeps_one_row_per_cluster_and_compares_long_texts_in_full(frame):
    prefix = generate_text(1, 30_000)
    rows = [
        (3, prefix),
        (2, f"{prefix} end"),
        (2, f"{prefix} end"),
        (4, f"{prefix} {generate_text(2, 20_000)}"),
        (5, None),
    ]
    assert to_multiset(
        drop_near_duplicates(frame(DOCS_SCHEMA, rows)), "*"
    ) == to_multiset(rows[2:])


def test_detects_near_duplicates_among_very_long_documents(frame):
    # Synthetic texts with no repeated words. Each pair shares a prefix, and each text has a unique suffix.
    n_words = 500_000
    similarities = (0.82, 0.83, 0.84, 0.85)
    rows = []
    shared_weight = 2 - math.log(2, 2 * len(similarities) + 1)
    for pair, similarity in enumerate(similarities):
        n_shared = round(n_words / (1 + shared_weight * (1 / similarity - 1) / 4))
        for doc_id in (2 * pair, 2 * pair + 1):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        f"{pair}s{i}" if i < n_shared else f"{doc_id}o{i}"
                        for i in range(n_words)
                    ),
                )
            )
    marked = mark_near_duplicates(frame(DOCS_SCHEMA, rows))
    assert to_multiset(marked, "doc_id", "class_id") == to_multiset(
        (doc_id, doc_id - doc_id % 2) for doc_id, _ in rows
    )


def test_minhash_samples_heavy_element_proportionally_in_large_set():
    size = 500_000
    sampler = WeightedMinHashSampler.of(600)
    elements = np.random.default_rng(0).integers(0, 1 << 64, size + 1, np.uint64)
    weights = np.append(np.ones(size), size / 9)
    changed = sampler.sample(elements, weights) != sampler.sample(
        elements[:-1], weights[:-1]
    )
    assert changed.mean() == pytest.approx(0.1, abs=0.04)


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    sampler = WeightedMinHashSampler.of(1500)
    elements = rng.integers(0, 1 << 63, 600).astype(np.uint64)
    for sigma in (0.2, 0.6, 2.0):
        weights_a = rng.lognormal(0, 1, 600)
        weights_b = weights_a * rng.lognormal(0, sigma, 600)
        collision_rate = np.mean(
            sampler.sample(elements, weights_a)
            == sampler.sample(elements[::-1], weights_b[::-1])
        )
        assert collision_rate == pytest.approx(
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum(),
            abs=0.04,
        )


def test_connected_components_on_long_path_and_random_edges(frame):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(40), 40)))
    edges += [(rng.randrange(40, 140), rng.randrange(40, 140)) for _ in range(60)] + [
        (7, 7),
        edges[0],
    ]
    expected = {
        node: root
        for node, root in brute_force_components(range(140), edges).items()
        if node != root
    }
    assert to_multiset(
        connected_components(frame("a bigint, b bigint", edges)), "node", "root"
    ) == to_multiset(expected.items())


def test_handles_empty_input_and_extra_columns(frame):
    assert mark_near_duplicates(frame(DOCS_SCHEMA, [])).collect() == []
    assert_preserves_extra_columns(
        mark_near_duplicates, frame(DOCS_SCHEMA, make_edge_case_rows()), "class_id"
    )


def test_report_matches_brute_force(spark, small):
    rows = [
        tuple(row)
        for row in spark.read.parquet(f"{small}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ]
    assert to_multiset(
        jobs.classify_near_duplicates(spark, small), "*"
    ) == brute_force_near_dedup(rows)
