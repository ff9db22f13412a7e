"""Tests that compare model fitting on small synthetic datasets with reference computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattshape.learning import blocks
from wattshape.learning.moments import (
    Projection,
    fit_linear_discriminant,
    compute_grouped_moments,
    merge_moments,
    with_predictions,
)
from wattshape.operators import metrics
from wattshape.operators.splits import seeded_hash


@pytest.fixture
def rings(frame):
    """Return three concentric rings that are not linearly separable, labeled 2, 5 and 8."""
    rng = np.random.default_rng(0)
    ring = np.arange(900) % 3
    angle = rng.uniform(0, 2 * np.pi, 900)
    points = np.column_stack([np.cos(angle), np.sin(angle)]) * (
        1 + 2 * ring[:, None]
    ) + rng.normal(0, 0.2, (900, 2))
    rows = [
        (i, points[i].tolist(), int(2 + 3 * ring[i]), i // 3 % 3 + 1)
        for i in range(900)
    ]
    df = frame(
        "id int, inputs array<double>, label int, fold_no int", rows
    ).repartition(3, "id")
    return df.withColumn("ticket", seeded_hash(["id"], 0))


def test_tree_reduce_preserves_partition_order(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    ids_df = spark.range(0, 110, numPartitions=11).where("id NOT BETWEEN 30 AND 59")
    result = blocks.reduce_blocks(
        ids_df, lambda block: block["id"], lambda a, b: np.concatenate([a, b])
    )
    assert list(result) == [*range(30), *range(60, 110)]
    assert blocks.reduce_blocks(ids_df.where("id < 0"), len) is None


def test_packed_blocks_are_recomputed_after_cache_is_cleared(spark):
    with blocks.packed(
        spark.range(1_000).selectExpr("array(double(id), 1D) AS v")
    ) as cached:
        before = blocks.reduce_blocks(cached, lambda block: block["v"].sum(axis=0))
        spark.catalog.clearCache()
        after = blocks.reduce_blocks(cached, lambda block: block["v"].sum(axis=0))
    assert list(after) == list(before) == [499_500, 1_000]


def test_pca_projection_matches_svd(frame):
    points = np.random.default_rng(0).normal(5, [1, 9, 0, 3], (200, 4))
    df = frame(
        "features array<double>, label int",
        [(row, i % 2) for i, row in enumerate(points.tolist())],
    )
    projection = Projection.principal(
        merge_moments(
            compute_grouped_moments(df.repartition(3), "features", ["label"]).values()
        ),
        2,
    )
    u, singular_values, _ = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    projected = projection.transform(df).collect()
    assert np.abs([row.components for row in projected]) == pytest.approx(
        np.abs(u * singular_values)[:, :2]
    )
    assert sum(row.residual for row in projected) == pytest.approx(
        (singular_values[2:] ** 2).sum()
    )
    reconstructed = (
        points.mean(axis=0)
        + np.array([row.components for row in projected]) @ projection.axes.T
    )
    assert ((reconstructed - points) ** 2).sum(axis=1) == pytest.approx(
        [row.residual for row in projected]
    )


def test_discriminant_uses_only_selected_features(frame):
    rng = np.random.default_rng(0)
    rows = [
        ([label + rng.normal(0, 0.1), rng.normal(), 1.0], label)
        for label in [3, 7] * 100
    ]
    df = frame("features array<double>, label int", rows)
    class_moments = {
        label: moments
        for (label,), moments in compute_grouped_moments(
            df, "features", ["label"]
        ).items()
    }
    predictions_df = with_predictions(
        df,
        [3, 7],
        [
            fit_linear_discriminant(class_moments, [0, 1, 2]),
            fit_linear_discriminant(class_moments, [1, 2]),
        ],
    )
    full_accuracy, ablated_accuracy = predictions_df.agg(
        *(metrics.fraction_where(F.expr(f"predictions[{i}] = label")) for i in (0, 1))
    ).first()
    assert full_accuracy == 1 and ablated_accuracy < 0.65


def test_macro_f1_uses_union_of_true_and_predicted_labels(frame):
    pairs_df = frame("truth int, predicted int", [(0, 0), (0, 0), (0, 9), (1, 0)])
    assert tuple(
        metrics.scores(pairs_df, "truth", "predicted").first()
    ) == pytest.approx((1 / 2, 2 / 9))
    assert tuple(metrics.scores(pairs_df.limit(0), "truth", "predicted").first()) == (
        None,
        None,
    )
