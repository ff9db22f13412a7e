"""K-means on the ``profile`` column, with multiple initializations sharing each pass or one run from given centers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wattshape.learning.blocks import Block, packed, reduce_blocks
from wattshape.operators.splits import seeded_hash
from wattshape.session import configured

MAX_ITERATIONS = 1_000

# Minimum number of distinct profiles requested in each of the two coreset sampling rounds.
_SEED_SAMPLE_SIZE = 256

# Bound task memory: a task holds one batch of cached blocks and a few (block rows x centers) matrices.
_BLOCK_ROWS, _BATCH_BYTES = 1_024, 4 << 20


class ClusteringResult(NamedTuple):
    """Cluster centers, with each cluster's profile count and sum of squared distances."""

    centers: np.ndarray
    counts: np.ndarray
    costs: np.ndarray


class Coreset(NamedTuple):
    """A few hundred weighted points summarizing all profiles. Smaller only if there are fewer distinct profiles."""

    points: np.ndarray
    weights: np.ndarray


@contextmanager
def profile_blocks(days: DataFrame, seed: int = 0) -> Iterator[DataFrame]:
    """Cache the profiles as blocks for use by the other functions in this module."""
    profiles = days.select("profile", seeded_hash(["profile"], seed).alias("ticket"))
    batch_size_override = configured(
        days.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(_BATCH_BYTES),
    )
    with batch_size_override, packed(profiles, most_rows=_BLOCK_ROWS) as blocks:
        yield blocks


def build_coreset(blocks: DataFrame, max_k: int) -> Coreset:
    """Build a weighted coreset for initialization, similar to k-means|| (Bahmani et al., 2012).

    The first sample is uniform. The second favors profiles far from the first, so that small, distant clusters are
    represented. Every profile is then merged into its nearest sampled point.
    """
    count = max(_SEED_SAMPLE_SIZE, 2 * max_k)
    uniform_sample = _sample_profiles(blocks, count, None)
    if uniform_sample is None:
        return Coreset(np.empty((0, 0)), np.empty(0))
    sampled_points = np.unique(
        np.vstack([uniform_sample, _sample_profiles(blocks, count, uniform_sample)]),
        axis=0,
    )
    counts, sums, _ = reduce_blocks(
        blocks, lambda block: _compute_cluster_totals(block["profile"], sampled_points)
    )
    return Coreset(sums[counts > 0] / counts[counts > 0, None], counts[counts > 0])


def starting_centers(
    coreset: Coreset, k: int, num_inits: int, seed: int
) -> list[np.ndarray]:
    """Return seeded k-means++ initializations refined on the coreset, deduplicated and sorted by ascending cost."""
    if len(coreset.points) < k:
        raise ValueError(
            f"{k} groups need at least {k} different profiles, but there are {len(coreset.points)}"
        )
    points, weights = coreset
    unique_inits = {}
    for init_index in range(num_inits):
        rng = np.random.default_rng([seed, k, init_index])
        centers, sampling_weights = points[:0], weights
        while len(centers) < k:
            centers = np.vstack(
                [
                    centers,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * _find_nearest_centers(points, centers)[1]
        for _ in range(MAX_ITERATIONS):
            counts, sums, costs = _compute_cluster_totals(points, centers, weights)
            centers, previous_centers = _update_centers(centers, counts, sums), centers
            if np.array_equal(centers, previous_centers):
                break
        centers = centers[np.argsort(centers.sum(axis=1))]
        unique_inits[centers.round(6).tobytes()] = (costs.sum(), init_index, centers)
    return [centers for _, _, centers in sorted(unique_inits.values())]


def run_lloyd(
    blocks: DataFrame,
    initial_centers: Sequence[np.ndarray],
    tolerance: float,
    max_iterations: int = MAX_ITERATIONS,
) -> list[ClusteringResult]:
    """Run Lloyd's algorithm on all profiles, sharing one pass per iteration across all unconverged runs.

    A run converges when no center coordinate would change by more than the relative ``tolerance``. The center of an
    empty cluster is left unchanged.
    """
    results = [
        ClusteringResult(centers, np.zeros(len(centers)), np.zeros(len(centers)))
        for centers in initial_centers
    ]
    unconverged = dict(enumerate(initial_centers))
    for _ in range(max_iterations + 1):
        if not unconverged:
            break
        current, unconverged = unconverged, {}
        for i, (counts, sums, costs) in _aggregate_cluster_totals(
            blocks, current
        ).items():
            results[i] = ClusteringResult(current[i], counts, costs)
            updated_centers = _update_centers(current[i], counts, sums)
            if not np.allclose(current[i], updated_centers, rtol=tolerance, atol=1e-9):
                unconverged[i] = updated_centers
    return results


def compute_silhouette_scores(
    blocks: DataFrame, candidates: Sequence[np.ndarray]
) -> list[float]:
    """Compute the mean silhouette score over all profiles for each set of centers, using squared Euclidean distance.

    The mean squared distance from a point to a cluster is its squared distance to the cluster mean plus the cluster
    variance, so pairwise distances are not needed. A profile in a singleton cluster scores 0.
    """
    cluster_stats = []
    for i, (counts, sums, costs) in sorted(
        _aggregate_cluster_totals(blocks, dict(enumerate(candidates))).items()
    ):
        means = _update_centers(candidates[i], counts, sums)
        variances = costs / np.maximum(counts, 1) - ((means - candidates[i]) ** 2).sum(
            axis=1
        )
        cluster_stats.append(
            (candidates[i], counts, means, np.where(counts > 0, variances, np.inf))
        )

    def score_block(
        points: np.ndarray,
        centers: np.ndarray,
        counts: np.ndarray,
        means: np.ndarray,
        variances: np.ndarray,
    ):
        rows = np.arange(len(points))
        labels = _find_nearest_centers(points, centers)[0]
        cluster_distances = _squared_distances(points, means) + variances
        intra_distances = (
            cluster_distances[rows, labels]
            * counts[labels]
            / np.maximum(counts[labels] - 1, 1)
        )
        cluster_distances[rows, labels] = np.inf
        inter_distances = cluster_distances.min(axis=1)
        is_valid = (counts[labels] > 1) & np.isfinite(inter_distances)
        return (
            (inter_distances - intra_distances)[is_valid]
            / np.maximum(inter_distances, intra_distances)[is_valid]
        ).sum() / counts.sum()

    return (
        reduce_blocks(
            blocks,
            lambda block: [
                score_block(block["profile"], *stats) for stats in cluster_stats
            ],
        )
        or []
    )


def _aggregate_cluster_totals(
    blocks: DataFrame, candidates: dict[int, np.ndarray]
) -> dict[int, Sequence[np.ndarray]]:
    def compute_block_totals(block: Block) -> dict:
        return {
            i: _compute_cluster_totals(block["profile"], centers)
            for i, centers in candidates.items()
        }

    return reduce_blocks(blocks, compute_block_totals) or {}


def _sample_profiles(
    blocks: DataFrame, count: int, centers: np.ndarray | None
) -> np.ndarray | None:
    """Sample distinct profiles, uniformly or weighted by squared distance to the nearest of ``centers`` if given."""

    def take_smallest_keys(
        keys: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.unique(keys, return_index=True)[1][:count]
        return keys[indices], points[indices]

    def sample_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
        if centers is None:
            return take_smallest_keys(block["ticket"], block["profile"])
        exponential_keys = -np.log((block["ticket"] % 2**32 + 0.5) / 2**32)
        return take_smallest_keys(
            exponential_keys
            / (_find_nearest_centers(block["profile"], centers)[1] + 1e-30),
            block["profile"],
        )

    sample = reduce_blocks(
        blocks,
        sample_block,
        lambda a, b: take_smallest_keys(
            np.hstack([a[0], b[0]]), np.vstack([a[1], b[1]])
        ),
    )
    return None if sample is None else sample[1]


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (
        np.einsum("ij,ij->i", points, points)[:, None]
        - 2 * (points @ centers.T)
        + (centers**2).sum(axis=1)
    )


def _find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and squared distance, which is exactly 0 if it equals the center."""
    labels = _squared_distances(points, centers).argmin(axis=1)
    offsets = points - centers[labels]
    return labels, np.einsum("ij,ij->i", offsets, offsets)


def _compute_cluster_totals(
    points: np.ndarray, centers: np.ndarray, weights: np.ndarray | float = 1.0
) -> tuple[np.ndarray, ...]:
    """Return each cluster's total weight, weighted sum of points and weighted sum of squared distances."""
    labels, distances = _find_nearest_centers(points, centers)
    membership = np.zeros((len(centers), len(points)))
    membership[labels, np.arange(len(points))] = weights
    return membership.sum(axis=1), membership @ points, membership @ distances


def _update_centers(
    centers: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    return np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)
