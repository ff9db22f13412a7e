"""Single-pass models fitted from means and covariances: PCA and linear discriminant analysis."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wattshape.learning.blocks import (
    Block,
    add,
    make_numpy_udf,
    map_vectors,
    reduce_blocks,
)


class Moments(NamedTuple):
    """The number of vectors, their sum and the sum of their outer products."""

    count: int
    total: np.ndarray
    products: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.total / self.count

    @property
    def covariance(self) -> np.ndarray:
        return self.products / self.count - np.outer(self.mean, self.mean)


def compute_grouped_moments(
    df: DataFrame, vector_col: str, group_cols: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute the moments of a vector column, grouped by a few integer label columns."""

    def compute_block_moments(block: Block) -> dict:
        keys, group_indices = np.unique(
            np.column_stack([block[name] for name in group_cols]),
            axis=0,
            return_inverse=True,
        )
        group_vectors = (
            block[vector_col][group_indices == i] for i in range(len(keys))
        )
        return {
            tuple(key): (len(x), x.sum(axis=0), x.T @ x)
            for key, x in zip(keys.tolist(), group_vectors, strict=True)
        }

    totals_by_group = (
        reduce_blocks(df.select(vector_col, *group_cols), compute_block_moments) or {}
    )
    return {key: Moments(*totals_by_group[key]) for key in sorted(totals_by_group)}


def merge_moments(partials: Iterable[Moments]) -> Moments:
    return Moments(*reduce(add, partials))


class Projection(NamedTuple):
    """A projection defined by a mean and orthonormal axes, one per column. Unlike Spark ML's PCA, it centers its input."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def principal(cls, moments: Moments, num_components: int) -> Projection:
        """Fit the top principal axes in descending variance order, each with its largest-magnitude entry positive."""
        if not 0 < num_components <= len(moments.total):
            raise ValueError(
                f"cannot take {num_components} components of {len(moments.total)} features"
            )
        axes = np.linalg.eigh(moments.covariance)[1][:, ::-1][:, :num_components]
        return cls(
            moments.mean,
            axes
            * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(num_components)]),
        )

    @classmethod
    def from_dict(cls, data: dict) -> Projection:
        return cls(np.array(data["mean"]), np.array(data["axes"]))

    def components(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) @ self.axes

    def residuals(self, features: np.ndarray) -> np.ndarray:
        """Return the squared reconstruction error of each row."""
        centered = features - self.mean
        return ((centered - centered @ self.axes @ self.axes.T) ** 2).sum(axis=1)

    def transform(self, samples: DataFrame) -> DataFrame:
        """Replace ``features`` with their ``components`` and the squared reconstruction error, ``residual``."""

        def project(features: np.ndarray) -> Block:
            return {
                "components": self.components(features),
                "residual": self.residuals(features),
            }

        return map_vectors(
            samples, "features", project, "components array<double>, residual double"
        )


def fit_linear_discriminant(
    class_moments: Mapping[int, Moments], feature_indices: Sequence[int]
) -> np.ndarray:
    """Fit linear discriminant weights using only ``feature_indices``: one column per class, with the intercept last.

    Any feature subset can be fitted from the same moments, which makes feature searches cheap.
    """
    feature_indices = list(feature_indices)
    num_rows = sum(moments.count for moments in class_moments.values())
    pooled_covariance = sum(
        moments.covariance * moments.count / num_rows
        for moments in class_moments.values()
    )
    means = np.column_stack(
        [moments.mean[feature_indices] for moments in class_moments.values()]
    )
    # Ridge regularization keeps the matrix invertible when features are constant or collinear.
    coefficients = np.linalg.solve(
        pooled_covariance[np.ix_(feature_indices, feature_indices)]
        + 1e-6 * np.eye(len(feature_indices)),
        means,
    )
    weights = np.zeros((len(pooled_covariance) + 1, len(class_moments)))
    weights[feature_indices] = coefficients
    weights[-1] = (
        np.log([moments.count / num_rows for moments in class_moments.values()])
        - (means * coefficients).sum(axis=0) / 2
    )
    return weights


def with_predictions(
    samples: DataFrame, labels: Sequence[int], classifiers: Sequence[np.ndarray]
) -> DataFrame:
    """Add ``predictions``: the label that each ``fit_linear_discriminant`` classifier predicts from ``features``."""
    weights = np.hstack(classifiers)
    class_labels = np.array(labels, dtype=np.int32)

    def predict(features: np.ndarray) -> np.ndarray:
        scores = features @ weights[:-1] + weights[-1]
        return class_labels[
            scores.reshape(len(features), -1, len(class_labels)).argmax(axis=2)
        ]

    return samples.withColumn(
        "predictions", make_numpy_udf(predict, "array<int>")("features")
    )
