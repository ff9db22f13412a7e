"""Tests for training, storing, registering and evaluating the models that predict a household's group."""

from __future__ import annotations

import itertools
import json
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from tests.support import accuracy, macro_f1, query_duckdb, to_sorted_rows, write_tables
from wattshape.plans import feature_search, profiles_sql, registry, samples_sql
from wattshape.plans.estimation import (
    check_estimates_against_meters,
    estimate_load_profiles,
    estimate_with_classifier,
)
from wattshape.plans.households import refresh_training_inputs
from wattshape.sources import schemas
from wattshape.sources.tables import load_table
from wattshape.sources.workspace import Workspace


@pytest.fixture(scope="module")
def expected(small) -> dict[tuple, dict]:
    """Return the samples built by the reference SQL, keyed by household and date."""
    return {
        (row["user_id"], row["sample_date"]): row
        for row in query_duckdb(small, samples_sql.SAMPLES).to_pylist()
    }


def copy_tables_with_overrides(small: str, output_dir, **overrides: str) -> str:
    """Copy the small dataset, replacing each table named in `overrides` with the result of its SQL query."""
    tables = {
        name: query_duckdb(small, overrides.get(name, f"FROM {name}")).to_pylist()
        for name in schemas.TABLES
    }
    return write_tables(output_dir, **tables)


def key(row) -> tuple:
    return row.user_id, row.sample_date


def get_subset_column(expected: dict, subset: str, column: str) -> np.ndarray:
    return np.array(
        [sample[column] for sample in expected.values() if sample["subset"] == subset]
    )


def get_label_prediction_pairs(
    rows, subset: str | None = None, label_col: str = "label"
) -> list[tuple[int, int]]:
    return [
        (row[label_col], row.predicted)
        for row in rows
        if subset is None or row.subset == subset
    ]


def check_subsets(rows, expected: dict) -> None:
    train_keys = {
        sample_key
        for sample_key in expected
        if expected[sample_key]["subset"] == "train"
    }
    assert sorted(
        key(row) for row in rows if row.subset in ("fit", "validation")
    ) == sorted(train_keys)
    assert sum(row.subset == "validation" for row in rows) == math.ceil(
        len(train_keys) / 10
    )


def check_scores(rows, expected: dict) -> None:
    assert sorted(map(key, rows)) == sorted(
        sample_key
        for sample_key in expected
        if expected[sample_key]["subset"] == "test"
    )
    for row in rows:
        assert (row.accuracy, row.macro_f1) == pytest.approx(
            (
                accuracy(get_label_prediction_pairs(rows)),
                macro_f1(get_label_prediction_pairs(rows)),
            )
        )


def reference_discriminant_score(expected: dict, feature_indices: list[int]) -> float:
    """Fit a linear discriminant on the selected features with NumPy and return its macro F1 on the test set."""
    x, x_test = (
        get_subset_column(expected, subset, "features")[:, feature_indices]
        for subset in ("train", "test")
    )
    y = get_subset_column(expected, "train", "label")
    means = np.array([x[y == label].mean(axis=0) for label in range(4)])
    precision = np.linalg.inv(
        (x - means[y]).T @ (x - means[y]) / len(x) + 1e-6 * np.eye(len(feature_indices))
    )
    distances = [
        ((x_test - mean) @ precision * (x_test - mean)).sum(axis=1) for mean in means
    ]
    predicted = (np.array(distances).T - 2 * np.log(np.bincount(y))).argmin(axis=1)
    return macro_f1(
        list(zip(get_subset_column(expected, "test", "label"), predicted, strict=True))
    )


def test_feature_elimination_accepts_only_the_best_improvement(
    spark, small, expected, out
):
    baseline, *trials = sorted(
        feature_search.eliminate_features(spark, small, out).collect()
    )
    assert tuple(baseline) == (
        0,
        "",
        pytest.approx(reference_discriminant_score(expected, list(range(78)))),
        True,
    )
    best_score, dropped = baseline.score, set()
    for _, round_trials in itertools.groupby(trials, key=lambda row: row.round_no):
        round_trials = list(round_trials)
        assert {row.feature for row in round_trials} == set(
            schemas.HOUSEHOLD_FEATURES
        ) - dropped
        for row in round_trials:
            excluded = {
                schemas.HOUSEHOLD_FEATURES.index(name)
                for name in (*dropped, row.feature)
            }
            assert row.score == pytest.approx(
                reference_discriminant_score(
                    expected, sorted(set(range(78)) - excluded)
                )
            )
        best_trial = max(round_trials, key=lambda row: row.score)
        assert [row for row in round_trials if row.accepted] == (
            [best_trial] if best_trial.score > best_score else []
        )
        if best_trial.accepted:
            best_score, dropped = best_trial.score, dropped | {best_trial.feature}
    assert not best_trial.accepted
    reduced_df = Workspace(spark, out).table("reduced_households").read()
    assert set(schemas.HOUSEHOLD_FEATURES) - set(reduced_df.columns) == dropped


def test_estimates_cover_households_without_a_group(spark, small):
    weekday_labels = defaultdict(list)
    for sample in query_duckdb(small, samples_sql.HOUSEHOLD_DAYS).to_pylist():
        weekday_labels[sample["user_id"], sample["sample_date"].isoweekday()].append(
            sample["label"]
        )
    centers_sql = """SELECT arg_max(centers, reporttime) FROM cluster_models
                 WHERE model_name = 'km_model' AND reporttime <= (SELECT max(reporttime) FROM user_groups)"""
    centers = query_duckdb(small, centers_sql)[0][0].as_py()
    rows = estimate_load_profiles(spark, small).collect()
    assert {
        row[:2]: [row.known_group_id] * row.day_count for row in rows
    } == weekday_labels
    for row in rows:
        assert (row.profile, row.energy_kwh) == (
            centers[row.group_id],
            pytest.approx(sum(row.profile) / 4000),
        )
    labeled_pairs = [
        (row.known_group_id, row.group_id)
        for row in rows
        if row.known_group_id is not None
    ]
    assert len(labeled_pairs) < len(rows) and accuracy(labeled_pairs) >= 0.75


def test_estimates_are_evaluated_against_metered_weekday_profiles(spark, small, out):
    report = check_estimates_against_meters(spark, small, out).collect()
    metered = {
        row[:2]: row[3]
        for row in to_sorted_rows(query_duckdb(small, profiles_sql.WEEKDAY_PROFILES))
    }
    estimates = [
        row
        for row in load_table(spark, out, "estimated_profiles").collect()
        if row[:2] in metered
    ]
    assert (
        {row.group_id for row in report} == {row.group_id for row in estimates} != set()
    )
    for row in report:
        profile_pairs = [
            (est.profile, metered[est[:2]])
            for est in estimates
            if est.group_id == row.group_id
        ]
        predicted, actual = np.array(profile_pairs).transpose(1, 0, 2)
        predicted_kwh = predicted.sum(axis=1) / 4000
        actual_kwh = actual.sum(axis=1) / 4000
        errors = [
            np.abs(predicted_kwh - actual_kwh).mean(),
            np.abs(predicted - actual).mean(),
        ]
        assert row[1:] == pytest.approx(
            [len(profile_pairs), predicted_kwh[0], actual_kwh.mean(), *errors]
        )
