from __future__ import annotations

import csv
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support import (
    make_daily_readings,
    read_exported_text,
    get_test_data_dir,
    query_duckdb,
    to_sorted_rows,
    write_tables,
)
from wattshape.learning import kmeans
from wattshape.operators.profiles import DAILY_LOAD_COLUMNS, SLOT_COLUMNS
from wattshape.plans import clustering, groups, groups_sql, profiles_sql
from wattshape.sources.workspace import Workspace

DAY = date(2018, 7, 9)


def query_profiles(data_dir: str, sql: str = profiles_sql.DAY_PROFILES) -> np.ndarray:
    return np.array(query_duckdb(data_dir, sql)["profile"].to_pylist())


def compute_squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - np.array(centers)[None]) ** 2).sum(axis=2)


def run_reference_lloyd(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    while True:
        labels = compute_squared_distances(points, centers).argmin(axis=1)
        new_centers = np.array(
            [
                points[labels == g].mean(axis=0) if g in labels else c
                for g, c in enumerate(centers)
            ]
        )
        if np.array_equal(new_centers, centers):
            return centers
        centers = new_centers


def write_constant_load_days(data_dir, levels: list[float], **tables) -> str:
    rows = [
        row
        for user_id, watts in enumerate(levels)
        for row in make_daily_readings(user_id, DAY, watts)
    ]
    return write_tables(data_dir, meter_readings=rows, **tables)


@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
def test_training_cost_is_comparable_to_best_random_restart(
    spark, request, out, tables
):
    data_dir = (
        request.getfixturevalue(tables)
        if tables == "awkward"
        else get_test_data_dir(tables)
    )
    clusters = sorted(clustering.train_cluster_model(spark, data_dir, out).collect())
    day_profiles = query_profiles(data_dir)
    centers = np.array([cluster.center for cluster in clusters])
    labels = compute_squared_distances(day_profiles, centers).argmin(axis=1)
    costs = compute_squared_distances(day_profiles, centers).min(axis=1)
    weekday_labels = compute_squared_distances(
        query_profiles(data_dir, profiles_sql.WEEKDAY_PROFILES), centers
    ).argmin(axis=1)
    assert [cluster.group_id for cluster in clusters] == [0, 1, 2]
    assert np.array_equal(centers, centers.round(2)) and list(
        centers.sum(axis=1)
    ) == sorted(centers.sum(axis=1))
    for group_id, center, day_count, cost, member_count in clusters:
        assert center == pytest.approx(
            day_profiles[labels == group_id].mean(axis=0), rel=0.01
        )
        assert (day_count, member_count) == (
            (labels == group_id).sum(),
            (weekday_labels == group_id).sum(),
        )
        assert cost == pytest.approx(costs[labels == group_id].sum())

    rng = np.random.default_rng(1)
    restarts = (
        run_reference_lloyd(day_profiles, rng.choice(day_profiles, 3, replace=False))
        for _ in range(25)
    )
    assert costs.sum() <= 1.01 * min(
        compute_squared_distances(day_profiles, restart_centers).min(axis=1).sum()
        for restart_centers in restarts
    )
    for name, expected_count in [
        ("group_centers", 3),
        ("day_groups", len(day_profiles)),
        ("user_groups", len(weekday_labels)),
    ]:
        assert (
            Workspace(spark, out)
            .table(name)
            .read()
            .where("reporttime IS NOT NULL")
            .count()
            == expected_count
        )


def test_training_is_deterministic_and_updates_latest_model(spark, small, out):
    first_run, second_run = (
        to_sorted_rows(
            clustering.train_cluster_model(spark, small, out, k=5).drop("cost")
        )
        for _ in range(2)
    )
    assert first_run == second_run
    workspace = Workspace(spark, out)
    assert [
        row[0] for row in to_sorted_rows(workspace.table("cluster_models").read())
    ] == [11, 12]
    assignments = to_sorted_rows(
        workspace.table("user_groups").read().drop("reporttime")
    )
    assert (
        to_sorted_rows(groups.refresh_group_relation(spark, small, out)) == assignments
    )


def test_reports_and_exports_use_newly_trained_model(spark, small, out):
    clusters = sorted(
        clustering.train_cluster_model(spark, small, out, k=5, csv=True).collect()
    )
    assert to_sorted_rows(
        groups.group_sizes(spark, small, out).select("group_id", "day_count")
    ) == [(row.group_id, row.day_count) for row in clusters]
    assert (
        clustering.center_curves(spark, small, out)
        .where("model_name = 'km_model'")
        .count()
        == 5 * 96
    )
    workspace = Workspace(spark, out)
    for name, curve_column in [
        ("group_centers", "center"),
        ("day_groups", "profile"),
        ("weekday_profiles", "profile"),
    ]:
        parts = read_exported_text(workspace.export(name).current().folder)
        records = [
            record for part in parts for record in csv.DictReader(part.splitlines())
        ]
        exported_curves = [
            [float(record[slot]) for slot in SLOT_COLUMNS] for record in records
        ]
        assert sorted(exported_curves) == sorted(
            row[curve_column] for row in workspace.table(name).read().collect()
        )


def test_wide_exports_round_trip(spark, awkward):
    actual = {
        (row.export_name, row.row_key): row[2:]
        for row in groups.export_cluster_results(spark, awkward).collect()
    }
    latest_centers_sql = "SELECT arg_max(centers, reporttime) FROM cluster_models WHERE model_name = 'km_model'"
    centers = np.round(
        query_duckdb(awkward, latest_centers_sql)[0][0].as_py(), 2
    ).tolist()
    expected = {
        ("centers", str(i)): (i, center, None, None, None)
        for i, center in enumerate(centers)
    }
    for day in query_duckdb(awkward, groups_sql.ASSIGNED_DAYS).to_pylist():
        expected["labelled_days", day["uuid"]] = (
            day["group_id"],
            day["profile"],
            *map(day.get, DAILY_LOAD_COLUMNS),
        )
    for row in query_duckdb(awkward, profiles_sql.WEEKDAY_PROFILES).to_pylist():
        loads = (row[f"avg_{load_column}"] for load_column in DAILY_LOAD_COLUMNS)
        expected["weekday_profiles", f"{row['user_id']}_{row['week_id']}"] = (
            None,
            row["profile"],
            *loads,
        )
    assert actual == expected


def test_k_selection_refines_every_initialization(spark, small, monkeypatch):
    points = query_profiles(small)
    degenerate_centers = np.vstack([points.mean(axis=0), np.full(96, 1e6)])
    monkeypatch.setattr(
        kmeans, "starting_centers", lambda *_: [degenerate_centers, points[:2]]
    )
    (row,) = clustering.choose_cluster_count(spark, small, candidates=[2]).collect()
    assert (
        row.cost
        < 0.95 * compute_squared_distances(points, degenerate_centers[:1]).sum()
    )


def test_training_requires_at_least_k_distinct_profiles(spark, tmp_path):
    with pytest.raises(
        ValueError, match="at least 3 different profiles, but there are 2"
    ):
        clustering.train_cluster_model(
            spark, write_constant_load_days(tmp_path / "two", [1.0, 1.0, 2.0, 2.0])
        )
    clusters_df = clustering.train_cluster_model(
        spark,
        write_constant_load_days(tmp_path / "three", [9_000.0, 9_000.01, 9_000.0, 0.0]),
    )
    assert [
        (row.center[0], row.day_count) for row in sorted(clusters_df.collect())
    ] == [(0, 1), (9_000, 2), (9_000.01, 1)]


def test_k_selection_matches_pairwise_silhouette(spark, awkward, out):
    day_profiles = query_profiles(awkward)
    pairwise_distances = compute_squared_distances(day_profiles, day_profiles)

    def compute_silhouette(i: int, labels: np.ndarray) -> float:
        same_cluster = labels == labels[i]
        if same_cluster.sum() == 1:
            return 0.0
        intra_distance = pairwise_distances[i, same_cluster].sum() / (
            same_cluster.sum() - 1
        )
        inter_distance = min(
            pairwise_distances[i, labels == other_label].mean()
            for other_label in set(labels) - {labels[i]}
        )
        return (inter_distance - intra_distance) / max(inter_distance, intra_distance)

    report = sorted(clustering.choose_cluster_count(spark, awkward, out).collect())
    assert [(row.k, len(row.centers)) for row in report] == [
        (k, k) for k in range(2, 9)
    ]
    for row in report:
        labels = compute_squared_distances(day_profiles, row.centers).argmin(axis=1)
        assert row.cost == pytest.approx(
            compute_squared_distances(day_profiles, row.centers).min(axis=1).sum()
        )
        assert row.silhouette == pytest.approx(
            np.mean([compute_silhouette(i, labels) for i in range(len(day_profiles))])
        )
        for group_id, center in enumerate(row.centers):
            assert center == pytest.approx(
                day_profiles[labels == group_id].mean(axis=0), rel=0.02
            )
    (chosen,) = [row for row in report if row.chosen]
    assert chosen == max(report, key=lambda row: (row.silhouette, -row.k))
    assert Workspace(spark, out).document("cluster_count").load() == {"k": chosen.k}


@pytest.mark.parametrize(
    ("levels", "counts"), [([], []), ([4.0, 4.0], []), ([1.0, 1.0, 2.0, 9.0], [2, 3])]
)
def test_k_selection_skips_k_above_distinct_profile_count(
    spark, tmp_path, levels, counts
):
    assert [
        row.k
        for row in clustering.choose_cluster_count(
            spark, write_constant_load_days(tmp_path, levels)
        ).collect()
    ] == counts


def test_refit_matches_reference_lloyd_from_stored_centers(spark, awkward, out):
    latest_centers_sql = "SELECT arg_max(centers, reporttime) FROM cluster_models WHERE model_name = 'km_model'"
    day_profiles = query_profiles(awkward)
    expected = run_reference_lloyd(
        day_profiles, np.array(query_duckdb(awkward, latest_centers_sql)[0][0].as_py())
    )
    refitted = sorted(clustering.refit_cluster_model(spark, awkward, out).collect())
    assert np.array([row.center for row in refitted]) == pytest.approx(
        expected, rel=1e-12
    )
    assert [row.day_count for row in refitted] == list(
        np.bincount(compute_squared_distances(day_profiles, expected).argmin(axis=1))
    )
    versions_df = clustering.center_statistics(spark, awkward, out).where(
        "model_name = 'km_model' AND group_id = 0"
    )
    assert versions_df.count() == 5


def test_refit_breaks_ties_by_lowest_group_id_and_keeps_empty_clusters(spark, tmp_path):
    model = (
        1,
        "km_model",
        datetime(2018, 1, 1),
        [[watts] * 96 for watts in (30.0, 10.0, 500.0)],
    )
    older_model = (2, "km_model", model[2] - timedelta(1), [[0.0] * 96] * 2)
    refitted_df = clustering.refit_cluster_model(
        spark,
        write_constant_load_days(tmp_path, [20.0], cluster_models=[model, older_model]),
    )
    assert [
        (row.center[0], row.day_count) for row in sorted(refitted_df.collect())
    ] == [(20, 1), (10, 0), (500, 0)]


@pytest.mark.parametrize(
    "job",
    [clustering.refit_cluster_model, groups.refresh_group_relation, groups.label_days],
)
def test_unknown_model_name_raises_lookup_error(spark, small, job):
    with pytest.raises(LookupError, match="'KM_MODEL'"):
        job(spark, small, model_name="KM_MODEL")


def test_group_relation_merge_recovers_from_interruption_and_is_idempotent(
    spark, small, out, stop_before_commit
):
    stop_before_commit("group_relation", after=1)
    with pytest.raises(InterruptedError):
        groups.merge_group_relation(spark, small, out)
    first_run, second_run = (
        to_sorted_rows(groups.merge_group_relation(spark, small, out)) for _ in range(2)
    )
    assert first_run == to_sorted_rows(groups.merge_group_relation(spark, small))
    assert [row[:3] for row in second_run] == [row[:3] for row in first_run]
    assert {row[-1] for row in second_run} == {"kept", "confirmed"}
