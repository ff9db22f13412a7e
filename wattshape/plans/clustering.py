"""Jobs that cluster daily load profiles and report on the stored cluster models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.learning import kmeans
from wattshape.operators import groups, profiles
from wattshape.plans.profiles import export_wide, load_days
from wattshape.session import run_concurrently, local_frame, materialize
from wattshape.sources import schemas
from wattshape.sources.json_files import export_json
from wattshape.sources.tables import load_cluster_models
from wattshape.sources.workspace import Workspace

# A k-means run has converged when no centre value would change by more than this relative tolerance.
_TRAINING_TOLERANCE = 0.001
_SELECTION_TOLERANCE = 0.01


def train_cluster_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_table: str | None = None,
    k: int = 3,
    model_name: str = groups.DEFAULT_MODEL,
    starts: int = 25,
    max_iterations: int = kmeans.MAX_ITERATIONS,
    seed: int = 0,
    csv: bool = False,
) -> DataFrame:
    """Fit ``k`` clusters to all daily profiles and return each centre with its day count, cost and member count.

    Members are weekday profiles, and groups are numbered by ascending daily energy. Stores a new model version and
    writes ``group_centers``, ``day_groups``, ``weekday_profiles`` and ``user_groups``, each with the run timestamp.
    If ``csv`` is set, these four tables are also exported, with one column per slot.
    """
    if not 1 <= k <= groups.MAX_GROUPS:
        raise ValueError(f"k must lie between 1 and {groups.MAX_GROUPS}")
    workspace = Workspace(spark, out_dir)
    daily_profiles = materialize(load_days(spark, data_dir, day_table))
    with kmeans.profile_blocks(daily_profiles, seed) as blocks:
        init_centers = kmeans.starting_centers(
            kmeans.build_coreset(blocks, k), k, starts, seed
        )
        best = min(
            kmeans.run_lloyd(blocks, init_centers, _TRAINING_TOLERANCE, max_iterations),
            key=lambda c: c.costs.sum(),
        )
    centers = best.centers[np.argsort(best.centers.sum(axis=1))].round(2)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        stored_df = workspace.table(name).replace(workspace.stamped(df))
        if csv:
            export_wide(stored_df, workspace, name)
        return stored_df

    def write_weekday_tables() -> DataFrame:
        weekday_profiles = write_table(
            "weekday_profiles", profiles.weekday_means(daily_profiles)
        )
        return write_table(
            "user_groups", groups.assign_weekday_groups(weekday_profiles, centers)
        )

    centers_df = local_frame(
        spark, enumerate(centers.tolist()), "group_id int, center array<double>"
    )
    day_groups, user_groups, _ = run_concurrently(
        spark,
        partial(
            write_table,
            "day_groups",
            groups.assign_nearest_center(daily_profiles, centers),
        ),
        write_weekday_tables,
        partial(write_table, "group_centers", centers_df),
    )
    _store_version(data_dir, workspace, model_name, centers)
    metrics = day_groups.groupBy("group_id").agg(
        F.count("*").alias("day_count"), F.sum("squared_distance").alias("cost")
    )
    member_counts = user_groups.groupBy("group_id").agg(
        F.count("*").alias("member_count")
    )
    return (
        centers_df.join(metrics, "group_id", "left")
        .join(member_counts, "group_id", "left")
        .fillna(0)
    )


def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_table: str | None = None,
    candidates: Sequence[int] = range(2, 9),
    starts: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster all daily profiles for each candidate ``k`` and flag the one with the highest silhouette score.

    The chosen ``k`` is saved to the ``cluster_count`` document. All k-means runs share the same passes over the data.
    """
    with kmeans.profile_blocks(
        materialize(load_days(spark, data_dir, day_table).select("profile")), seed
    ) as blocks:
        coreset = kmeans.build_coreset(blocks, max(candidates))
        k_values = sorted(k for k in set(candidates) if k <= len(coreset.points))
        init_centers = [
            centers
            for k in k_values
            for centers in kmeans.starting_centers(coreset, k, starts, seed)
        ]
        runs = kmeans.run_lloyd(blocks, init_centers, _SELECTION_TOLERANCE)
        best_runs = [
            min(
                (run for run in runs if len(run.centers) == k),
                key=lambda c: c.costs.sum(),
            )
            for k in k_values
        ]
        scores = kmeans.compute_silhouette_scores(
            blocks, [clustering.centers for clustering in best_runs]
        )
    best_k = k_values[int(np.argmax(scores))] if k_values else None
    Workspace(spark, out_dir).document("cluster_count").save({"k": best_k})
    rows = [
        (k, clustering.centers.tolist(), clustering.costs.sum(), score, k == best_k)
        for k, clustering, score in zip(k_values, best_runs, scores, strict=True)
    ]
    schema = "k int, centers array<array<double>>, cost double, silhouette double, chosen boolean"
    return local_frame(spark, rows, schema)


def refit_cluster_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_table: str | None = None,
    model_name: str = groups.DEFAULT_MODEL,
    max_iterations: int = kmeans.MAX_ITERATIONS,
) -> DataFrame:
    """Refit a model on the current daily profiles, warm-starting from its latest centres, and store a new version.

    Group IDs are preserved, so labels from before and after the refit stay comparable.
    """
    workspace = Workspace(spark, out_dir)
    latest_centers = groups.require_latest_centers(
        load_cluster_models(data_dir, workspace), model_name
    )
    with kmeans.profile_blocks(
        materialize(load_days(spark, data_dir, day_table).select("profile"))
    ) as blocks:
        (fitted,) = kmeans.run_lloyd(blocks, [latest_centers], 0.0, max_iterations)
    _store_version(data_dir, workspace, model_name, fitted.centers)
    rows = [
        (group_id, center.tolist(), int(fitted.counts[group_id]))
        for group_id, center in enumerate(fitted.centers)
    ]
    return local_frame(
        spark, rows, "group_id int, center array<double>, day_count bigint"
    )


def center_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for each centre of every stored model version and export them as JSON."""
    workspace = Workspace(spark, out_dir)
    statistics = groups.compute_center_statistics(
        load_cluster_models(data_dir, workspace)
    )
    export_json(statistics, workspace.export("center_statistics"))
    return statistics


def center_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the load curves of the latest version of each model, one row per point, for plotting."""
    return groups.get_latest_center_curves(
        load_cluster_models(data_dir, Workspace(spark, out_dir))
    )


def _store_version(
    data_dir: str, workspace: Workspace, model_name: str, centers: np.ndarray
) -> None:
    last_id = (
        load_cluster_models(data_dir, workspace)
        .agg(F.max("cluster_model_id"))
        .first()[0]
        or 0
    )
    version = (last_id + 1, model_name, workspace.run_time, centers.tolist())
    workspace.table("cluster_models").append(
        local_frame(workspace.spark, [version], schemas.TABLES["cluster_models"])
    )
