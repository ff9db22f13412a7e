"""Jobs that apply a saved clustering model to the readings without retraining it.

Each job uses the latest model version found in its inputs or in the ``out_dir`` workspace.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.functions.columns import named
from wattshape.operators import groups, metrics, profiles
from wattshape.operators.groups import DEFAULT_MODEL
from wattshape.operators.profiles import WEEKDAY_KEY
from wattshape.operators.readings import DAY_KEY
from wattshape.plans.profiles import build_day_profiles, export_wide, load_days
from wattshape.session import run_concurrently, local_frame, materialize
from wattshape.sources.csv_files import read_csv
from wattshape.sources.tables import load_cluster_models, load_table, load_tables
from wattshape.sources.workspace import Workspace


def refresh_group_relation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Assign each household a group per weekday from the raw readings, using the latest model version.

    Writes ``day_profiles``, ``weekday_profiles`` and ``user_groups`` (the assignments with the run timestamp).
    """
    workspace = Workspace(spark, out_dir)
    centers = groups.require_latest_centers(
        load_cluster_models(data_dir, workspace), model_name
    )
    day_profiles = build_day_profiles(spark, data_dir, workspace.root)
    weekday_profiles = workspace.table("weekday_profiles").replace(
        profiles.weekday_means(day_profiles)
    )
    assignments = workspace.stamped(
        groups.assign_weekday_groups(weekday_profiles, centers)
    )
    return workspace.table("user_groups").replace(assignments).drop("reporttime")


def merge_group_relation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Upsert new weekday group assignments into ``group_relation`` and return every row with its merge action.

    In a new workspace, the table is initialized from the latest records in ``user_groups``.
    """
    workspace = Workspace(spark, out_dir)
    centers = groups.require_latest_centers(
        load_cluster_models(data_dir, workspace), model_name
    )
    target = workspace.table("group_relation", WEEKDAY_KEY)
    unchanged_exprs = [
        *WEEKDAY_KEY,
        "group_id",
        "group_id AS previous_group_id",
        "'kept' AS merge_action",
    ]
    if not target.exists():
        target.replace(
            groups.get_latest_groups(
                load_table(spark, data_dir, "user_groups")
            ).selectExpr(*unchanged_exprs)
        )
    previous = target.read()
    merged = target.upsert(
        groups.diff_relations(
            previous, _compute_group_assignments(spark, data_dir, centers)
        )
    )
    return merged.unionByName(
        groups.join_relations(previous, merged, "left_anti").selectExpr(
            *unchanged_exprs
        )
    )


def label_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_table: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Assign each cleaned day to its nearest cluster center and write ``day_labels`` with the run timestamp."""
    workspace = Workspace(spark, out_dir)
    centers = groups.require_latest_centers(
        load_cluster_models(data_dir, workspace), model_name
    )
    labels = groups.assign_nearest_center(
        load_days(spark, data_dir, day_table), centers
    ).select(
        *DAY_KEY, "total_load", "group_id", F.sqrt("squared_distance").alias("distance")
    )
    return (
        workspace.table("day_labels")
        .replace(workspace.stamped(labels))
        .drop("reporttime")
    )


def export_cluster_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_table: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Export ``centers``, ``labelled_days`` and ``weekday_profiles`` as CSV with one column per time slot.

    Every exported row includes the run timestamp. Returns the union of the rows read back from all three exports.
    """
    workspace = Workspace(spark, out_dir)
    centers = _load_latest_centers(spark, data_dir, out_dir, model_name)
    days = materialize(
        load_days(spark, data_dir, day_table).withColumn(
            "uuid", F.expr(profiles.DAY_ID_SQL)
        )
    )
    centers_df = local_frame(
        spark,
        enumerate(centers.round(2).tolist()),
        "group_id int, profile array<double>",
    )

    def export_and_read(name: str, df: DataFrame, row_key_sql: str) -> DataFrame:
        path = export_wide(workspace.stamped(df), workspace, name)
        exported = read_csv(
            spark,
            [path],
            profiles.to_slot_columns(df).schema.toNullable().toDDL(),
            split=True,
        )
        profile = F.array(*map(named, profiles.SLOT_COLUMNS))
        keyed = exported.withColumns(
            {
                "export_name": F.lit(name),
                "row_key": F.expr(row_key_sql),
                "profile": profile,
            }
        )
        column_renames = {
            f"avg_{column}": column for column in profiles.DAILY_LOAD_COLUMNS
        }
        return keyed.drop(*profiles.SLOT_COLUMNS).withColumnsRenamed(column_renames)

    exports = run_concurrently(
        spark,
        partial(export_and_read, "centers", centers_df, "string(group_id)"),
        partial(
            export_and_read,
            "labelled_days",
            groups.assign_nearest_center(days, centers).drop("squared_distance"),
            "uuid",
        ),
        partial(
            export_and_read,
            "weekday_profiles",
            profiles.weekday_means(days),
            "concat(user_id, '_', week_id)",
        ),
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), exports)
    return combined.select(
        "export_name", "row_key", "group_id", "profile", *profiles.DAILY_LOAD_COLUMNS
    )


def group_sizes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_table: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Count the days, weekday profiles and households in each group, and compute its percentage of all days."""
    centers = _load_latest_centers(spark, data_dir, out_dir, model_name)
    return groups.compute_group_sizes(load_days(spark, data_dir, day_table), centers)


def flag_unusual_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_table: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Flag days as anomalous when they have a high mean squared error against their nearest cluster center."""
    centers = _load_latest_centers(spark, data_dir, out_dir, model_name)
    return groups.flag_anomalous_days(load_days(spark, data_dir, day_table), centers)


def group_energy_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_table: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Compute the error between the assigned centers' daily energy and the households' actual mean daily energy."""
    centers = _load_latest_centers(spark, data_dir, out_dir, model_name)
    return groups.compute_energy_error(load_days(spark, data_dir, day_table), centers)


def score_group_assignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Evaluate new weekday group assignments against the existing labels: F1 per group, accuracy and macro F1."""
    predictions = _compute_group_assignments(
        spark, data_dir, _load_latest_centers(spark, data_dir, out_dir, model_name)
    )
    labels = groups.get_latest_groups(
        load_table(spark, data_dir, "user_groups")
    ).withColumnRenamed("group_id", "truth")
    group_scores = metrics.group_scores(
        groups.join_relations(predictions, labels), "truth", "group_id"
    )
    return metrics.with_overall_aggregates(group_scores, **metrics.overall_scores())


def estimate_township_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Estimate each township's load curve per weekday from its households' groups and the saved cluster centers."""
    labels, sites = load_tables(spark, data_dir, "user_groups", "meter_sites")
    return groups.aggregate_township_loads(
        labels,
        sites,
        load_cluster_models(data_dir, Workspace(spark, out_dir)),
        model_name,
    )


def _load_latest_centers(
    spark: SparkSession, data_dir: str, out_dir: str | None, model_name: str
) -> np.ndarray:
    return groups.require_latest_centers(
        load_cluster_models(data_dir, Workspace(spark, out_dir)), model_name
    )


def _compute_group_assignments(
    spark: SparkSession, data_dir: str, centers: np.ndarray
) -> DataFrame:
    return groups.assign_weekday_groups(
        profiles.weekday_means(load_days(spark, data_dir)), centers
    )
