"""Load-shape groups: assign profiles to a model's cluster centres and report on the resulting groups.

The centres are embedded in the query plan as a single literal, so assignment needs neither a join nor a shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshape.functions import vectors
from wattshape.functions.columns import collection_literal
from wattshape.operators.metrics import group_id_or_outlier, with_overall_aggregates
from wattshape.operators.profiles import (
    WATT_SLOTS_PER_KWH,
    WEEKDAY_KEY,
    energy_kwh,
    weekday_means,
)
from wattshape.operators.readings import DAY_KEY, SLOTS, SLOTS_PER_HOUR
from wattshape.session import collect_at_most, materialize

DEFAULT_MODEL = "km_model"
MAX_GROUPS = 1_000
MAX_MODEL_VERSIONS = 10_000


def find_latest_centers(models: DataFrame, model_name: str) -> np.ndarray | None:
    """Return the centres of a model's latest version, one row per group, or None if no version exists."""
    versions = models.where(F.col("model_name") == model_name)
    latest = (
        versions.orderBy(F.desc("reporttime"), F.desc("cluster_model_id"))
        .select("centers")
        .first()
    )
    if latest is None:
        return None
    if not 0 < len(latest.centers) <= MAX_GROUPS or any(
        len(center) != SLOTS for center in latest.centers
    ):
        raise ValueError(
            f"model {model_name!r} must have 1 to {MAX_GROUPS} centres of {SLOTS} values"
        )
    return np.array(latest.centers)


def require_latest_centers(models: DataFrame, model_name: str) -> np.ndarray:
    centers = find_latest_centers(models, model_name)
    if centers is None:
        raise LookupError(f"no stored clustering model is named {model_name!r}")
    return centers


def lookup_center(centers: vectors.Matrix) -> Column:
    """Look up the centre for each row's ``group_id``, or null if the model has no such group."""
    return F.get(vectors.matrix_literal(centers), "group_id")


def lookup_center_kwh(centers: vectors.Matrix) -> Column:
    """Look up the centre's daily energy for each row's ``group_id``, or null if the model has no such group."""
    energies = [[sum(center) / WATT_SLOTS_PER_KWH for center in centers]]
    return F.get(vectors.matrix_literal(energies)[0], "group_id")


def assign_nearest_center(profiles: DataFrame, centers: vectors.Matrix) -> DataFrame:
    """Add the ``group_id`` of the nearest centre and the ``squared_distance`` to it. Ties go to the lowest id."""
    distances = F.transform(
        vectors.matrix_literal(centers),
        lambda center: vectors.squared_distance("profile", center),
    )
    return (
        profiles.withColumn("_distances", distances)
        .selectExpr(
            "*",
            "int(array_position(_distances, array_min(_distances)) - 1) AS group_id",
            "array_min(_distances) AS squared_distance",
        )
        .drop("_distances")
    )


def assign_weekday_groups(
    weekday_profiles: DataFrame, centers: vectors.Matrix
) -> DataFrame:
    """Build the group relation, which maps each household and day of the week to a group."""
    return assign_nearest_center(weekday_profiles, centers).select(
        *WEEKDAY_KEY, "group_id"
    )


def get_latest_groups(user_groups: DataFrame) -> DataFrame:
    """Return the latest group label for each household and weekday. Ties go to the lowest ``group_id``."""
    latest = F.max(
        F.struct("reporttime", (-F.col("group_id").cast("bigint")).alias("negated"))
    )
    return (
        user_groups.groupBy(WEEKDAY_KEY)
        .agg(latest.alias("newest"))
        .selectExpr(
            *WEEKDAY_KEY, "int(-newest.negated) AS group_id", "newest.reporttime"
        )
    )


def explode_centers(models: DataFrame) -> DataFrame:
    """Explode the stored models into one row per version and centre."""
    return models.select("*", F.posexplode("centers").alias("group_id", "center")).drop(
        "centers"
    )


def compute_center_statistics(models: DataFrame) -> DataFrame:
    """Compute summary statistics over each stored centre's 96 values, first rounded to the published 2 decimals."""
    values, mean = F.col("values"), F.col("mean_w")
    sum_of_squares = vectors.total(
        F.transform(values, lambda value: (value - mean) * (value - mean))
    )
    return (
        explode_centers(models)
        .withColumn(
            "values",
            F.expr("sort_array(transform(center, watts -> rint(watts * 100) / 100))"),
        )
        .withColumn("mean_w", vectors.total(values) / F.size(values))
        .select(
            "cluster_model_id",
            "group_id",
            "model_name",
            "mean_w",
            F.sqrt(sum_of_squares / (F.size(values) - 1)).alias("std_w"),
            F.array_min(values).alias("min_w"),
            *(
                vectors.quantile(values, percent / 100).alias(f"p{percent}_w")
                for percent in (25, 50, 75)
            ),
            F.array_max(values).alias("max_w"),
        )
    )


def get_latest_center_curves(models: DataFrame) -> DataFrame:
    """Return the centres of each model's latest version in long format, one row per centre and slot."""
    latest = models.groupBy("model_name").agg(
        F.max(F.struct("reporttime", "cluster_model_id", "centers")).alias("v")
    )
    return (
        explode_centers(latest.select("model_name", "v.*"))
        .select("*", F.posexplode("center").alias("position", "power_w"))
        .selectExpr(
            "model_name",
            "group_id",
            "position + 1 AS slot",
            "reporttime",
            f"position / {SLOTS_PER_HOUR} AS hour_of_day",
            "power_w",
        )
    )


def compute_group_sizes(days: DataFrame, centers: vectors.Matrix) -> DataFrame:
    """Count days, weekday profiles and households per group in one pass by collecting daily group ids per weekday."""
    weekday_profiles = weekday_means(
        assign_nearest_center(days, centers), day_groups=F.collect_list("group_id")
    )
    counts = (
        assign_nearest_center(weekday_profiles, centers)
        .selectExpr(
            "user_id",
            "posexplode(array_prepend(day_groups, group_id)) AS (position, group_id)",
        )
        .groupBy("user_id", "group_id")
        .agg(
            F.expr("count_if(position > 0) AS days"),
            F.expr("count_if(position = 0) AS weekdays"),
        )
        .groupBy("group_id")
        .agg(
            F.sum("days").alias("day_count"),
            F.sum("weekdays").alias("member_count"),
            F.expr("count_if(weekdays > 0)").alias("user_count"),
        )
    )
    return with_overall_aggregates(
        counts,
        all_days=F.sum("day_count"),
        in_use=F.count_if(F.col("member_count") > 0),
    ).selectExpr(
        "group_id",
        "day_count",
        "100 * day_count / all_days AS day_percent",
        "member_count",
        "user_count",
        "int(in_use) AS groups_in_use",
    )


def compute_energy_error(days: DataFrame, centers: vectors.Matrix) -> DataFrame:
    """Compute the MAE of each weekday's group energy against the actual mean daily energy of all households."""
    households = (
        assign_nearest_center(
            weekday_means(days, kwh=F.sum(energy_kwh("profile"))), centers
        )
        .groupBy("user_id")
        .agg(
            F.collect_list("group_id").alias("weekday_groups"),
            F.expr("sum(kwh) / sum(day_count) AS kwh"),
        )
    )
    # Count a household's actual energy only on the first of its seven predictions, to avoid double counting.
    per_group = (
        households.selectExpr(
            "kwh", "posexplode(weekday_groups) AS (position, group_id)"
        )
        .groupBy("group_id")
        .agg(
            F.count("*").alias("prediction_count"),
            F.expr("count_if(position = 0) AS households"),
            F.expr("sum(kwh) FILTER (WHERE position = 0) AS kwh"),
        )
        .withColumn("center_kwh", lookup_center_kwh(centers))
    )
    with_actuals = with_overall_aggregates(
        per_group, real_kwh=F.expr("sum(kwh) / sum(households)")
    ).drop("households", "kwh")
    mae = F.expr(
        "sum(prediction_count * abs(center_kwh - real_kwh)) / sum(prediction_count)"
    )
    return with_overall_aggregates(with_actuals, mae_kwh=mae)


def compute_estimate_errors(
    estimates: DataFrame, weekday_profiles: DataFrame
) -> DataFrame:
    """Compute the MAE of the estimates against the same households' metered weekday profiles, per estimated group."""
    metered = weekday_profiles.select(
        *WEEKDAY_KEY,
        F.col("profile").alias("metered"),
        energy_kwh("profile").alias("kwh"),
    )
    return (
        estimates.where("profile IS NOT NULL")
        .join(metered, WEEKDAY_KEY)
        .groupBy("group_id")
        .agg(
            F.count("*").alias("weekday_count"),
            F.max("energy_kwh").alias("estimated_kwh"),
            F.avg("kwh").alias("metered_kwh"),
            F.expr("avg(abs(energy_kwh - kwh))").alias("mae_kwh"),
            F.avg(vectors.absolute_distance("profile", "metered") / SLOTS).alias(
                "mae_w"
            ),
        )
    )


def flag_anomalous_days(days: DataFrame, centers: vectors.Matrix) -> DataFrame:
    """Score each day against its nearest centre and set ``predicted`` to -1 if its MSE is well above the group mean."""
    errors = materialize(
        assign_nearest_center(days, centers).select(
            *DAY_KEY,
            "group_id",
            (
                vectors.absolute_distance("profile", lookup_center(centers)) / SLOTS
            ).alias("mae"),
            (F.col("squared_distance") / SLOTS).alias("mse"),
        )
    )
    mean_mse_by_group = dict(errors.groupBy("group_id").avg("mse").collect())
    thresholds = F.lit(
        [mean_mse_by_group.get(group_id, 0.0) for group_id in range(len(centers))]
    )
    return errors.withColumn("threshold_mse", F.get(thresholds, "group_id")).withColumn(
        "predicted", group_id_or_outlier()
    )


def join_relations(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on household and weekday using a sort-merge join, which can spill to disk.

    A relation compresses to 1-2 bytes per row, so based on file size Spark would otherwise broadcast millions of rows.
    """
    return left.join(right.hint("merge"), WEEKDAY_KEY, how)


def diff_relations(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Compare the refreshed relation with the stored one, adding ``previous_group_id`` and ``merge_action``."""
    previous = stored.select(*WEEKDAY_KEY, F.col("group_id").alias("previous_group_id"))
    action_sql = """CASE WHEN previous_group_id IS NULL THEN 'inserted'
                     WHEN previous_group_id = group_id THEN 'confirmed' ELSE 'changed' END"""
    return join_relations(refreshed, previous, "left").withColumn(
        "merge_action", F.expr(action_sql)
    )


def aggregate_township_loads(
    user_groups: DataFrame, sites: DataFrame, models: DataFrame, model_name: str
) -> DataFrame:
    """Compute the load curve per township and weekday by summing its households' group centres.

    Each label is resolved against the model version that was current when it was written. Households are counted
    per centre first, so each curve is processed once per township and weekday rather than once per household.
    """
    location_cols = ["location_city", "location_area"]
    versions = (
        models.where(F.col("model_name") == model_name)
        .groupBy(F.col("reporttime").alias("version"))
        .agg(F.max_by("centers", "cluster_model_id").alias("centers"))
    )
    version_rows = collect_at_most(
        versions.select("version"), MAX_MODEL_VERSIONS, f"versions of {model_name!r}"
    )
    version_times = collection_literal(
        [row.version for row in version_rows], "array<string>"
    ).cast("array<timestamp_ntz>")
    as_of_version = F.array_max(
        F.filter(version_times, lambda ts: ts <= F.col("reporttime"))
    )
    household_counts = (
        get_latest_groups(user_groups)
        .join(sites.select("user_id", *location_cols).dropna().distinct(), "user_id")
        .groupBy(*location_cols, "week_id", as_of_version.alias("version"), "group_id")
        .agg(F.count("*").alias("households"))
    )
    load_curve_sql = f"""
        aggregate(sort_array(collect_list(struct(version, group_id, households, center))), array_repeat(0D, {SLOTS}),
                  (sums, part) -> zip_with(sums, part.center, (so_far, watts) -> so_far + watts * part.households))"""
    return (
        # Repartition the counts before joining the centres to avoid shuffling the curves.
        household_counts.repartition(*location_cols, "week_id")
        .join(explode_centers(versions), ["version", "group_id"])
        .groupBy(*location_cols, "week_id")
        .agg(
            F.sum("households").alias("household_count"),
            F.expr(load_curve_sql).alias("load_curve"),
        )
        .withColumns(
            {
                "peak_w": F.array_max("load_curve"),
                "energy_kwh": energy_kwh("load_curve"),
            }
        )
    )
