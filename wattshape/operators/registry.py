"""Registration validation and listing queries for the experiment registry."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshape.functions.times import format_to_minute

SVM, NETWORK, ANOMALY = "SVM", "DNN", "Anomaly"

# The ``customer_group`` of a model that covers all groups.
ALL_GROUPS = -1


class RegistryTables(NamedTuple):
    """Models and their datasets, layers and evaluations, linked by ``dataset_id`` and ``model_id``."""

    models: DataFrame
    datasets: DataFrame
    layers: DataFrame
    evaluations: DataFrame


def unnest_models(nested: DataFrame) -> RegistryTables:
    """Flatten nested models into separate tables. A shared dataset is taken from the lowest ``model_id`` using it."""
    datasets = (
        nested.where("dataset IS NOT NULL")
        .groupBy("dataset_id")
        .agg(F.min_by("dataset", "model_id").alias("d"))
    )
    evaluation_columns = [
        "model_id",
        "model_name AS experiment_name",
        "customer_group",
        "dataset_id",
    ]
    return RegistryTables(
        models=nested.drop("dataset", "layers", "evaluations"),
        datasets=datasets.select("dataset_id", "d.*"),
        layers=nested.selectExpr("model_id", "inline(array_compact(layers))"),
        evaluations=nested.selectExpr(
            *evaluation_columns, "inline(array_compact(evaluations))"
        ),
    )


def validate_registrations(
    requests: DataFrame, registered: DataFrame | None = None
) -> DataFrame:
    """Check requests for uniqueness as if processed sequentially by ``created_time`` and ``model_id``.

    An SVM is rejected if its name already exists; any other model if its name and group do. Adds ``accepted`` and
    ``registered_id``, the model registered under that key. No sequential pass is needed: the first request for a name
    always succeeds, later SVMs never do, and each remaining group is assigned to its first non-SVM request.
    """
    name_key = ["model_name"]
    group_key = ["model_name", "customer_group"]
    columns = [*group_key, "model_type", "created_time", "model_id"]
    candidates = requests.select(*columns, F.lit(True).alias("is_new"))
    if registered is not None:
        candidates = candidates.unionByName(
            registered.select(*columns, F.lit(False).alias("is_new"))
        )
    earliest = F.min(F.struct("is_new", "created_time", "model_id", "customer_group"))
    first_by_name = candidates.groupBy(name_key).agg(earliest.alias("_on_name"))
    first_by_group = (
        candidates.where(f"model_type != '{SVM}' OR NOT is_new")
        .groupBy(group_key)
        .agg(earliest.alias("_on_place"))
    )
    registered_model_sql = f"IF(model_type = '{SVM}' OR _on_name.customer_group = customer_group, _on_name, _on_place)"
    return (
        requests.join(first_by_name, name_key)
        .join(first_by_group, group_key, "left")
        .withColumn("_holder", F.expr(registered_model_sql))
        .selectExpr(
            *requests.columns,
            "_holder.is_new AND _holder.model_id = model_id AS accepted",
            "_holder.model_id AS registered_id",
        )
    )


def deduplicate_datasets(datasets: DataFrame) -> DataFrame:
    """Deduplicate datasets by experiment name, keeping the lowest ``dataset_id``."""
    return (
        datasets.groupBy("experiment_name")
        .agg(F.min_by(F.struct("*"), "dataset_id").alias("d"))
        .select("d.*")
    )


def find_unregistered_datasets(
    candidates: DataFrame, registered: DataFrame
) -> DataFrame:
    """Return the candidate datasets for which neither the id nor the experiment name is registered."""
    registered_names = registered.select(F.col("experiment_name").alias("_taken"))
    unmatched = candidates.join(
        registered_names,
        F.col("experiment_name").eqNullSafe(F.col("_taken")),
        "left_anti",
    )
    return unmatched.join(registered.select("dataset_id"), "dataset_id", "left_anti")


def list_entries(df: DataFrame, **filters: object) -> DataFrame:
    """Apply the equality filters that are not None and format ``created_time``, if present, to minute precision."""
    for column, value in filters.items():
        if value is not None:
            df = df.where(F.col(column) == value)
    return (
        df.withColumn("created_time", format_to_minute("created_time"))
        if "created_time" in df.columns
        else df
    )


def network_layers(registry: RegistryTables) -> DataFrame:
    """Return the layers of all non-SVM models."""
    return registry.layers.join(
        registry.models.where(F.col("model_type") != SVM), "model_id", "left_semi"
    )


def evaluation_history(registry: RegistryTables) -> DataFrame:
    """Return the evaluations that had samples, numbered chronologically per model and joined to model metadata."""
    evaluation_no = F.row_number().over(
        Window.partitionBy("model_id").orderBy("created_time", "accuracy", "f1_score")
    )
    scores = registry.evaluations.select(
        "model_id", evaluation_no.alias("evaluation_no"), "accuracy", "f1_score"
    )
    models = registry.models.withColumnRenamed("accuracy", "registered_accuracy")
    model_columns = [
        "model_type",
        "model_description",
        "created_user",
        "model_id",
        "dataset_id",
        "registered_accuracy",
    ]
    scored = models.join(scores.where("accuracy IS NOT NULL"), "model_id")
    return scored.select(
        "model_name",
        "customer_group",
        "evaluation_no",
        *model_columns,
        "accuracy",
        "f1_score",
    )


def selection_options(registry: RegistryTables, cluster_models: DataFrame) -> DataFrame:
    """Return the ids and names a user can select, each tagged with its ``list_name``."""
    null_id = F.lit(None).cast("bigint")
    null_name = F.lit(None).cast("string")
    options_by_list = {
        "model": registry.models.select("model_id", "model_name"),
        "model_layer": registry.layers.select("model_id", null_name).distinct(),
        "dataset": registry.datasets.select("dataset_id", "experiment_name"),
        "evaluation": registry.evaluations.select("model_id", "experiment_name"),
        "cluster_model": cluster_models.select(null_id, "model_name").distinct(),
    }
    tagged = (
        entries.select(F.lit(name), "*") for name, entries in options_by_list.items()
    )
    return reduce(DataFrame.union, tagged).toDF("list_name", "entry_id", "entry_name")
