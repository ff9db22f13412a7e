"""Jobs that populate and query the experiment registry.

The list jobs read the ``inference_models`` table, or the registry built by earlier jobs if ``data_dir`` is a workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshape.operators import registry
from wattshape.operators.registry import RegistryTables
from wattshape.sources.json_files import export_json
from wattshape.sources.registry_store import RegistryStore
from wattshape.sources.tables import find_table, load_cluster_models, load_table
from wattshape.sources.workspace import Workspace


def register_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Submit ``inference_models`` to the workspace registry and return each row's acceptance flag and registered ID."""
    results_df = RegistryStore(Workspace(spark, out_dir)).register(
        load_table(spark, data_dir, "inference_models")
    )
    return results_df.select(
        "model_id", "model_name", "customer_group", "accepted", "registered_id"
    )


def list_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_id: int | None = None,
    model_name: str | None = None,
    customer_group: int | None = None,
) -> DataFrame:
    """List registered models, optionally filtered by ID or by name and customer group."""
    filters = {
        "model_id": model_id,
        "model_name": model_name,
        "customer_group": customer_group,
    }
    return _export_and_return(
        registry.list_entries(_load_registry(spark, data_dir).models, **filters),
        out_dir,
        "models",
    )


def list_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_id: int | None = None,
) -> DataFrame:
    """List network layers, optionally filtered by ``model_id``. Raise ``ValueError`` if that model is an SVM."""
    tables = _load_registry(spark, data_dir)
    if (
        model_id is not None
        and registry.list_entries(
            tables.models, model_id=model_id, model_type=registry.SVM
        ).first()
    ):
        raise ValueError(f"model {model_id} is an SVM and has no layers")
    return _export_and_return(
        registry.list_entries(registry.network_layers(tables), model_id=model_id),
        out_dir,
        "layers",
    )


def list_training_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset_id: int | None = None,
) -> DataFrame:
    """List registered training datasets with their experiment and period, optionally filtered by ``dataset_id``."""
    return _export_and_return(
        registry.list_entries(
            _load_registry(spark, data_dir).datasets, dataset_id=dataset_id
        ),
        out_dir,
        "datasets",
    )


def list_evaluations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_id: int | None = None,
) -> DataFrame:
    """List recorded evaluations, optionally filtered by ``model_id``."""
    return _export_and_return(
        registry.list_entries(
            _load_registry(spark, data_dir).evaluations, model_id=model_id
        ),
        out_dir,
        "evaluations",
    )


def list_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recorded scores of all models with their training metadata."""
    return registry.evaluation_history(_load_registry(spark, data_dir))


def list_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IDs and names of the selectable models, datasets, evaluations and clustering models."""
    return registry.selection_options(
        _load_registry(spark, data_dir),
        load_cluster_models(data_dir, Workspace(spark, data_dir)),
    )


def _load_registry(spark: SparkSession, data_dir: str) -> RegistryTables:
    nested_df = find_table(spark, data_dir, "inference_models")
    if nested_df is not None:
        return registry.unnest_models(nested_df)
    store = RegistryStore(Workspace(spark, data_dir))
    if store.is_empty():
        raise FileNotFoundError(
            f"{data_dir} holds neither inference_models nor a registry"
        )
    return store.tables()


def _export_and_return(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    export_json(df, Workspace(df.sparkSession, out_dir).export(f"registry_{name}"))
    return df
