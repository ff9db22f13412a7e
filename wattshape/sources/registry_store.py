"""Append-only storage for the model registry in a workspace."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattshape.operators import registry
from wattshape.operators.registry import RegistryTables
from wattshape.session import run_concurrently, local_frame, materialize
from wattshape.sources import schemas
from wattshape.sources.workspace import APPEND, Output, Workspace

EVALUATION_ROW = f"model_id bigint, experiment_name string, customer_group int, dataset_id bigint, {schemas.EVALUATION}"

_TABLE_SCHEMAS = {
    "models": schemas.MODEL,
    "datasets": f"dataset_id bigint, {schemas.DATASET}",
    "layers": f"model_id bigint, {schemas.LAYER}",
    "evaluations": EVALUATION_ROW,
}


class RegistryStore:
    """The four registry tables. Appends are atomic, so a model and its child rows are committed together."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self._output = Output(workspace.spark, f"{workspace.root}/registry")

    def is_empty(self) -> bool:
        return not self._output.exists()

    def table(self, name: str) -> DataFrame:
        """Read the ``models``, ``datasets``, ``layers`` or ``evaluations`` table."""
        versions = [
            version
            for version in self._output.versions()
            if name in version.label.split(".")
        ]
        if not versions:
            return local_frame(self.spark, [], _TABLE_SCHEMAS[name])
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            *(f"{version.folder}/{name}" for version in versions)
        )

    def tables(self) -> RegistryTables:
        return RegistryTables(**{name: self.table(name) for name in _TABLE_SCHEMAS})

    def register(self, requests_df: DataFrame) -> DataFrame:
        """Store nested model rows that pass ``registry.validate_registrations``; return all rows with their status."""
        models_df = None if self.is_empty() else self.table("models")
        results_df = materialize(
            registry.validate_registrations(requests_df, models_df)
        )
        # Checkpointing loses the single-partition guarantee. Restore it so that small batches avoid all shuffles.
        results_df = (
            results_df.coalesce(1)
            if results_df.rdd.getNumPartitions() == 1
            else results_df
        )
        accepted_df = results_df.where("accepted").drop("accepted", "registered_id")
        new_tables = registry.unnest_models(accepted_df)
        datasets_df = registry.deduplicate_datasets(new_tables.datasets)
        if models_df is not None:
            if accepted_df.isEmpty():
                return results_df
            if conflict := accepted_df.join(models_df, "model_id", "left_semi").first():
                raise ValueError(
                    f"model id {conflict.model_id} already belongs to another model"
                )
            datasets_df = registry.find_unregistered_datasets(
                datasets_df, self.table("datasets")
            )
        self._append(**new_tables._replace(datasets=datasets_df)._asdict())
        return results_df

    def record(self, evaluations_df: DataFrame) -> None:
        self._append(evaluations=evaluations_df)

    def _append(self, **tables: DataFrame) -> None:
        with self._output.new_version(APPEND, ".".join(tables)) as version_dir:
            writers = {
                name: df.select(StructType.fromDDL(_TABLE_SCHEMAS[name]).names).write
                for name, df in tables.items()
            }
            run_concurrently(
                self.spark,
                *(
                    partial(writer.parquet, f"{version_dir}/{name}")
                    for name, writer in writers.items()
                ),
            )
