"""Maintenance jobs for the tables that other jobs write to a workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshape.session import local_frame
from wattshape.sources.catalog import publish
from wattshape.sources.workspace import Workspace


def list_versions(
    spark: SparkSession, workspace_dir: str, *, dataset: str
) -> DataFrame:
    """List the committed versions of a table, numbered from 1. All but the latest serve as backups."""
    versions = Workspace(spark, workspace_dir).table(dataset).versions()
    rows = [
        (version.number, version.kind, version.label, version.folder)
        for version in versions
    ]
    return local_frame(
        spark, rows, "version_no int, kind string, label string, folder string"
    )


def restore_backup(
    spark: SparkSession, workspace_dir: str, *, dataset: str, version_no: int
) -> DataFrame:
    """Restore a table to an earlier version. Later versions are retained as backups."""
    table = Workspace(spark, workspace_dir).table(dataset)
    backup = table.numbered(version_no)
    if any(
        version.label for version in table.versions() if version.number > version_no
    ):
        raise ValueError(
            f"{dataset} is kept up incrementally, and the deliveries undone would not be applied again"
        )
    return table.replace(table.read(as_of=backup))


def compact_table(
    spark: SparkSession, workspace_dir: str, *, dataset: str
) -> DataFrame:
    """Compact a table's appends and upserts into a single version, so that reads only need a plain scan."""
    return Workspace(spark, workspace_dir).table(dataset).compact()


def publish_table(
    spark: SparkSession, workspace_dir: str, *, dataset: str, database: str
) -> DataFrame:
    """Copy a workspace table to a database in the session catalog, overwriting any previous copy."""
    return spark.table(publish(Workspace(spark, workspace_dir), dataset, database))
