"""Publishing workspace tables to the Spark catalog."""

from __future__ import annotations

import uuid

from wattshape.functions.columns import quote
from wattshape.sources.workspace import Workspace


def publish(workspace: Workspace, dataset: str, namespace: str) -> str:
    """Create or replace the catalog table ``dataset`` with a copy of the workspace table and return its qualified name.

    The copy is an external table stored in the workspace, so replacing it later deletes no files. An existing managed
    table with the same name is renamed and kept as a backup.
    """
    spark = workspace.spark
    database = ".".join(map(quote, namespace.split(".")))
    table_name = f"{database}.{quote(dataset)}"
    with workspace.export(f"catalog/{dataset}").new_version() as location:
        workspace.table(dataset).read().write.parquet(location)
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType == "MANAGED"
    ):
        spark.sql(
            f"ALTER TABLE {table_name} RENAME TO {database}.{quote(f'{dataset}_backup_{uuid.uuid4().hex[:8]}')}"
        )
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.catalog.createTable(table_name, location, "parquet")
    return table_name
