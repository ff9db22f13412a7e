"""Load input tables by name and validate their schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshape.session import run_concurrently, local_frame
from wattshape.sources import files, schemas
from wattshape.sources.csv_files import read_csv, read_csv_inferred
from wattshape.sources.workspace import Table, Workspace


def load_table(
    spark: SparkSession, data_dir: str, name: str, needed: Sequence[str] = ()
) -> DataFrame:
    """Load the table ``name``, validating known input tables against their declared schemas.

    ``data_dir`` is a directory containing ``<name>.parquet``, ``<name>.csv`` or an earlier job's ``<name>`` output.
    It can also be ``catalog:<database>`` to read any source in the session's catalogs, including JDBC.
    CSV files may omit any ``OPTIONAL_COLUMNS`` not listed in ``needed``.
    """
    df = find_table(spark, data_dir, name, needed)
    if df is None:
        raise FileNotFoundError(f"no table {name!r} in {data_dir}")
    return df


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several tables, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(load_table, spark, data_dir, name) for name in names)
    )


def find_table(
    spark: SparkSession, data_dir: str, name: str, needed: Sequence[str] = ()
) -> DataFrame | None:
    """Like ``load_table``, but return None if the table is not in the directory or catalog."""
    df = _read_table(spark, data_dir, name, needed)
    if df is not None and name in schemas.TABLES:
        require_columns(df, schemas.TABLES[name], name)
    return df


def load_cluster_models(data_dir: str, workspace: Workspace) -> DataFrame:
    """Load all clustering model versions from both the input data and the workspace."""
    spark = workspace.spark
    dfs = (
        find_table(spark, source_dir, "cluster_models")
        for source_dir in dict.fromkeys([data_dir, workspace.root])
    )
    empty_df = local_frame(spark, [], schemas.TABLES["cluster_models"])
    return reduce(
        DataFrame.unionByName,
        (df.select(empty_df.columns) for df in dfs if df is not None),
        empty_df,
    )


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of the tables in a directory that ``load_table`` can load."""
    table_names = set()
    for entry in files.list_names(spark, data_dir):
        if entry.endswith((".parquet", ".csv")):
            table_names.add(entry.rpartition(".")[0])
        elif Table(spark, f"{data_dir}/{entry}").exists():
            table_names.add(entry)
    return sorted(table_names)


def require_columns(df: DataFrame, expected_schema: str, name: str) -> None:
    """Validate the schema of ``df``, raising a single error that lists every missing column and type mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(expected_schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"{name}: " + "; ".join(errors))


def _read_table(
    spark: SparkSession, data_dir: str, name: str, needed: Sequence[str]
) -> DataFrame | None:
    if data_dir.startswith("catalog:"):
        qualified_name = f"{data_dir.removeprefix('catalog:')}.{name}"
        return (
            spark.table(qualified_name)
            if spark.catalog.tableExists(qualified_name)
            else None
        )
    path = f"{data_dir}/{name}"
    workspace = Workspace(spark, data_dir)
    if files.exists(spark, f"{path}.parquet"):
        return spark.read.parquet(f"{path}.parquet")
    if files.exists(spark, f"{path}.csv"):
        return _read_csv_table(spark, f"{path}.csv", name, needed)
    if (table := workspace.table(name)).exists():
        return table.read()
    stored_name, row_filter = schemas.STORED_AS.get(name, (None, None))
    if stored_name and (table := workspace.table(stored_name)).exists():
        return table.read().where(row_filter)
    if name in schemas.TABLES and (export := workspace.export(name)).exists():
        return _read_csv_table(spark, export.current().folder, name, needed)
    return None


def _read_csv_table(
    spark: SparkSession, path: str, name: str, needed: Sequence[str]
) -> DataFrame:
    if name not in schemas.TABLES:
        return read_csv_inferred(spark, path)
    columns = StructType.fromDDL(schemas.TABLES[name]).names
    return read_csv(
        spark,
        [path],
        schemas.TABLES[name],
        required=[
            column
            for column in columns
            if column in needed or column not in schemas.OPTIONAL_COLUMNS
        ],
        aliases=schemas.ALIASES.get(name),
        split=name not in schemas.FREE_TEXT_TABLES,
    )
