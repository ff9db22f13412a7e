"""Exploratory data analysis jobs for any flat table. ``dataset`` is a table name accepted by ``load_table``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.functions.columns import named, nan_to_null
from wattshape.operators import describe, splits
from wattshape.session import local_frame, materialize
from wattshape.sources.csv_files import export_csv
from wattshape.sources.json_files import export_json
from wattshape.sources.tables import list_tables, load_table, load_tables
from wattshape.sources.workspace import Workspace

SURVEY = "household_survey"
READINGS = "meter_readings"
PLOTTED_COLUMNS = ("floor_area", "occupants", "issue_4")


def list_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of the tables in ``data_dir``."""
    return local_frame(
        spark, [(name,) for name in list_tables(spark, data_dir)], "dataset string"
    )


def preview_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = SURVEY,
    rows: int = 10,
    order_by: str = "row_no",
) -> DataFrame:
    """Return the first rows, sorted by ``order_by`` if that column exists, and export them as JSON."""
    df = load_table(spark, data_dir, dataset)
    head_df = nan_to_null(
        (df.orderBy(named(order_by)) if order_by in df.columns else df).limit(rows)
    )
    preview = materialize(head_df)
    export_json(preview, Workspace(spark, out_dir).export(f"{dataset}_preview"))
    return preview


def profile_attributes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    datasets: Sequence[str] = (READINGS, SURVEY),
) -> DataFrame:
    """Profile each column's type, populated values and whether any are missing, and export as CSV and JSON."""
    workspace = Workspace(spark, out_dir)
    profiles = (
        describe.profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(
            datasets, load_tables(spark, data_dir, *datasets), strict=True
        )
    )
    profile = materialize(reduce(DataFrame.union, profiles))
    export_csv(profile, workspace.export("attribute_profile_csv"), byte_order_mark=True)
    export_json(profile, workspace.export("attribute_profile_json"))
    return profile


def describe_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = READINGS,
    columns: Sequence[str] | None = ("channelid", "w"),
    statistics: Sequence[str] = describe.SUMMARY_STATISTICS,
    exact: bool = True,
) -> DataFrame:
    """Compute summary statistics for ``columns`` (all numeric ones if None) and export as JSON keyed by statistic.

    If ``exact`` is False, the quartiles are approximated with a sketch, which saves passes over the table.
    """
    summary = describe.compute_summary_statistics(
        load_table(spark, data_dir, dataset), columns, statistics, exact
    )
    export_json(
        summary,
        Workspace(spark, out_dir).export(f"{dataset}_summary"),
        "columns",
        "attribute",
    )
    return summary


def histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = SURVEY,
    columns: Sequence[str] = ("floor_area", "building_age", "issue_4"),
    bins: int = 50,
) -> DataFrame:
    """Compute one histogram per column."""
    return describe.compute_histograms(
        load_table(spark, data_dir, dataset), columns, bins
    )


def pair_plot(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = SURVEY,
    columns: Sequence[str] = PLOTTED_COLUMNS,
    bins: int = 20,
) -> DataFrame:
    """Compute pairwise histograms for a pair plot. Binning keeps the result small regardless of row count."""
    return describe.compute_pairwise_histograms(
        load_table(spark, data_dir, dataset), columns, bins
    )


def pair_plot_points(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = SURVEY,
    columns: Sequence[str] = PLOTTED_COLUMNS,
    rows: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Return a uniform sample of rows to overlay as scatter points on the ``pair_plot`` histograms."""
    df = load_table(spark, data_dir, dataset)
    return describe.sample_complete_rows(df, columns, rows, seed, splits.row_key(df))


def correlate_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = SURVEY,
    columns: Sequence[str] = (
        "floor_area",
        "occupants",
        "num_air_conditioners",
        "issue_4",
    ),
) -> DataFrame:
    """Compute the Pearson correlation coefficient for each pair of columns."""
    return describe.compute_correlations(load_table(spark, data_dir, dataset), columns)


def export_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = SURVEY,
    layout: str = "records",
    key: str | None = "row_no",
) -> DataFrame:
    """Export a table as JSON and return the written lines, plus any ``key`` column in the ``records`` layout."""
    df = load_table(spark, data_dir, dataset)
    export_dir = export_json(
        df, Workspace(spark, out_dir).export(f"{dataset}_json"), layout, key
    )
    json_df = spark.read.text(export_dir).toDF("json_record")
    if layout != "records" or key not in df.columns:
        return json_df
    return json_df.select(
        F.from_json("json_record", df.select(named(key)).schema)[key].alias(key),
        "json_record",
    )
