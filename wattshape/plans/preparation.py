"""Jobs that prepare any flat table for modelling: cleaning, scaling, derived features, encoding and splitting.

Each job writes the full prepared table under the dataset name plus a suffix, so the next job can use it as its
``dataset``. Jobs that modify only some columns return just those columns and the table's ID columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.functions.columns import (
    named,
    nan_to_null,
    number_sql,
    resolve_numeric_columns,
)
from wattshape.operators import cleaning, describe, features, scaling, splits
from wattshape.session import run_concurrently, local_frame
from wattshape.sources.csv_files import export_csv
from wattshape.sources.json_files import export_json
from wattshape.sources.schemas import APPLIANCE_COUNTS, HOUSEHOLD_FEATURES
from wattshape.sources.tables import load_table
from wattshape.sources.workspace import Workspace

SURVEY = "household_survey"
BILLS = "power_consumption"
ID_COLUMNS = ("row_no", "user_id")
PREVIEW_ROWS = 5

SURVEY_SCALING = MappingProxyType(
    {
        "floor_area": "min_max",
        "building_age": "min_max",
        "occupants": "standardize",
        "issue_4": "standardize",
    }
)

# Registry of the operators available as pipeline steps, keyed by step name.
STEPS = {
    "drop_columns": cleaning.drop_columns,
    "drop_missing": cleaning.drop_missing,
    "fill_zero": cleaning.fill_zero,
    "fill_mean": cleaning.fill_mean,
    "fill_median": cleaning.fill_median,
    "derive": features.derive,
    "scale": scaling.scale_columns,
    "one_hot": features.one_hot_columns,
}

SURVEY_STEPS = (
    ("drop_columns", {"columns": ["location_city", "location_area", "remarks"]}),
    ("drop_missing", {"columns": ["user_id", "dwelling_type"]}),
    ("fill_median", {"columns": HOUSEHOLD_FEATURES, "fallback": 0.0}),
    (
        "derive",
        {
            "left": "floor_area",
            "right": "occupants",
            "operator": "*",
            "name": "area_by_occupants",
        },
    ),
    (
        "scale",
        {
            "methods": dict.fromkeys(
                [*HOUSEHOLD_FEATURES, "area_by_occupants"], "min_max"
            ),
            "constant": 0.0,
        },
    ),
    ("one_hot", {"column": "dwelling_type"}),
)


def drop_incomplete_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = SURVEY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default)."""
    cleaned = cleaning.drop_missing(load_table(spark, data_dir, dataset), columns)
    return Workspace(spark, out_dir).table(f"{dataset}_cleaned").replace(cleaned)


def keep_complete_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the survey rows in which every question is answered. The ``remarks`` column is optional."""
    required_columns = load_table(spark, data_dir, SURVEY).drop("remarks").columns
    return drop_incomplete_rows(spark, data_dir, out_dir, columns=required_columns)


def fill_with_zero(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = "appliances",
    columns: Sequence[str] = APPLIANCE_COUNTS,
) -> DataFrame:
    """Replace missing values in ``columns`` with 0."""
    filled = cleaning.fill_zero(load_table(spark, data_dir, dataset), columns)
    return _select_with_ids(
        Workspace(spark, out_dir).table(f"{dataset}_cleaned").replace(filled),
        *map(named, columns),
    )


def fill_with_mean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = SURVEY,
    columns: Sequence[str] = HOUSEHOLD_FEATURES,
) -> DataFrame:
    """Impute missing values in ``columns`` with the column mean."""
    filled = cleaning.fill_mean(load_table(spark, data_dir, dataset), columns)
    return _select_with_ids(
        Workspace(spark, out_dir).table(f"{dataset}_cleaned").replace(filled),
        *map(named, columns),
    )


def fill_with_median(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = BILLS,
    columns: Sequence[str] = ("kwh_consumption",),
) -> DataFrame:
    """Impute missing values in ``columns`` with the exact column median; ``was_missing`` flags the affected rows."""
    df = load_table(spark, data_dir, dataset)
    has_missing = F.expr(
        " OR ".join(
            f"{number_sql(name)} IS NULL"
            for name in resolve_numeric_columns(df, columns)
        )
    )
    filled = cleaning.fill_median(df.withColumn("was_missing", has_missing), columns)
    stored = Workspace(spark, out_dir).table(f"{dataset}_cleaned").replace(filled)
    return stored.select(
        *map(named, [*df.drop(*columns).columns, *columns]), "was_missing"
    )


def scale_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = SURVEY,
    methods: Mapping[str, str] = SURVEY_SCALING,
) -> DataFrame:
    """Scale columns using ``methods``, then export the mean, standard deviation and median of all numeric columns."""
    workspace = Workspace(spark, out_dir)
    scaled = scaling.scale_columns(load_table(spark, data_dir, dataset), methods)
    stored = workspace.table(f"{dataset}_scaled").replace(scaled)
    summary = describe.compute_summary_statistics(
        stored, statistics=["mean_value", "std_value", "p50"]
    )
    export_json(
        summary, workspace.export(f"{dataset}_scaled_summary"), "index", "attribute"
    )
    return _select_with_ids(stored, *map(named, methods))


def derive_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = SURVEY,
    left: str = "issue_4",
    right: str = "occupants",
    operators: Sequence[str] = ("*", "/"),
) -> DataFrame:
    """Append the ``product`` or the ``quotient`` of two columns, or both, and export the table as CSV."""
    output_columns = {"*": "product", "/": "quotient"}
    df = nan_to_null(load_table(spark, data_dir, dataset))
    for operator in operators:
        df = features.derive(df, left, right, operator, output_columns.get(operator))
    export_csv(
        df, Workspace(spark, out_dir).export(f"{dataset}_derived"), byte_order_mark=True
    )
    return _select_with_ids(
        df, *(F.col(output_columns[operator]) for operator in operators)
    )


def encode_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = SURVEY,
    column: str = "dwelling_type",
) -> DataFrame:
    """Replace ``column`` with one-hot columns, write the table, and return the encoding as an ``indicators`` array."""
    df = load_table(spark, data_dir, dataset)
    categories = features.collect_categories(df, column)
    encoded = features.one_hot_columns(df, column, categories)
    stored = Workspace(spark, out_dir).table(f"{dataset}_encoded").replace(encoded)
    indicators = F.array(
        *map(named, features.one_hot_column_names(column, categories))
    ).cast("array<int>")
    return _select_with_ids(stored, indicators.alias("indicators"))


def split_randomly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = BILLS,
    test_share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Randomly split a table into training and test sets, writing each and exporting a short preview of it."""
    split_df = _split(
        nan_to_null(load_table(spark, data_dir, dataset)), test_share, seed
    )
    _store_splits(split_df, Workspace(spark, out_dir), dataset)
    return split_df


def split_by_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = SURVEY,
    strata: Sequence[str] = ("dwelling_type",),
    test_share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Split a table like ``split_randomly``, but stratify by ``strata`` to preserve their proportions in both sets."""
    split_df = splits.train_test_split(
        nan_to_null(load_table(spark, data_dir, dataset)), test_share, seed, strata
    )
    _store_splits(split_df, Workspace(spark, out_dir), dataset)
    return _select_with_ids(split_df, *map(named, strata), F.col("subset"))


def prepare_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = SURVEY,
    steps: Sequence[tuple[str, Mapping[str, Any]]] = SURVEY_STEPS,
    test_share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Run a pipeline of ``STEPS``, each with its arguments, and split the result into training and test sets.

    Returns each row's numeric columns as a single ``features`` vector, along with its ``subset``.
    """
    unknown_steps = [name for name, _ in steps if name not in STEPS]
    if unknown_steps:
        raise ValueError(f"unknown steps {unknown_steps}; use any of {list(STEPS)}")
    df = nan_to_null(load_table(spark, data_dir, dataset))
    for name, kwargs in steps:
        df = STEPS[name](df, **kwargs)
    split_df = _split(df, test_share, seed)
    _store_splits(split_df, Workspace(spark, out_dir), dataset)
    features_sql = ", ".join(
        number_sql(name)
        for name in resolve_numeric_columns(df)
        if name not in ID_COLUMNS
    )
    return _select_with_ids(
        split_df, F.expr(f"array({features_sql})").alias("features"), F.col("subset")
    )


def _split(df: DataFrame, test_share: float, seed: int) -> DataFrame:
    return splits.train_test_split(df, test_share, seed, key=splits.row_key(df))


def _select_with_ids(df: DataFrame, *columns: Column) -> DataFrame:
    return df.select(*(name for name in ID_COLUMNS if name in df.columns), *columns)


def _store_splits(split_df: DataFrame, workspace: Workspace, dataset: str) -> None:
    def write_subset(subset: str) -> None:
        df = workspace.table(f"{dataset}_{subset}").replace(
            split_df.where(F.col("subset") == subset).drop("subset")
        )
        preview = local_frame(workspace.spark, df.take(PREVIEW_ROWS), df.schema.toDDL())
        export_json(preview, workspace.export(f"{dataset}_{subset}_preview"))

    run_concurrently(
        workspace.spark, partial(write_subset, "train"), partial(write_subset, "test")
    )
