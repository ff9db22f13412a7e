"""Jobs that load, join and export household data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.functions.columns import resolve_numeric_columns, quote
from wattshape.operators import households
from wattshape.operators.groups import DEFAULT_MODEL
from wattshape.operators.samples import SampleSettings
from wattshape.plans.experiment import SETTINGS_DOCUMENT
from wattshape.plans.groups import refresh_group_relation
from wattshape.session import run_concurrently
from wattshape.sources import schemas
from wattshape.sources.catalog import publish
from wattshape.sources.csv_files import export_csv, legacy_encodings, read_csv
from wattshape.sources.tables import load_table, load_tables
from wattshape.sources.workspace import Workspace

log = logging.getLogger(__name__)

BILL_YEAR = 2018
FIRST_DAY = date(BILL_YEAR, 1, 1)
LAST_DAY = date(BILL_YEAR, 12, 31)


def upload_survey(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str = "household_survey",
    bill_year: int = BILL_YEAR,
) -> DataFrame:
    """Split the wide survey into ``sites``, ``customers``, ``appliance_counts`` and ``bills``, overwriting each table.

    Returns the row count of each table and the non-null count of each of its columns.
    """
    workspace = Workspace(spark, out_dir)

    def write_and_count(name: str, df: DataFrame) -> DataFrame:
        stored = workspace.table(name).replace(df)
        counts = stored.selectExpr(
            "count(*) AS _rows",
            *(f"count({quote(c)}) AS {quote(c)}" for c in stored.columns),
        )
        return counts.unpivot("_rows", None, "column_name", "filled_count").select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.col("_rows").alias("row_count"),
            "filled_count",
        )

    tables = households.split_survey(load_table(spark, data_dir, dataset), bill_year)
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(write_and_count, *table) for table in tables.items())
        ),
    )


def publish_survey(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    namespace: str,
    dataset: str = "household_survey",
    bill_year: int = BILL_YEAR,
) -> DataFrame:
    """Upload the survey, and create or replace its four tables in an existing catalog namespace.

    Returns the household table for ``bill_year``, built from the published catalog tables.
    """
    workspace = Workspace(spark, out_dir)
    table_names = ("sites", "customers", "appliance_counts", "bills")
    upload_survey(spark, data_dir, workspace.root, dataset=dataset, bill_year=bill_year)
    qualified_names = run_concurrently(
        spark, *(partial(publish, workspace, name, namespace) for name in table_names)
    )
    sites, customers, appliance_counts, bills = map(spark.table, qualified_names)
    wide_bills = households.bills_to_wide(
        bills, date(bill_year, 1, 1), date(bill_year, 12, 31)
    )
    return households.join_household_tables(
        sites, [customers.drop("remarks"), appliance_counts], wide_bills
    )


def survey_bills(
    spark: SparkSession, data_dir: str, *, bill_year: int = BILL_YEAR
) -> DataFrame:
    """Unpivot the survey's bill columns into one dated row per bill."""
    return households.bills_to_long(
        load_table(spark, data_dir, "household_survey"), bill_year
    )


def convert_legacy_survey(
    spark: SparkSession,
    files_dir: str,
    out_dir: str | None = None,
    *,
    encoding: str = "Big5",
    schema: str = schemas.SURVEY_TEXT,
) -> DataFrame:
    """Convert CSV files from a legacy encoding to UTF-8 with a byte order mark, and return the converted rows."""
    target = Workspace(spark, out_dir).export("converted_survey")
    with legacy_encodings(spark):
        output_path = export_csv(
            read_csv(spark, [files_dir], schema, encoding=encoding),
            target,
            byte_order_mark=True,
        )
    return read_csv(spark, [output_path], schema)


def export_household_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    customers: bool = True,
    appliances: bool = True,
    bills: bool = True,
) -> DataFrame:
    """Join sites, customers, appliances and bills in a date range, then write and export ``household_table``.

    The date range determines the number of bill columns.
    """
    workspace = Workspace(spark, out_dir)
    enabled = {
        "customer_info": customers,
        "appliances": appliances,
        "power_consumption": bills,
    }
    sites, *detail_dfs = load_tables(
        spark, data_dir, "meter_sites", *(name for name in enabled if enabled[name])
    )
    wide_bills = (
        households.bills_to_wide(detail_dfs.pop(), start, end) if bills else None
    )
    df = workspace.table("household_table").replace(
        households.join_household_tables(sites, detail_dfs, wide_bills)
    )
    export_csv(df, workspace.export("household_table"), byte_order_mark=True)
    return df


def refresh_training_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    customers: bool = True,
    appliances: bool = True,
    bills: bool = True,
    humidity: bool = True,
    tax_median: bool = True,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Refresh the household table and weekday groups concurrently, and report which households are usable for training.

    The date range and selected features are saved only after both writes succeed. Training jobs in the same workspace
    then build their samples from these tables and settings.
    """
    workspace = Workspace(spark, out_dir)
    include_flags = {"customers": customers, "appliances": appliances, "bills": bills}
    households_df, assignments = run_concurrently(
        spark,
        partial(
            export_household_table,
            spark,
            data_dir,
            workspace.root,
            start=start,
            end=end,
            **include_flags,
        ),
        partial(
            refresh_group_relation,
            spark,
            data_dir,
            workspace.root,
            model_name=model_name,
        ),
    )
    features = tuple(resolve_numeric_columns(households_df.drop("user_id")))
    settings = SampleSettings(
        start,
        end,
        humidity,
        tax_median,
        household_features=features,
        refreshed_inputs=True,
    )
    workspace.document(SETTINGS_DOCUMENT).save(settings.to_dict())
    log.info("the training inputs in %s are complete", workspace.root)
    return households.compute_training_coverage(households_df, assignments)


def household_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    features: Sequence[str] = schemas.HOUSEHOLD_FEATURES,
) -> DataFrame:
    """Build a min-max scaled feature vector per household. Write the scaling statistics to ``household_statistics``."""
    survey = load_table(spark, data_dir, "household_survey")
    statistics = households.feature_statistics(survey, features)
    stored_statistics = (
        Workspace(spark, out_dir).table("household_statistics").replace(statistics)
    )
    return households.build_feature_vectors(survey, features, stored_statistics)


def locate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter site with the coordinates of its township's center."""
    return households.site_coordinates(
        *load_tables(spark, data_dir, "meter_sites", "districts")
    )
