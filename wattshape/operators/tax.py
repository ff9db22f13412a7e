"""Township income features, derived from each city's annual tax files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshape.functions import vectors
from wattshape.functions.columns import nan_to_null
from wattshape.operators.scaling import group_statistics, scaled_column, scaled_vector

TOWNSHIP = ["city", "township"]
INCOMES = ("mean_income", "median_income")

# The ``village`` value that marks a township's total row.
TOTAL_ROW_LABEL = "合計"

_FILE_NAME_PATTERN = r"^(\p{L}+)_([0-9]{1,4})\.csv\z"


def with_city_and_year(records: DataFrame) -> DataFrame:
    """Replace ``file_name`` with its parsed city and year, dropping rows from files not named ``<city>_<year>.csv``."""
    city, year = (
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, group_index)
        for group_index in (1, 2)
    )
    return (
        nan_to_null(records.where(F.col("file_name").rlike(_FILE_NAME_PATTERN)))
        .select(city.alias("city"), year.try_cast("int").alias("tax_year"), "*")
        .drop("file_name")
    )


def filter_township_records(income_tax: DataFrame) -> DataFrame:
    """Return the tax records that have a city, township and year."""
    return with_city_and_year(income_tax.where("township IS NOT NULL"))


def township_statistics(records: DataFrame) -> DataFrame:
    """Compute scaling statistics for both income columns per township, across all villages, total rows and years."""
    return group_statistics(records, INCOMES, TOWNSHIP)


def scale_incomes(records: DataFrame, statistics: DataFrame) -> DataFrame:
    """Apply min-max and z-score scaling to mean and median income within each township."""
    return records.join(statistics, TOWNSHIP, "left").select(
        "city",
        "tax_year",
        "township",
        "village",
        scaled_column("mean_income").alias("mean_minmax"),
        scaled_column("median_income").alias("median_minmax"),
        scaled_column("mean_income", "standardize").alias("mean_zscore"),
        scaled_column("median_income", "standardize").alias("median_zscore"),
    )


def build_township_vectors(
    records: DataFrame,
    statistics: DataFrame,
    years: Sequence[int],
    incomes: Sequence[str] = INCOMES,
    method: str = "min_max",
) -> DataFrame:
    """Build a scaled ``tax_vector`` from each township's total rows, ordered by income column and then by year.

    Only townships with exactly one complete total row for each of ``years``, and no other total rows, are included.
    """
    by_year = (
        records.where(F.col("village") == TOTAL_ROW_LABEL)
        .groupBy(TOWNSHIP)
        .agg(
            F.count("*").alias("total_lines"),
            *(
                F.expr(
                    "array("
                    + ", ".join(f"max(IF(tax_year = {y}, {name}, NULL))" for y in years)
                    + ")"
                ).alias(name)
                for name in incomes
            ),
        )
        .where(F.col("total_lines") == len(years))
    )
    return (
        # Both sides have one row per township, so use a sort-merge join rather than broadcasting either.
        by_year.join(statistics.hint("merge"), TOWNSHIP, "left")
        .select(*TOWNSHIP, scaled_vector(incomes, method).alias("tax_vector"))
        .where(vectors.is_complete("tax_vector", len(incomes) * len(years)))
    )
