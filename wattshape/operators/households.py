"""Transformations for household data: the uploaded survey, stored tables, bills and site coordinates."""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshape.functions import vectors
from wattshape.functions.columns import (
    collection_literal,
    named,
    nan_to_null,
    number,
    number_sql,
    quote,
)
from wattshape.functions.times import timestamp_literal
from wattshape.operators.joins import find_hot_keys, salted_join
from wattshape.operators.scaling import (
    collect_by_attribute,
    column_statistics,
    scaled_sql,
)

MONTHS_PER_BILL = 2
LOCATION_COLUMNS = ["location_city", "location_area"]

# Column name prefixes that route each survey column to its target table.
SITE_PREFIX = "location_"
APPLIANCE_PREFIX = "num_"
BILL_PREFIX = "issue_"


def bills_to_long(survey: DataFrame, year: int) -> DataFrame:
    """Unpivot to one row per response and bill, dating ``issue_k`` to the first day of month 2k of ``year``."""
    stack_args = []
    for name in survey.columns:
        if issue_match := re.fullmatch(rf"{BILL_PREFIX}(\d+)", name):
            year_offset, month_index = divmod(
                MONTHS_PER_BILL * int(issue_match[1]) - 1, 12
            )
            stack_args.append(
                f"TIMESTAMP_NTZ '{date(year + year_offset, month_index + 1, 1)}', {number_sql(name)}"
            )
    if not stack_args:
        raise ValueError(f"the survey has no {BILL_PREFIX}<number> columns")
    stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (created_time, kwh_consumption)"
    return survey.selectExpr("*", stack_sql).select(
        "row_no", "created_time", "user_id", "kwh_consumption"
    )


def split_survey(survey: DataFrame, year: int) -> dict[str, DataFrame]:
    """Split the wide survey into the four stored tables, without filtering or deduplicating rows."""
    responses = nan_to_null(survey.drop("row_no"))

    def columns_with_prefix(*prefixes: str) -> list[str]:
        return [name for name in responses.columns if name.startswith(prefixes)]

    return {
        "sites": responses.select(
            "user_id", *map(named, columns_with_prefix(SITE_PREFIX))
        ),
        "appliance_counts": responses.select(
            "user_id", *map(named, columns_with_prefix(APPLIANCE_PREFIX))
        ),
        "customers": responses.drop(
            *columns_with_prefix(SITE_PREFIX, APPLIANCE_PREFIX, BILL_PREFIX)
        ),
        "bills": bills_to_long(survey, year).select(
            "user_id", "kwh_consumption", "created_time"
        ),
    }


def count_billing_cycles(start: date, end: date) -> int:
    """Return the number of bills a household receives in a period."""
    if end < start:
        raise ValueError(f"the period ends on {end}, before it starts on {start}")
    months = 12 * (end.year - start.year) + end.month - start.month
    return max(1, math.ceil(months / MONTHS_PER_BILL))


def bills_to_wide(bills: DataFrame, start: date, end: date) -> DataFrame:
    """Pivot each household's earliest bills in an inclusive date range into ``issue_1``, ``issue_2`` and so on.

    Spark also applies the rank limit before the shuffle, so a household with many bills does not cause skew.
    """
    issues = range(1, count_billing_cycles(start, end) + 1)
    window = Window.partitionBy("user_id").orderBy(
        "created_time", F.asc_nulls_last("kwh_consumption")
    )
    return (
        nan_to_null(
            bills.where(
                F.col("created_time").between(
                    timestamp_literal(start), timestamp_literal(end)
                )
            )
        )
        .withColumn("issue", F.row_number().over(window))
        .where(F.col("issue") <= len(issues))
        .groupBy("user_id")
        .agg(
            *(
                F.expr(f"max(IF(issue = {k}, kwh_consumption, NULL))").alias(
                    f"{BILL_PREFIX}{k}"
                )
                for k in issues
            )
        )
    )


def join_household_tables(
    sites: DataFrame, details: Sequence[DataFrame], wide_bills: DataFrame | None = None
) -> DataFrame:
    """Join sites to the other household tables on ``user_id``. Duplicate ids produce one row per combination.

    ``wide_bills`` has one row per household, so it is excluded from hot key detection.
    """
    tables = [sites, *details]
    hot_keys = find_hot_keys(tables, "user_id")
    return nan_to_null(
        salted_join(
            tables if wide_bills is None else [*tables, wide_bills], "user_id", hot_keys
        )
    )


def collect_weekday_groups(relation: DataFrame) -> DataFrame:
    """Collect each household's groups into a ``weekday_groups`` array, Monday to Sunday, with null for missing days."""
    groups_sql = ", ".join(
        f"min(IF(week_id = {day}, group_id, NULL))" for day in range(1, 8)
    )
    return relation.groupBy("user_id").agg(
        F.expr(f"array({groups_sql})").alias("weekday_groups")
    )


def compute_training_coverage(households: DataFrame, relation: DataFrame) -> DataFrame:
    """Flag each household in either table as ``trainable`` if it has both household data and group labels."""
    row_counts = households.groupBy("user_id").agg(F.count("*").alias("household_rows"))
    return row_counts.join(
        collect_weekday_groups(relation), "user_id", "full"
    ).selectExpr(
        "user_id",
        "coalesce(household_rows, 0) AS household_rows",
        "coalesce(weekday_groups, array_repeat(int(NULL), 7)) AS weekday_groups",
        "coalesce(household_rows > 0 AND size(array_compact(weekday_groups)) > 0, false) AS trainable",
    )


def deduplicate_survey(survey: DataFrame) -> DataFrame:
    """Keep the first row per non-null ``user_id``, in file order (``row_no``) if known, else ordered by all columns."""
    order_by = (
        ["row_no"]
        if "row_no" in survey.columns
        else [named(name).asc_nulls_last() for name in survey.columns]
    )
    window = Window.partitionBy("user_id").orderBy(*order_by)
    ranked = survey.where("user_id IS NOT NULL").withColumn(
        "_answer", F.row_number().over(window)
    )
    return ranked.where("_answer = 1").drop("_answer")


def feature_statistics(survey: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's scaling statistics over all survey responses."""
    # An all-null row does not affect the statistics, but ensures one output row per feature for an empty survey.
    null_row = survey.sparkSession.range(1, numPartitions=1).select()
    return column_statistics(
        survey.unionByName(null_row, allowMissingColumns=True), features
    )


def build_feature_vectors(
    survey: DataFrame, features: Sequence[str], statistics: DataFrame
) -> DataFrame:
    """Build a ``user_vector`` scaled to [0, 1] from each household's first response. Constant features map to 0."""
    stats_by_feature = collect_by_attribute(statistics)
    features_sql = ", ".join(
        scaled_sql(name, stats_by_feature.get(name), constant=0.0) for name in features
    )
    return (
        deduplicate_survey(survey)
        .selectExpr(
            "user_id", *LOCATION_COLUMNS, f"array({features_sql}) AS user_vector"
        )
        .withColumn("is_complete", vectors.is_complete("user_vector", len(features)))
    )


def build_interaction_features(
    survey: DataFrame, pairs: Sequence[Sequence[str]], ranges: DataFrame
) -> DataFrame:
    """Build each household's ``extra`` array of column-pair products, scaled to [0, 1]. Constant products map to 0.

    Spark's size estimate counts an array as a single value, so it would consider this table small enough to broadcast.
    The hint forces a sort-merge join instead, for which the table is already partitioned and sorted.
    """
    scales = [
        (low or 0, high - low if low != high else 1)
        for _, low, high in sorted(ranges.collect())
    ]
    factors, products = _pair_product_columns(pairs)
    scaled = F.zip_with(
        products,
        vectors.matrix_literal(scales),
        lambda x, scale: (x - scale[0]) / scale[1],
    )
    return (
        deduplicate_survey(survey)
        .select("user_id", factors)
        .select("user_id", scaled.alias("extra"))
        .hint("merge")
    )


def product_ranges(survey: DataFrame, pairs: Sequence[Sequence[str]]) -> DataFrame:
    """Compute each product's min (``low``) and max (``high``) over all responses, keyed by pair index (``pos``)."""
    factors, products = _pair_product_columns(pairs)
    exploded = survey.select(factors).select(F.posexplode(products))
    return exploded.groupBy("pos").agg(
        F.min("col").alias("low"), F.max("col").alias("high")
    )


def _pair_product_columns(pairs: Sequence[Sequence[str]]) -> tuple[Column, Column]:
    """Return an array of the columns used in ``pairs`` and an array of the pair products, as in ``product_sql``.

    The products reference the first array, so they must be selected after it. The pairs are embedded as a single
    literal because one expression per pair would bloat the query plan and the generated code.
    """
    names = list(dict.fromkeys(itertools.chain.from_iterable(pairs)))
    pair_indices = collection_literal(
        [[names.index(name) for name in pair] for pair in pairs], "array<array<int>>"
    )

    def multiply_pair(pair: Column) -> Column:
        a = F.get("_factors", pair[0])
        b = F.get("_factors", pair[1])
        return F.coalesce(a * b, 0 * F.coalesce(a, b))

    return F.array(*map(number, names)).alias("_factors"), F.transform(
        pair_indices, multiply_pair
    )


def product_sql(left: str, right: str) -> str:
    """Return SQL for the product of two columns: 0 if one factor is missing, null if both are."""
    a, b = number_sql(left), number_sql(right)
    return f"coalesce({a} * {b}, 0 * coalesce({a}, {b}))"


def site_coordinates(sites: DataFrame, districts: DataFrame) -> DataFrame:
    """Look up the centre coordinates of each site's district. Duplicate districts resolve to the southernmost entry."""
    coordinates = nan_to_null(
        districts.select("district", "latitude", "longitude")
    ).dropna()
    deduplicated = coordinates.groupBy("district").agg(
        F.min(F.struct("latitude", "longitude")).alias("centre")
    )
    return (
        sites.select("user_id", F.concat(*LOCATION_COLUMNS).alias("district"))
        .join(deduplicated, "district", "left")
        .select("user_id", "district", "centre.latitude", "centre.longitude")
    )
