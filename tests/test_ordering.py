"""Tests that check row indexing, sliding windows, exact quantiles, salted joins and splits against reference results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import NAN, assert_same_rows, query_duckdb, to_sorted_rows
from wattshape.operators import describe, households, ordering, splits, weather
from wattshape.operators.joins import find_hot_keys, salted_join
from wattshape.plans import context_sql

INFINITY = float("inf")
PERIOD = (date(2018, 7, 1), date(2018, 7, 30))


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_global_row_index_follows_sort_order_without_skew_from_duplicates(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 4_000, numPartitions=20).selectExpr(
        "IF(id % 10 = 0, hash(id), 7) AS value"
    )
    indexed_df = ordering.with_global_row_index(df, ["value"], "position")
    sorted_rows = sorted(indexed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in sorted_rows] == list(range(4_000))
    assert [row.value for row in sorted_rows] == sorted(
        row.value for row in df.collect()
    )
    assert max_partition_fraction(indexed_df) < 0.4


@pytest.mark.parametrize("piece_rows", [1, 7, 100])
def test_chunked_smoothing_of_skewed_station_matches_reference(
    spark, awkward, tmp_path, piece_rows
):
    reports_df = spark.read.parquet(f"{awkward}/city_weather.parquet")
    duplicates_df = reports_df.select(
        F.lit(str(datetime(2018, 7, 17, 12))).cast("timestamp_ntz"),
        F.lit("甲市-東"),
        F.round("temperature"),
        F.lit(1.0),
    )
    skewed_df = reports_df.union(duplicates_df).union(
        reports_df.withColumn("area", F.lit("甲市-東"))
    )
    assert ordering.find_hot_groups(
        weather.parse_station_reports(skewed_df), weather.STATION, piece_rows
    )
    skewed_df.toPandas().to_parquet(
        tmp_path / "city_weather.parquet", coerce_timestamps="us"
    )
    smoothed_df = weather.smooth(
        weather.reports_between(skewed_df, *PERIOD), piece_rows
    )
    assert_same_rows(
        smoothed_df, query_duckdb(str(tmp_path), context_sql.SMOOTHED_WEATHER)
    )


@pytest.mark.parametrize(
    "values",
    [
        [5.0],
        [2.0, 1.0],
        [3.0] * 50,
        [0.0, -0.0, 5e-324, 1e-323, -5e-324],
        [-1.7e308, 1.7e308, 1.0, 2.0, 1e300, 3.0],
        [1.0, math.nextafter(1.0, 2), math.nextafter(1.0, 0), 1.0, 1e12, 0.5],
        [*np.random.default_rng(0).lognormal(0, 8, 5_000), *[1.0] * 1_000],
    ],
)
def test_quartiles_are_exact(frame, values):
    df = frame("x double", [(value,) for value in [*values, None, NAN]]).repartition(3)
    summary = describe.compute_summary_statistics(
        df, statistics=["value_count", "p25", "p50", "p75"]
    ).first()
    assert summary.value_count == len(values)
    assert list(summary[2:]) == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-14, abs=0
    )


def test_quartiles_handle_infinite_values(frame):
    values = [-INFINITY, -2.0, -1.0, 0.0, 1.0, 2.0, 3.0, INFINITY, INFINITY]
    summary = describe.compute_summary_statistics(
        frame("x double", [(value,) for value in values])
    ).first()
    assert (summary.p25, summary.p50, summary.p75, summary.max_value) == (
        -1.0,
        1.0,
        3.0,
        INFINITY,
    )


def test_salting_hot_keys_preserves_join_result(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    first_df = spark.range(3_000).selectExpr(
        "IF(id < 2000, 1, nullif(id % 50, 9)) AS key", "id AS a"
    )
    second_df = spark.range(160).selectExpr(
        "IF(id < 110, 2, id % 50) AS key", "id AS b"
    )
    third_df = spark.range(80).selectExpr("id % 40 AS key", "id AS c")
    hot_keys = find_hot_keys(
        [first_df, second_df, third_df], "key", piece_rows=100, tasks=16
    )
    assert {key: skew_info.table for key, skew_info in hot_keys.items()} == {
        "1": 0,
        "2": 1,
    }
    joined_df = salted_join([first_df, second_df, third_df], "key", hot_keys, tasks=16)
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        first_df.join(second_df, "key").join(third_df, "key")
    )
    assert max_partition_fraction(joined_df.where("key = 1")) < 0.5


def test_many_to_many_join_key_is_partitioned_by_output_size(spark):
    sites_df = spark.range(0, 900, numPartitions=1).selectExpr(
        "greatest(id, 499) AS user_id", "'copy' AS location_city"
    )
    facts_df = spark.range(0, 900, numPartitions=1).selectExpr(
        "greatest(id, 499) AS user_id", "id AS occupants"
    )
    joined_df = households.join_household_tables(sites_df, [facts_df])
    assert joined_df.count() == 500 * 500 + 400
    assert max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize(
    ("rows", "share"),
    [(0, 0.2), (1, 0.2), (5, 0.2), (1_001, 0.2), (1_000, 0.1), (77, 0.35)],
)
@pytest.mark.parametrize("key", [[], ["a"]])
def test_split_has_exact_size_and_preserves_duplicates(spark, rows, share, key):
    df = spark.range(rows).selectExpr(
        "nullif(id % 300, 4) AS a", "IF(id % 3 = 0, NULL, 'x') AS b"
    )
    split_df = splits.train_test_split(df, share, key=key)
    assert split_df.where("subset = 'test'").count() == math.ceil(
        round(rows * share, 9)
    )
    assert to_sorted_rows(split_df.drop("subset")) == to_sorted_rows(df)


def test_split_depends_on_seed_but_not_row_order(spark):
    df = spark.range(2_000).selectExpr("id % 1500 AS a")
    split_rows = to_sorted_rows(splits.train_test_split(df))
    assert (
        to_sorted_rows(
            splits.train_test_split(df.repartition(5).sortWithinPartitions(F.desc("a")))
        )
        == split_rows
    )
    assert to_sorted_rows(splits.train_test_split(df, seed=1)) != split_rows
    for segment in (
        [row for row in split_rows if row[0] < 500],
        [row for row in split_rows if row[0] >= 1_000],
    ):
        assert sum(subset == "test" for _, subset in segment) / len(
            segment
        ) == pytest.approx(0.2, abs=0.05)


def test_stratified_split_preserves_proportions(spark):
    df = spark.range(1_503).selectExpr(
        "id", "IF(id < 700, NULL, string(int(sqrt(id * 37 % 900)))) AS kind"
    )
    counts = Counter(
        (row.kind, row.subset)
        for row in splits.train_test_split(df, strata=["kind"]).collect()
    )
    assert (
        sum(count for (_, subset), count in counts.items() if subset == "test") == 301
    )
    for stratum in {stratum for stratum, _ in counts}:
        size = counts[stratum, "test"] + counts[stratum, "train"]
        assert counts[stratum, "test"] in (size // 5, math.ceil(size / 5))


def test_samples_and_folds_have_exact_sizes_per_label(spark):
    df = spark.range(5_000).selectExpr(
        "id", "int(log10(id + 1)) + int(id = 4999) AS label"
    )
    class_sizes = {0: 9, 1: 90, 2: 900, 3: 4_000, 4: 1}
    assert df.where(splits.exact_sample_condition(df, ["id"], 0.1, 0)).count() == 500
    sample_counts = Counter(
        row.label
        for row in df.where(
            splits.exact_sample_condition(df, ["id"], 0.1, 0, "label")
        ).collect()
    )
    assert sample_counts == {
        label: math.ceil(size / 10) for label, size in class_sizes.items()
    }

    fold_counts = Counter(
        map(
            tuple,
            df.select(
                "label", splits.assign_fold(df, ["id"], 10, 0, "label")
            ).collect(),
        )
    )
    counts_by_label = [
        [fold_counts[label, fold] for fold in range(1, 11)] for label in class_sizes
    ]
    assert [sum(counts) for counts in counts_by_label] == list(class_sizes.values())
    assert all(max(counts) - min(counts) <= 1 for counts in counts_by_label)
    assert set(np.sum(counts_by_label, axis=0)) == {500}
