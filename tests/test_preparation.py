from __future__ import annotations

import json
import math
from collections import Counter
from datetime import date

import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    read_exported_text,
    query_duckdb,
    to_sorted_rows,
)
from wattshape.operators import cleaning, describe, features, households, scaling
from wattshape.plans import exploration, households_sql, preparation, preparation_sql
from wattshape.sources.workspace import Workspace

INFINITY = float("inf")
DWELLINGS_SQL = "SELECT row_no, user_id, dwelling_type FROM household_survey"


def read_exported_json(spark, output_dir: str, name: str) -> list[dict]:
    parts = read_exported_text(
        Workspace(spark, output_dir).export(name).current().folder
    )
    return [json.loads(line) for part in parts for line in part.splitlines()]


@pytest.fixture
def degenerate(frame):
    """Return a DataFrame with a constant, an all-missing and a regular column, whose names all need quoting."""
    rows = [(0.1, None, 1), (0.1, NAN, None), (None, None, 4), (0.1, None, 10)]
    return frame("`a.b` double, `x y` double, `it``s` int", rows)


def test_scaling_constant_and_all_missing_columns(degenerate):
    for method in scaling.METHODS:
        scaled_df = scaling.scale_columns(
            degenerate, dict.fromkeys(["a.b", "x y"], method)
        )
        assert {row[:2] for row in scaled_df.collect()} == {(None, None)}
    scaled_df = scaling.scale_columns(
        degenerate, dict.fromkeys(degenerate.columns, "min_max"), constant=0.0
    )
    assert list(map(tuple, scaled_df.collect())) == [
        (0, None, 0),
        (0, None, None),
        (None, None, 1 / 3),
        (0, None, 1),
    ]


def test_imputing_all_missing_columns(degenerate):
    assert tuple(cleaning.fill_mean(degenerate).collect()[1]) == (0.1, None, 5.0)
    assert tuple(cleaning.fill_median(degenerate, fallback=-1).collect()[1]) == (
        0.1,
        -1.0,
        4.0,
    )
    assert tuple(cleaning.fill_zero(degenerate).collect()[1]) == (0.1, 0.0, 0)


def test_histograms_and_statistics_of_constant_and_all_missing_columns(degenerate):
    bins = to_sorted_rows(
        describe.compute_histograms(degenerate, degenerate.columns, 2).select(
            "attribute", "bin_no", "value_count"
        )
    )
    assert bins == [("a.b", 0, 3), ("a.b", 1, 0), ("it`s", 0, 2), ("it`s", 1, 1)]
    pairwise_bins = to_sorted_rows(
        describe.compute_pairwise_histograms(degenerate, degenerate.columns, 2)
    )
    assert pairwise_bins == [("a.b", "it`s", 0, 0, 1), ("a.b", "it`s", 0, 1, 1)]
    correlations = to_sorted_rows(
        describe.compute_correlations(degenerate, degenerate.columns)
    )
    assert correlations == [
        ("a.b", "it`s", 2, None),
        ("a.b", "x y", 0, None),
        ("x y", "it`s", 0, None),
    ]
    assert to_sorted_rows(describe.compute_summary_statistics(degenerate, ["x y"])) == [
        ("x y", 0, *[None] * 7)
    ]


def test_approximate_quartiles_are_observed_values_within_rank_error(spark, degenerate):
    medians_df = describe.compute_summary_statistics(
        degenerate, statistics=["p50"], exact=False
    )
    assert to_sorted_rows(medians_df) == [("a.b", 0.1), ("it`s", 4), ("x y", None)]
    summary = describe.compute_summary_statistics(
        spark.range(0, 100_001, numPartitions=7), exact=False
    ).first()
    rank_tolerance = summary.value_count * describe.RANK_ERROR + 1
    assert (summary.p25, summary.p50, summary.p75) == pytest.approx(
        (25_000, 50_000, 75_000), abs=rank_tolerance
    )


def test_complete_rows_are_sampled_uniformly_despite_duplicates(spark, degenerate):
    assert to_sorted_rows(
        describe.sample_complete_rows(degenerate, ["a.b", "it`s"], 10, 0)
    ) == [(0.1, 1.0), (0.1, 10.0)]
    df = spark.range(0, 30_000, numPartitions=5).selectExpr(
        "IF(id < 10000, 0, id) AS x"
    )
    sample, same_seed_sample, other_seed_sample = (
        to_sorted_rows(describe.sample_complete_rows(df, ["x"], 1_500, seed))
        for seed in (0, 0, 99)
    )
    assert len(sample) == 1_500 and sample == same_seed_sample != other_seed_sample
    bin_counts = Counter(x // 10_000 for (x,) in sample)
    assert bin_counts == dict.fromkeys(range(3), pytest.approx(500, abs=70))


@pytest.mark.parametrize("key", [["row_no"], []])
def test_sampling_is_independent_of_partitioning(spark, key):
    df = spark.range(3_000).selectExpr("id AS row_no", "id % 700 AS x")
    sample, repartitioned_sample = (
        to_sorted_rows(describe.sample_complete_rows(input_df, ["x"], 200, 0, key))
        for input_df in (df, df.repartition(3))
    )
    assert (
        sample
        == repartitioned_sample
        != to_sorted_rows(describe.sample_complete_rows(df, ["x"], 200, 1, key))
    )


def test_drop_incomplete_rows_checks_all_columns_by_default(spark, small):
    assert (
        preparation.drop_incomplete_rows(spark, small)
        .where("remarks IS NULL")
        .isEmpty()
    )
    assert (
        not preparation.keep_complete_answers(spark, small)
        .where("remarks IS NULL")
        .isEmpty()
    )


def test_drop_missing_supports_any_and_all_modes(frame):
    df = frame("text string, number double", [(" ", 0.0), ("", 1.0), (None, NAN)])
    assert to_sorted_rows(cleaning.drop_missing(df)) == [(" ", 0.0)]
    assert to_sorted_rows(cleaning.drop_missing(df, how="all")) == [
        ("", 1.0),
        (" ", 0.0),
    ]


def test_products_and_quotients_of_missing_values_and_zeros(frame):
    cases = {
        (6.0, 4): (24.0, 1.5),
        (NAN, 4): (0.0, 0.0),
        (-2.0, None): (0.0, -INFINITY),
        (2.0, 0): (0.0, INFINITY),
        (0.0, 0): (0.0, None),
        (None, None): (None, None),
    }
    derived_df = features.derive(
        features.derive(frame("a double, b int", cases), "a", "b", "*"), "a", "b", "/"
    )
    assert [(row["a*b"], row["a/b"]) for row in derived_df.collect()] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("job", "arguments", "message"),
    [
        (
            preparation.scale_features,
            {"methods": {"occupants": "log"}},
            "unknown scaling methods",
        ),
        (preparation.derive_features, {"operators": ["+"]}, "unknown operator"),
        (preparation.fill_with_mean, {"columns": ["remarks"]}, "not numeric"),
        (preparation.drop_incomplete_rows, {"columns": ["absent"]}, "unknown columns"),
        (preparation.prepare_table, {"steps": [("shuffle", {})]}, "unknown steps"),
        (preparation.split_randomly, {"test_share": 1.0}, "between 0 and 1"),
        (exploration.describe_dataset, {"statistics": ["mode"]}, "unknown statistics"),
    ],
)
def test_invalid_arguments_raise_value_error(spark, small, job, arguments, message):
    with pytest.raises(ValueError, match=message):
        job(spark, small, **arguments)


def test_scaling_summarizes_all_numeric_columns_and_feeds_downstream_job(
    spark, small, out
):
    preparation.scale_features(spark, small, out)
    records = read_exported_json(spark, out, "household_survey_scaled_summary")
    report = {column: stats for record in records for column, stats in record.items()}
    assert len(report) == 22
    assert (
        report["occupants"]["mean_value"],
        report["occupants"]["std_value"],
    ) == pytest.approx((0, 1))
    ((median,),) = to_sorted_rows(
        query_duckdb(small, f"SELECT median(issue_1) FROM ({households_sql.SURVEY})")
    )
    assert report["issue_1"]["p50"] == median
    exploration.describe_dataset(
        spark, out, out, dataset="household_survey_scaled", columns=["floor_area"]
    )
    (summary,) = read_exported_json(spark, out, "household_survey_scaled_summary")
    assert (summary["min_value"], summary["max_value"]) == (
        {"floor_area": 0},
        {"floor_area": 1},
    )


@pytest.mark.parametrize(
    ("job", "dataset", "statement"),
    [
        (preparation.split_randomly, "power_consumption", households_sql.BILLS),
        (preparation.split_by_category, "household_survey", DWELLINGS_SQL),
        (
            preparation.prepare_table,
            "household_survey",
            preparation_sql.PREPARED_FEATURES,
        ),
    ],
    ids=["random", "stratified", "chain"],
)
def test_split_jobs_write_train_and_test_tables_with_previews(
    spark, awkward, out, job, dataset, statement
):
    split_df = job(spark, awkward, out)
    expected = query_duckdb(awkward, statement)
    assert_same_rows(split_df.drop("subset"), expected)
    test_count = math.ceil(expected.num_rows / 5)
    for subset, row_count in [
        ("test", test_count),
        ("train", expected.num_rows - test_count),
    ]:
        stored_df = Workspace(spark, out).table(f"{dataset}_{subset}").read()
        assert (
            stored_df.count()
            == split_df.where(split_df.subset == subset).count()
            == row_count
        )
        assert [
            list(row)
            for row in read_exported_json(spark, out, f"{dataset}_{subset}_preview")
        ] == [stored_df.columns] * 5


@pytest.mark.parametrize(
    ("end", "issues"),
    [(date(2018, 1, 31), 1), (date(2018, 12, 31), 6), (date(2019, 2, 1), 7)],
)
def test_counts_billing_cycles_in_date_range(end, issues):
    assert households.count_billing_cycles(date(2018, 1, 1), end) == issues
