"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re

import pytest

from tests.support import get_executed_plan
from wattshape.operators import groups, households, profiles, splits, tax
from wattshape.plans import context, exploration, readings, registry
from wattshape.plans.groups import group_energy_error, group_sizes
from wattshape.plans.profiles import calendar_gaps, hourly_load, load_days
from wattshape.session import broadcast_if_small
from wattshape.sources.tables import load_table


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_weekday_group_assignment_uses_two_shuffles_and_no_python_udfs_or_joins(
    spark, small
):
    plan = get_executed_plan(
        groups.assign_weekday_groups(
            profiles.weekday_means(load_days(spark, small)), [[0.0] * 96] * 2
        )
    )
    assert count_shuffles(plan) == 2
    assert not re.search("Python|Join", plan)


@pytest.mark.parametrize(
    ("job", "count"),
    [(readings.quarter_hour_means, 1), (calendar_gaps, 2), (hourly_load, 2)],
)
def test_shuffle_counts(spark, small, job, count):
    assert count_shuffles(get_executed_plan(job(spark, small))) == count


@pytest.mark.parametrize("job", [group_sizes, group_energy_error])
def test_group_reports_use_single_scan_without_joins(spark, small, job):
    plan = get_executed_plan(job(spark, small))
    assert plan.count("Scan ") == 1 and "Join" not in plan


def test_pair_plot_sampling_avoids_global_sort(spark, small):
    plan = get_executed_plan(exploration.pair_plot_points(spark, small))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_weather_sources_use_broadcast_joins(spark, small, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(context.choose_weather_sources(spark, small))
    assert (
        plan.count("BroadcastHashJoin") == 2
        and "city_weather" not in plan
        and "SortMergeJoin" not in plan
    )


def test_table_above_row_limit_is_not_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spark.range(20).join(
        broadcast_if_small(spark.range(10), most_rows=9), "id"
    )
    assert "Broadcast" not in get_executed_plan(joined_df) and joined_df.count() == 10


def test_split_by_key_avoids_sort_and_shuffle(spark, small):
    plan = get_executed_plan(
        splits.train_test_split(
            load_table(spark, small, "household_survey"), key=["row_no"]
        )
    )
    assert "Scan parquet" in plan and "Sort" not in plan and count_shuffles(plan) == 0


def test_predicate_pushdown_and_column_pruning(spark, small, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(readings.quarter_hour_means(spark, small))
    assert (
        "EqualTo(channelid,0)" in plan
        and "LessThanOrEqual(w,10000.0)" in plan
        and "received_on" not in plan
    )
    assert "GreaterThanOrEqual(reporttime,2018-07-09" in get_executed_plan(
        readings.extract_study_fortnight(spark, small)
    )
    assert "LessThan(reporttime,2018-07-30" in get_executed_plan(
        context.smooth_weather(spark, small)
    )
    assert "evaluations" not in get_executed_plan(registry.list_layers(spark, small))


def test_skewed_township_uses_aqe_skew_join_when_statistics_are_not_broadcast(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    incomes_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "'city' AS city",
        "101 AS tax_year",
        "string(IF(id % 10 > 0, 0, id % 970)) AS township",
        "'village' AS village",
        "sqrt(id) AS mean_income",
        "cbrt(id) AS median_income",
    )
    scaled_df = tax.scale_incomes(incomes_df, tax.township_statistics(incomes_df))
    assert "skew=true" in get_executed_plan(scaled_df)
