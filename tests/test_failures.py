"""Results must not change after task retries or executor loss."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tests.support import to_sorted_rows
from wattshape.learning import kmeans
from wattshape.operators import joins, profiles, splits
from wattshape.plans.profiles import load_days
from wattshape.sources.tables import load_table
from wattshape.sources.workspace import Workspace


def inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister all shuffle outputs and drop cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def salted_self_join(readings: DataFrame) -> DataFrame:
    join_inputs = [
        readings.select("user_id", "reporttime"),
        readings.select("user_id", "channelid").distinct(),
    ]
    return joins.salted_join(
        join_inputs,
        "user_id",
        joins.find_hot_keys(join_inputs, "user_id", piece_rows=500),
        tasks=4,
    )


def random_split(readings: DataFrame) -> DataFrame:
    return splits.train_test_split(readings.drop("w"))


@pytest.mark.parametrize(
    "operator", [profiles.day_profiles, salted_self_join, random_split]
)
def test_stored_results_are_unchanged_after_task_retries_and_shuffle_loss(
    spark, small, out, operator
):
    readings = load_table(spark, small, "meter_readings")
    flaky_df = operator(
        inject_first_attempt_failure(readings.repartition(3, "reporttime"))
    )
    simulate_executor_loss(spark)
    stored_df = (
        Workspace(spark, out)
        .table("result")
        .replace(inject_first_attempt_failure(flaky_df))
    )
    assert to_sorted_rows(stored_df) == to_sorted_rows(operator(readings))


def test_clustering_recovers_from_lost_cached_blocks(spark, small):
    with kmeans.profile_blocks(load_days(spark, small)) as blocks:
        initial_centers = kmeans.starting_centers(
            kmeans.build_coreset(blocks, 3), 3, 1, 0
        )
        (before,) = kmeans.run_lloyd(blocks, initial_centers, 0.0)
        simulate_executor_loss(spark)
        (after,) = kmeans.run_lloyd(blocks, initial_centers, 0.0)
    assert np.array_equal(before.centers, after.centers) and np.array_equal(
        before.counts, after.counts
    )
