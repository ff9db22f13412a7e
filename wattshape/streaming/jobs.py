"""Streaming jobs that read from a directory of incoming Parquet files.

Each job processes any new files and returns the stored table. With a trigger ``interval``, such as ``"1 minute"``,
it keeps polling the directory until stopped. Writes are idempotent: each is labelled with its batch ID and skipped
if that label is already committed, so replaying a batch after a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wattshape.operators import groups, profiles, readings, weather
from wattshape.session import configured, local_frame, materialize
from wattshape.sources import schemas
from wattshape.sources.dated import DatePartitionedTable
from wattshape.sources.tables import load_cluster_models
from wattshape.sources.workspace import Table, Workspace
from wattshape.streaming.ledger import Revision, apply_delivery

# Running sums are few and pre-aggregated before the shuffle, while each state partition writes files in every batch.
STATE_PARTITIONS = 8


def keep_quarter_hour_means(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the mean power per meter and quarter hour as readings arrive."""
    sink = DatePartitionedTable(
        spark,
        f"{Workspace(spark, out_dir).root}/live_quarter_hour_means",
        "period_start",
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        revision = _apply_batch_to_ledger(sink, batch_df, label)
        sink.rewrite(
            revision.dates, readings.slot_means(revision.after), label, by_date=True
        )

    return _run_stream(
        inbox, "meter_readings", sink, write_batch, files_per_batch, interval
    )


def keep_day_profiles(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    *,
    models_dir: str,
    model_name: str = groups.DEFAULT_MODEL,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write each meter's day profile and group once the day has enough readings, and update it on late data."""
    workspace = Workspace(spark, out_dir)
    centers = groups.require_latest_centers(
        load_cluster_models(models_dir, workspace), model_name
    )
    sink = DatePartitionedTable(spark, f"{workspace.root}/live_day_profiles")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        revision = _apply_batch_to_ledger(sink, batch_df, label)
        days_df = groups.assign_nearest_center(revision.revised_days(), centers).drop(
            "squared_distance"
        )
        if sink.exists():
            updated_df = revision.after.where("is_new")
            days_df = days_df.unionByName(
                sink.on(revision.dates).join(updated_df, readings.DAY_KEY, "left_anti")
            )
        sink.rewrite(revision.dates, days_df, label)

    return _run_stream(
        inbox, "meter_readings", sink, write_batch, files_per_batch, interval
    )


def keep_group_relation(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    *,
    models_dir: str,
    model_name: str = groups.DEFAULT_MODEL,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each household's weekday groups from running sums, retracting the old values of revised days."""
    workspace = Workspace(spark, out_dir)
    centers = groups.require_latest_centers(
        load_cluster_models(models_dir, workspace), model_name
    )
    sink = workspace.table("live_group_relation", profiles.WEEKDAY_KEY)
    sums_table = Table(spark, f"{sink.path}_state/sums", profiles.WEEKDAY_KEY)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        revision = _apply_batch_to_ledger(sink, batch_df, label)
        revised_df = materialize(revision.revised_days())
        terms = [
            profiles.weekday_deltas(revised_df),
            profiles.weekday_deltas(revision.outdated_days(revised_df), sign=-1),
        ]
        if sums_table.exists():
            terms.append(sums_table.read(among=terms[0].select(profiles.WEEKDAY_KEY)))
        updated_sums_df = sums_table.upsert(
            profiles.weekday_sums(reduce(DataFrame.unionByName, terms)), label
        )
        assignments_df = groups.assign_nearest_center(
            profiles.weekday_means_from_sums(updated_sums_df), centers
        )
        sink.upsert(assignments_df.drop("profile", "squared_distance"), label)

    return _run_stream(
        inbox, "meter_readings", sink, write_batch, files_per_batch, interval
    )


def keep_city_weather(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the mean temperature and humidity per city and report time as station reports arrive.

    Running sums are kept in Spark's state store, with one entry per city and hour regardless of the station count.
    """
    sink = Workspace(spark, out_dir).table("live_city_weather", ["city", "reporttime"])
    return _run_stream(
        inbox,
        "city_weather",
        sink,
        sink.upsert,
        files_per_batch,
        interval,
        weather.live_city_means,
    )


def _apply_batch_to_ledger(sink: Table, batch_df: DataFrame, label: str) -> Revision:
    return apply_delivery(
        DatePartitionedTable(sink.spark, f"{sink.path}_state/ledger"), batch_df, label
    )


def _run_stream(
    inbox: str,
    source_name: str,
    sink: Table,
    write_batch: Callable[[DataFrame, str], object],
    files_per_batch: int | None,
    interval: str | None,
    stateful_aggregation: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write each micro-batch to ``sink`` using ``write_batch``. A batch holds new rows or their updated aggregates."""
    spark = sink.spark
    schema = schemas.TABLES[source_name]
    transform = stateful_aggregation or (lambda df: df)

    def process_batch(batch_df: DataFrame, batch_id: int | str) -> None:
        label = f"batch-{batch_id}"
        if sink.labelled(label):
            # A replayed batch must still be fully consumed, or a stateful query would not commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, label)

    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        transform(reader.parquet(inbox))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{sink.path}_state/checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_batch)
    )
    state_partitions_conf = configured(
        spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)
    )
    with state_partitions_conf if stateful_aggregation else nullcontext():
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not sink.exists():
        process_batch(transform(local_frame(spark, [], schema)), "none")
    return sink.read()
