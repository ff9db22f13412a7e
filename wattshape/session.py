"""Spark session setup, checkpointing and execution helpers."""

from __future__ import annotations

import math
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = threading.Lock()

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training iterations and micro-batches repeat their query plans. These two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("wattshape").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def shared_folder(spark: SparkSession) -> str:
    """The session's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="wattshape-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it can be reused even after executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class CountedFrame(NamedTuple):
    rows: DataFrame
    size: int


def materialize_counted(df: DataFrame) -> CountedFrame:
    """Checkpoint ``df`` with ``materialize`` and count its rows in the same pass."""
    observation = Observation()
    return CountedFrame(
        materialize(df.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Prepare ``df`` for a single action, after which Spark deletes its shuffle files without waiting for GC."""
    with _SHUFFLE_CLEANUP_LOCK, configured(
        df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"
    ):
        return df.select("*")


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use for a shuffle that adaptive query execution does not coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count(spark: SparkSession, rows: int, fewest: int, most: int) -> int:
    """Return the task count for ``rows``: one per core, adjusted to target ``fewest`` to ``most`` rows per task."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, rows // fewest),
        math.ceil(rows / most),
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Mark a narrow DataFrame for a broadcast join, or return it unchanged if it exceeds ``most_rows`` rows."""
    arrow_table = df.limit(most_rows + 1).toArrow()
    return (
        df
        if len(arrow_table) > most_rows
        else df.sparkSession.createDataFrame(arrow_table, df.schema).hint("broadcast")
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any] | dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df.coalesce(1) if records else df


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
