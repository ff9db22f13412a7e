"""Multi-table inner joins on a potentially skewed join key.

Adaptive query execution (AQE) does not reliably handle this skew. By default it skips chained joins, because splitting
one join would add a shuffle to the next, and it sizes tasks by input rather than output. Instead, each hot key is
salted in the table with the most rows for that key, and its rows in the other tables are replicated for every salt.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshape.functions.columns import collection_literal
from wattshape.operators.splits import seeded_hash
from wattshape.session import shuffle_partition_count

# Salt buckets are hash-partitioned across tasks, so each task needs many of them for the load to balance.
PIECES_PER_TASK = 32


class SaltingPlan(NamedTuple):
    """How to salt a hot key: the index of the table to split and the number of salt buckets."""

    table: int
    pieces: int


def find_hot_keys(
    tables: Sequence[DataFrame],
    key: str,
    piece_rows: int = 10_000,
    tasks: int | None = None,
) -> dict[str, SaltingPlan]:
    """Return a salting plan for each key (as a string) whose estimated join output exceeds ``piece_rows`` rows."""
    max_buckets = PIECES_PER_TASK * (
        tasks or shuffle_partition_count(tables[0].sparkSession)
    )
    tagged_keys = reduce(
        DataFrame.union,
        (table.select(key, F.lit(i).alias("_table")) for i, table in enumerate(tables)),
    )
    count_exprs = [f"count_if(_table = {i})" for i in range(len(tables))]
    join_size_sql = " * ".join(
        f"greatest({count_expr}, 1D)" for count_expr in count_exprs
    )
    hot_keys = (
        tagged_keys.dropna()
        .groupBy(key)
        .agg(
            F.expr(f"array({', '.join(count_exprs)}) AS _counts"),
            F.expr(f"{join_size_sql} AS _joined"),
        )
        .where(f"_joined > {piece_rows}")
        .withColumn(key, F.col(key).cast("string"))
        .orderBy(F.desc("_joined"), key)
    )
    # Any key outside the top max_buckets is smaller than one bucket's share of the output, so it needs no salting.
    return {
        value: SaltingPlan(
            counts.index(max(counts)),
            min(int(join_size // piece_rows) + 1, max(counts), max_buckets),
        )
        for value, counts, join_size in hot_keys.take(max_buckets)
    }


def salted_join(
    tables: Sequence[DataFrame],
    key: str,
    hot_keys: Mapping[str, SaltingPlan],
    tasks: int | None = None,
) -> DataFrame:
    """Inner-join the tables with ``hot_keys`` salted, using ``tasks`` partitions that AQE will not coalesce.

    ``tasks`` defaults to the session's shuffle partition count if any key is hot, and is otherwise left to Spark.
    """
    tables, join_keys = [table.where(F.col(key).isNotNull()) for table in tables], [key]
    if hot_keys:
        tasks = tasks or shuffle_partition_count(tables[0].sparkSession)
        tables, join_keys = [
            _with_salt(table, i, key, hot_keys) for i, table in enumerate(tables)
        ], [key, "_salt"]
    partitioned = (
        table.repartition(tasks, *join_keys) if tasks else table for table in tables
    )
    return reduce(lambda left, right: left.join(right, join_keys), partitioned).drop(
        "_salt"
    )


def _with_salt(
    table: DataFrame, table_index: int, key: str, hot_keys: Mapping[str, SaltingPlan]
) -> DataFrame:
    entries = {value: plan._asdict() for value, plan in hot_keys.items()}
    plan_col = collection_literal(
        entries, "map<string, struct<table int, pieces int>>"
    )[F.col(key).cast("string")]
    salts_sql = "sequence(0, coalesce(_hot.pieces, 1) - 1)"
    if any(plan.table == table_index for plan in hot_keys.values()):
        # Assign salts round-robin to spread exact duplicates too. Sorting keeps this deterministic on task retries.
        sorted_table = table.sortWithinPartitions(seeded_hash(table.columns, 0))
        table = sorted_table.withColumn("_turn", F.monotonically_increasing_id())
        salts_sql = f"IF(_hot.table = {table_index}, array(int(_turn % _hot.pieces)), {salts_sql})"
    return (
        table.withColumn("_hot", plan_col)
        .withColumn("_salt", F.expr(f"explode({salts_sql})"))
        .drop("_hot", "_turn")
    )
