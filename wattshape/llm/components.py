"""Connected components via alternating large-star/small-star (Kiveris et al., 2014), in logarithmically many rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshape.llm.frames import settled


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root`` (component minimum), given edges as two integer columns."""
    src_col, dst_col = input_edges.columns
    oriented_edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = settled(oriented_edges.where("node > root").distinct())
    while not _is_star_forest(edges):
        edges = settled(_small_star_step(_large_star_step(edges)))
    return edges


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = edges.withColumnRenamed("root", "via").join(
        settled(min_neighbours), "via", "left"
    )
    return joined.select("node", F.coalesce("lowest", "via").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return (
        edges.join(min_neighbours, "node")
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array((node AS id, true AS below), (root AS id, false AS below)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(below) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )
