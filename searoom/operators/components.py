"""Connected components of a graph given as an edge list.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Paths shorten geometrically, and the number of edges never grows.
A node's neighbours are only aggregated or joined, never collected, so high-degree nodes are safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.storage.scratch import materialize


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Label each `node` connected to another node with the minimum node ID in its `component`.

    `src_col` and `dst_col` name the edge endpoints. Each group of the `scope` columns is a separate graph.
    """
    edges = df.filter(F.col(src_col) != F.col(dst_col)).select(
        *scope,
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges, scope), scope), "components")
        if _is_star_forest(edges, scope):
            break
    members = edges.select(
        *scope,
        F.explode(F.array("high", "low")).alias("node"),
        F.col("low").alias("component")
    )
    return members.distinct()


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges, scope).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, [*scope, "low"], "left").select(
        *scope, "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    return (
        edges.join(_min_neighbours(edges, scope), [*scope, "high"])
        .select(
            *scope,
            F.explode(F.array("high", "low")).alias("high"),
            F.col("lowest").alias("low")
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope, "high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        *scope, F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy(*scope, "node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
