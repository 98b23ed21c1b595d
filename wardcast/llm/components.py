"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

The edge count never grows, and the number of iterations is logarithmic in the longest path.
A node's neighbours are never collected in one task, so a component can span the whole graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.operators.joins import with_group_aggregates
from wardcast.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id reachable from it.

    ``edges`` has two columns of node ids. The root (smallest node) of each component is omitted.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    with scratch_scope(edges.sparkSession) as scope:
        oriented_edges = materialize(oriented_edges.distinct())
        while not _is_star_forest(oriented_edges):
            oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
        return scope.keep(oriented_edges.withColumnRenamed("neighbour", "component"))


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(oriented_edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.least("node", "lowest").alias("neighbour")
    )


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src = F.coalesce(F.nullif("neighbour", "lowest"), "node").alias("node")
    return (
        _with_min_neighbour(oriented_edges)
        .select(src, F.col("lowest").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one neighbour."""
    by_node = _symmetrize_edges(oriented_edges).groupBy("node")
    bounds = by_node.agg(
        F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
    )
    return bounds.filter("lowest < node AND lowest < highest").count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], spread_by="neighbour", lowest=F.min("neighbour")
    )
