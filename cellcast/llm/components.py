"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.corpus import checkpoint_and_coalesce
from cellcast.llm.salting import with_group_aggregates


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "root", "root", "node").alias("own", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("own")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter("least < own and degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["own"], "other", {"least": F.min("other")}
    )
    return with_min.filter("other > own").select(
        F.col("other").alias("node"), F.least("own", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(edges, ["node"], "root", {"least": F.min("root")})
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``pairs`` is an edge list with two columns of non-null ids. The number of iterations is logarithmic in the length
    of the longest path, and is zero if the graph is already a star forest.
    """
    src, dst = pairs.columns
    oriented_edges = pairs.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = checkpoint_and_coalesce(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_coalesce(
            _small_star(checkpoint_and_coalesce(_large_star(edges)))
        )
    return edges
