"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the number of iterations scales with the logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lotstar.operators.joins import lookup
from lotstar.sources.scratch import materialize


def build_edges(df: DataFrame, node_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Build edges connecting all nodes with equal values in `group_cols`, which must not contain nulls.

    Each node is connected to the smallest node in its group, so n nodes need n - 1 edges rather than all pairs.
    """
    groups_df = df.groupBy(*group_cols).agg(
        F.min(node_col).alias("parent"), F.max(node_col).alias("_last")
    )
    parents_df = materialize(groups_df.filter("parent < _last").drop("_last"))
    return lookup(df, parents_df, group_cols).selectExpr(
        f"{node_col} AS node", "parent"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the smallest node reachable from it."""
    src, dst = edges.columns
    edges = _materialize_edges(
        edges.selectExpr(
            f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS parent"
        )
    )
    while not _has_converged(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    roots_df = edges.select("parent").distinct().selectExpr("parent AS node", "parent")
    return edges.union(roots_df).withColumnRenamed("parent", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edges, dropping self-loops. Edges always point from a node to a smaller parent."""
    return materialize(edges.filter("node != parent").distinct())


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    nodes_df = edges.selectExpr(
        "inline(array(struct(node, true AS upward), struct(parent AS node, false AS upward)))"
    )
    return (
        nodes_df.groupBy("node")
        .agg(expr("any(upward) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents_df = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup(edges, min_parents_df, ["parent"], "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and reattach its other parents to that one."""
    joined_df = lookup(edges, _get_min_parents(edges), ["node"])
    return joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
