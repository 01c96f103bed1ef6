"""Iterative graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is checkpointed to the shared scratch directory, which truncates the query plan and
limits recomputation after an executor failure to the tasks that it was running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import skew_safe_join
from fleetledger.operators.rows import union_by_name
from fleetledger.sources.scratch import Scratch


def resolve_roots(
    edges: DataFrame, partition_cols: Sequence[str], is_root: Column, scratch: Scratch
) -> DataFrame:
    """Replace each `node`'s `parent` with its first ancestor that satisfies `is_root`.

    Nodes must be unique within `partition_cols`, and every non-root parent must also be a node.
    Uses pointer jumping: each iteration replaces the parent with the grandparent, doubling the
    distance covered. Only unresolved edges are rewritten each time; avoid extra columns on them.
    """
    resolved = []
    edges, unresolved_count = scratch.hold_and_measure(edges, F.count_if(~is_root))
    while unresolved_count:
        grandparents = union_by_name([*resolved, edges]).selectExpr(
            *partition_cols, "node parent", "parent _grandparent"
        )
        resolved.append(edges.filter(is_root))
        next_edges = edges.filter(~is_root).join(
            grandparents, [*partition_cols, "parent"]
        )
        next_edges = next_edges.drop("parent").withColumnRenamed(
            "_grandparent", "parent"
        )
        edges, unresolved_count = scratch.hold_and_measure(
            next_edges, F.count_if(~is_root)
        )
    return union_by_name([*resolved, edges])


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Given `node`-`parent` edges, return each node with its component's minimum node as `parent`.

    The minimum node itself has no output row. Implements the alternating large-star/small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbours
    are only aggregated to their minimum and joined back, so high-degree nodes don't cause skew.
    """
    oriented_edges = edges.filter("node != parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    edges = scratch.hold(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.hold(_small_star(scratch.hold(_large_star(edges))))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_safe_join(edges, min_parents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_safe_join(edges, _get_min_parents(edges), ["node"])
    next_edges = joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )
    return next_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, is_child)"
    )
    degrees = endpoints.groupBy("member").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS tangled")
    )
    return degrees.filter("tangled").isEmpty()
