"""Connected components: a distributed algorithm and an in-memory union-find for bounded inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from routebook.llm.staging import staged
from routebook.operators.grouping import aggregate_by_key


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` (smallest reachable node) for a two-column edge list.

    The smallest node of each component is omitted. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until the graph is a star forest, which takes a logarithmic number of iterations
    even on a path graph. Neighbours are processed with a min aggregation and a join, never
    collected into a list, so a high-degree node cannot exhaust a task's memory.
    """
    oriented_edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("parent"),
    )
    edges = staged(oriented_edges.filter("node <> parent").distinct())
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component_id")


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, ["node"], lowest=F.min("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to the minimum of its parent and that parent's neighbours."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_min_parent_per_node(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child AND n > 1").count() == 0


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components connected by each edge, updating ``roots`` in place.

    ``roots`` maps each index to the smallest index in its component.
    """
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
