"""Flattening and transitive closure for parent-child hierarchies."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from routebook.operators.lookups import Lookup, enrich, optional, required
from routebook.scratch import materialize_with_metrics

_LABEL_SUFFIXES = ("id", "code", "name")
_NODE_KEY = ("tree", "instance", "node_id")


def flatten_hierarchy(
    levels: Mapping[str, DataFrame], child_lookup: Callable[..., Lookup] = optional
) -> DataFrame:
    """Flatten a hierarchy into one row per path, starting from the first level.

    Each level is a set of list values and contributes ``<level>_id``, ``<level>_code`` and
    ``<level>_name``. ``child_lookup`` determines how children are joined. By default, incomplete
    paths are padded with nulls. Use ``required`` to keep only complete paths, or
    ``optional_many`` for hierarchies of unbounded size.
    """
    root = next(iter(levels))
    paths_df = levels[root].selectExpr(
        "instance", *(f"lov_{s} AS {root}_{s}" for s in _LABEL_SUFFIXES)
    )
    for parent, child in pairwise(levels):
        label_columns = {
            f"{child}_{suffix}": f"lov_{suffix}" for suffix in _LABEL_SUFFIXES
        }
        paths_df = enrich(
            paths_df,
            child_lookup(
                levels[child], {f"{parent}_id": "lov_parent_id"}, **label_columns
            ),
        )
    return paths_df


def select_path_labels(paths_df: DataFrame, levels: Iterable[str]) -> DataFrame:
    """Select the distinct codes and names along the paths, dropping the ids."""
    label_columns = [
        f"{level}_{suffix}" for level in levels for suffix in ("code", "name")
    ]
    return paths_df.select("instance", *label_columns).distinct()


def transitive_closure(nodes_df: DataFrame) -> DataFrame:
    """Pair every node with itself and each of its ancestors.

    ``nodes_df`` has one row per ``tree``, ``instance`` and ``node_id``, with a ``parent_id``; a
    dangling parent reference ends the path. The result contains ``ancestor_id`` and ``distance``,
    the length of the shortest path to that ancestor.

    Each iteration doubles the path length covered, so depth d takes about log2(d) iterations.
    """
    edges_df = enrich(
        nodes_df.filter("parent_id <> node_id"),
        required(nodes_df, {"tree": "tree", "parent_id": "node_id"}),
    )
    paths_df = edges_df.selectExpr(
        *_NODE_KEY, "parent_id AS ancestor_id", "1 AS distance"
    )
    max_distance = 1
    while True:
        # Paths that have already ended or cycled have no new ancestor at this distance.
        is_frontier = col("distance") == max_distance
        paths_df, metrics = materialize_with_metrics(
            paths_df, unfinished=count_if(is_frontier)
        )
        if not metrics["unfinished"]:
            break
        extended_df = enrich(
            paths_df.filter(is_frontier).selectExpr(*_NODE_KEY, "ancestor_id AS via"),
            required(
                paths_df, {"tree": "tree", "via": "node_id"}, "ancestor_id", "distance"
            ),
        ).selectExpr(
            *_NODE_KEY, "ancestor_id", f"distance + {max_distance} AS distance"
        )
        paths_df = (
            paths_df.unionByName(extended_df.filter("ancestor_id <> node_id"))
            .groupBy(*_NODE_KEY, "ancestor_id")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
    return paths_df.unionByName(
        nodes_df.selectExpr(*_NODE_KEY, "node_id AS ancestor_id", "0 AS distance")
    )


def with_cycle_flags(closure_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add ``ancestor_in_cycle``, which is true if the ancestor is reachable from its own parent."""
    cycle_join_keys = {"tree": "tree", "parent_id": "node_id", "node_id": "ancestor_id"}
    cycle_nodes_df = enrich(nodes_df, required(closure_df, cycle_join_keys))
    return enrich(
        closure_df,
        optional(
            cycle_nodes_df, {"tree": "tree", "ancestor_id": "node_id"}, loops="true"
        ),
    ).selectExpr(
        *_NODE_KEY, "ancestor_id", "distance", "loops IS TRUE AS ancestor_in_cycle"
    )
