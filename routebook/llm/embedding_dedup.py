"""Exact near-duplicate vector search using tiled int8 products with rigorous error bounds.

Identical vectors are deduplicated, and the distinct vectors are hash-partitioned into tiles of
bounded size. Only the int8-quantised tiles, a quarter of the float32 size, are shuffled for
pairwise comparison. Each tile pair yields candidate vectors, and only those are fetched in full and
verified in double precision. Tasks return a match count and one edge per vector, not all pairs.

There are no false negatives, but the cost is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from routebook.llm.components import connected_components, union_edges
from routebook.llm.staging import staged

# Element limit per tile, so tiles of high-dimensional vectors have fewer rows.
_TILE_ELEMENTS = 2**21
_STRIP_ROWS = 256
# Allows for float32 rounding in the scales, errors and scaled products.
_ROUNDING_TOLERANCE = 1e-5
_TILE_PAIR_KEYS = ["width", "low", "high"]


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated by ``scale * codes``; ``error`` is the L2 norm of the residual."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, tile_rows: int = 8192
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``.

    Returns one row per id: ``vec_id``, ``n_links`` (number of other vectors matched directly),
    ``component_id`` (smallest reachable id) and ``kept`` (whether ``vec_id`` is that id).

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, never match.
    Neither do vectors of different dimensions. For duplicate ids, the greatest valid vector is
    used. Null ids are dropped, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    rows = _deduplicate_by_id(vectors)
    grouped_by_vector = rows.filter("vector IS NOT NULL").groupBy("vector")
    distinct_vectors = staged(
        grouped_by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    tiled = _assign_tiles(distinct_vectors, tile_rows)

    candidates = (
        _build_tile_pairs(tiled)
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(
            lambda tiles: _screen_candidates(tiles, threshold),
            "width int, low int, high int, node long",
        )
    )
    verified = staged(
        candidates.join(tiled.drop("width"), "node")
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(
            lambda group: _verify_candidates(group, threshold),
            "node long, root long, links long",
        )
    )

    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(verified.select("node", "root"))
    clustered = distinct_vectors.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    component_id = coalesce("component_id", "node", "vec_id")
    return rows.join(clustered, "vector", "left").select(
        "vec_id",
        expr("nvl(links, 0) + nvl(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise non-zero vectors and quantise them to int8, with a per-vector scale and error."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scale[:, None])
    error = np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
    return QuantisedVectors(codes.astype(np.int8), scale, error.astype(np.float32))


def iter_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``left`` indices, ``right`` indices and a candidate pair mask for each strip of rows.

    For unit vectors with quantisation errors e and f, the Cauchy-Schwarz inequality bounds the
    difference between their cosine similarity and their quantised dot product by e + f + e * f.
    When a tile is compared with itself, each pair is yielded only once.
    """
    # Float matrix multiplication is faster than integer, and float32 sums are exact up to 2**24.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    right_codes = right.codes.astype(exact_dtype).T
    cutoff = np.float32(threshold - _ROUNDING_TOLERANCE)
    max_right_error = right.error.max()
    for row_start in range(0, len(left.codes), _STRIP_ROWS):
        strip = slice(row_start, row_start + _STRIP_ROWS)
        col_start = row_start if left is right else 0
        products = left.codes[strip].astype(exact_dtype) @ right_codes[:, col_start:]
        products *= right.scale[col_start:]
        if left is right:
            products[np.tril_indices(len(products))] = -np.inf
        scale = left.scale[strip, None]
        error = left.error[strip, None]
        row_max = products.max(axis=1, keepdims=True)
        rows = np.flatnonzero(
            row_max * scale + error + (1 + error) * max_right_error >= cutoff
        )
        error_bound = error[rows] + (1 + error[rows]) * right.error[col_start:]
        is_candidate = products[rows] * scale[rows] + error_bound >= cutoff
        columns = np.flatnonzero(is_candidate.any(axis=0))
        yield row_start + rows, col_start + columns, is_candidate[:, columns]


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    valid_vector = when(
        is_finite & exists("embedding", lambda x: x != 0), col("embedding")
    )
    rows = vectors.select(col("vec_id").cast("long"), valid_vector.alias("vector"))
    rows_with_id = rows.filter("vec_id IS NOT NULL")
    return staged(rows_with_id.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _assign_tiles(distinct_vectors: DataFrame, tile_rows: int) -> DataFrame:
    with_width = distinct_vectors.withColumn("width", size("vector"))
    rows_per_tile = least(lit(tile_rows), ceil(_TILE_ELEMENTS / col("width")))
    tile_counts = with_width.groupBy("width").agg(
        ceil(count("*") / rows_per_tile).cast("int").alias("tiles")
    )
    # Safe to broadcast: with one row per vector length, a million rows would need 5e11 elements.
    with_tile_count = with_width.join(broadcast(staged(tile_counts)), "width")
    return with_tile_count.withColumn(
        "tile", pmod(xxhash64("node"), col("tiles")).cast("int")
    )


def _build_tile_pairs(tiled: DataFrame) -> DataFrame:
    """Quantise each tile to int8 and replicate it once for every tile pair it belongs to."""
    packed = tiled.groupBy("width", "tile").applyInArrow(
        _pack_tile,
        "width int, tile int, tiles int, nodes binary, codes binary, scale binary, error binary",
    )
    replicated = packed.withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
    return replicated.withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors as a float64 matrix, scaled by powers of two so squares don't overflow."""
    values = rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    values = values.reshape(len(rows), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _pack_tile(rows: pa.Table) -> pa.Table:
    arrays = {
        "nodes": rows["node"].to_numpy(),
        **quantise(_to_scaled_matrix(rows))._asdict(),
    }
    keys = {name: rows[name][:1] for name in ("width", "tile", "tiles")}
    return pa.table(
        keys | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _unpack_tile(tile: dict) -> tuple[np.ndarray, QuantisedVectors]:
    codes = np.frombuffer(tile["codes"], np.int8).reshape(-1, tile["width"])
    scale, error = (
        np.frombuffer(tile[name], np.float32) for name in ("scale", "error")
    )
    return np.frombuffer(tile["nodes"], np.int64), QuantisedVectors(codes, scale, error)


def _screen_candidates(tiles: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes that may have a near-duplicate within one tile pair."""
    unpacked = [_unpack_tile(tile) for tile in tiles.to_pylist()]
    (left_nodes, left), (right_nodes, right) = unpacked[0], unpacked[-1]
    candidate_nodes = []
    for rows, columns, is_candidate in iter_candidate_pairs(left, right, threshold):
        candidate_nodes += [
            left_nodes[rows[is_candidate.any(axis=1)]],
            right_nodes[columns],
        ]
    nodes = np.unique(np.concatenate(candidate_nodes))
    keys = {name: pa.repeat(tiles[name][0], len(nodes)) for name in _TILE_PAIR_KEYS}
    return pa.table(keys | {"node": nodes})


def _verify_candidates(candidates: pa.Table, threshold: float) -> pa.Table:
    """Return each matched node's exact link count and smallest reachable node in one tile pair."""
    candidates = candidates.sort_by("node")
    nodes, copy_counts, tile_ids = (
        candidates[name].to_numpy() for name in ("node", "copies", "tile")
    )
    vectors = _to_scaled_matrix(candidates)
    norms = np.linalg.norm(vectors, axis=1)
    left_idx = np.flatnonzero(tile_ids == tile_ids.min())
    right_idx = np.flatnonzero(tile_ids == tile_ids.max())
    left = quantise(vectors[left_idx])
    right = left if tile_ids.min() == tile_ids.max() else quantise(vectors[right_idx])

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows, columns, is_candidate in iter_candidate_pairs(left, right, threshold):
        rows, columns = left_idx[rows], right_idx[columns]
        similarities = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        is_match = is_candidate & (similarities >= threshold)
        link_counts[rows] += is_match @ copy_counts[columns]
        link_counts[columns] += copy_counts[rows] @ is_match
        match_rows, match_columns = np.nonzero(is_match)
        union_edges(roots, rows[match_rows], columns[match_columns])
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )
