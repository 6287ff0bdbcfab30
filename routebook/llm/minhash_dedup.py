"""Near-duplicate detection with min-max hashing (Ji et al., 2013), verified on full shingle sets.

Each permutation of a document's shingles yields two signature values, the minimum and the
maximum. Each matches between two documents with probability equal to their Jaccard similarity,
so half as many permutations give an unbiased estimate with slightly lower variance. Documents
that match on an entire band share an LSH bucket.

Every candidate pair in a bucket is covered without materialising the pairs:

1. Documents with identical shingle sets are deduplicated.
2. Large buckets are pruned of documents with too many unique shingles to match any other member.
   This eliminates buckets caused by shared boilerplate.
3. Candidates are partitioned into bounded-size blocks by an anchor derived from their buckets.
   Each block is compared exactly and reduced to one document per cluster, repeating while the
   reduction is worthwhile. Runtime is therefore linear in the size of a large near-duplicate group.
4. A document that still shares a bucket with another cluster is replicated to that cluster's
   blocks for comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    pmod,
    struct,
    xxhash64,
)

from routebook.llm.arrays import (
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    to_list_array,
)
from routebook.llm.batches import map_texts, text_bytes
from routebook.llm.components import connected_components, union_edges
from routebook.llm.staging import (
    ROW_KEY,
    broadcast_if_few_rows,
    filter_rows,
    row_key,
    staged,
)
from routebook.llm.words import (
    SHINGLE_WORDS,
    generate_permutation_multipliers,
    build_shingle_sets,
)
from routebook.operators.grouping import aggregate_by_key

# Bytes per unit of block capacity. Document sizes are rounded up, so each uses at least one unit.
_PLACE_BYTES = 4096
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, the false negative rate is 2e-6 for a pair exactly at the threshold and 5e-9
    at similarity 0.8. ``block_documents`` and ``crowded_bucket`` affect performance, not results.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    bands: int = 48
    band_rows: int = 5
    block_documents: int = 1024
    crowded_bucket: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.bands % 2:
            raise ValueError(
                "threshold must lie in (0, 1] and the number of bands must be even"
            )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a signature column per set: minima, then maxima under the same permutations."""
        multipliers = generate_permutation_multipliers(self.bands * self.band_rows // 2)
        nonempty = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty]
        values = hashes.astype(np.uint32)
        permuted = np.empty_like(values)
        extremes = np.zeros((2, len(multipliers), len(offsets) - 1), np.uint32)
        for i, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            extremes[0, i, nonempty] = np.minimum.reduceat(permuted, starts)
            extremes[1, i, nonempty] = np.maximum.reduceat(permuted, starts)
        return extremes.reshape(2 * len(multipliers), -1)

    def sketch(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, list[bytes], pa.Array]:
        """Return each text's shingle count, shingle set digest and LSH bucket per band."""
        hashes, offsets = build_shingle_sets(texts, self.shingle_words)
        banded = self.signatures(hashes, offsets).reshape(
            self.bands, self.band_rows, -1
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for row in range(self.band_rows):
            buckets = mix64(buckets + banded[:, row])
        digests = [
            xxhash.xxh3_128_digest(shingles)
            for shingles in np.split(hashes, offsets[1:-1])
        ]
        bucket_offsets = self.bands * np.arange(len(texts) + 1)
        return (
            np.diff(offsets),
            digests,
            to_list_array(buckets.T.ravel().view(np.int64), bucket_offsets),
        )

    def compare(self, block: pa.Table) -> pa.Table:
        """Cluster a block by exact Jaccard similarity; ``root`` is each cluster's smallest node."""
        hashes, offsets = build_shingle_sets(
            block["text"].to_pylist(), self.shingle_words
        )
        sizes = np.diff(offsets)
        intersections = intersection_sizes(hashes, offsets)
        nodes, node_indices = np.unique(block["node"].to_numpy(), return_inverse=True)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        roots = np.arange(len(nodes))
        for start in range(0, len(sizes), 256):
            intersection = intersections[start : start + 256].astype(np.int64)
            union = sizes[start : start + 256, None] + sizes - intersection
            left, right = np.nonzero(
                intersection * threshold.denominator >= union * threshold.numerator
            )
            union_edges(roots, node_indices[start + left], node_indices[right])
        return pa.table({"node": nodes, "root": nodes[roots]})


def near_duplicate_documents(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose shingle sets meet the Jaccard threshold.

    Returns one row per id: ``doc_id``, ``n_shingles`` (shingle set size), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether the two ids are equal). Texts are
    split on whitespace with A-Z lowercased, and shingles are compared as 64-bit hashes.

    A text shorter than the shingle size forms a single shingle. Null texts and texts without words
    never match. Texts are never truncated. For duplicate ids, the row with the largest shingle set
    is used. Rows with null ids are dropped, other columns are ignored, and empty input produces
    empty output.
    """
    return _cluster_documents(docs, method).select(
        col("row_id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_documents``, one per id, with all input columns."""
    kept_keys = staged(
        _cluster_documents(docs, method).filter("kept").select(*ROW_KEY, "repeated")
    )
    unique_id_rows = filter_rows(docs, kept_keys.filter("NOT repeated"), "left_semi")
    duplicate_id_rows = filter_rows(docs, kept_keys.filter("repeated"), "left_semi")
    return unique_id_rows.union(duplicate_id_rows.dropDuplicates(["doc_id"]))


def intersection_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes using incidence matrix products.

    Only off-diagonal entries are meaningful.
    """
    order = np.argsort(hashes, kind="stable")
    set_ids = offsets_to_segment_ids(offsets)[order]
    starts = np.flatnonzero(run_start_mask(hashes[order]))
    counts = np.diff(starts, append=len(order))
    # Batch elements from the same sets together so that each matrix product has few rows.
    shared_elements = np.flatnonzero(counts > 1)
    shared_elements = shared_elements[np.argsort(set_ids[starts[shared_elements]])]
    intersections = np.zeros((len(offsets) - 1,) * 2, np.int32)
    for batch_start in range(0, len(shared_elements), _SHINGLE_BATCH_SIZE):
        batch = shared_elements[batch_start : batch_start + _SHINGLE_BATCH_SIZE]
        batch_sets, rows = np.unique(
            set_ids[concat_ranges(starts[batch], counts[batch])], return_inverse=True
        )
        incidence = np.zeros((len(batch_sets), len(batch)), np.float32)
        incidence[rows, offsets_to_segment_ids(sizes_to_offsets(counts[batch]))] = 1
        intersections[np.ix_(batch_sets, batch_sets)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    return intersections


def _cluster_documents(docs: DataFrame, method: MinMaxHash) -> DataFrame:
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = staged(map_texts(docs, method.sketch, schema, row_key()))
    documents = _with_representatives(sketches)
    representatives = documents.filter("node = row_id AND n_shingles > 0").select(
        *ROW_KEY
    )
    members = _find_candidate_buckets(
        sketches.join(representatives, ROW_KEY, "left_semi")
    )

    candidates = representatives.join(
        members.selectExpr("node AS row_id"), "row_id", "left_semi"
    )
    texts = filter_rows(docs, staged(candidates), "left_semi")
    texts = texts.select(col("doc_id").cast("long").alias("node"), text_bytes())
    capacity_units = ceil(length("text") / _PLACE_BYTES)
    texts = staged(texts.dropDuplicates(["node"]).withColumn("places", capacity_units))

    members = _prune_large_buckets(members, texts, method)
    clusters = _merge_within_blocks(members, texts, method)
    components = connected_components(
        _find_cross_cluster_edges(members, clusters, texts, method)
    )
    assignments = clusters.join(
        components.withColumnRenamed("node", "root"), "root", "left"
    )
    component_id = coalesce("component_id", "root", "node")
    return documents.join(assignments, "node", "left").withColumns(
        {"component_id": component_id, "kept": component_id == col("row_id")}
    )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Deduplicate by id and set ``node`` to the smallest id with the same non-empty shingle set."""
    deduplicated = sketches.groupBy("row_id").agg(
        F.max(struct("n_shingles", "row_hash", "digest")).alias("row"),
        (count("*") > 1).alias("repeated"),
    )
    documents = deduplicated.select("row_id", "row.*", "repeated")
    representatives = aggregate_by_key(
        documents.filter("n_shingles > 0"), ["digest"], node=F.min("row_id")
    )
    joined = documents.join(representatives, "digest", "left").drop("digest")
    return staged(joined.withColumn("node", coalesce("node", "row_id")))


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's size and smallest node."""
    entries = sketches.select(
        explode("buckets").alias("bucket"), col("row_id").alias("node")
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("leader")
    )
    return staged(entries.join(staged(buckets.filter("size > 1")), "bucket"))


def _prune_large_buckets(
    members: DataFrame, texts: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Remove documents from large buckets when they provably cannot match any other member.

    To match, the fraction of a document's shingles found in the other must meet the threshold.
    """
    is_large_bucket = col("size") > method.crowded_bucket
    large_bucket_members = members.filter(is_large_bucket)
    if large_bucket_members.isEmpty():
        return members

    def extract_shingles(batch: Sequence[bytes]) -> list[pa.Array]:
        hashes, offsets = build_shingle_sets(batch, method.shingle_words)
        return [to_list_array(hashes.view(np.int64), offsets)]

    large_bucket_nodes = broadcast_if_few_rows(
        staged(large_bucket_members.select("node").distinct())
    )
    shingles = map_texts(
        texts.join(large_bucket_nodes, "node"),
        extract_shingles,
        "shingles array<long>",
        ["node"],
    )
    occurrences = shingles.selectExpr(
        "node", "size(shingles) AS n", "explode(shingles) AS hash"
    )
    shingle_stats = occurrences.groupBy("hash").agg(
        count("*").alias("uses"), F.min("node").alias("node"), F.min("n").alias("n")
    )
    unique_counts = shingle_stats.filter("uses = 1").groupBy("node", "n").count()
    unmatchable_nodes = unique_counts.filter(
        1 - col("count") / col("n") < method.threshold - 1e-9
    )
    retained_members = large_bucket_members.join(unmatchable_nodes, "node", "left_anti")
    return members.filter(~is_large_bucket).unionByName(staged(retained_members))


def _assign_blocks(nodes: DataFrame, keys: list[str], method: MinMaxHash) -> DataFrame:
    """Add a ``block`` id that hash-partitions each ``keys`` group into bounded-size ``parts``."""
    n_blocks = ceil(F.sum("places") / method.block_documents)
    with_block_counts = nodes.join(aggregate_by_key(nodes, keys, parts=n_blocks), keys)
    return with_block_counts.withColumn(
        "block", xxhash64(*keys, pmod(xxhash64("node"), col("parts")))
    )


def _assign_anchors(members: DataFrame) -> DataFrame:
    """Find each candidate's anchor by taking two hops to the smallest node sharing a bucket.

    The second hop puts a group's peripheral nodes in its blocks, avoiding many tiny blocks.
    """
    min_neighbours = aggregate_by_key(members, ["node"], mate=F.min("leader"))
    two_hop = min_neighbours.join(
        min_neighbours.selectExpr("node AS mate", "mate AS further"), "mate", "left"
    )
    return two_hop.select("node", coalesce("further", "mate").alias("anchor"))


def _merge_within_blocks(
    members: DataFrame, texts: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Cluster candidates within blocks and return each with its ``anchor`` and cluster ``root``."""

    def cluster_blocks(blocks: DataFrame) -> DataFrame:
        block_texts = blocks.select("node", "block").join(
            texts.select("node", "text"), "node"
        )
        return staged(
            blocks.drop("block").join(
                _compare_within_blocks(block_texts, method), "node"
            )
        )

    nodes = staged(
        _assign_anchors(members).join(texts.select("node", "places"), "node")
    )
    clusters = merged = cluster_blocks(_assign_blocks(nodes, ["anchor"], method))
    while True:
        split_groups = merged.filter("parts > 1")
        n_nodes, n_roots = split_groups.agg(
            count("*"), count_if(expr("node = root"))
        ).first()
        if 2 * n_roots >= n_nodes:
            return clusters.drop("parts")
        roots = split_groups.filter("node = root").select(*nodes.columns)
        merged = cluster_blocks(_assign_blocks(roots, ["anchor"], method))
        with_new_roots = clusters.join(
            merged.selectExpr("node AS root", "root AS lower"), "root", "left"
        )
        clusters = staged(
            with_new_roots.withColumn("root", coalesce("lower", "root")).drop("lower")
        )


def _find_cross_cluster_edges(
    members: DataFrame, clusters: DataFrame, texts: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Find edges between roots by comparing all pairs that share a bucket but not a cluster."""
    # Each anchor's largest cluster gets dedicated blocks that need no comparison with each other.
    cluster_sizes = clusters.groupBy("anchor", "root").count()
    largest_clusters = aggregate_by_key(
        cluster_sizes, ["anchor"], largest=F.max(struct("count", "root"))["root"]
    )
    flagged = clusters.join(largest_clusters, "anchor").withColumn(
        "main", expr("root = largest")
    )
    block_assignments = staged(
        _assign_blocks(flagged, ["anchor", "main"], method).select(
            "node", "root", "block"
        )
    )

    replicas = _replicate_to_host_blocks(
        members.select("bucket", "node").join(block_assignments, "node")
    )
    block_pair_nodes = replicas.selectExpr(
        "node", "root", "least(block, host) AS low", "greatest(block, host) AS high"
    )
    block_pair_texts = block_pair_nodes.distinct().join(texts, "node")
    return _compare_within_blocks(
        block_pair_texts.selectExpr("low", "high", "root AS node", "text"), method
    )


def _replicate_to_host_blocks(members: DataFrame) -> DataFrame:
    """Pair each bucket member with every ``host`` block that has another cluster in that bucket."""
    single_root = expr("if(min(root) = max(root), min(root), NULL) AS only_class")
    host_blocks = staged(
        members.groupBy("bucket", col("block").alias("host")).agg(single_root)
    )
    # Near duplicates share a bucket in most bands, so deduplicate buckets with identical hosts.
    bucket_fingerprints = aggregate_by_key(
        host_blocks,
        ["bucket"],
        roster=bit_xor(xxhash64("host", "only_class")),
        mixed=expr("any(only_class IS NULL) OR min(only_class) < max(only_class)"),
    )
    candidates, host_blocks = (
        df.join(bucket_fingerprints.filter("mixed"), "bucket")
        .drop("bucket", "mixed")
        .distinct()
        for df in (members, host_blocks)
    )
    return candidates.join(host_blocks, "roster").filter("NOT root <=> only_class")


def _compare_within_blocks(texts: DataFrame, method: MinMaxHash) -> DataFrame:
    """Compare the documents in each block and return ``node`` and ``root``.

    All columns other than ``node`` and ``text`` form the block's grouping key.
    """
    blocks = texts.groupBy(texts.drop("node", "text").columns)
    return blocks.applyInArrow(
        lambda block: method.compare(block), "node long, root long"
    )
