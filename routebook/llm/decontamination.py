"""Benchmark decontamination using size-partitioned MinHash containment search (Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is near zero between a short benchmark item and a long
document that contains it. Items are therefore partitioned by size, and for each partition documents
are split into overlapping windows twice the maximum item size. Containment in a window then gives
a lower bound on Jaccard similarity, which determines how many hashes the partition needs. An item
that matches a window on any hash is verified against the words of the full document.

The index is broadcast, so documents are scanned without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from routebook.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, concat_ranges
from routebook.llm.batches import MIB, map_texts, text_bytes
from routebook.llm.staging import ROW_KEY, filter_rows, row_key, staged
from routebook.llm.words import (
    PUNCTUATION_TRANSLATION,
    SHINGLE_WORDS,
    generate_permutation_multipliers,
    build_shingle_sets,
    shingles,
    split_words,
)

# Partition n holds items with up to _CELL * 2**n shingles, which is also its window stride.
_CELL = 8
_FILTER_MASK = np.uint32(2**22 - 1)
# Approximate index overhead per item, excluding its text.
_ITEM_BYTES = 1024
_LEAKS_SCHEMA = "leaks array<struct<item_id: long, containment: double>>"


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for containment search.

    An item is leaked if a document contains at least a ``threshold`` fraction of its distinct
    shingles. ``miss_rate`` bounds the false negative probability for an item quoted contiguously.
    A benchmark whose index would exceed ``index_bytes`` is sharded, with one scan per shard.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    miss_rate: float = 1e-6
    index_bytes: int = 64 * MIB

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")

    def hashes_needed(self, min_item_size: int, window_size: int) -> int:
        """Return the number of hashes needed to meet ``miss_rate`` for an item at the threshold."""
        min_overlap = self.threshold * min_item_size
        jaccard = min_overlap / (min_item_size + window_size - min_overlap)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-jaccard))

    def exact_shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.translate(PUNCTUATION_TRANSLATION).split()
        return set(
            zip(*(words[n:] for n in range(min(self.shingle_words, len(words)))))
        )


class IndexPartition(NamedTuple):
    """MinHash signatures for one item size range, stored as sorted ``keys`` and their ``items``.

    Each key packs a permutation index and its MinHash value. ``present`` is a bitmap over the low
    bits of those values and acts as a prefilter that avoids most key lookups.
    """

    level: int
    n_hashes: int
    keys: np.ndarray
    items: np.ndarray
    present: np.ndarray

    def matches(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and item index of each hash match, given one signature per window."""
        window_idx, hash_idx = np.nonzero(self.present[signatures & _FILTER_MASK])
        keys = (hash_idx << 32) | signatures[window_idx, hash_idx]
        starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - starts
        return np.repeat(window_idx, counts), self.items[concat_ranges(starts, counts)]


def find_leaks(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return the ``leaks`` found in each row of ``docs`` (``doc_id``, ``text``).

    ``leaks`` is a sorted array of the ``items`` (``item_id``, ``text``) contained in the document,
    each with its ``item_id`` and exact ``containment``. Words are split on ASCII punctuation and
    whitespace, and A-Z is lowercased. An item shorter than a shingle only matches a whole document.

    Null texts and texts without words never match. Texts are never truncated. Null and duplicate
    ids are preserved, duplicate items are reported once, and other columns are ignored. Empty
    ``docs`` produces no rows, and empty ``items`` produces no leaks.
    """
    exploded_leaks = _find_contaminated_rows(docs, items, config).select(
        *ROW_KEY, explode("leaks").alias("leak")
    )
    leaks_by_row = exploded_leaks.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("leak")).alias("leaks")
    )
    joined = docs.select("doc_id", *row_key()).join(leaks_by_row, ROW_KEY, "left")
    return joined.select("doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop the rows for which ``find_leaks`` reports a leak, preserving all columns."""
    return filter_rows(docs, _find_contaminated_rows(docs, items, config), "left_anti")


def build_index(
    texts: Sequence[bytes], config: ContainmentConfig
) -> list[IndexPartition]:
    """Build the MinHash index and return its non-empty partitions in ascending item size order."""
    hashes, offsets = build_shingle_sets(
        texts, config.shingle_words, PUNCTUATION_TRANSLATION
    )
    sizes = np.diff(offsets)
    levels = np.where(sizes > 0, np.frexp((sizes - 1) // _CELL)[1], -1)
    partitions = []
    for level in np.unique(levels[levels >= 0]).tolist():
        items = np.flatnonzero(levels == level)
        n_hashes = config.hashes_needed(sizes[items].min(), 2 * _CELL << level)
        item_hashes = hashes[concat_ranges(offsets[items], sizes[items])].astype(
            np.uint32
        )
        starts = sizes_to_offsets(sizes[items])[:-1]
        minhashes = np.array(
            [
                np.minimum.reduceat(item_hashes * m, starts)
                for m in generate_permutation_multipliers(n_hashes)
            ]
        )
        keys = ((np.arange(n_hashes)[:, None] << 32) | minhashes).ravel()
        order = np.argsort(keys)
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[minhashes & _FILTER_MASK] = True
        item_per_key = items[order % len(items)].astype(np.int32)
        partitions.append(
            IndexPartition(level, n_hashes, keys[order], item_per_key, prefilter)
        )
    return partitions


def candidates(
    texts: Sequence[bytes], index: Sequence[IndexPartition], config: ContainmentConfig
) -> list[tuple[int, int]]:
    """Return the sorted (text index, item index) pairs that share at least one MinHash value."""
    if not index:
        return []
    hashes, offsets = shingles(
        split_words(texts, PUNCTUATION_TRANSLATION), config.shingle_words
    )
    # Split each text into cells of _CELL shingles, padding the last cell with the final shingle.
    cell_counts = -(-np.diff(offsets) // _CELL)
    text_idx = offsets_to_segment_ids(sizes_to_offsets(cell_counts))
    cell_idx = concat_ranges(0, cell_counts)
    positions = offsets[text_idx] + _CELL * cell_idx + np.arange(_CELL)[:, None]
    cell_hashes = hashes.astype(np.uint32)[
        np.minimum(positions, offsets[text_idx + 1] - 1)
    ]
    multipliers = generate_permutation_multipliers(
        max(partition.n_hashes for partition in index)
    )
    cell_signatures = np.array(
        [(cell_hashes * m).min(axis=0) for m in multipliers]
    ).T.copy()

    packed_pairs = []
    partitions_by_level = {partition.level: partition for partition in index}
    for level in range(index[-1].level + 1):
        # A window spans two adjacent cells. Even-numbered windows become the next level's cells.
        next_cell = np.arange(len(cell_signatures)) + (
            np.diff(text_idx, append=-1) == 0
        )
        window_signatures = np.minimum(cell_signatures, cell_signatures[next_cell])
        if partition := partitions_by_level.get(level):
            window_idx, item_idx = partition.matches(
                window_signatures[:, : partition.n_hashes]
            )
            packed_pairs.append(np.unique((text_idx[window_idx] << 32) | item_idx))
        is_even = cell_idx % 2 == 0
        cell_signatures = window_signatures[is_even]
        text_idx = text_idx[is_even]
        cell_idx = cell_idx[is_even] // 2
    return [
        divmod(pair, 2**32) for pair in np.unique(np.concatenate(packed_pairs)).tolist()
    ]


def _find_contaminated_rows(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Return the keys and leaks of contaminated rows. A key may appear once per benchmark shard."""
    items = items.select(col("item_id").cast("long"), text_bytes())
    estimated_bytes = items.agg(F.sum(length("text") + _ITEM_BYTES)).first()[0] or 1
    n_shards = math.ceil(estimated_bytes / config.index_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    shard_results = [
        _scan(docs, items.filter(shard_id == shard).distinct().collect(), config)
        for shard in range(n_shards)
    ]
    return reduce(lambda acc, df: acc.union(df), shard_results)


def _scan(
    docs: DataFrame, items: Sequence[tuple[int, bytes]], config: ContainmentConfig
) -> DataFrame:
    ids = [item_id for item_id, _ in items]
    texts = [bytes(text) for _, text in items]
    index = [tuple(partition) for partition in build_index(texts, config)]
    broadcast_index = docs.sparkSession.sparkContext.broadcast((ids, texts, index))

    def search_batch(batch: Sequence[bytes]) -> list[list[list[tuple[int, float]]]]:
        item_ids, item_texts, partitions = broadcast_index.value
        leaks: list[list[tuple[int, float]]] = [[] for _ in batch]
        cached_row, doc_shingles = None, set()
        for row, item in candidates(
            batch, [IndexPartition(*p) for p in partitions], config
        ):
            if row != cached_row:
                cached_row = row
                doc_shingles = config.exact_shingles(batch[row])
            item_shingles = config.exact_shingles(item_texts[item])
            if (
                containment := len(item_shingles & doc_shingles) / len(item_shingles)
            ) >= config.threshold:
                leaks[row].append((item_ids[item], containment))
        return [leaks]

    contaminated = staged(
        map_texts(docs, search_batch, _LEAKS_SCHEMA, row_key()).filter(
            "size(leaks) > 0"
        )
    )
    broadcast_index.unpersist()
    return contaminated
