"""Byte-level BPE encoding and decoding, with a segment tree over each pre-token's byte positions.

Each leaf stores the rank of the pair starting at its position, and each internal node stores the
minimum of its subtree (leftmost on ties), so the root identifies the next merge. A merge updates
three leaves, its own and its active neighbours', and propagates the changes to the root. A
pre-token of n bytes therefore takes O(n log n) steps, even on repetitive input. Each task caches
encoded pre-tokens and vectorizes a batch's cache misses by storing their trees as rows of one
array. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routebook.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    lookup_sorted,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from routebook.llm.batches import MIB, map_texts

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# An encoder resets its pre-token cache once it exceeds this size.
_REMEMBERED_BYTES = 24 * MIB
_NO_PAIR = np.iinfo(np.int64).max
_LEAF_BATCH_SIZE = 2**16
# Taller trees are too rare in a batch to benefit from vectorization and are processed one by one.
_SHARED_HEIGHT = 12


class BytePairCodec(NamedTuple):
    """A BPE vocabulary whose token ids are also its merge ranks.

    ``pairs`` holds the sorted keys of all mergeable token pairs, encoded as
    ``left * len(tokens) + right``. ``merged`` holds the resulting token id for each pair.
    """

    pattern: str
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Build a codec from a token-to-rank mapping, which must include all 256 single bytes."""
        vocab_size = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split_at]] * vocab_size + ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs, merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(vocab_size)], pa.binary()
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        return cls(pattern, tokens, byte_ids, pairs, merged)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a codec from a file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge(self, pretokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each pre-token."""
        data, offsets = from_binary_array(pretokens)
        # Each token id is stored at the position of the token's first byte.
        ids = np.full(len(data), -1, np.int32)
        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for long_idx in np.flatnonzero(heights > _SHARED_HEIGHT):
            positions = slice(offsets[long_idx], offsets[long_idx + 1])
            ids[positions] = self._merge_one(data[positions], int(heights[long_idx]))
        for height in range(1, _SHARED_HEIGHT + 1):
            same_height = np.flatnonzero(heights == height)
            for start in range(
                0, len(same_height), batch_size := _LEAF_BATCH_SIZE >> height
            ):
                batch_indices = same_height[start : start + batch_size]
                positions = concat_ranges(
                    offsets[batch_indices], lengths[batch_indices]
                )
                ids[positions] = self._merge_all(
                    data[positions], lengths[batch_indices], height
                )
        return to_list_array(
            ids[ids >= 0], sizes_to_offsets(segment_sums(ids >= 0, offsets))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""
        in_vocab = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_vocab, ids.values, None))
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    def _merge_one(self, data: np.ndarray, height: int) -> list[int]:
        """Apply BPE merges to one pre-token shorter than ``2**height`` bytes.

        Returns the id of the token starting at each byte position, or -1 if none starts there.
        """
        width, vocab_size = 2**height, len(self.tokens)
        ranks = dict(zip(self.pairs.tolist(), self.merged.tolist()))
        ids = [*self.byte_ids[data].tolist(), -1]
        tree = [_NO_PAIR] * (2 * width)
        next_pos = list(range(1, len(ids)))
        prev_pos = list(range(-1, len(data)))

        def update_leaf(leaf: int) -> None:
            right_id = ids[next_pos[leaf]]
            rank = (
                ranks.get(ids[leaf] * vocab_size + right_id) if right_id >= 0 else None
            )
            node = width + leaf
            value = _NO_PAIR if rank is None else rank * width + leaf
            while node and tree[node] != value:
                tree[node] = value
                node, value = node // 2, min(value, tree[node ^ 1])

        for position in range(len(data)):
            update_leaf(position)
        while tree[1] != _NO_PAIR:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            ids[left], ids[right] = rank, -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for position in (right, left, max(prev_pos[left], 0)):
                update_leaf(position)
        return ids[:-1]

    def _merge_all(
        self, data: np.ndarray, lengths: np.ndarray, height: int
    ) -> np.ndarray:
        """Vectorized ``_merge_one``: each iteration applies one merge per unfinished pre-token."""
        width, n_pretokens = 2**height, len(lengths)
        # Each pre-token gets a row of ``width`` slots; padding separates it from the next one.
        slots = concat_ranges(width * np.arange(n_pretokens), lengths)
        ids = np.full(n_pretokens * width, -1)
        ids[slots] = self.byte_ids[data]
        next_pos = np.arange(len(ids)) + 1
        prev_pos = np.arange(len(ids)) - 1

        def compute_leaf_values(leaves: np.ndarray) -> np.ndarray:
            left_ids = ids[leaves]
            right_ids = ids[next_pos[leaves]]
            pair_idx = lookup_sorted(
                self.pairs, left_ids * len(self.tokens) + right_ids
            )
            mergeable = np.flatnonzero((pair_idx >= 0) & (right_ids >= 0))
            values = np.full(len(leaves), _NO_PAIR)
            values[mergeable] = (
                self.merged[pair_idx[mergeable]] * width + leaves[mergeable] % width
            )
            return values

        trees = np.full((n_pretokens, 2 * width), _NO_PAIR)
        trees[slots // width, width + slots % width] = compute_leaf_values(slots)
        for level_start in (2**n for n in reversed(range(height))):
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        nodes = trees.reshape(-1)
        level_shifts = np.arange(height + 1)[:, None]

        def update_leaves(leaves: np.ndarray, values: np.ndarray | int) -> None:
            """Set each leaf and update its ancestors with a running minimum over path siblings."""
            path = (leaves >> height << height + 1) + (
                (width + (leaves & width - 1)) >> level_shifts
            )
            path_values = np.empty(path.shape, np.int64)
            path_values[0], path_values[1:] = values, nodes[path[:-1] ^ 1]
            nodes[path] = np.minimum.accumulate(path_values)

        active_rows = np.arange(n_pretokens)
        while len(active_rows := active_rows[trees[active_rows, 1] != _NO_PAIR]):
            rank, position = np.divmod(trees[active_rows, 1], width)
            left = active_rows * width + position
            right = next_pos[left]
            ids[left], ids[right] = rank, -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            predecessors = prev_pos[left[position > 0]]
            update_leaves(right, _NO_PAIR)
            update_leaves(left, compute_leaf_values(left))
            update_leaves(predecessors, compute_leaf_values(predecessors))
        return ids[slots]


class Encoder:
    """BPE encoder that caches pre-tokens across batches.

    A pre-token that is already in the vocabulary is encoded as a single token.
    """

    def __init__(self, codec: BytePairCodec) -> None:
        self.codec = codec
        self._start_afresh()

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each text."""
        split = regex.compile(self.codec.pattern).findall
        split_texts = [
            pa.array(split(text.decode(errors="replace")), pa.string())
            for text in texts
        ]
        pretokens = pa.concat_arrays(split_texts).cast(pa.binary()).dictionary_encode()
        ids = self._ids_of(pretokens.dictionary).take(pretokens.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[sizes_to_offsets(list(map(len, split_texts)))],
        )

    def _ids_of(self, unique_pretokens: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._start_afresh()
        batch_indices = (
            pc.index_in(self._known, unique_pretokens).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pretokens), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = unique_pretokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self.codec.merge(cache_misses)])
        return self._ids.take(cache_indices)

    def _start_afresh(self) -> None:
        offsets = np.arange(len(self.codec.tokens) + 1, dtype=np.int32)
        self._known, self._ids = self.codec.tokens, to_list_array(offsets[:-1], offsets)


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Encode each (``doc_id``, ``text``) row into ``token_ids``, without special tokens.

    With ``round_trip``, the ids are also decoded into a binary ``decoded`` column in the same pass.

    Null text is treated as empty and produces no tokens. Texts are never truncated. Ties between
    pairs are merged leftmost first. Null and duplicate ids are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(tuple(codec))
    encoder = None

    def encode_batch(texts: Sequence[bytes]) -> list[pa.Array]:
        nonlocal encoder
        encoder = encoder or Encoder(BytePairCodec(*broadcast_codec.value))
        ids = encoder.encode(texts)
        return [ids, encoder.codec.decode(ids)] if round_trip else [ids]

    schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return map_texts(docs, encode_batch, schema, size=2 * MIB)


def decode_tokens(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each (``doc_id``, ``token_ids``) row into a binary ``decoded`` column.

    ``decoded`` is null if the list is null or contains a null or out-of-vocabulary id.
    """
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(tuple(codec))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_codec = BytePairCodec(*broadcast_codec.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch[0], "decoded": local_codec.decode(batch[1])}
            )

    rows = encoded.select("doc_id", col("token_ids").cast("array<int>"))
    return rows.mapInArrow(
        decode_batches, f"doc_id {rows.dtypes[0][1]}, decoded binary"
    )
