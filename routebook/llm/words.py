"""Vectorized tokenization and shingling of text batches into 64-bit hashes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from routebook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    segment_unique,
    mix64,
    concat_ranges,
)

SHINGLE_WORDS = 5


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(0x20 if byte in separators else byte for byte in range(256)).lower()


# ``bytes.translate`` tables that lowercase A-Z and replace word separators with spaces.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Tokens for a batch of texts; ``bounds`` holds each text's offsets into the token arrays."""

    hashes: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray
    first_bytes: np.ndarray

    def stems(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes (at most 8) of each token."""
        return mix64(~(self.first_bytes & _LOW_BYTE_MASKS[prefix_length]))


def split_words(
    texts: Sequence[bytes], translation: bytes = WHITESPACE_TRANSLATION
) -> TokenizedTexts:
    """Tokenize the texts and hash each full token in 8-byte chunks."""
    buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation)
    is_token_byte = np.frombuffer(buffer, np.uint8) != 0x20
    boundaries = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    first_bytes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_bytes + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    long_token_idx = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_token_idx] - 1) // 8
    token_idx = np.repeat(long_token_idx, tail_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_chunks = (
        uint64_view[starts[token_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - chunk_offsets, 8)]
    )
    tail_chunks = mix64(
        mix64(tail_chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA
    )
    hashes[long_token_idx] += np.add.reduceat(
        tail_chunks, sizes_to_offsets(tail_chunk_counts)[:-1]
    )

    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(hashes, bounds, lengths, first_bytes)


def shingles(
    tokens: TokenizedTexts, shingle_size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle (word n-gram) hashes in order, along with per-text offsets.

    A text with fewer than ``shingle_size`` tokens yields one shingle containing all of them.
    A text with no tokens yields none.
    """
    token_counts = np.diff(tokens.bounds)
    padded_offsets = sizes_to_offsets(token_counts + shingle_size - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], token_counts)] = tokens.hashes
    rolling_hashes = padded_hashes[: padded_offsets[-1]].copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    shingle_counts = np.minimum(
        token_counts, np.maximum(token_counts - shingle_size + 1, 1)
    )
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), sizes_to_offsets(shingle_counts)


def build_shingle_sets(
    texts: Sequence[bytes],
    shingle_size: int = SHINGLE_WORDS,
    translation: bytes = WHITESPACE_TRANSLATION,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, along with per-text offsets."""
    return segment_unique(*shingles(split_words(texts, translation), shingle_size))


def generate_permutation_multipliers(num_permutations: int) -> np.ndarray:
    """Generate odd multipliers, each of which defines a permutation of the 32-bit integers."""
    return (
        mix64(
            np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint32)
        | 1
    )
