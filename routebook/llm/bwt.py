"""Repeated substring detection within a text shard, using the Burrows-Wheeler transform (BWT)."""

from __future__ import annotations

import numpy as np

from routebook.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask

# Text bytes map to 2-257, so the shard terminator (0) sorts first, then the fragment separator (1).
_SEPARATOR = 1
_SYMBOL_BITS = 9


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` symbols of each suffix.

    Uses prefix doubling. When two ranks and a position can be packed into 64 bits, each pass is a
    single integer sort.
    """
    size = len(text)
    rank_bits = max(size.bit_length(), 2 * _SYMBOL_BITS)
    positions = np.arange(size)
    ranks = text.astype(np.int64) << _SYMBOL_BITS
    ranks[:-1] |= text[1:]
    prefix_length = 2
    while True:
        keys = ranks << rank_bits
        keys[:-prefix_length] |= ranks[prefix_length:]
        if 3 * rank_bits < 64:
            keys <<= rank_bits
            keys |= positions
            keys.sort()
            suffix_array = keys & (2**rank_bits - 1)
            keys >>= rank_bits
        else:
            suffix_array = np.argsort(keys)
            keys = keys[suffix_array]
        prefix_length *= 2
        is_run_start = run_start_mask(keys)
        if prefix_length >= depth or is_run_start.all():
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_run_start)


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Build the longest common prefix (LCP) array from the BWT, capping values at ``max_lcp``.

    Each entry is the length of the prefix that a sorted suffix shares with its predecessor.

    Follows Beller et al. (2013). The queue holds the suffix array intervals of substrings of equal
    length, and prepending a symbol gives an interval for the next length. If the LCP at its right
    boundary is unset, the adjacent suffixes first differ there, and only then is the interval
    extended further. Entries still unset after ``max_lcp`` passes have an LCP of at least that.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[sort_order] = np.arange(size, dtype=np.int32)
    # The previous and next rows with the same symbol identify its first and last row in an interval.
    is_run_start = run_start_mask(bwt[sort_order])
    prev_occurrence = np.where(is_run_start, -1, np.roll(sort_order, 1))[lf_mapping]
    next_occurrence = np.where(
        np.roll(is_run_start, -1), size, np.roll(sort_order, -1)
    )[lf_mapping]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        if not len(starts):
            break
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # Intervals within a pass are disjoint, so sorting pairs each new start with its end.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        lcp[ends] = length
    return lcp[:-1]


def find_repeated_spans(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the spans covered by repeated substrings of at least ``min_length`` bytes.

    Returns each span's fragment index and its start and end within that fragment. Matches never
    cross a fragment boundary. Spans within a fragment may overlap.
    """
    sizes = np.diff(offsets)
    text_offsets = sizes_to_offsets(sizes + 1)
    text = np.append(
        np.insert(data.astype(np.uint16) + 2, offsets[1:], _SEPARATOR), np.uint16(0)
    )
    suffix_array = build_suffix_array(text, min_length)
    has_match = (
        build_bounded_lcp_array(text[suffix_array - 1], min_length) == min_length
    )
    has_match[:-1] |= has_match[1:]

    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffix_array[has_match]] = True
    tail_lengths = np.minimum(sizes + 1, min_length)
    is_repeated[concat_ranges(text_offsets[1:] - tail_lengths, tail_lengths)] = False
    run_boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
    starts = run_boundaries[::2]
    ends = run_boundaries[1::2] + min_length - 1
    fragment_ids = np.searchsorted(text_offsets, starts, side="right") - 1
    return (
        fragment_ids,
        starts - text_offsets[fragment_ids],
        ends - text_offsets[fragment_ids],
    )
