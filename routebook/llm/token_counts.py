"""Count tokens under a unigram tokenizer by running the Viterbi algorithm over a trie.

Texts are split into pre-tokens between adjacent bytes that never appear as a pair in a vocabulary
piece, which does not affect the segmentation. Each batch's distinct pre-tokens are inserted into a
trie. The best forward score of a prefix is independent of what follows, so it is computed once per
trie node, and a pre-token's terminal node stores its token count. Counting requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from routebook.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    lookup_sorted,
    segment_sums,
    to_binary_array,
)
from routebook.llm.batches import MIB, map_texts

# An out-of-vocabulary byte becomes its own token, scored this far below the least likely piece.
FALLBACK_PENALTY = 10.0
# Round scores to multiples of this so that sums are exact and floating-point error breaks no ties.
_SCORE_STEP = 2.0**-20
# Beyond this depth the trie has only a few unbranched paths, which are traversed one at a time.
_SHARED_DEPTH = 512

# The trie state of each partially matched piece, with the preceding prefix's score and token count.
PartialMatches = list[tuple[int, float, int]]


class UnigramVocabulary(NamedTuple):
    """A vocabulary trie: ``edges[n]``, encoded as ``256 * state + byte``, leads to state ``n + 1``.

    ``scores`` holds the log probability of the piece ending at each state, and ``joinable`` flags
    the byte pairs that are adjacent in at least one piece.
    """

    edges: np.ndarray
    scores: np.ndarray
    joinable: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[bytes, float]) -> UnigramVocabulary:
        """Build a vocabulary from piece log probabilities, adding fallbacks for missing bytes."""
        fallback_score = min(pieces.values(), default=0.0) - FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)} | dict(pieces)
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        states = {
            p: i for i, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = np.array(
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix]
        )
        scores = np.array(
            [pieces.get(prefix, -np.inf) if prefix else -np.inf for prefix in states]
        )
        joinable = np.zeros(256 * 256, bool)
        joinable[
            [256 * prefix[-2] + prefix[-1] for prefix in states if len(prefix) > 1]
        ] = True
        return cls(edges, np.round(scores / _SCORE_STEP) * _SCORE_STEP, joinable)

    def count(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count bytes, pre-tokens and tokens; non-empty texts are tokenized with a leading space."""
        prefixed = [b" " + text if text else b"" for text in texts]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        offsets = sizes_to_offsets(list(map(len, prefixed)))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = to_binary_array(data, boundaries).dictionary_encode()
        counts = self.terminal_counts(*from_binary_array(pretokens.dictionary))
        pretoken_offsets = np.searchsorted(boundaries, offsets)
        token_counts = segment_sums(
            counts[pretokens.indices.to_numpy()], pretoken_offsets
        )
        return np.array(list(map(len, texts))), np.diff(pretoken_offsets), token_counts

    def terminal_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in each pre-token's best segmentation; ties prefer a shorter last piece.

        The pre-token trie is built level by level. Each node has one column per partial match,
        holding its state in the vocabulary trie (0 once the match has failed) and the score and
        token count of the preceding prefix.
        """
        lengths = np.diff(offsets)
        token_counts = np.zeros(len(lengths), np.int64)
        pending = np.arange(len(lengths))
        nodes = np.zeros(len(lengths), np.int64)
        states, counts = np.zeros((2, 1, 1), np.int32)
        scores = np.zeros((1, 1))
        for depth in range(min(lengths.max(initial=0), _SHARED_DEPTH)):
            transitions = 256 * nodes + data[offsets[pending] + depth]
            transitions, nodes = np.unique(transitions, return_inverse=True)
            parents, byte = np.divmod(transitions, 256)
            states = states[parents]
            scores = scores[parents]
            counts = counts[parents]

            is_active = states > 0
            is_active[:, 0] = True
            states[is_active] = 1 + lookup_sorted(
                self.edges, (256 * states + byte[:, None])[is_active]
            )
            candidate_scores = scores + self.scores[states]
            best_indices = np.arange(len(transitions)), candidate_scores.argmax(axis=1)
            best_scores = candidate_scores[best_indices]
            best_counts = counts[best_indices] + 1

            is_terminal = lengths[pending] == depth + 1
            token_counts[pending[is_terminal]] = best_counts[nodes[is_terminal]]
            pending = pending[~is_terminal]
            nodes = nodes[~is_terminal]
            width = np.flatnonzero(states.any(axis=0))[-1] + 1
            states = np.column_stack([np.zeros_like(best_counts), states[:, :width]])
            scores = np.column_stack([best_scores, scores[:, :width]])
            counts = np.column_stack([best_counts, counts[:, :width]])
        if not len(pending):
            return token_counts
        count_path_tokens = self._path_follower()
        for i, node in zip(pending, nodes):
            root_match, *matches = zip(
                states[node].tolist(), scores[node].tolist(), counts[node].tolist()
            )
            suffix = data[offsets[i] + _SHARED_DEPTH : offsets[i + 1]].tobytes()
            token_counts[i] = count_path_tokens(
                suffix, [root_match, *(match for match in matches if match[0])]
            )
        return token_counts

    def _path_follower(self) -> Callable[[bytes, PartialMatches], int]:
        """Build a function that traverses one trie path byte by byte and returns its token count."""
        next_state = {edge: i + 1 for i, edge in enumerate(self.edges.tolist())}
        piece_scores = self.scores.tolist()

        def count_path_tokens(suffix: bytes, matches: PartialMatches) -> int:
            for byte in suffix:
                matches = [
                    (next_state[edge], score, count)
                    for state, score, count in matches
                    if (edge := 256 * state + byte) in next_state
                ]
                state, score, count = max(
                    matches, key=lambda match: match[1] + piece_scores[match[0]]
                )
                matches.insert(0, (0, score + piece_scores[state], count + 1))
            return matches[0][2]

        return count_path_tokens


def read_pieces(path: str | Path) -> dict[bytes, float]:
    """Load a SentencePiece model's pieces and log probabilities, decoding space markers to spaces.

    Unigram models store log probabilities as their scores. BPE models store only integer ranks, so
    probabilities are derived from the piece order using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
    return {
        model.id_to_piece(i).replace("▁", " ").encode(): s for i, s in zip(ids, scores)
    }


def count_tokens(docs: DataFrame, pieces: Mapping[bytes, float]) -> DataFrame:
    """Return ``n_bytes``, ``n_pretokens`` and ``n_tokens`` for each (``doc_id``, ``text``) row.

    ``n_tokens`` is the length of the most probable segmentation into ``pieces``, a mapping from
    piece to log probability. Texts are not normalised, but a leading space is added.

    Null text is treated as empty and has no tokens, and text is never truncated. Null and duplicate
    ids pass through, other columns are ignored, and empty input produces empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        tuple(UnigramVocabulary.of(pieces))
    )
    return map_texts(
        docs,
        lambda texts: UnigramVocabulary(*broadcast_vocab.value).count(texts),
        "n_bytes long, n_pretokens long, n_tokens long",
        size=4 * MIB,
    )
