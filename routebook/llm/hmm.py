"""Forward-backward algorithm for a hidden Markov model, vectorised over symbol sequences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from routebook.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, concat_ranges

# Training splits sequences into chunks of this length to bound memory use in the backward pass.
TRAINING_SEQUENCE_LENGTH = 512
_SEQUENCE_BATCH_SIZE = 1024
# Total pseudocount added to each state's emissions, distributed by overall symbol frequency.
_SMOOTHING_TOKENS = 1000.0
_SELF_TRANSITION_PROB = 0.95


class HiddenMarkovModel(NamedTuple):
    """HMM probabilities or expected counts, stored in one table with a column per state.

    Row 0 is the initial state distribution, followed by the transition matrix (one row per source
    state) and the emission matrix (one row per symbol). Using a single table lets Spark sum the
    counts across partitions in one aggregation.
    """

    table: np.ndarray

    @property
    def start(self) -> np.ndarray:
        return self.table[0]

    @property
    def transition(self) -> np.ndarray:
        return self.table[1 : 1 + self.table.shape[1]]

    @property
    def emission(self) -> np.ndarray:
        return self.table[1 + self.table.shape[1] :]

    @classmethod
    def guess(cls, frequencies: np.ndarray, n_states: int) -> HiddenMarkovModel:
        """Initialise a model with high self-transition probability and seeded random emissions."""
        weights = np.random.default_rng(0).gamma(1.0, size=(len(frequencies), n_states))
        emission = frequencies[:, None] * weights / weights.sum(axis=1, keepdims=True)
        transition = (
            _SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.vstack(
                [
                    np.full(n_states, 1 / n_states),
                    transition,
                    emission / emission.sum(0),
                ]
            )
        )

    def normalised(self, frequencies: np.ndarray) -> HiddenMarkovModel:
        """Convert expected counts to smoothed, non-zero probabilities (Baum-Welch M-step)."""
        transitions = self.table[: 1 + self.table.shape[1]] + 0.01
        emission = self.emission + _SMOOTHING_TOKENS * frequencies[:, None]
        transitions = transitions / transitions.sum(axis=1, keepdims=True)
        emission = emission / emission.sum(axis=0)
        return HiddenMarkovModel(np.vstack([transitions, emission]))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each full sequence's exact log10 likelihood by summing its log scale factors."""
        order = np.argsort(-np.diff(offsets))
        totals = np.zeros(len(order))
        initial_probs = np.tile(self.start, (len(order), 1))
        for _, _, scale in self._forward(
            symbols, offsets[order], np.diff(offsets)[order], initial_probs
        ):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> HiddenMarkovModel:
        """Compute expected counts over every symbol of every sequence (Baum-Welch E-step)."""
        n_chunks = -(-np.diff(offsets) // TRAINING_SEQUENCE_LENGTH)
        sequence_ids = offsets_to_segment_ids(sizes_to_offsets(n_chunks))
        chunk_indices = concat_ranges(0, n_chunks)
        starts = offsets[sequence_ids] + TRAINING_SEQUENCE_LENGTH * chunk_indices
        lengths = np.minimum(
            offsets[sequence_ids + 1] - starts, TRAINING_SEQUENCE_LENGTH
        )
        order = np.argsort(-lengths)
        counts = HiddenMarkovModel(np.zeros(self.table.shape))
        float32_model = HiddenMarkovModel(self.table.astype(np.float32))
        for batch_start in range(0, len(order), _SEQUENCE_BATCH_SIZE):
            batch = order[batch_start : batch_start + _SEQUENCE_BATCH_SIZE]
            is_first_chunk = chunk_indices[batch] == 0
            float32_model._count_runs(
                symbols, starts[batch], lengths[batch], is_first_chunk, counts
            )
        return counts

    def _forward(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        priors: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the observed symbols, scaled forward probabilities and scale factors per position.

        Sequences must be sorted by descending length, so the active ones are always the first rows.
        """
        transition = self.transition
        emission = self.emission
        ones = np.ones(len(transition), transition.dtype)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for position, n_active in enumerate(active_counts.tolist()):
            observed = symbols[starts[:n_active] + position]
            forward = priors[:n_active] * emission.take(observed, axis=0)
            scale = forward @ ones
            forward /= scale[:, None]
            yield observed, forward, scale
            priors = forward @ transition

    def _count_runs(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        is_first_chunk: np.ndarray,
        counts: HiddenMarkovModel,
    ) -> None:
        """Add the expected counts for a batch of chunks to ``counts`` in place.

        Chunks after the first in a sequence start from the approximate stationary distribution.
        """
        transition = self.transition
        emission = self.emission
        stationary_probs = self.start @ np.linalg.matrix_power(
            transition, TRAINING_SEQUENCE_LENGTH
        )
        initial_probs = np.where(is_first_chunk[:, None], self.start, stationary_probs)
        steps = list(self._forward(symbols, starts, lengths, initial_probs))
        transition_sums = np.zeros(transition.shape)
        weighted_backward = initial_probs[:0]
        for observed, forward, scale in reversed(steps):
            backward = weighted_backward @ transition.T
            transition_sums += forward[: len(weighted_backward)].T @ weighted_backward
            forward[: len(weighted_backward)] *= backward
            weighted_backward = emission.take(observed, axis=0) / scale[:, None]
            weighted_backward[: len(backward)] *= backward

        # Each forward array now holds the state posteriors.
        counts.start[:] += steps[0][1][is_first_chunk].sum(axis=0)
        counts.transition[:] += transition_sums * transition
        observed = np.concatenate([step[0] for step in steps]).astype(np.intp)
        posteriors = np.concatenate([step[1].T for step in steps], axis=1)
        for state, weights in enumerate(posteriors):
            counts.emission[:, state] += np.bincount(observed, weights, len(emission))
