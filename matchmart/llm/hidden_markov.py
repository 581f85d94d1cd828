"""Batched forward and backward recursions for a hidden Markov model.

Both are scaled at every step (Rabiner, 1989), so sequences of any length avoid underflow. Sequences
are packed longest first, and each time step is one matrix product for the whole batch.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from matchmart.llm.ragged import Ragged, lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial [state], transition [state, next state] and emission [symbol, state] probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        symbols, sequence_ids, steps = _pack_sequences(sequences)
        scales = np.empty(len(symbols))
        ones = np.ones(len(self.initial))
        predicted = self.initial[None]
        for begin, end in steps:
            forward = self.emissions.take(symbols[begin:end], axis=0)
            forward *= predicted[: end - begin]
            scale = np.dot(forward, ones, out=scales[begin:end])
            predicted = forward.dot(self.transitions)
            predicted /= scale[:, None]
        return np.bincount(sequence_ids, np.log10(scales), len(sequences))

    def expected_counts(self, sequences: Ragged) -> np.ndarray:
        """Run the Baum-Welch E-step; return row-stacked initial, transition and emission counts."""
        initial, transitions, emissions = (
            table.astype(np.float32)
            for table in (self.initial, self.transitions, self.emissions)
        )
        symbols, _, steps = _pack_sequences(sequences)
        ones = np.ones_like(initial)
        forward_probs = np.empty((len(symbols), len(initial)), np.float32)
        scales = np.empty(len(symbols), np.float32)

        predicted = initial[None]
        for begin, end in steps:
            forward = forward_probs[begin:end]
            np.multiply(
                emissions.take(symbols[begin:end], 0),
                predicted[: end - begin],
                out=forward,
            )
            forward /= np.dot(forward, ones, out=scales[begin:end])[:, None]
            predicted = forward.dot(transitions)

        transition_weights = np.zeros(transitions.shape)
        posteriors = np.empty(forward_probs.shape[::-1], np.float32)
        next_message = forward_probs[:0]
        for begin, end in reversed(steps):
            forward = forward_probs[begin:end]
            transition_weights += forward[: len(next_message)].T.dot(next_message)
            backward = np.ones_like(forward)
            np.dot(next_message, transitions.T, out=backward[: len(next_message)])
            posteriors[:, begin:end] = (forward * backward).T
            next_message = (
                backward
                * emissions.take(symbols[begin:end], 0)
                / scales[begin:end, None]
            )

        initial_counts = posteriors[:, : np.count_nonzero(sequences.lengths)].sum(
            axis=1, dtype=np.float64
        )
        emission_counts = np.array(
            [np.bincount(symbols, probs, len(emissions)) for probs in posteriors]
        ).T
        return np.vstack(
            (initial_counts, transition_weights * transitions, emission_counts)
        )


def _pack_sequences(
    sequences: Ragged,
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Return the symbols in time-major order, their sequence ids, and each time step's bounds."""
    lengths = sequences.lengths
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequence_ids = np.argsort(-lengths, kind="stable")[concat_ranges(0, batch_sizes)]
    positions = sequences.offsets[sequence_ids] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    steps = list(pairwise(lengths_to_offsets(batch_sizes).tolist()))
    return sequences.values[positions].astype(np.intp), sequence_ids, steps
