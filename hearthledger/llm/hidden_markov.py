"""The scaled forward-backward algorithm, vectorised over a batch of sequences."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from hearthledger.llm.words import counts_to_offsets, concat_ranges, segment_sums

# Initial state, transition and emission probabilities.
Parameters = tuple[np.ndarray, np.ndarray, np.ndarray]


class Trellis:
    """The forward pass over non-empty sequences that are concatenated in ``symbols``.

    Symbols are packed in time-major order, longest sequence first. Each time step is then a
    contiguous slice whose predecessors are a prefix of the previous slice.
    """

    def __init__(
        self, parameters: Parameters, symbols: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._initial, self._transitions, self._emissions = parameters
        self._bounds = counts_to_offsets(lengths)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = counts_to_offsets(active_counts)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._places = step_offsets[concat_ranges(0, lengths)] + np.repeat(
            length_ranks, lengths
        )
        self._symbols = np.empty(len(symbols), np.intp)
        self._symbols[self._places] = symbols
        self._steps = [slice(*step) for step in pairwise(step_offsets.tolist())]

        self._beliefs = self._emissions.take(self._symbols, axis=0)
        self._scales = np.empty((len(symbols), 1))
        ones = np.ones((len(self._initial), 1))
        predicted = self._initial[None, :]
        for step in self._steps:
            belief = self._beliefs[step]
            belief *= predicted[: len(belief)]
            belief /= np.dot(belief, ones, out=self._scales[step])
            predicted = belief.dot(self._transitions)

    def log10_likelihoods(self) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        return segment_sums(np.log10(self._scales[self._places, 0]), self._bounds)

    def expected_counts(self) -> Parameters:
        """Return each parameter's expected count. Mutates the trellis, so call it only once."""
        transition_weights = np.zeros_like(self._transitions)
        next_evidence = np.empty((0, len(self._initial)))
        for step in reversed(self._steps):
            evidence = self._emissions.take(self._symbols[step], axis=0)
            evidence /= self._scales[step]
            continuing_beliefs = self._beliefs[step][: len(next_evidence)]
            transition_weights += continuing_beliefs.T.dot(next_evidence)
            backward = next_evidence.dot(self._transitions.T)
            continuing_beliefs *= backward
            evidence[: len(next_evidence)] *= backward
            next_evidence = evidence
        emission_counts = np.column_stack(
            [
                np.bincount(self._symbols, posteriors, len(self._emissions))
                for posteriors in self._beliefs.T
            ]
        )
        return (
            self._beliefs[self._steps[0]].sum(axis=0),
            transition_weights * self._transitions,
            emission_counts,
        )
