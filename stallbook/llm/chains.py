"""Batched forward-backward inference for linear-chain models."""

import numpy as np

from stallbook.llm.tokens import concat_ranges


class ChainPosteriors:
    """Posterior label probabilities for a batch of sequences concatenated in ``scores``.

    ``scores[item, label]`` and ``transitions[label, next label]`` are log potentials. Items are
    packed in time-major order, longest sequence first, so each forward or backward step is one
    matrix product over the active sequences and no padding is needed.
    """

    def __init__(
        self, scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ):
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._steps = concat_ranges(0, lengths)
        offsets = np.append(0, np.cumsum(np.bincount(self._steps)))
        self._places = offsets[self._steps] + np.repeat(ranks, lengths)
        self._moves = np.exp(transitions - transitions.max())
        self._emissions = np.empty(scores.shape)
        self._emissions[self._places] = np.exp(
            scores - scores.max(axis=1, keepdims=True)
        )

        bounds = offsets.tolist()
        step_slices = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:])
        ]
        self._totals = np.ones_like(self._moves)
        self._forward = self._emissions.copy()
        for prev, curr in step_slices:
            self._forward[curr] *= self._normalized(self._forward[prev] @ self._moves)
        self._backward = np.ones(scores.shape)
        for prev, curr in reversed(step_slices):
            weighted_backward = self._emissions[curr] * self._backward[curr]
            self._backward[prev] = self._normalized(weighted_backward @ self._moves.T)

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities for each item."""
        return self._normalized(self._forward * self._backward).take(
            self._places, axis=0
        )

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each label pair, summed over all sequences."""
        successor_indices = np.flatnonzero(self._steps)
        prev_forward = self._forward[self._places[successor_indices - 1]]
        weighted_backward = (self._emissions * self._backward)[
            self._places[successor_indices]
        ]
        normalizers = ((prev_forward @ self._moves) * weighted_backward).sum(
            axis=1, keepdims=True
        )
        return self._moves * (prev_forward.T @ (weighted_backward / normalizers))

    def _normalized(self, rows: np.ndarray) -> np.ndarray:
        return rows / (rows @ self._totals)
