"""Exact forward and backward recursions for many sequences at once.

Hidden Markov models and linear-chain random fields share them: both multiply a
score per position and state with a score per transition.
"""

from __future__ import annotations

import numpy as np


class Lanes:
    """Sequences laid side by side, longest first, so that one step advances all of them.

    Rows are ordered by position, then by sequence: ``place`` holds the row of every
    element of the concatenated sequences. All sequences need at least one element.
    """

    def __init__(self, sizes: np.ndarray):
        self.sizes = sizes
        time = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rank = np.empty(len(sizes), np.int64)
        rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
        self.width = np.bincount(time)
        self.start = np.concatenate([[0], np.cumsum(self.width)])
        self.place = self.start[time] + np.repeat(rank, sizes)
        self.owner = np.repeat(np.arange(len(sizes)), sizes)

    def forward(self, scores: np.ndarray, first: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities given all elements so far, and the scale of each row.

        ``scores`` (rows by states) is in row order. A sequence's log-likelihood is the
        sum of the logarithms of its scales.
        """
        alpha = np.empty_like(scores)
        scale = np.empty(len(scores))
        before = None
        for t, width in enumerate(self.width.tolist()):
            rows = slice(self.start[t], self.start[t] + width)
            now = scores[rows] * (first if before is None else before[:width] @ step)
            total = now.sum(1)
            now /= total[:, None]
            alpha[rows], scale[rows], before = now, total, now
        return alpha, scale

    def marginals(self, scores: np.ndarray, first: np.ndarray, step: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of each row's state given the whole sequence, expected transitions, and scales."""
        alpha, scale = self.forward(scores, first, step)
        beta = np.ones_like(scores)
        ahead = scores / scale[:, None]
        for t in range(len(self.width) - 2, -1, -1):
            width, low, high = self.width[t + 1], self.start[t], self.start[t + 1]
            ahead[high:high + width] *= beta[high:high + width]
            beta[low:low + width] = ahead[high:high + width] @ step.T
        later = self.start[1]
        earlier = np.arange(later, len(scores)) - np.repeat(self.width[:-1], self.width[1:])
        return alpha * beta, step * (alpha[earlier].T @ ahead[later:]), scale

    def expected(self, scores: np.ndarray, first: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state probabilities and expected transitions of ``marginals``, in the precision of ``scores``.

        Scores and probabilities are states by rows here: with few states and many
        sequences, each operation then runs over long stretches of memory.
        """
        first, step = first.astype(scores.dtype)[:, None], step.astype(scores.dtype)
        back, chances, moves = np.ascontiguousarray(step.T), np.empty_like(scores), np.zeros(step.shape)
        scale = np.empty(scores.shape[1], scores.dtype)
        spans = list(zip(self.start.tolist(), self.width.tolist(), strict=False))
        before = None
        for low, width in spans:
            now = scores[:, low:low + width] * (first if before is None else back @ before[:, :width])
            total = now.sum(0)
            now /= total
            chances[:, low:low + width], scale[low:low + width], before = now, total, now
        ahead = None
        for low, width in reversed(spans):
            rows = slice(low, low + width)
            later = scores[:, rows] / scale[rows]
            if ahead is not None:
                longer = ahead.shape[1]
                moves += chances[:, low:low + longer] @ ahead.T
                beta = step @ ahead
                chances[:, low:low + longer] *= beta
                later[:, :longer] *= beta
            ahead = later
        return chances, moves * step

    def log_likelihood(self, scale: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each sequence."""
        return np.bincount(self.owner, np.log(scale)[self.place], len(self.sizes))
