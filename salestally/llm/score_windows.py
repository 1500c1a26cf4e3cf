"""Streaming top-k selection within multiple score windows, processing the columns of a score matrix in order."""

from __future__ import annotations

import numpy as np


class ScoreWindowTopK:
    """Tracks, per row and slot, the top ``k`` columns scoring from ``lower_bounds`` to ``upper_bounds`` inclusive.

    Higher scores rank first and ties go to the earlier column. Once a window is full, its lower bound is
    raised above its k-th best score, so few candidates are sorted, even if all are in range or tied.
    """

    def __init__(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray, k: int
    ) -> None:
        self._lows = lower_bounds.copy()
        self._highs = upper_bounds
        self._count = k
        self._windows = self._columns = self._scores = np.empty(0, np.int64)

    def offer(
        self, scores: np.ndarray, is_eligible: np.ndarray, column_offset: int
    ) -> None:
        """Update the top-k entries with the next block of columns."""
        in_window = (scores[:, None] >= self._lows[..., None]) & (
            scores[:, None] <= self._highs[..., None]
        )
        windows, columns = np.divmod(
            np.flatnonzero(in_window & is_eligible[:, None]), scores.shape[1]
        )
        if len(windows):
            self._merge(
                windows,
                column_offset + columns,
                scores[windows // self._lows.shape[1], columns],
            )

    def leaders(self) -> tuple[np.ndarray, ...]:
        """Return the row, slot, column and score of each top-k entry."""
        return (
            *np.divmod(self._windows, self._lows.shape[1]),
            self._columns,
            self._scores,
        )

    def _merge(self, *candidates: np.ndarray) -> None:
        windows, columns, scores = map(
            np.append, (self._windows, self._columns, self._scores), candidates
        )
        # The sort is stable, so tied scores stay in column order.
        order = np.lexsort((-scores, windows))
        ranks = np.arange(len(order)) - np.searchsorted(windows[order], windows[order])
        top_k = order[ranks < self._count]
        kth = order[ranks == self._count - 1]
        self._windows, self._columns, self._scores = (
            windows[top_k],
            columns[top_k],
            scores[top_k],
        )
        self._lows.flat[windows[kth]] = scores[kth] + 1
