"""Assign an anchor to each sliding window of text so that identical windows can be grouped across a corpus.

A window's anchor is its minimiser, the fixed-length substring with the lowest hash. See Roberts
et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004). The anchor depends
only on the window's bytes, and adjacent windows usually share it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from salestally.llm.batches import find_run_offsets
from salestally.llm.bucket_pointers import QGRAM_BYTES, encode_qgrams

LOW_32_BITS_MASK = np.uint64(2**32 - 1)
# Fibonacci hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of window start positions that share an anchor. ``uses`` counts the anchor positions selected per run."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    uses: np.ndarray


def mark_window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions in concatenated texts where a ``width``-byte window fits within one text."""
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - width + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack((n_windows, lengths - n_windows)).ravel(),
    )


def split_into_segments(
    text: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> Segments:
    """Split concatenated texts into segments by anchor. Each text must be at least ``width`` bytes long."""
    prefix_bytes = min(anchor_bytes, QGRAM_BYTES)
    qgrams = encode_qgrams(text) >> np.uint64(8 * (QGRAM_BYTES - prefix_bytes))
    hashes = _mix_hashes(
        _expand_window_aggregates(
            qgrams,
            prefix_bytes,
            anchor_bytes,
            lambda left, right: _mix_hashes(left) + right,
        )
    )
    ranks = (hashes & ~LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    starts = np.flatnonzero(mark_window_starts(offsets, width))
    minimisers = _expand_window_aggregates(
        ranks, 1, width - anchor_bytes + 1, np.minimum
    )[starts]
    run_offsets = find_run_offsets(minimisers)
    anchors = hashes[minimisers[run_offsets[:-1]] & LOW_32_BITS_MASK]
    # Merge runs with equal anchors: in periodic text the position changes almost every window, but not the substring.
    merged_offsets = find_run_offsets(
        anchors, np.searchsorted(offsets, starts[run_offsets[:-1]], "right")
    )
    bounds = run_offsets[merged_offsets]
    anchors = anchors[merged_offsets[:-1]].view(np.int64)
    return Segments(
        starts[bounds[:-1]],
        starts[bounds[1:] - 1] + 1,
        anchors,
        np.diff(merged_offsets),
    )


def _expand_window_aggregates(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Expand sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    return values
