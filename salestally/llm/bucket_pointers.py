"""Suffix array construction for byte strings using bucket-pointer refinement.

See Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
"""

from __future__ import annotations

from collections import deque

import numpy as np

from salestally.llm.batches import find_run_offsets

QGRAM_BYTES = 8
# Adjacent buckets are refined in batches of approximately this many suffixes.
WAVE_SUFFIXES = 2**14


def encode_qgrams(text: np.ndarray) -> np.ndarray:
    """Encode the ``QGRAM_BYTES`` bytes at each position as an order-preserving integer, zero-padding past the end."""
    padded = np.concatenate((text, np.zeros(QGRAM_BYTES, np.uint8)))
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``text``, sorted by at least the first ``depth`` bytes of each suffix.

    Suffixes are first bucketed by q-gram, and each points to the last index of its bucket. A bucket
    with an n-byte common prefix is sorted by the pointers of the suffixes n bytes later. This repeats
    on the sub-buckets until each is a singleton or has a ``depth``-byte common prefix. Pointers are
    updated in place, so a bucket that refers to a fully refined bucket is resolved in a single step.
    """
    size, qgrams = len(text), encode_qgrams(text)
    suffix_array = np.argsort(qgrams)
    # The extra entry is a sentinel for positions past the end: it sorts first and needs no refinement.
    pointers = np.full(size + 1, -1)
    prefix_lengths = np.append(np.full(size, QGRAM_BYTES), depth)
    pointers[suffix_array], is_tied = _buckets(qgrams[suffix_array], np.arange(size))

    def refine_buckets(indices: np.ndarray) -> np.ndarray:
        """Split the buckets at these suffix array indices and return the indices that still need refinement."""
        suffixes = suffix_array[indices]
        offsets = prefix_lengths[suffixes]
        successors = np.minimum(suffixes + offsets, size)
        keys = pointers[suffixes] * (size + 1) + pointers[successors]
        # The keys are already sorted except within buckets, which the stable sort exploits.
        sort_order = np.argsort(keys, kind="stable")
        suffixes = suffixes[sort_order]
        lengths = np.minimum(offsets + prefix_lengths[successors], depth)[sort_order]
        suffix_array[indices], prefix_lengths[suffixes] = suffixes, lengths
        pointers[suffixes], is_tied = _buckets(keys[sort_order], indices)
        return indices[is_tied & (lengths < depth)]

    tied_indices = np.flatnonzero(is_tied)
    queue = deque(
        np.split(
            tied_indices,
            np.searchsorted(
                tied_indices,
                pointers[suffix_array[tied_indices[::WAVE_SUFFIXES]]],
                "right",
            )[1:],
        )
    )
    while queue:
        if len(batch := queue.popleft()):
            queue.append(refine_buckets(batch))
    return suffix_array


def find_first_window_occurrences(
    text: np.ndarray, is_start: np.ndarray, width: int
) -> np.ndarray:
    """Return the first position of each distinct ``width``-byte window marked in ``is_start``, in ascending order."""
    suffix_array = sort_suffixes(text, width)
    starts = suffix_array[is_start[suffix_array]]
    windows = np.ndarray(len(text) - width + 1, f"V{width}", text, strides=(1,))
    return np.sort(np.minimum.reduceat(starts, find_run_offsets(windows[starts])[:-1]))


def _buckets(keys: np.ndarray, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted key, return the last index of its bucket and whether the key has duplicates."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    last_indices = indices.compress(is_boundary[1:])
    return last_indices[np.cumsum(is_boundary[:-1]) - 1], ~(
        is_boundary[:-1] & is_boundary[1:]
    )
