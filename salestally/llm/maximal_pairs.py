"""Finds periodic runs in a sequence by enumerating maximal pairs with sufficient overlap.

A maximal pair is two occurrences of a substring whose preceding and following symbols both differ.
If they are ``period`` apart and overlap, they cover a span with that period that cannot be
extended. The enumeration follows Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with
Enhanced Suffix Arrays" (2004), using small-to-large merging of child intervals.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np

from salestally.llm.batches import find_run_offsets

# Left class for positions whose preceding symbol does not recur within their maximum possible period.
UNIQUE_LEFT_CLASS = -1
BLOCK_POSITIONS = 512


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return one (start, length, smallest period) row per run, sorted by start and period.

    The sequence must end with a unique sentinel symbol. Sentinels also separate the texts
    in a batch.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    min_lcp = min(
        max(min_length - period, (min_repeats - 1) * period)
        for period in range(1, min_length + 1)
    )
    lcp[lcp < min_lcp] = 0
    next_lcp = np.append(lcp[1:], 0)
    classes = _compute_left_classes(
        symbols, suffix_array, np.maximum(lcp, next_lcp) // (min_repeats - 1)
    )
    # Each suffix range with LCP >= min_lcp is an independent tree. Trees with a single left class have no pairs.
    tree_ids = np.cumsum(lcp == 0)
    in_mixed_tree = np.isin(
        tree_ids, tree_ids[(lcp > 0) & (classes != np.roll(classes, 1))]
    )

    period_by_span = {}
    for first, second, length in _nearest_pairs(
        *(array[in_mixed_tree].tolist() for array in (suffix_array, classes, next_lcp))
    ):
        period = abs(second - first)
        if length + period >= max(min_length, min_repeats * period):
            # Multiples of a period cover the same span but are higher in the tree, so the smallest is seen first.
            period_by_span.setdefault((min(first, second), length + period), period)
    runs = np.array(
        [(*span, period) for span, period in period_by_span.items()], np.int64
    ).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) with the previous, by prefix doubling."""
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.zeros(size, np.int32)
    lcp = np.zeros(size, np.int32)
    indices = np.arange(size)
    keys = symbols
    levels = []
    while len(indices):
        sort_order = np.argsort(keys)
        length = 2 ** len(levels)
        suffix_array[indices] = suffixes = suffix_array[indices][sort_order]
        group_offsets = find_run_offsets(keys[sort_order])
        group_sizes = np.diff(group_offsets)
        group_starts = np.repeat(indices[group_offsets[:-1]], group_sizes)
        ranks[suffixes] = group_starts
        lcp[indices[indices != group_starts]] = length
        levels.append((length, ranks.copy()))
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        indices = indices[is_tied]
        keys = group_starts[is_tied] * size + ranks[suffixes[is_tied] + length]
    # Only the most significant bit of each LCP value is set so far; fill in the lower bits.
    for length, ranks in reversed(levels):
        indices = np.flatnonzero(lcp >= 2 * length)
        lcp[indices] += length * (
            ranks[suffix_array[indices - 1] + lcp[indices]]
            == ranks[suffix_array[indices] + lcp[indices]]
        )
    return suffix_array, lcp


def _compute_left_classes(
    symbols: np.ndarray, positions: np.ndarray, max_periods: np.ndarray
) -> np.ndarray:
    """Return each position's preceding symbol, or ``UNIQUE_LEFT_CLASS`` if it does not recur within ``max_periods``.

    The symbol before a run's second occurrence recurs one period later. Two ``UNIQUE_LEFT_CLASS``
    positions therefore never form a run, and can share one list regardless of their preceding symbols.
    """
    symbol_order = np.argsort(symbols, kind="stable")
    repeat_indices = np.flatnonzero(np.diff(symbols[symbol_order]) == 0)
    distances = np.full(len(symbols), len(symbols))
    distances[symbol_order[repeat_indices]] = np.diff(symbol_order)[repeat_indices]
    return np.where(
        distances[positions - 1] <= max_periods,
        symbols[positions - 1],
        UNIQUE_LEFT_CLASS,
    )


def _nearest_pairs(
    positions: list[int], classes: list[int], with_next: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal pairs as (position, position, length) from a bottom-up traversal of the LCP-interval tree.

    Pairs from different children of an interval are right-maximal, and pairs from different
    classes are left-maximal. Only nearest neighbours are paired, since no third
    occurrence lies within a run's smallest period.
    """

    def to_interval(child: _LcpInterval | int) -> _LcpInterval:
        return (
            child
            if isinstance(child, _LcpInterval)
            else _LcpInterval(positions[child], classes[child])
        )

    # Push leaves as plain indices to save memory: tree depth is linear in the length of a single-symbol run.
    stack: list[tuple[int, _LcpInterval | int]] = []
    for child, next_lcp in enumerate(with_next):
        while stack and stack[-1][0] >= next_lcp:
            length, sibling = stack.pop()
            smaller, child = sorted((to_interval(sibling), to_interval(child)), key=len)
            for first, second in child.absorb(smaller):
                yield first, second, length
        if next_lcp:
            stack.append((next_lcp, child))


class _LcpInterval:
    """The positions under a node of the LCP-interval tree, grouped by left class."""

    __slots__ = ("_lists", "_size")

    def __init__(self, position: int, left_class: int) -> None:
        self._lists = {left_class: _SortedPositions(position)}
        self._size = 1

    def __len__(self) -> int:
        return self._size

    def absorb(self, child: _LcpInterval) -> list[tuple[int, int]]:
        """Merge ``child`` and return its positions paired with their nearest existing neighbours in each other class."""
        pairs = [
            (position, neighbour)
            for left_class, positions in child._lists.items()
            for other_class, other_positions in self._lists.items()
            if other_class != left_class
            for position in positions
            for neighbour in other_positions.around(position)
        ]
        for left_class, positions in child._lists.items():
            if (
                existing := self._lists.setdefault(left_class, positions)
            ) is not positions:
                for position in positions:
                    existing.add(position)
        self._size += child._size
        return pairs


class _SortedPositions:
    """A sorted list of positions, stored in blocks to limit the number of elements shifted per insert."""

    __slots__ = ("_blocks",)

    def __init__(self, position: int) -> None:
        self._blocks = [[position]]

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self._blocks)

    def add(self, position: int) -> None:
        block_idx = self._block_of(position)
        insort(block := self._blocks[block_idx], position)
        if len(block) > 2 * BLOCK_POSITIONS:
            self._blocks[block_idx : block_idx + 1] = (
                block[:BLOCK_POSITIONS],
                block[BLOCK_POSITIONS:],
            )

    def around(self, position: int) -> list[int]:
        """Return the predecessor and successor of ``position``, where they exist."""
        block_idx = self._block_of(position)
        insert_idx = bisect(block := self._blocks[block_idx], position)
        neighbours = block[max(insert_idx - 1, 0) : insert_idx + 1]
        if insert_idx == len(block) and block_idx + 1 < len(self._blocks):
            neighbours.append(self._blocks[block_idx + 1][0])
        return neighbours

    def _block_of(self, position: int) -> int:
        return bisect(self._blocks, position, lo=1, key=itemgetter(0)) - 1
