"""Vectorized operations on half-open spans of a byte string."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from salestally.llm.batches import lengths_to_offsets, pack_binary, ranges


class Spans(NamedTuple):
    """Half-open byte ranges ``[start, stop)``, stored as parallel arrays."""

    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def unpacked(cls, packed_spans: np.ndarray) -> Spans:
        """Decode spans from the integers produced by ``packed``."""
        return cls(packed_spans >> 32, packed_spans & (2**32 - 1))

    def packed(self) -> np.ndarray:
        """Encode each span as one integer, which takes a quarter of the space of a struct in a Spark row."""
        return self.starts << 32 | self.stops

    def shifted(self, distance: np.ndarray) -> Spans:
        """Return the spans, each shifted by its corresponding ``distance``."""
        return Spans(self.starts + distance, self.stops + distance)

    def extended(self, length: int) -> Spans:
        """Return the spans with ``length`` added to each stop."""
        return Spans(self.starts, self.stops + length)

    def joined(self, boundaries: np.typing.ArrayLike = ()) -> Spans:
        """Merge adjacent or overlapping spans, except at ``boundaries``. Starts and stops must be ascending."""
        merge_indices = np.flatnonzero(
            (self.starts[1:] <= self.stops[:-1]) & ~np.isin(self.starts[1:], boundaries)
        )
        return Spans(
            np.delete(self.starts, merge_indices + 1),
            np.delete(self.stops, merge_indices),
        )

    def take_from(self, text: np.ndarray) -> pa.Array:
        """Extract the bytes of each span from ``text``."""
        lengths = self.stops - self.starts
        return pack_binary(
            text[ranges(self.starts, lengths)], lengths_to_offsets(lengths)
        )

    def remove_from(self, text: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Remove the spans from concatenated texts delimited by ``offsets``. Spans must be sorted and disjoint."""
        lengths = np.diff(np.column_stack(self).ravel(), prepend=0, append=len(text))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        removed_before = lengths_to_offsets(self.stops - self.starts)[
            np.searchsorted(self.starts, offsets)
        ]
        return pack_binary(text[keep_mask], offsets - removed_before)


def find_gaps(*span_sets: Spans) -> Spans:
    """Return the sorted ranges between 0 and the last stop that no input span covers."""
    starts, stops = (
        np.sort(np.concatenate(endpoints)) for endpoints in zip(*span_sets)
    )
    prev_stops = np.append(0, stops[:-1])
    return Spans(prev_stops[prev_stops < starts], starts[prev_stops < starts])
