"""Helpers for running this package's Python code on executors over size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salestally.session import add_package_to_worker_path

Batches = Iterator[pa.RecordBatch]

# Processing text uses about 20 times its size in memory, so limit how much a task handles at once.
SLICE_BYTES = 4 * 1024 * 1024


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow`` after making this package importable on the workers."""
    add_package_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``max_weight``. An oversized item gets its own slice."""
    prefix_sums = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(prefix_sums):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    prefix_sums,
                    prefix_sums[start] - weights[start] + max_weight,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices of at most ``SLICE_BYTES`` of text. An oversized row gets its own slice."""
    for batch in batches:
        for batch_slice in split_batch_by_text_size(batch, SLICE_BYTES):
            yield batch_slice
            # Arrow's memory pool would otherwise retain freed memory, even in an idle worker.
            pa.default_memory_pool().release_unused()


def split_batch_by_text_size(batch: pa.RecordBatch, max_bytes: int) -> Batches:
    """Split a batch at row boundaries based on the byte size of its ``text`` column."""
    return (
        batch[span]
        for span in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offsets of runs in which all ``keys`` are constant, followed by the final end offset."""
    is_run_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data_buffer]
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column created by ``pack_binary`` into its values and offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
