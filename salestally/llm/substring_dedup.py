"""Exact substring deduplication of a corpus using a partitioned suffix array.

A *window* is a substring of the minimum match length. The suffix array is partitioned by window
anchor, so suffixes that start with the same window are always sorted together.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from salestally.llm.anchors import split_into_segments, mark_window_starts
from salestally.llm.batches import (
    SLICE_BYTES,
    Batches,
    split_batch_by_text_size,
    map_batches,
    find_run_offsets,
    split_by_weight,
    slice_text_batches,
    unpack_binary,
)
from salestally.llm.bucket_pointers import find_first_window_occurrences
from salestally.llm.byte_spans import Spans, find_gaps
from salestally.llm.frames import (
    checkpoint_with_shuffle_cleanup,
    select_id_and_text,
    join_lookup,
    get_shuffle_partitions,
)
from salestally.operators.joins import join_null_safe
from salestally.session import checkpoint

MIN_BYTES = 100
# Long texts are processed in overlapping pieces of this many windows.
PIECE_WINDOWS = 2**16
# An anchor with more occurrences than this is a hot key, and is salted into groups of this size.
GROUP_USES = 2048
# Hashing and sorting use about 60 bytes per input byte, and are fastest when that fits in the CPU cache.
BLOCK_BYTES = 2**17

# ``variant`` distinguishes rows with the same id. ``start`` is a piece's byte offset in its document.
DOCUMENT_KEY = ["doc_id", "variant"]
PIECE_KEY = [*DOCUMENT_KEY, "start"]
PIECE_KEY_SCHEMA = "doc_id bigint, variant bigint, start bigint"


def dedup_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate substrings, returning each row's ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also
    starts earlier in the same document or in one with a smaller id. Substrings never cross document
    boundaries and are matched against the original input. Removed spans are maximal, and each has a
    ``start`` and a ``stop``. A span may end mid-character, so ``kept`` is binary; use
    ``with_kept_text`` to decode it.

    Windows whose anchor occurs once in the corpus are unique, so only the anchor hash is shuffled.
    All other windows are shuffled by anchor along with their bytes. Each task sorts their suffixes
    by bucket-pointer refinement and keeps the first occurrence of each window. Hashes are used only
    for partitioning, so the result is exact.

    Null or empty texts have no bytes, and texts shorter than ``min_bytes`` are unchanged. Very long
    texts are split across tasks. Null ids sort last. Rows with the same id are ordered by text hash;
    if the hashes also match, the rows are treated as one document and each receives its result.
    Other columns are ignored, and empty input returns an empty result.
    """
    if min_bytes < 2:
        raise ValueError("A repeated string must have at least two bytes.")
    texts = select_id_and_text(documents, id_column, text_column)
    ids_are_unique = texts.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    variant = lit(0).cast("bigint") if ids_are_unique else xxhash64("text")
    texts = texts.select("doc_id", variant.alias("variant"), col("text").cast("binary"))
    # Drop duplicate pieces: the salt is derived from the piece key, so it cannot spread them across groups.
    pieces = (
        _split_into_pieces(texts, min_bytes)
        if ids_are_unique
        else _split_into_pieces(texts, min_bytes).distinct()
    )
    first_occurrences = (
        _find_first_occurrences(pieces, min_bytes)
        .groupBy(*DOCUMENT_KEY)
        .agg(flatten(collect_list("firsts")).alias("firsts"))
    )
    return map_batches(
        join_null_safe(texts, first_occurrences, DOCUMENT_KEY, "left"),
        partial(_remove_duplicate_spans, width=min_bytes),
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary",
    )


def with_kept_text(deduplicated: DataFrame) -> DataFrame:
    """Add a decoded ``text`` column to the output of ``dedup_substrings``, dropping partially removed characters.

    Each byte range between removed spans is decoded separately. Otherwise, fragments of two
    truncated characters could combine into a character that was not in the original document.
    """
    return map_batches(
        deduplicated, _decode_kept, f"{deduplicated.schema.toDDL()}, text string"
    )


def _decode_kept(batches: Batches) -> Batches:
    def decode(kept_bytes: pa.BinaryScalar, removed_spans: pa.ListScalar) -> str:
        content = kept_bytes.as_py()
        split_offsets = []
        num_removed = 0
        for span in removed_spans.as_py():
            split_offsets.append(span["start"] - num_removed)
            num_removed += span["stop"] - span["start"]
        return "".join(
            content[start:stop].decode(errors="ignore")
            for start, stop in pairwise([0, *split_offsets, None])
        )

    for input_batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(input_batch["kept"]).to_numpy(), SLICE_BYTES
        ):
            batch = input_batch[row_slice]
            yield _with_columns(
                batch,
                text=pa.array(
                    map(decode, batch["kept"], batch["removed"]), pa.string()
                ),
            )


def _split_into_pieces(texts: DataFrame, width: int) -> DataFrame:
    last_start = length("text") - width
    starts = explode(
        when(last_start >= 0, sequence(lit(0), last_start, lit(PIECE_WINDOWS)))
    )
    piece = substring("text", col("start") + 1, PIECE_WINDOWS + width - 1)
    return texts.withColumn("start", starts).select(
        *DOCUMENT_KEY, col("start").cast("bigint"), piece.alias("text")
    )


def _find_first_occurrences(pieces: DataFrame, width: int) -> DataFrame:
    """Return document keys with ``firsts``, the packed spans of offsets at which a window first occurs.

    The salted groups of a hot anchor are processed independently, so each group's first occurrences
    go through another pass. That pass uses longer anchors to distinguish the different contexts of a
    common passage, whose duplicates have by then been reduced to one per group.
    """
    results, anchor_bytes = [], math.ceil(width / 3)
    while True:
        size_kwargs = {"width": width, "anchor_bytes": anchor_bytes}
        unique_spans, hot_anchors = _count_anchors(pieces, **size_kwargs)
        segments = map_batches(
            join_null_safe(pieces, unique_spans, PIECE_KEY, "left"),
            partial(_extract_shared_segments, **size_kwargs),
            f"{PIECE_KEY_SCHEMA}, anchor bigint, text binary",
        )
        first_in_group = _find_first_in_groups(
            join_lookup(segments, hot_anchors, ["anchor"], "left"), width
        )
        results += [
            unique_spans.drop("start"),
            first_in_group.filter(isnull("text")).select(*DOCUMENT_KEY, array("span")),
        ]
        if hot_anchors.isEmpty():
            return reduce(DataFrame.union, results)
        pieces = first_in_group.filter(isnotnull("text")).drop("span")
        anchor_bytes = width - (width - anchor_bytes) // 10


def _count_anchors(
    pieces: DataFrame, width: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each piece's spans with unique anchors (``firsts``), and each hot anchor's number of ``groups``."""
    build_postings = partial(
        _build_anchor_postings, width=width, anchor_bytes=anchor_bytes
    )
    frequency = col("uses")
    anchor_stats = checkpoint_with_shuffle_cleanup(
        map_batches(
            pieces,
            build_postings,
            f"{PIECE_KEY_SCHEMA}, span bigint, anchor bigint, uses bigint",
        )
        .groupBy("anchor")
        .agg(
            F.sum("uses").alias("uses"),
            *(F.max(name).alias(name) for name in (*PIECE_KEY, "span")),
        )
        .filter((frequency == 1) | (frequency > GROUP_USES))
        .withColumn("anchor", when(frequency > 1, col("anchor")))
        # Each task has few spans per piece, so map-side aggregation would not reduce the shuffle.
        .repartition(*PIECE_KEY, "anchor")
        .groupBy(*PIECE_KEY, "anchor")
        .agg(
            collect_list("span").alias("firsts"),
            ceil(F.max(frequency) / GROUP_USES).alias("groups"),
        )
    )
    hot_anchors = checkpoint(
        anchor_stats.filter(isnotnull("anchor")).select("anchor", "groups")
    )
    return (
        anchor_stats.filter(isnull("anchor")).select(*PIECE_KEY, "firsts"),
        hot_anchors,
    )


def _find_first_in_groups(segments: DataFrame, width: int) -> DataFrame:
    """Return each ``span`` of windows that occur first in their group, with its ``text`` if the anchor was salted."""
    salt = pmod(xxhash64(*PIECE_KEY), col("groups"))
    grouped = (
        segments.select(
            *PIECE_KEY,
            "text",
            xxhash64("anchor", salt).alias("group"),
            isnotnull("groups").alias("split"),
        )
        .repartition(get_shuffle_partitions(segments), "group")
        .sortWithinPartitions("group")
    )
    schema = f"{PIECE_KEY_SCHEMA}, span bigint, text binary"
    return checkpoint_with_shuffle_cleanup(
        map_batches(grouped, partial(_sort_groups, width=width), schema)
    )


def _build_anchor_postings(batches: Batches, width: int, anchor_bytes: int) -> Batches:
    def build_postings(pieces: pa.RecordBatch) -> pa.RecordBatch:
        text, offsets = unpack_binary(pieces["text"], np.uint8)
        starts, stops, anchors, frequencies = split_into_segments(
            text, offsets, width, anchor_bytes
        )
        row_indices, spans = _locate_spans(pieces, offsets, Spans(starts, stops))
        return _with_columns(
            pieces.select(PIECE_KEY).take(row_indices),
            span=spans.packed(),
            anchor=anchors,
            uses=frequencies,
        )

    for batch in slice_text_batches(batches):
        yield pa.concat_batches(
            map(build_postings, split_batch_by_text_size(batch, BLOCK_BYTES))
        )


def _extract_shared_segments(
    batches: Batches, width: int, anchor_bytes: int
) -> Batches:
    def split_by_anchor(shared_pieces: pa.RecordBatch) -> pa.RecordBatch:
        text, offsets = unpack_binary(shared_pieces["text"], np.uint8)
        starts, stops, anchors, _ = split_into_segments(
            text, offsets, width, anchor_bytes
        )
        return _slice_pieces(shared_pieces, Spans(starts, stops), width).add_column(
            len(PIECE_KEY), "anchor", pa.array(anchors)
        )

    for pieces in slice_text_batches(batches):
        offsets = unpack_binary(pieces["text"], np.uint8)[1]
        shared_windows = _complement_windows(
            pieces["firsts"], offsets, offsets[:-1] - pieces["start"].to_numpy(), width
        )
        yield from map(
            split_by_anchor,
            split_batch_by_text_size(
                _slice_pieces(pieces, shared_windows, width), BLOCK_BYTES
            ),
        )


def _sort_groups(batches: Batches, width: int) -> Batches:
    for block in _rebatch_by_group(batches):
        # Sort into corpus order so that a window's first match in the block is its earliest occurrence.
        segments = block.sort_by([(name, "ascending") for name in PIECE_KEY])
        text, offsets = unpack_binary(segments["text"], np.uint8)
        starts = find_first_window_occurrences(
            text, mark_window_starts(offsets, width), width
        )
        first_occurrences = Spans(starts, starts + 1).joined()
        row_indices, spans = _locate_spans(segments, offsets, first_occurrences)
        first_pieces = _slice_pieces(segments, first_occurrences, width)
        unresolved_text = pc.if_else(
            segments["split"].take(row_indices), first_pieces["text"], None
        )
        yield _with_columns(
            first_pieces.select(PIECE_KEY), span=spans.packed(), text=unresolved_text
        )


def _rebatch_by_group(batches: Batches) -> Batches:
    """Rebatch rows already sorted by ``group`` into blocks of about ``BLOCK_BYTES`` without splitting a group."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = find_run_offsets(rows["group"].to_numpy())[:-1]
        for group_slice in split_by_weight(
            np.diff(unpack_binary(rows["text"], np.uint8)[1][starts]), BLOCK_BYTES
        ):
            yield rows[starts[group_slice.start] : starts[group_slice.stop]]
        pending = [rows[starts[-1] :]]
    yield from pending


def _remove_duplicate_spans(batches: Batches, width: int) -> Batches:
    for batch in slice_text_batches(batches):
        text, offsets = unpack_binary(batch["text"], np.uint8)
        removed_spans = (
            _complement_windows(batch["firsts"], offsets, offsets[:-1], width)
            .extended(width - 1)
            .joined(offsets)
        )
        span_offsets = np.searchsorted(removed_spans.starts, offsets)
        relative_spans = removed_spans.shifted(
            -np.repeat(offsets[:-1], np.diff(span_offsets))
        )
        yield _with_columns(
            batch.select(["doc_id"]),
            n_bytes=np.diff(offsets),
            removed=pa.ListArray.from_arrays(
                span_offsets,
                pa.StructArray.from_arrays(relative_spans, ["start", "stop"]),
            ),
            kept=removed_spans.remove_from(text, offsets),
        )


def _complement_windows(
    packed_spans: pa.ListArray, offsets: np.ndarray, doc_starts: np.ndarray, width: int
) -> Spans:
    """Return the window starts outside each row's packed spans. ``doc_starts`` is relative to the concatenated rows."""
    counts = pc.list_value_length(packed_spans).fill_null(0).to_numpy()
    covered_spans = Spans.unpacked(packed_spans.flatten().to_numpy()).shifted(
        np.repeat(doc_starts, counts)
    )
    incomplete_windows = Spans(
        np.maximum(offsets[:-1], offsets[1:] - width + 1), offsets[1:]
    )
    return find_gaps(covered_spans, incomplete_windows)


def _locate_spans(
    pieces: pa.RecordBatch, offsets: np.ndarray, spans: Spans
) -> tuple[np.ndarray, Spans]:
    """Map spans over concatenated pieces to their row indices and document-relative spans."""
    row_indices = np.searchsorted(offsets, spans.starts, "right") - 1
    return row_indices, spans.shifted(
        pieces["start"].to_numpy()[row_indices] - offsets[row_indices]
    )


def _slice_pieces(pieces: pa.RecordBatch, windows: Spans, width: int) -> pa.RecordBatch:
    """Extract a new piece for each span of window starts."""
    text, offsets = unpack_binary(pieces["text"], np.uint8)
    row_indices, spans = _locate_spans(pieces, offsets, windows)
    content = windows.extended(width - 1).take_from(text)
    return _with_columns(
        pieces.select(DOCUMENT_KEY).take(row_indices), start=spans.starts, text=content
    )


def _with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
