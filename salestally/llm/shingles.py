"""Exact detection of word shingles shared between documents, with their document frequencies.

Documents are read in chunks of a few megabytes. Each chunk emits one posting per distinct shingle,
so even a shingle that occurs in every document is shuffled only once per chunk. Shingles are counted
in buckets (hash ranges) of their 64-bit hashes, and only shared shingles are returned to each chunk.

Shingles that occur in exactly the same documents form one *run*, weighted by its shingle count. This
compresses a common passage, or the overlap between two near-duplicates, into a few runs.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length

from salestally.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    pack_binary,
    ranges,
    find_run_offsets,
    slice_text_batches,
    unpack_binary,
)
from salestally.llm.frames import get_shuffle_partitions
from salestally.llm.words import hash_words, split_words
from salestally.session import MAX_SHUFFLE_PARTITIONS

# Input text per hash range: about 1.3 million shingles for prose, and 4 million at most.
RANGE_TEXT_BYTES = 8 * 1024 * 1024

# A holder identifies the documents in a chunk that contain a shingle. Holder ids number the individual
# documents first, followed by the groups of documents that share a shingle (``teams``).
TEAM_DTYPE = np.dtype([("posting", "<u4"), ("documents", "<u4"), ("first", "<u4")])
# ``leader`` is the first row in the corpus that contains the run.
RUN_DTYPE = np.dtype(
    [
        ("id", "<u8"),
        ("frequency", "<i8"),
        ("leader", "<i8"),
        ("weight", "<u4"),
        ("holder", "<u4"),
    ]
)
POSTINGS_SCHEMA = "range int, chunk bigint, shingles binary, holders binary, teams binary, roster binary"


class ChunkDocumentIndex(NamedTuple):
    """A chunk's document ids, their distinct shingle counts, and the member documents of each holder."""

    doc_ids: list[int | None]
    sizes: np.ndarray
    members: np.ndarray
    member_offsets: np.ndarray


def map_shared_runs(
    texts: DataFrame,
    width: int,
    func: Callable[[ChunkDocumentIndex, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk's document index and shared runs. Runs are sorted by holder."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    hash_ranges = max(get_shuffle_partitions(texts), -(-text_bytes // RANGE_TEXT_BYTES))
    # Sort each partition so that a retried task produces the same chunks.
    indexed_df = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "row", monotonically_increasing_id()
    )

    def process_chunk(chunk_results: pa.Table) -> pa.Table:
        (pickled_index,) = chunk_results["roster"].drop_null().to_pylist()
        runs, _ = unpack_binary(chunk_results["runs"].drop_null(), RUN_DTYPE)
        return func(
            pickle.loads(pickled_index),
            _merge_runs(np.zeros(len(runs), np.int8), runs)[1],
        )

    return (
        map_batches(
            indexed_df,
            partial(_build_postings, width=width, hash_ranges=hash_ranges),
            POSTINGS_SCHEMA,
        )
        .repartitionById(min(hash_ranges, MAX_SHUFFLE_PARTITIONS), "range")
        .groupBy("range")
        .applyInArrow(
            _count_shared_shingles, "chunk bigint, runs binary, roster binary"
        )
        .groupBy("chunk")
        .applyInArrow(process_chunk, schema)
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every ``width``-word shingle. A shorter, non-empty text is one shingle."""
    words, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    # Pad short texts with zeros, which represent missing words.
    padded_lengths = np.maximum(lengths, width)
    starts = lengths_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], lengths)] = hash_words(words.dictionary)[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        shingles = _mix64(shingles + padded[position : position + len(shingles)])
    counts = np.where(lengths > 0, padded_lengths - width + 1, 0)
    return shingles[ranges(starts[:-1], counts)], np.repeat(
        np.arange(len(texts), dtype=np.uint32), counts
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _build_postings(batches: Batches, width: int, hash_ranges: int) -> Batches:
    """Emit one row per chunk and hash range. Each chunk's document index is attached to one of its rows."""
    for batch in slice_text_batches(batches):
        shingles, holders, doc_index = _index_chunk(batch, width)
        chunk_id = batch["row"][0].as_py()
        range_ids = (shingles % np.uint64(hash_ranges)).astype(np.int64)
        # Sort by holder within each range so that the holder ids compress well.
        order = np.argsort(range_ids << 32 | holders)
        shingles = shingles[order]
        holders = holders[order]
        range_ids = range_ids[order]
        doc_index_range = int(_mix64(np.array([chunk_id]))[0]) % hash_ranges
        used_ranges = np.union1d(
            range_ids[find_run_offsets(range_ids)[:-1]], [doc_index_range]
        )
        offsets = np.append(np.searchsorted(range_ids, used_ranges), len(range_ids))

        shared_indices = np.flatnonzero(holders >= len(batch))
        doc_groups = np.empty(len(shared_indices), TEAM_DTYPE)
        doc_groups["posting"] = shared_indices - np.searchsorted(
            range_ids, range_ids[shared_indices]
        )
        doc_groups["documents"] = np.diff(doc_index.member_offsets)[
            holders[shared_indices]
        ]
        doc_groups["first"] = doc_index.members[
            doc_index.member_offsets[holders[shared_indices]]
        ]
        yield pa.record_batch(
            {
                "range": used_ranges.astype(np.int32),
                "chunk": np.full(len(used_ranges), chunk_id),
                "shingles": pack_binary(shingles, offsets),
                "holders": pack_binary(holders, offsets),
                "teams": pack_binary(
                    doc_groups, np.searchsorted(shared_indices, offsets)
                ),
                "roster": pa.array([None, pickle.dumps(doc_index)], pa.binary()).take(
                    (used_ranges == doc_index_range).astype(np.int8)
                ),
            }
        )


def _index_chunk(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, ChunkDocumentIndex]:
    """Return a chunk's distinct shingles, their holder ids, and the chunk's document index."""
    shingles, documents = hash_shingles(batch["text"], width)
    shingles, ranks = np.unique(shingles, return_inverse=True)
    pairs = np.sort(ranks << 32 | documents)
    ranks, documents = np.divmod(pairs[find_run_offsets(pairs)[:-1]], 2**32)
    posting_offsets = find_run_offsets(ranks)
    starts = posting_offsets[:-1]
    lengths = np.diff(posting_offsets)

    shared_indices = np.flatnonzero(lengths > 1)
    group_hashes = _segment_sums(
        _mix64(documents[ranges(starts[shared_indices], lengths[shared_indices])]),
        lengths_to_offsets(lengths[shared_indices]),
    )
    _, representatives, group_ids = np.unique(
        group_hashes, return_index=True, return_inverse=True
    )
    holders = documents[starts].astype(np.uint32)
    holders[shared_indices] = len(batch) + group_ids
    representatives = shared_indices[representatives]
    doc_index = ChunkDocumentIndex(
        batch["doc_id"].to_pylist(),
        np.bincount(documents, minlength=len(batch)),
        np.append(
            np.arange(len(batch)),
            documents[ranges(starts[representatives], lengths[representatives])],
        ).astype(np.uint32),
        lengths_to_offsets(
            np.append(np.ones(len(batch), np.int64), lengths[representatives])
        ),
    )
    return shingles, holders, doc_index


def _count_shared_shingles(postings: pa.Table) -> pa.Table:
    """Count the shared shingles in one hash range and return the runs for each chunk's holders."""
    shingles, offsets = unpack_binary(postings["shingles"], np.uint64)
    holders, _ = unpack_binary(postings["holders"], np.uint32)
    doc_groups, group_offsets = unpack_binary(postings["teams"], TEAM_DTYPE)
    group_positions = (
        np.repeat(offsets[:-1], np.diff(group_offsets)) + doc_groups["posting"]
    )
    doc_counts = np.ones(len(shingles), np.uint32)
    first_docs = holders.copy()
    doc_counts[group_positions], first_docs[group_positions] = (
        doc_groups["documents"],
        doc_groups["first"],
    )

    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    is_shared = doc_counts[order] > 1
    is_shared[1:] |= is_duplicate
    is_shared[:-1] |= is_duplicate
    shared_indices = order[is_shared]

    posting_offsets = find_run_offsets(shingles[shared_indices])
    lengths = np.diff(posting_offsets)
    chunk_ids = postings["chunk"].to_numpy()[
        np.searchsorted(offsets, shared_indices, "right") - 1
    ]
    runs = np.ones(len(shared_indices), RUN_DTYPE)
    runs["holder"] = holders[shared_indices]
    runs["id"] = np.repeat(
        _segment_sums(
            _mix64(_mix64(chunk_ids) + holders[shared_indices]), posting_offsets
        ),
        lengths,
    )
    runs["frequency"] = np.repeat(
        _segment_sums(doc_counts[shared_indices].astype(np.int64), posting_offsets),
        lengths,
    )
    runs["leader"] = np.repeat(
        np.minimum.reduceat(
            chunk_ids + first_docs[shared_indices], posting_offsets[:-1]
        ),
        lengths,
    )

    chunk_ids, runs = _merge_runs(chunk_ids, runs)
    offsets = find_run_offsets(chunk_ids)
    chunk_results = pa.table(
        {"chunk": chunk_ids[offsets[:-1]], "runs": pack_binary(runs, offsets)}
    )
    return pa.concat_tables(
        [chunk_results, postings.select(["chunk", "roster"]).drop_null()],
        promote_options="default",
    )


def _merge_runs(
    chunk_ids: np.ndarray, runs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and group runs by chunk, holder and run id, summing their weights."""
    order = np.lexsort((runs["id"], runs["holder"], chunk_ids))
    chunk_ids, runs = chunk_ids[order], runs[order]
    offsets = find_run_offsets(chunk_ids, runs["holder"], runs["id"])
    merged = runs[offsets[:-1]]
    merged["weight"] = _segment_sums(runs["weight"], offsets)
    return chunk_ids[offsets[:-1]], merged


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, offsets[:-1])
