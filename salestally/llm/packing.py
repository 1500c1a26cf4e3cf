"""Tokenises documents and packs them into training sequences using bounded-space best-fit bin packing."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from salestally.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    pack_binary,
    ranges,
    slice_text_batches,
)
from salestally.llm.frames import select_id_and_text
from salestally.llm.token_ids import text_encoder

SEQUENCE_TOKENS = 4096
OPEN_BINS = 1024
LANE_DOCUMENTS = 16_384
LANE_BYTES = 32 * 1024 * 1024

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
    lane_documents: int = LANE_DOCUMENTS,
    lane_bytes: int = LANE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

    Each document is tokenised and terminated with ``end_id``. Only documents longer than ``capacity``
    are split, into full-size pieces and a remainder. ``ids`` holds little-endian 32-bit token ids.
    ``start`` is the piece's token offset in the document and ``offset`` is its token offset in the sequence.

    Pieces are hashed into partitions (lanes), one per task, of about ``lane_documents`` documents or
    ``lane_bytes`` of text, whichever is smaller, so a very long text is spread over many partitions.
    Each partition streams its pieces through ``BestFitPacker`` in groups (waves) sorted by descending
    length. A wave has two documents per open bin, so its short pieces arrive while the bins holding its
    long pieces are still open. The order depends only on the data, so the result is deterministic
    across task retries and input partitionings.

    A null or empty text produces only ``end_id``. Every row is packed, including rows with null or
    duplicate ids. Other columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("Packing needs room for a token and an open bin.")
    texts = select_id_and_text(documents, id_column, text_column)
    num_docs, total_bytes = (
        total or 1
        for total in texts.agg(count("*"), F.sum(octet_length("text"))).first()
    )
    num_partitions = math.ceil(max(num_docs / lane_documents, total_bytes / lane_bytes))
    wave_id = pmod(
        xxhash64("doc_id", "piece", "ids"),
        lit(num_partitions * math.ceil(num_docs / num_partitions / (2 * open_bins))),
    )
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    pieces = (
        map_batches(
            texts,
            partial(
                _split_into_pieces,
                tokenizer=tokenizer,
                end_id=end_id,
                capacity=capacity,
            ),
            PIECE_SCHEMA,
        )
        .withColumn("wave", wave_id)
        .withColumn("lane", (col("wave") % num_partitions).cast("int"))
        .repartitionById(num_partitions, "lane")
        .sortWithinPartitions("wave", desc("length"), "doc_id", "piece", "ids")
    )
    pack_partition = partial(
        _place_pieces, lanes=num_partitions, capacity=capacity, open_bins=open_bins
    )
    return map_batches(
        pieces, pack_partition, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces for masking."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class BestFitPacker:
    """Online best-fit bin packer with a bounded number of open bins. The fullest bin is closed first.

    See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
    A bitset tracks free space: bit n is set if an open bin has room for exactly n tokens. Finding
    the best fit or the fullest bin is then a lookup of the lowest set bit at or above a given position.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._unused = open_bins
        self._rooms = 0
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item of the given length to a bin and return the zero-based bin id and the item's offset."""
        if self._rooms >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if not self._unused and length < self._capacity:
                self._take_tightest(0)
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if remaining := free_space - length:
            self._bins_by_room[remaining].append(bin_id)
            self._rooms |= 1 << remaining
            self._unused -= 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._rooms >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins_by_room[free_space].pop()
        if not self._bins_by_room[free_space]:
            self._rooms ^= 1 << free_space
        self._unused += 1
        return bin_id, free_space


def _place_pieces(
    batches: Batches, lanes: int, capacity: int, open_bins: int
) -> Batches:
    packer = BestFitPacker(capacity, open_bins)
    for batch in batches:
        bin_ids, offsets = np.array(
            [packer.place(length) for length in batch["length"].to_numpy().tolist()]
        ).T
        sequence_ids = pa.array(bin_ids * lanes + batch["lane"].to_numpy())
        pieces = batch.drop_columns(["wave", "lane"])
        yield pieces.append_column("sequence_id", sequence_ids).append_column(
            "offset", offsets
        )


def _split_into_pieces(
    batches: Batches, tokenizer: Broadcast, end_id: int, capacity: int
) -> Batches:
    for batch in slice_text_batches(batches):
        token_ids, offsets = text_encoder(tokenizer.value)(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.minimum(
            capacity, doc_lengths[doc_idx] - piece_idx * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": piece_lengths,
                "ids": pack_binary(token_ids, lengths_to_offsets(piece_lengths)),
            }
        )
