import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from salestally.llm import queries
from salestally.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from salestally.llm.words import get_tokenizer_path
from tests.llm.support import documents, with_clashing_columns, make_words
from tests.support import max_partition_fraction, collect_multiset, to_tuples

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def expected_pieces(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, start // capacity, start, len(chunk), chunk.tobytes())
            )
    return pieces


def sequence_lengths(pieces_df, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and fit within capacity."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_multiset(pieces_df.select("sequence_id", "offset", "length")).elements()
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


def test_sample_packing_is_near_optimal(spark, sample_dir):
    result_df = queries.packed_pieces(spark, sample_dir)
    rows = to_tuples(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(rows, queries.PACKING_VOCABULARY, 4096)
    ]
    assert collect_multiset(
        result_df.select("doc_id", "piece", "start", "length", "ids_crc32")
    ) == Counter(expected)
    lengths = sequence_lengths(result_df, 4096)
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


@pytest.mark.parametrize(
    "vocabulary", [queries.PACKING_VOCABULARY, "byte_bpe_50k.json"]
)
def test_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
        (5, "a " * 31),
        (6, "a " * 32),
    ]
    rows += [
        (7, "It's é ́ΟΔΟΣ\xa0İx<|endoftext|>😀\x1c\x85 12\x00"),
        (8, make_words("w", 20_000)),
        (9, "ab" * 9000),
    ]
    rows += [(10, "Ab,. AB.c É, J\u030c. <|ENDOFTEXT|>, ,. x!. 7, İ.")]
    docs_df = with_clashing_columns(documents(spark, rows))
    pieces_df = pack_documents(
        docs_df,
        get_tokenizer_path(vocabulary),
        end_id=1,
        capacity=32,
        open_bins=2,
        lane_documents=3,
    )
    assert collect_multiset(pieces_df.drop("sequence_id", "offset")) == Counter(
        expected_pieces(rows, vocabulary, 32)
    )
    sequence_lengths(pieces_df, 32)


def test_sequences_contain_their_pieces_regardless_of_partitioning(spark):
    docs_df = documents(spark, [make_words("w", n % 23) for n in range(200)])
    baseline_df, repartitioned_df = (
        pack_documents(
            df,
            get_tokenizer_path(queries.PACKING_VOCABULARY),
            1,
            capacity=64,
            lane_documents=50,
        )
        for df in (docs_df, docs_df.repartition(7))
    )
    assert collect_multiset(baseline_df) == collect_multiset(repartitioned_df)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(baseline_df).collect()
    }
    for piece in baseline_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_long_documents_do_not_exhaust_open_bins(spark):
    docs_df = documents(
        spark, ["a " * length for length in random.Random(0).choices(range(64), k=4000)]
    )
    pieces_df = pack_documents(
        docs_df,
        get_tokenizer_path(queries.PACKING_VOCABULARY),
        1,
        capacity=64,
        open_bins=256,
    )
    lengths = sequence_lengths(pieces_df, 64)
    assert len(lengths) < 1.02 * sum(lengths) / 64


def test_very_long_documents_do_not_skew_partitions(spark):
    docs_df = documents(
        spark, ["a " * 60_000, *("a " * (1000 + n) for n in range(100))]
    )
    pieces_df = pack_documents(
        docs_df,
        get_tokenizer_path(queries.PACKING_VOCABULARY),
        1,
        capacity=64,
        lane_bytes=20_000,
    )
    lengths = sequence_lengths(pieces_df, 64)
    assert (
        max_partition_fraction(pieces_df) < 0.1
        and len(lengths) < 1.01 * sum(lengths) / 64
    )


def test_empty_input(spark):
    assert not collect_multiset(queries.pack_for_training(documents(spark, [])))


def test_fullest_bin_closes_first():
    packer = BestFitPacker(capacity=10, open_bins=2)
    assert [packer.place(length) for length in (6, 8, 10, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 7),
        (0, 6),
    ]


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_bitset_packer_matches_list_based_reference(open_bins):
    packer, free_spaces = BestFitPacker(40, open_bins), []
    for length in random.Random(open_bins).choices(range(1, 41), k=2000):
        best_fit = min((space for space in free_spaces if space >= length), default=40)
        assert packer.place(length)[1] == 40 - best_fit
        if best_fit < 40:
            free_spaces.remove(best_fit)
        elif length < 40 and len(free_spaces) == open_bins:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit - length] * (best_fit > length)
