import itertools
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salestally.llm import queries
from salestally.llm.piece_lattice import PieceModel, find_best_states
from salestally.llm.sentence_pieces import decode_pieces, encode_pieces
from salestally.llm.words import get_tokenizer_path
from tests.llm.support import collect_by_id, documents, with_clashing_columns

FRAGMENTS = [
    "the",
    "re",
    "a",
    "tion",
    " ",
    "    ",
    "-",
    "-------",
    "\n",
    "é",
    "𝕏",
    "梦",
    "▁",
    "<s>",
    "\x00",
    "ab",
    "b",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=90).map("".join)


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return get_tokenizer_path(queries.PIECE_MODEL, tokenizer_dir)


@pytest.fixture(scope="module")
def bpe(model_path):
    return PieceModel(Path(model_path).read_bytes())


@pytest.fixture(scope="module", params=[999, 3], ids=["few ties", "many ties"])
def unigram(request):
    """Build a synthetic unigram model over "a", "b" and space from manually encoded protobuf fields."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(0)
    vocabulary = [
        "".join(chars)
        for size in (1, 2, 3, 4)
        for chars in itertools.product("ab▁", repeat=size)
    ]
    vocabulary = [text for text in vocabulary if len(text) == 1 or rng.random() < 0.5]
    pieces = [
        serialize_piece(text, -rng.randrange(1, request.param) / 64, 1)
        for text in vocabulary
    ]
    return PieceModel(
        b"".join(
            [
                serialize_piece("<unk>", 0, 2),
                *pieces,
                encode_field(2, b"\x18\x01"),
                encode_field(3, b"\x20\x00"),
            ]
        )
    )


def tokenize_in_chunks(model, text, chunk_chars=1):
    chunks = model.cut(model.processor.normalize(text), chunk_chars)
    states = find_best_states([model.transfer_matrix(chunk) for chunk in chunks])
    return list(itertools.chain(*map(model.backtrace, chunks, states, states[1:])))


@settings(max_examples=60, deadline=None)
@given(TEXTS)
def test_chunked_and_per_word_encoding_match_reference_bpe(bpe, text):
    expected = bpe.processor.encode(text)
    assert (
        tokenize_in_chunks(bpe, text) == tokenize_in_chunks(bpe, text, 70) == expected
    )
    assert bpe.encode([bpe.processor.normalize(text)] * 2).to_pylist() == [expected] * 2


@settings(max_examples=100, deadline=None)
@given(st.text("ab ?", max_size=120))
def test_viterbi_path_is_independent_of_chunk_size(unigram, text):
    expected = unigram.processor.encode(text)
    assert (
        tokenize_in_chunks(unigram, text)
        == tokenize_in_chunks(unigram, text, 31)
        == expected
    )
    assert unigram.encode([unigram.processor.normalize(text)]).to_pylist() == [expected]


@pytest.mark.parametrize(
    "parts", ["-", " ", "的一是不了人我在有他", ["-" * 37, "=" * 20, " " * 50]], ids=len
)
def test_bpe_encoding_cost_is_bounded_for_long_runs_and_unspaced_text(
    model_path, monkeypatch, parts
):
    model = PieceModel(Path(model_path).read_bytes())
    text = "".join(random.Random(0).choices(parts, k=40_000))[:40_000]
    expected = model.processor.encode(text)
    original_encode = type(model.processor).encode
    input_sizes = []

    def encode_spy(processor, texts, **kwargs):
        input_sizes.append(len("".join(texts)))
        return original_encode(processor, texts, **kwargs)

    monkeypatch.setattr(type(model.processor), "encode", encode_spy)
    assert tokenize_in_chunks(model, text, 8192) == expected
    assert sum(input_sizes) < 2 * len(text)


@pytest.mark.parametrize("chunks", range(1, 8))
def test_best_states_match_brute_force(chunks):
    rng = np.random.default_rng(chunks)
    state_counts = [1, *rng.integers(1, 4, chunks - 1), 1]
    matrices = [
        rng.integers(3, size=shape) for shape in zip(state_counts, state_counts[1:])
    ]
    paths = sorted(
        itertools.product(*map(range, state_counts)), key=lambda path: path[::-1]
    )
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[path[i], path[i + 1]] for i, matrix in enumerate(matrices)
        ),
    )
    assert find_best_states(
        [
            [(*transition, score) for transition, score in np.ndenumerate(matrix)]
            for matrix in matrices
        ]
    ) == list(best_path)


def test_sample_matches_reference_ids_and_round_trips(spark, sample_dir, bpe):
    result = collect_by_id(queries.sentence_piece_ids(spark, sample_dir))
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        token_ids = bpe.processor.encode(row["text"])
        assert result.pop(row["doc_id"]) == (
            len(token_ids),
            token_ids,
            zlib.crc32(row["text"].encode()),
            True,
        )
    assert not result


@pytest.mark.parametrize("giant_bytes", [0, 10**9])
def test_edge_case_rows(spark, model_path, bpe, giant_bytes):
    unspaced_text = "".join(
        random.Random(1).choices(["th", "e", "ing", "é", "𝕏"], k=3000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "twice " * 200),
        (4, "twice " * 200),
        (None, "no id"),
        (5, unspaced_text),
    ]
    rows.append((6, "A long line, and the next.\n" * 20_000))
    encoded_df = encode_pieces(
        with_clashing_columns(documents(spark, rows)),
        model_path,
        giant_bytes,
        chunk_chars=500,
    )
    result = (
        decode_pieces(encoded_df, model_path)
        .select("doc_id", "text", "ids")
        .toArrow()
        .to_pylist()
    )
    expected = [
        {"doc_id": doc_id, "text": text or "", "ids": bpe.processor.encode(text or "")}
        for doc_id, text in rows
    ]
    assert sorted(result, key=str) == sorted(expected, key=str)


def test_invalid_ids_decode_to_null(spark, model_path):
    ids_df = spark.createDataFrame(
        enumerate([[264], [], None, [264, None], [-1], [32_000]]),
        "n int, ids array<int>",
    )
    assert collect_by_id(decode_pieces(ids_df, model_path).drop("ids")) == dict(
        enumerate([("a",), ("",)] + [(None,)] * 4)
    )


def test_empty_input(spark, model_path):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model_path), model_path)
        .toArrow()
        .num_rows
        == 0
    )
