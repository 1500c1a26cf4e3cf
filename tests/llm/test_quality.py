import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from salestally.llm import queries
from salestally.llm.quality import (
    CHAR_CLASSES,
    NUM_HASHED_TERMS,
    VOTE_POWER,
    count_terms,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import collect_by_id, documents, table, with_clashing_columns
from tests.support import collect_multiset

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
PROSE = [
    "The river runs past the old mill.",
    "A baker opens the shop at dawn, as ever.",
    "They walked to the sea.",
]
SPAM = [
    "BUY!! NOW!! CHEAP!! PILLS!!",
    "CLICK!! HERE!! WIN!! CASH!!",
    "FREE!! FREE!! OFFER!!",
]


def reference_term_counts(text):
    def get_class_mask(word):
        return sum(
            1 << bit
            for bit, chars in enumerate(CHAR_CLASSES)
            if set(word) & set(chars.encode())
        )

    def hash_shape(code):
        return half + code * 0x9E3779B1 % 2**32 * half // 2**32

    words = text.encode().split()
    half = NUM_HASHED_TERMS // 2
    counts = np.zeros(NUM_HASHED_TERMS)
    for word in words:
        ending = word[-1] if chr(word[-1]) in "".join(CHAR_CLASSES[3:]) else 0
        counts[xxhash.xxh3_64_intdigest(word.lower()) % half] += 1
        counts[
            hash_shape(
                (get_class_mask(word) * 256 + ending) * 64 + len(word).bit_length()
            )
        ] += 1
    for word, next_word in zip(words, words[1:]):
        counts[
            hash_shape(
                -1
                - (
                    1024
                    if word == next_word
                    else get_class_mask(word) * 32 + get_class_mask(next_word)
                )
            )
        ] += 1
    return counts


@given(st.lists(st.text("aaB7.!é \n\t", max_size=40), min_size=1, max_size=5))
def test_term_counts_match_per_word_reference(texts):
    assert count_terms(pa.array(texts)).tolist() == [
        reference_term_counts(text).tolist() for text in texts
    ]


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    scores_by_id = collect_by_id(queries.quality_scores(spark, str(input_dir)))
    labels = pq.read_table(input_dir / "labels.parquet").to_pylist()
    label_prediction_pairs = np.array(
        [
            (row["quality"], scores_by_id[row["doc_id"]][2])
            for row in labels
            if scores_by_id[row["doc_id"]][0]
        ]
    )
    assert label_prediction_pairs[label_prediction_pairs[:, 0] == 1, 1].mean() > 0.99
    assert label_prediction_pairs[label_prediction_pairs[:, 0] == 0, 1].mean() < 0.05
    for doc_id, (held_out, score, predicted) in scores_by_id.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == collect_by_id(
        queries.quality_scores(spark, sample_dir)
    )


def test_score_is_weighted_knn_vote(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df, labels_df, max_examples=60, dimensions=8, neighbours=9
    )
    assert model.examples.shape == (60, 8)
    scored = score_quality(docs_df, model).toArrow()
    for text, score in zip(scored["text"].to_pylist(), scored["score"].to_pylist()):
        vector = (
            np.sqrt(reference_term_counts(text), dtype=np.float32) * model.term_weights
        ) @ model.projection
        votes = sorted(
            zip(model.examples @ vector / np.linalg.norm(vector), model.labels),
            reverse=True,
        )
        similarities, labels = zip(
            *(vote for vote in votes if vote[0] >= votes[8][0] - 1e-12)
        )
        assert score == pytest.approx(
            np.average(labels, weights=np.power(similarities, VOTE_POWER)), abs=1e-8
        )


def test_edge_case_rows(spark):
    train_df = documents(
        spark, [*PROSE, *SPAM, None, " ", (0, PROSE[0]), (None, "no id")]
    )
    labels = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 1),
        (2, None),
        (3, 0),
        (4, 0),
        (5, 0),
        (6, 1),
        (7, 1),
        (None, 0),
        (99, 0),
    ]
    model = fit_quality_model(
        *map(with_clashing_columns, (train_df, table(spark, labels, LABEL_SCHEMA))),
        neighbours=2,
    )
    assert model.labels.tolist() == [1, 1, 1, 0, 0, 0]

    prose = "The ship sails to the old port."
    rows = [
        (1, prose),
        (1, prose),
        (None, "WIN!! BIG!!"),
        (3, None),
        (4, ""),
        (5, "\n"),
        (6, f"{prose} " * 200_000),
    ]
    scored_df = score_quality(
        with_clashing_columns(documents(spark, rows)), model
    ).select("doc_id", "score")
    assert collect_multiset(scored_df) == {
        (1, 1.0): 2,
        (None, 0.0): 1,
        (3, 0.0): 1,
        (4, 0.0): 1,
        (5, 0.0): 1,
        (6, 1.0): 1,
    }


def test_empty_inputs(spark):
    model = fit_quality_model(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert collect_by_id(
        score_quality(documents(spark, ["word", ""]), model).drop("text")
    ) == {0: (0.5,), 1: (0.0,)}
    assert not collect_multiset(score_quality(documents(spark, []), model))
