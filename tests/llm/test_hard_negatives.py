import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from salestally.llm import frames, hard_negatives, queries, queries_sql
from salestally.llm.hard_negatives import mine_hard_negatives
from salestally.llm.residues import PRIMES, ExactInnerProducts, select_primes
from salestally.llm.score_windows import ScoreWindowTopK
from tests.llm.support import EMBEDDING_SCHEMA, table, with_clashing_columns
from tests.support import assert_matches_sql, collect_multiset

SCHEMA = "vec_id bigint, embedding array<bigint>, label string"


def compute_dot_products(left, right):
    return (
        ExactInnerProducts(np.array(left), np.array(right))
        .between(slice(None), slice(None))
        .tolist()
    )


def brute_force_triplets(
    rows, anchor_indices, max_positives=5, max_negatives=5, window=(80, 100)
):
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        rows[index] for index in anchor_indices
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in rows
        )
        positives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_id, positive_score in positives[:max_positives]:
            candidates = (
                (vec_id, -negated_score)
                for negated_score, vec_id, label in ranked
                if label != anchor_label
            )
            negatives = [
                row
                for row in candidates
                if window[0] * positive_score
                <= 100 * row[1]
                <= window[1] * positive_score
            ][:max_negatives]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(negatives, 1)
            ]
    assert triplets
    return Counter(triplets)


def test_sample_matches_sql(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    triplets = queries.training_triplets(
        queries.read_table(spark, dataset_dir, "embeddings")
    )
    assert_matches_sql(triplets, queries_sql.TRAINING_TRIPLETS, dataset_dir)


@pytest.mark.parametrize(
    ("dimension", "largest"), [(1, 3), (64, 256), (3000, 2**20), (2, 2**31 - 9)]
)
def test_dot_products_are_exact_beyond_single_precision(dimension, largest):
    matrix = np.random.default_rng(dimension).integers(
        -largest, largest, (30, dimension)
    )
    matrix[:3] = np.array([[largest], [-largest], [min(largest, PRIMES[0] // 2)]])
    assert (
        compute_dot_products(matrix, matrix)
        == (matrix.astype(object) @ matrix.T.astype(object)).tolist()
    )


@pytest.mark.parametrize("count", range(1, len(PRIMES)))
def test_signs_are_correct_at_modulus_boundaries(count):
    half_modulus = math.prod(PRIMES[:count]) // 2
    for value in (half_modulus - 1, half_modulus, half_modulus + 1):
        assert compute_dot_products([[value]], [[1], [-1], [0]]) == [[value, -value, 0]]
    assert len(select_primes(half_modulus)) == count


def test_rejects_int64_overflow_and_non_integer_embeddings(spark):
    with pytest.raises(OverflowError):
        compute_dot_products([[2**32]], [[2**31]])
    with pytest.raises(TypeError, match="whole numbers"):
        mine_hard_negatives(table(spark, [], EMBEDDING_SCHEMA), lit(True))


@pytest.mark.parametrize("limits", [(5, 5, (80, 100)), (2, 9, (33, 67))])
def test_tiling_preserves_triplets_with_skewed_labels_duplicates_and_ties(
    spark, as_if_large, monkeypatch, limits
):
    monkeypatch.setattr(hard_negatives, "TILE_VECTORS", 40)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(1)
    labels = ["hot"] * 60 + [str(number) for number in range(60)]
    rows = [
        (n, rng.choices(range(-6, 7), k=3) if n % 3 else [2, 2, 2], rng.choice(labels))
        for n in range(400)
    ]
    result = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA), col("vec_id") % 4 == 0, *limits
    )
    assert collect_multiset(result) == brute_force_triplets(
        rows, range(0, 400, 4), *limits
    )


@pytest.mark.parametrize(
    "extremes", [(-128, 127), (-129, 128), (-32769, 32767), (-5, 2**31)]
)
def test_integer_type_boundaries_in_multi_chunk_tiles(spark, extremes):
    rng = random.Random(2)
    rows = [
        (n, [rng.choice(extremes), *rng.choices(range(-9, 10), k=2)], rng.choice("abc"))
        for n in range(700)
    ]
    result = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA), col("vec_id") % 5 == 0
    )
    assert collect_multiset(result) == brute_force_triplets(rows, range(0, 700, 5))


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 4), st.integers(1, 30))
def test_top_k_matches_full_sort_for_any_chunk_size(seed, k, chunk_size):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-4, 5, (3, 30))
    is_eligible = rng.random((3, 30)) < 0.7
    lower_bounds, upper_bounds = rng.integers(-6, 7, (2, 3, 2))
    top_k = ScoreWindowTopK(lower_bounds, upper_bounds, k)
    for start in range(0, 30, chunk_size):
        top_k.offer(
            scores[:, start : start + chunk_size],
            is_eligible[:, start : start + chunk_size],
            start,
        )
    expected = []
    for row, slot in np.ndindex(lower_bounds.shape):
        in_window = (
            is_eligible[row]
            & (lower_bounds[row, slot] <= scores[row])
            & (scores[row] <= upper_bounds[row, slot])
        )
        ranked = sorted(
            (-scores[row, column], column) for column in np.flatnonzero(in_window)
        )
        expected += [
            (row, slot, column, -negated_score) for negated_score, column in ranked[:k]
        ]
    assert list(zip(*top_k.leaders())) == expected


@pytest.mark.parametrize("distinct_scores", [1, 10**6])
def test_top_k_prunes_candidates_when_all_scores_are_in_window(
    monkeypatch, distinct_scores
):
    scores = np.random.default_rng(0).integers(distinct_scores, size=(1, 20_000))
    top_k = ScoreWindowTopK(np.array([[0]]), np.array([[distinct_scores]]), 5)
    candidates = []
    monkeypatch.setattr(
        top_k,
        "_merge",
        lambda *args, merge=top_k._merge: candidates.extend(args[0]) or merge(*args),
    )
    for start in range(0, 20_000, 100):
        top_k.offer(scores[:, start : start + 100], np.ones((1, 100), bool), start)
    assert (
        top_k.leaders()[2].tolist()
        == np.argsort(-scores[0], kind="stable")[:5].tolist()
    )
    assert len(candidates) < 200


def test_edge_case_rows_and_window_boundaries(spark):
    rows = [
        (0, [1], "a"),
        (0, [1], "a"),
        (1, [10, 5], "a"),
        (1, [11], "a"),
        (2, [], "a"),
        (3, [-5], "a"),
    ]
    rows += [(10 + score, [score], "b") for score in (-5, -4, 0, 7, 8, 10, 11)]
    rows += [
        (None, [9], "b"),
        (30, None, "b"),
        (31, [9, None], "b"),
        (32, [9], None),
        (100, [1], "alone"),
    ]
    input_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", "0 AS is_anchor"
    )
    expected = [(0, 1, 1, 20, 10, 10), (0, 1, 2, 18, 10, 8), (0, 2, 1, 10, 0, 0)]
    assert collect_multiset(
        mine_hard_negatives(input_df, col("vec_id") % 100 == 0)
    ) == Counter(expected)


def test_components_are_rounded_down_and_must_be_finite(spark):
    rows = [
        (0, [-0.001], 1),
        (1, [-1.0], 1),
        (2, [-0.999], 2),
        (3, [-1.0, math.nan], 2),
        (4, [-1.0, math.inf], 2),
    ]
    assert collect_multiset(
        queries.training_triplets(table(spark, rows, EMBEDDING_SCHEMA))
    ) == {(0, 1, 1, 2, 256, 256): 1}


def test_empty_input(spark):
    assert not collect_multiset(
        queries.training_triplets(table(spark, [], EMBEDDING_SCHEMA))
    )
