import math

import numpy as np
import pyarrow as pa
import pytest

from salestally.llm import queries, queries_sql, top_k
from salestally.llm.norm_buckets import Bucket, Vectors, bucket_by_norm, search
from salestally.llm.top_k import top_k_search
from tests.llm.support import EMBEDDING_SCHEMA, table, with_clashing_columns
from tests.support import assert_matches_sql, collect_multiset

INTEGER_EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.int64())}
)


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank + 1, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return sorted(rows)


def make_skewed_vectors(count, dimension):
    rng = np.random.default_rng(dimension)
    vectors = (
        rng.standard_normal((count, dimension)) * rng.lognormal(2, 1, (count, 1))
    ).astype(np.int64)
    vectors[::3] = vectors[1]
    vectors[40] = 0
    return vectors


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir),
        queries_sql.NEAREST_VECTORS,
        sample_dir,
    )


def test_multiple_tiles_and_query_blocks_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(top_k, "TILE_COMPONENTS", 6 * 40)
    vectors = make_skewed_vectors(900, 6)
    vectors_df = table(
        spark, list(enumerate(vectors.tolist())), INTEGER_EMBEDDING_SCHEMA
    )
    result_df = top_k_search(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7)
    assert sorted(collect_multiset(result_df).elements()) == brute_force_top_k(
        vectors, range(0, 900, 10), 7
    )


@pytest.mark.parametrize("dimension", [1, 2, 3, 16])
@pytest.mark.parametrize("equal_lengths", [False, True])
def test_pruned_tile_search_matches_brute_force(dimension, equal_lengths):
    vectors = make_skewed_vectors(9000, dimension)
    if equal_lengths:
        vectors = (
            vectors
            * 1000
            / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        ).astype(np.int64)
    query_ids = np.arange(0, 9000, 40)
    buckets = bucket_by_norm(np.arange(9000), vectors)
    (hits,) = search(
        query_ids,
        vectors[query_ids],
        np.full(len(query_ids), -np.inf),
        buckets,
        5,
        skip_own=True,
    )
    actual = zip(
        query_ids[hits.queries].tolist(),
        [1, 2, 3, 4, 5] * len(query_ids),
        hits.ids.tolist(),
        hits.scores.tolist(),
    )
    assert list(actual) == brute_force_top_k(vectors, query_ids.tolist(), 5)


def test_local_threshold_selects_pruning_strategy():
    angles = np.linspace(0, 2 * np.pi, 1000)
    norms = np.linspace(10, 9.999, 1000)[:, None]
    bucket = Bucket(
        np.arange(1000), np.stack([np.cos(angles), np.sin(angles)], axis=1) * norms
    )
    batch_sizes = []
    original_by_length = bucket.by_length
    bucket.by_length = lambda batch, *args: batch_sizes.append(
        len(batch)
    ) or original_by_length(batch, *args)
    query_vectors = Vectors(np.arange(3), np.array([[1.0, 0.0]] * 3))
    query_indices, _ = bucket.candidates(
        query_vectors, np.array([10.1, 9.99, 1.0]), 1000, skip_own=False
    )
    assert batch_sizes == [1]
    assert np.bincount(query_indices).tolist() == [
        0,
        *(np.sum(np.cos(angles) >= threshold) for threshold in (0.999, 0.1)),
    ]


def test_edge_case_rows_and_ties(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (9, [2.0], 0),
        (3, [2.0, 5.0], None),
        (3, [2.0, 5.0], None),
    ]
    rows += [
        (4, [-1.0, 0.0], 0),
        (5, [], 0),
        (6, None, 0),
        (7, [9.0, None], 0),
        (8, [math.inf, 0.0], 0),
    ]
    rows += [(10, [math.nan, 1.0], 0), (None, [9.0, 9.0], 0)]
    vectors_df = with_clashing_columns(table(spark, rows, EMBEDDING_SCHEMA))
    result_df = top_k_search(vectors_df.filter("vec_id IN (1, 6, 7)"), vectors_df, 9)
    assert sorted(collect_multiset(result_df)) == [
        (1, 1, 3, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 9, 2.0),
        (1, 4, 5, 0.0),
        (1, 5, 4, -1.0),
    ]
    assert list(
        collect_multiset(
            top_k_search(vectors_df.filter("vec_id = 4"), vectors_df, 1, skip_own=False)
        )
    ) == [(4, 1, 4, 1.0)]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors_df = table(
        spark,
        [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [2**60, 0])],
        INTEGER_EMBEDDING_SCHEMA,
    )
    result_df = top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, 3)
    assert sorted(collect_multiset(result_df)) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
        (0, 3, 1, 2**60 + 1),
    ]


def test_quantization_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.01], 0),
        (1, [0.5, 0.02], 0),
        (2, [math.inf, 1.0], 0),
        (20, [math.nan, 1.0], 0),
    ]
    table(spark, rows, EMBEDDING_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert list(collect_multiset(queries.nearest_vectors(spark, str(tmp_path)))) == [
        (0, 1, 1, 64 * 32 - 1)
    ]


def test_empty_inputs(spark):
    empty_df = table(spark, [], EMBEDDING_SCHEMA)
    one_row_df = table(spark, [(1, [1.0], 0)], EMBEDDING_SCHEMA)
    assert not any(
        collect_multiset(top_k_search(*dfs, 3))
        for dfs in [
            (empty_df, one_row_df),
            (one_row_df, empty_df),
            (one_row_df, one_row_df),
        ]
    )
