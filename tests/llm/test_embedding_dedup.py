import math
from itertools import combinations

import numpy as np
import pytest

from salestally.llm import embedding_dedup, frames, links, queries, queries_sql
from salestally.llm.binary_codes import (
    Quantiser,
    estimate_inner_products,
    compute_standard_error_bounds,
)
from salestally.llm.direction_buckets import (
    NO_BUCKET,
    CrossPolytopeLSH,
    min_collision_probability,
)
from salestally.llm.embedding_dedup import dedup_embeddings
from salestally.llm.vectors import directions
from tests.llm.support import (
    EMBEDDING_SCHEMA,
    collect_by_id,
    count_compared_pairs,
    compute_degrees_and_components,
    table,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_multiset


def make_clustered_vectors(n_vectors, n_clusters, dimension=48):
    """Generate clustered vectors whose within-cluster cosine similarities fall on both sides of 0.98."""
    rng = np.random.default_rng(n_vectors)
    centres = directions(rng.standard_normal((n_clusters, dimension)))[
        rng.integers(n_clusters, size=n_vectors)
    ]
    noise = rng.standard_normal((n_vectors, dimension)) * 0.14 / math.sqrt(dimension)
    return (centres + noise) * rng.uniform(0.01, 100, (n_vectors, 1))


def brute_force_dedup(vectors, labels):
    unit_vectors = directions(vectors)
    labels = np.array(labels)
    pairs = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
        )
    ).tolist()
    node_stats = compute_degrees_and_components(range(len(vectors)), pairs)
    assert pairs
    return {
        n: (n_links, component_id, n == component_id)
        for n, (n_links, component_id) in enumerate(node_stats)
    }


def make_embeddings_df(spark, vectors, labels):
    return table(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels)),
        EMBEDDING_SCHEMA,
    ).repartition(3)


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.similar_embeddings(spark, sample_dir),
        queries_sql.SIMILAR_EMBEDDINGS,
        sample_dir,
    )


def test_near_duplicates_match_sql(spark, tmp_path):
    make_embeddings_df(
        spark, make_clustered_vectors(300, 20), [n % 2 for n in range(300)]
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.similar_embeddings(spark, str(tmp_path))
    assert_matches_sql(result, queries_sql.SIMILAR_EMBEDDINGS, tmp_path)
    assert 40 <= result.filter("kept").count() < 150


def test_tiling_preserves_links_with_skewed_labels_and_duplicates(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(links, "BLOCK_MEMBERS", 50)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    vectors = make_clustered_vectors(900, 3)
    labels = [n % 7 // 5 for n in range(900)]
    vectors[600:] = vectors[0]
    assert collect_by_id(
        dedup_embeddings(make_embeddings_df(spark, vectors, labels), miss_rate=0)
    ) == brute_force_dedup(vectors, labels)


def test_large_tight_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_MEMBERS", 50)
    loose_cluster = directions(make_clustered_vectors(500, 1))
    vectors = np.vstack(
        [loose_cluster[:10], loose_cluster[10:] + loose_cluster.mean(axis=0)] * 2
    )
    labels = [0] * 500 + [1] * 500
    comparison_count = count_compared_pairs(spark, monkeypatch, links)
    assert collect_by_id(
        dedup_embeddings(make_embeddings_df(spark, vectors, labels), miss_rate=0)
    ) == brute_force_dedup(vectors, labels)
    n_passes = 2
    assert 0 < comparison_count.value / n_passes <= 2 * 10 * 500


@pytest.fixture
def splits(monkeypatch):
    """Record each label's highest split index and, under "whole", the number of full vectors sent to tiles."""
    stats, link_in_tiles = {}, links.link_in_tiles

    def spy_link_in_tiles(members, *args):
        if "vector" in members.columns:
            stats["whole"] = members.select("key").distinct().count()
        else:
            stats.update(members.groupBy("label").max("split").collect())
        return link_in_tiles(members, *args)

    monkeypatch.setattr(links, "link_in_tiles", spy_link_in_tiles)
    return stats


def test_bucketed_label_counts_each_link_once(spark, monkeypatch, splits):
    monkeypatch.setattr(links, "BLOCK_MEMBERS", 32)
    vectors = make_clustered_vectors(1000, 150)
    labels = [0] * 1000
    assert collect_by_id(
        dedup_embeddings(make_embeddings_df(spark, vectors, labels))
    ) == brute_force_dedup(vectors, labels)
    assert splits[0] > 10


def test_centring_anisotropic_label_preserves_links(spark, monkeypatch, splits):
    monkeypatch.setattr(links, "BLOCK_MEMBERS", 64)
    # Mean cosine similarity is about 0.8, with some vectors very close to the mean. Label 1 is too small to split.
    offsets = (
        directions(make_clustered_vectors(4000, 4000))
        * np.where(np.arange(4000) % 40, 0.5, 0.15)[:, None]
    )
    offsets[2000:] = offsets[:2000] + 0.22 * directions(offsets[2000:])
    vectors = offsets + np.eye(48)[0]
    labels = [int(n % 2000 < 30) for n in range(4000)]
    assert collect_by_id(
        dedup_embeddings(make_embeddings_df(spark, vectors, labels))
    ) == brute_force_dedup(vectors, labels)
    assert splits[0] > 10 and splits[1] == 0


def test_shuffles_full_vectors_only_for_candidate_pairs(spark, splits):
    vectors = np.random.default_rng(500).standard_normal((500, 64))
    labels = [0] * 500
    vectors[:10] = vectors[10:20] + 0.1 * vectors[:10]
    assert collect_by_id(
        dedup_embeddings(make_embeddings_df(spark, vectors, labels))
    ) == brute_force_dedup(vectors, labels)
    assert splits["whole"] == 20


@pytest.mark.parametrize(
    ("degrees", "bits"), [(2, 10), (12, 1), (28, 4), (28, 10), (42, 13), (80, 3)]
)
def test_lsh_collision_rate_matches_bound(degrees, bits):
    angle = math.radians(degrees - 1e-6)
    lsh = CrossPolytopeLSH(0.2, embedding_dedup.MISS_RATE)
    trials = 4000
    pair = np.array([[1, 0], [math.cos(angle), math.sin(angle)]], np.float32)
    collision_rate = np.mean(
        [
            len(set(lsh.bucket_numbers(pair, bits, split))) == 1
            for split in range(trials)
        ]
    )
    (bound,) = min_collision_probability(np.array([angle]), bits)
    tolerance = 4 * math.sqrt(bound * (1 - bound) / trials)
    assert bound - tolerance < collision_rate < 1.03 * bound + tolerance


@pytest.mark.parametrize("size", [10**5, 10**6])
@pytest.mark.parametrize("mean_cosine", [0.0, 0.5, 0.8])
def test_lsh_on_large_label_finds_similar_pairs_with_few_false_positives(
    mean_cosine, size
):
    rng = np.random.default_rng(0)
    lsh = CrossPolytopeLSH(0.2, embedding_dedup.MISS_RATE)
    offsets, tangents = (directions(rng.standard_normal((500, 64))) for _ in range(2))
    unit_vectors = directions(
        math.sqrt(mean_cosine) * np.eye(64)[0] + math.sqrt(1 - mean_cosine) * offsets
    )
    tangents = directions(
        tangents - unit_vectors * (tangents * unit_vectors).sum(axis=1, keepdims=True)
    )
    residuals = np.vstack(
        [unit_vectors, 0.98 * unit_vectors + math.sqrt(1 - 0.98**2) * tangents]
    ) - unit_vectors.mean(axis=0)
    bits = np.full(1000, lsh.choose_bits(residuals[:500], size, 1024))
    buckets = [
        set(enumerate(bucket_ids)) - {(0, NO_BUCKET)}
        for bucket_ids in lsh.buckets(residuals, bits).to_pylist()
    ]
    assert all(map(set.intersection, buckets[:500], buckets[500:]))
    assert (
        np.mean(
            [len(first & second) for first, second in combinations(buckets[:500], 2)]
        )
        < 0.1
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0], 1),
        (2, make_unit_vector(0.980001), 1),
        (3, [1e300, 0.0], 2),
        (4, make_unit_vector(0.979999), 2),
        (5, [1e-300, 0.0], 2),
    ]
    rows += [
        (6, make_unit_vector(1), None),
        (7, make_unit_vector(1), None),
        (8, make_unit_vector(0), 3),
        (8, make_unit_vector(0), 3),
        (None, make_unit_vector(0), 3),
    ]
    expected = {
        (vec_id, 0, vec_id, True): 1 for vec_id in [*range(100, 112), 4, 6, 7, None]
    }
    expected |= {
        (1, 1, 1, True): 1,
        (2, 1, 1, False): 1,
        (3, 1, 3, True): 1,
        (5, 1, 3, False): 1,
        (8, 1, 8, True): 2,
    }
    assert (
        collect_multiset(
            dedup_embeddings(
                with_clashing_columns(table(spark, rows, EMBEDDING_SCHEMA))
            )
        )
        == expected
    )


def test_empty_input(spark):
    assert not collect_multiset(dedup_embeddings(table(spark, [], EMBEDDING_SCHEMA)))


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.98])
def test_inner_product_estimates_are_unbiased_and_within_error_bounds(cosine):
    unit_vectors = np.zeros((2, 20))
    unit_vectors[0, 0], unit_vectors[1, :2] = 1, (cosine, math.sqrt(1 - cosine**2))
    z_scores = []
    for seed in range(1000):
        quantiser = Quantiser.draw(20, seed=seed)
        codes, factors = quantiser.encode(unit_vectors[:1])
        sketches, steps = quantiser.sketch(unit_vectors[1:])
        error = estimate_inner_products(codes, factors, sketches, steps) - cosine
        z_scores.append(
            error.item()
            / compute_standard_error_bounds(
                codes, factors, unit_vectors[1, 1], steps.item()
            ).item()
        )
    assert abs(np.mean(z_scores)) < 0.1
    # The bound assumes worst-case rounding variance; the average variance is two thirds of that.
    assert math.sqrt(2 / 3) < np.std(z_scores) < 1.1
    assert np.abs(z_scores).max() < embedding_dedup.STANDARD_ERRORS
