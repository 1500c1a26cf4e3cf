import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from salestally.llm import jaccard_join as join_module
from salestally.llm import links, queries, queries_sql
from salestally.llm.jaccard_join import (
    _compute_overlaps,
    choose_prefix,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.support import (
    collect_by_id,
    count_compared_pairs,
    documents,
    compute_degrees_and_components,
    with_clashing_columns,
    make_words,
)
from tests.support import assert_matches_sql, collect_multiset


def brute_force_jaccard_join(texts, threshold=0.8, width=5):
    token_lists = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        (
            {
                tuple(tokens[n : n + width])
                for n in range(max(len(tokens) - width + 1, 1))
            }
            if tokens
            else set()
        )
        for tokens in token_lists
    ]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(str(threshold)) * len(shingles[a] | shingles[b])
    ]
    return {
        n: (len(shingles[n]), *stats)
        for n, stats in enumerate(
            compute_degrees_and_components(range(len(shingles)), pairs)
        )
    }


def make_near_duplicates(seed, count):
    """Generate texts from a small vocabulary, mixing new texts and edited copies so that similarities vary widely."""
    rng, token_lists = random.Random(seed), []
    passage = make_words("p", 30).split()
    for _ in range(count):
        if token_lists and rng.random() < 0.8:
            tokens = list(rng.choice(token_lists))
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(tokens) + 1)
                tokens[position : position + rng.randrange(3)] = rng.choices(
                    "abcdefgh", k=rng.randrange(3)
                )
        else:
            tokens = rng.choices(
                "abcd", k=rng.choice([1, 4, 9, 40, 150])
            ) + passage * rng.randrange(2)
        token_lists.append(tokens)
    return [" ".join(tokens) for tokens in token_lists]


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.similar_documents(spark, sample_dir),
        queries_sql.SIMILAR_DOCUMENTS,
        sample_dir,
    )


@pytest.mark.parametrize(
    ("threshold", "width", "block"),
    [(0.8, 5, 1024), (0.8, 5, 16), (0.5, 2, 64), (1, 3, 64)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, threshold, width, block
):
    monkeypatch.setattr(links, "BLOCK_MEMBERS", block)
    texts = make_near_duplicates(block, 500)
    result = jaccard_join(documents(spark, texts).repartition(5), threshold, width)
    assert collect_by_id(result) == brute_force_jaccard_join(texts, threshold, width)


def test_preserves_links_in_skewed_duplicate_groups(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_MEMBERS", 20)
    base_tokens = make_words("w", 120).split()
    exact_duplicates = [make_words("same", 40)] * 150
    near_duplicates = [
        " ".join([*base_tokens[: n % 120], f"own{n}", *base_tokens[n % 120 + 1 :]])
        for n in range(150)
    ]
    shared_passage_texts = [
        f"{make_words('p', 60)} {make_words(f'd{n}x', 6 + n % 9)}" for n in range(150)
    ]
    texts = exact_duplicates + near_duplicates + shared_passage_texts
    assert collect_by_id(
        jaccard_join(documents(spark, texts).repartition(4))
    ) == brute_force_jaccard_join(texts)


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_MEMBERS", 50)
    rng = random.Random(0)
    base_tokens = make_words("w", 200).split()
    texts = []
    for n_edits in [2] * 1500 + [4] * 5:
        tokens = list(base_tokens)
        for position in rng.sample(range(200), n_edits):
            tokens[position] = f"typo{rng.randrange(10**9)}"
        texts.append(" ".join(tokens))
    comparison_count = count_compared_pairs(spark, monkeypatch, join_module)
    result = collect_by_id(jaccard_join(documents(spark, texts)))
    assert 0 < comparison_count.value < 1500**2 / 20
    shingles = [{tuple(text.split()[n : n + 5]) for n in range(196)} for text in texts]
    for n in [*range(0, 1500, 100), *range(1500, 1505)]:
        n_links = (
            sum(
                5 * len(shingles[n] & other) >= 4 * len(shingles[n] | other)
                for other in shingles
            )
            - 1
        )
        assert result[n] == (196, n_links, 0 if n_links else n)


def test_edge_case_rows_and_threshold_boundary(spark):
    rows = [
        (1, make_words("a", 14)),
        (2, make_words("a", 12)),
        (3, make_words("b", 14)),
        (4, make_words("b", 11)),
        (5, "Two  WORDS"),
        (6, "\ttwo\x0bwords\r\n"),
        (7, "two\xa0words"),
        (8, "É"),
        (9, "é"),
        (10, None),
        (11, ""),
        (12, " \n "),
        (13, "x " * 200_000),
        (14, "x x x x x"),
        (15, "repeated row"),
        (15, "repeated row"),
        (None, "repeated row"),
        (16, make_words("long", 150_000)),
        (17, make_words("long", 150_000, start=10_000)),
    ]
    expected = [
        (1, 10, 1, 1),
        (2, 8, 1, 1),
        (3, 10, 0, 3),
        (4, 7, 0, 4),
        (5, 1, 1, 5),
        (6, 1, 1, 5),
        (7, 1, 0, 7),
    ]
    expected += [
        (8, 1, 0, 8),
        (9, 1, 0, 9),
        (10, 0, 0, 10),
        (11, 0, 0, 11),
        (12, 0, 0, 12),
        (13, 1, 1, 13),
    ]
    expected += [
        (14, 1, 1, 13),
        (None, 1, 0, None),
        (16, 149_996, 1, 16),
        (17, 149_996, 1, 16),
    ]
    result = collect_multiset(
        jaccard_join(with_clashing_columns(documents(spark, rows)))
    )
    assert result == dict.fromkeys(expected, 1) | {(15, 1, 1, 15): 2}


def test_documents_in_same_equivalence_class_may_connect_only_transitively(spark):
    texts = [f"{make_words('w', 24)} {make_words(prefix, 4)}" for prefix in "abc"]
    assert collect_by_id(jaccard_join(documents(spark, texts))) == {
        0: (24, 0, 0),
        1: (24, 0, 1),
        2: (24, 0, 2),
    }
    result = collect_by_id(
        jaccard_join(documents(spark, [*texts, make_words("w", 24)]))
    )
    assert result == {0: (24, 1, 0), 1: (24, 1, 0), 2: (24, 1, 0), 3: (20, 3, 0)}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_tokens(spark, texts):
    assert collect_by_id(
        jaccard_join(documents(spark, texts))
    ) == brute_force_jaccard_join(texts)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (4, make_words("a", 50)),
        (2, make_words("a", 49)),
        (2, make_words("a", 49)),
        (3, "alone"),
        (None, "alone"),
        (5, None),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == dict.fromkeys(
        rows[2:], 1
    )


def test_prefix_is_extended_only_while_cost_decreases():
    weights = np.ones(40, np.int64)
    assert choose_prefix(np.array([2] * 3 + [10**6] * 37), weights, slack=2) == (
        3,
        3,
        1,
    )
    min_length, chosen_length, required_matches = choose_prefix(
        np.array([50] * 12 + [10**6] * 28), weights, slack=5
    )
    assert (min_length, chosen_length, required_matches) == (6, 12, 7)


def test_overlaps_sum_weights_of_rare_and_frequent_items():
    rng = np.random.default_rng(0)
    membership = rng.random((120, 300)) < np.geomspace(0.005, 0.9, 300)
    weights, (set_ids, item_ids) = rng.integers(1, 9, 300), np.nonzero(membership)
    left, right = np.arange(50), np.arange(50, 120)
    assert (
        _compute_overlaps(set_ids, item_ids, weights[item_ids], left, right)
        == (membership[left] * weights) @ membership[right].T
    ).all()
