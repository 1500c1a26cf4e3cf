"""Skew-resistant operators match their plain equivalents and spread rows across partitions."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, isnotnull, lead, lit, pmod, when

from salestally.operators import markov
from salestally.operators.graphs import connected_components
from salestally.operators.joins import join_null_safe, salted_join
from salestally.operators.markov import compute_absorption_probabilities
from salestally.operators.ordered import (
    distinct_with_next,
    with_preceding,
    with_row_numbers,
)
from salestally.operators.series import fill_missing_days
from salestally.periods import Period
from tests.support import make_df, max_partition_fraction, collect_multiset

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark):
    """Return a DataFrame in which half of the rows are duplicates of one row and a tenth have a null key."""
    key = when(col("id") % 2 == 0, 7).when(col("id") % 10 != 1, col("id"))
    return spark.range(4000, numPartitions=64).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark)
    lookup_df = make_df(
        spark,
        [(7, "a"), (7, "b"), (3, "c"), (None, "d"), (-1, "e")],
        "key bigint, label string",
    )
    assert collect_multiset(
        salted_join(df, lookup_df, ["key"], how)
    ) == collect_multiset(df.join(lookup_df, "key", how))


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    df = make_skewed_df(spark)
    lookup_df = spark.range(4000).toDF("key").withColumn("label", lit("x"))
    assert max_partition_fraction(df.join(lookup_df, "key")) > 0.5
    assert max_partition_fraction(salted_join(df, lookup_df, ["key"])) < 0.25


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        salted_join(make_skewed_df(spark), make_df(spark, [(7,)], "key int"), ["key"])


def test_null_safe_full_join(spark):
    left = make_df(spark, [(None, 1), ("a", 2)], "key string, x int")
    right = make_df(spark, [(None, 3), ("A", 4)], "key string, y int")
    assert set(join_null_safe(left, right, ["key"], "full").collect()) == {
        (None, 1, 3),
        ("a", 2, None),
        ("A", None, 4),
    }


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_preceding_aggregates_match_plain_window(spark, keys):
    key = when(col("id") % 10 < 7, "hot").when(col("id") % 10 == 7, "cold")
    value = when(col("id") % 5 > 0, F.hash("id") % 100)
    df = spark.range(3000).withColumns({"key": key, "value": value})
    order_by = [desc("value"), col("id")]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumns(
        {"total": F.sum("value").over(window), "top": F.max("id").over(window)}
    )
    actual = with_preceding(
        df, keys, order_by, {"total": (F.sum, col("value")), "top": (F.max, col("id"))}
    )
    assert collect_multiset(actual) == collect_multiset(expected)
    assert max_partition_fraction(actual.filter(isnotnull("total"))) < 0.5


def test_distinct_with_next_matches_plain_window(spark):
    key = when(col("id") % 3 > 0, -1).otherwise(col("id") % 400)
    df = spark.range(6000).select(
        key.alias("key"), pmod(F.hash("id"), lit(5000)).alias("moment")
    )
    expected = df.distinct().withColumn(
        "next", lead("moment").over(Window.partitionBy("key").orderBy("moment"))
    )
    actual = distinct_with_next(
        df, ["key"], ["moment"], floor(col("moment") / 50), "next"
    )
    assert collect_multiset(
        actual.withColumn("next", col("next.moment"))
    ) == collect_multiset(expected)
    assert max_partition_fraction(actual.filter(isnotnull("next"))) < 0.25


def test_row_numbers_preserve_order_across_partitions(spark):
    df = spark.range(0, 900, 3, numPartitions=400)
    assert collect_multiset(with_row_numbers(df, "number")) == Counter(
        (3 * i, i + 1) for i in range(300)
    )


def test_missing_days_are_filled_with_zeros(spark):
    series_df = make_df(
        spark,
        [(None, "2024-01-02", 5), (None, "2024-01-04", 7)],
        "key string, day date, sales int",
    )
    filled_df = fill_missing_days(
        series_df, ["key"], Period.between("2024-01-01", "2024-01-05")
    )
    assert collect_multiset(filled_df) == Counter(
        (None, date(2024, 1, day), sales)
        for day, sales in enumerate([0, 5, 0, 7, 0], 1)
    )


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2100, leaf) for leaf in range(2000, 2200) if leaf != 2100),
    ]
    edges += [rng.sample(range(300), 2) for _ in range(200)]
    root = {node: node for edge in edges for node in edge}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node int, root int"
    )
    assert collect_multiset(connected_components(edges_df)) == Counter(
        item for item in root.items() if item[0] != item[1]
    )


@pytest.mark.parametrize("hubs", [0, 1, 100])
def test_absorption_probabilities_of_chain_with_cycles(spark, hubs):
    counts = [
        ("a", "a", 10**9),
        ("a", "b", 3),
        ("a", None, 1),
        ("b", "a", 1),
        ("b", "win", 98),
        ("b", "lose", 1),
    ]
    transitions_df = make_df(
        spark, [*counts, ("c", "lose", 5)], "state string, next string, count bigint"
    )
    expected_b = 0.98 / (1 - 0.01 * 0.75)
    probs = dict(
        compute_absorption_probabilities(transitions_df, "win", hubs).collect()
    )
    assert probs == pytest.approx(
        {"a": 0.75 * expected_b, "b": expected_b, "c": 0}, abs=1e-11
    )


def test_absorption_probabilities_of_symmetric_random_walk(spark):
    counts = [
        (str(state), str(state + step), 1) for state in range(1, 60) for step in (-1, 1)
    ]
    probs = dict(
        compute_absorption_probabilities(
            make_df(spark, counts, "state string, next string, count bigint"), "60", 1
        ).collect()
    )
    assert probs == pytest.approx(
        {str(state): state / 60 for state in range(1, 60)}, abs=1e-11
    )


def test_absorption_probabilities_of_large_sparse_chain_keep_checkpoints_small(
    spark, monkeypatch
):
    rng = random.Random(0)
    states = [str(i) for i in range(5000)]
    successors = {
        state: [*rng.sample(states, 3), *rng.sample(["win", "lose", None], 2)]
        for state in states
    }
    counts = [
        (state, next_state, 1)
        for state, next_states in successors.items()
        for next_state in next_states
    ]
    checkpoints, checkpoint = [], markov.checkpoint
    monkeypatch.setattr(
        markov,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    probs = dict(
        compute_absorption_probabilities(
            make_df(spark, counts, "state string, next string, count bigint"), "win"
        ).collect()
    )
    for state, next_states in successors.items():
        assert probs[state] == pytest.approx(
            sum(
                probs.get(next_state, next_state == "win") for next_state in next_states
            )
            / 5,
            abs=1e-12,
        )
    assert max(df.count() for df in checkpoints) < 2 * len(counts)
