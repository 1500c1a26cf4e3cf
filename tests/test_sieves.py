"""Tests that prefiltering a large table for a batch or period skips most unrelated rows and keeps every match."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit, md5, xxhash64

from salestally.operators import key_ranges, merges, sieves
from salestally.operators.key_ranges import (
    MIN_BLOCK_SIZE,
    KeyCover,
    KeyRange,
    compute_key_cover,
    merge_ranges,
)
from salestally.operators.sieves import prefilter_by_keys
from salestally.operators.tracking import filter_routed_events
from salestally.plans.feed import TRACKING_FEED
from tests.support import (
    make_df,
    get_physical_plan,
    collect_multiset,
    count_scanned_rows,
)

FIRST_ORDER_ID = 3_000_000_000

pytestmark = pytest.mark.usefixtures("as_if_large")


@given(st.sets(st.integers(-5000, 5000), min_size=1), st.integers(1, 6))
def test_ranges_are_split_at_largest_gaps(keys, max_ranges):
    merged = merge_ranges([KeyRange((), key, key) for key in keys], max_ranges)
    gaps = sorted(
        high - low
        for low, high in zip(sorted(keys), sorted(keys)[1:])
        if high - low > MIN_BLOCK_SIZE
    )
    assert (
        sorted(curr.low - prev.high for prev, curr in zip(merged, merged[1:]))
        == gaps[::-1][: max_ranges - 1][::-1]
    )
    assert all(any(low <= key <= high for _, low, high in merged) for key in keys)


def test_ranges_are_computed_per_series_within_range_limit(spark, monkeypatch):
    keys_df = make_df(
        spark,
        [(1, 10), (1, 20), (1, 900), (2, 500), (None, 7), (2, None)],
        "series int, number int",
    )
    expected = [((1,), 10, 20), ((1,), 900, 900), ((2,), 500, 500)]
    assert compute_key_cover(keys_df, "number", "series").ranges == expected
    monkeypatch.setattr(key_ranges, "MAX_RANGES", 1)
    assert (
        compute_key_cover(keys_df, "number", "series").sql()
        == "(number >= 10 AND number <= 900)"
    )


@pytest.mark.parametrize("count", [0, 1, 2, 7, 16])
def test_binary_search_predicate_matches_exactly_the_keys_in_ranges(spark, count):
    lower_bounds = range(-50, 10 * count - 50, 10)
    ranges = [
        KeyRange((series,), low + series, low + 3 * series)
        for series in (0, 1)
        for low in lower_bounds
    ]
    predicate = KeyCover("id", ["series"], ranges, rows=0).bisecting_sql()
    df = spark.range(-60, 200).select(explode(lit([0, 1, 2])).alias("series"), "id")
    expected = Counter(
        (*series, key) for series, low, high in ranges for key in range(low, high + 1)
    )
    assert collect_multiset(df.filter(predicate)) == expected


def test_key_cover_uses_coarser_cells_when_cell_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(key_ranges, "MAX_CELLS", 20)
    keys_df = (
        spark.range(10_000)
        .union(spark.range(10**6, 10**6 + 10_000))
        .withColumn("series", col("id") % 50)
    )
    assert compute_key_cover(keys_df, "id", "series").ranges == [
        ((), 0, 9999),
        ((), 10**6, 10**6 + 9999),
    ]


@pytest.mark.parametrize(
    ("orders", "row_groups"),
    [([], 0), ([5000], 1), ([17, 29_000], 2), (range(0, 2000, 3), 2)],
)
def test_prefilter_scans_only_row_groups_with_batch_keys(
    spark, tmp_path, orders, row_groups
):
    lines = pa.table({"order_id": [FIRST_ORDER_ID + i // 3 for i in range(90_000)]})
    pq.write_table(
        lines, tmp_path / "lines.parquet", row_group_size=3000, use_dictionary=False
    )
    batch_df = make_df(
        spark, [(FIRST_ORDER_ID + offset,) for offset in orders], "order_id bigint"
    )
    filtered_df = prefilter_by_keys(
        spark.read.parquet(str(tmp_path)), batch_df, "order_id"
    )
    assert collect_multiset(filtered_df.join(batch_df, "order_id")) == Counter(
        {(FIRST_ORDER_ID + offset,): 3 for offset in orders}
    )
    assert count_scanned_rows(filtered_df) == 3000 * row_groups


def test_prefilter_keeps_all_matches_across_bigint_range(spark):
    rng = random.Random(3)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(rng.randint(1, 62)) for _ in range(500)),
    ]
    df = make_df(
        spark, [(key % 3, key) for key in keys] * 2, "series int, number bigint"
    )
    keys_df = df.filter(xxhash64("number") > 0)
    assert (
        collect_multiset(keys_df)
        <= collect_multiset(prefilter_by_keys(df, keys_df, "number", "series"))
        < collect_multiset(df)
    )


def test_prefilter_keeps_non_numeric_keys(spark):
    df = make_df(
        spark,
        [("x",), ("",), ("NaN",), ("Infinity",), ("1e999",), ("12",)],
        "number string",
    )
    assert collect_multiset(prefilter_by_keys(df, df, "number")) == collect_multiset(df)


@pytest.mark.parametrize("step", [1, 10**6])
def test_prefilter_drops_most_unmatched_rows_at_any_key_scale(spark, step):
    df = spark.range(step, 100_000 * step, step)
    assert (
        4000
        <= prefilter_by_keys(df, df.filter(col("id") >= 96_000 * step), "id").count()
        < 5000
    )


def test_prefilter_matches_keys_with_special_characters(spark):
    df = make_df(
        spark,
        [("it's",), ("back\\slash",), ("${spark.app.id}",), ("é\0\n",), ("x" * 99,)],
        "ref string",
    )
    assert collect_multiset(
        prefilter_by_keys(df.union(df.select(concat("ref", lit("!")))), df, "ref")
    ) == collect_multiset(df)


def test_prefilter_matches_invalid_utf8_keys(spark):
    df = spark.sql(
        "SELECT CAST(col AS STRING) AS ref, 'shop' AS series FROM explode(array(X'E9', X'E8'))"
    )
    assert prefilter_by_keys(
        df, df.filter("hex(ref) = 'E9'"), "ref", "series"
    ).selectExpr("hex(ref)").collect() == [("E9",)]


def test_prefilter_drops_most_unmatched_non_numeric_refs_before_shuffle(spark):
    routes_df = spark.range(50_000).select(
        concat(lit("WEB-"), md5(col("id").cast("string"))).alias("order_ref")
    )
    events_df = routes_df.filter(F.hash("order_ref") % 50 == 0)
    filtered_df = prefilter_by_keys(routes_df, events_df, "order_ref")
    assert events_df.count() <= filtered_df.count() < events_df.count() + 500
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df).split("Exchange")[0]
    assert collect_multiset(
        filter_routed_events(events_df, routes_df)
    ) == collect_multiset(events_df)


@pytest.mark.parametrize("written", ["id", "format_number(id, 0)"])
def test_prefilter_falls_back_to_key_blocks_above_filter_capacity(
    spark, monkeypatch, written
):
    monkeypatch.setattr(sieves, "MAX_FILTER_WORDS", 64)
    df = spark.range(200_000).withColumn("key", expr(written))
    keys_df = df.filter(col("id") % 1280 < 64)
    filtered_df = prefilter_by_keys(df, keys_df, "key")
    # Each run of 64 consecutive lookup keys overlaps two blocks.
    assert (
        keys_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() < 2.2 * keys_df.count()
    )


def test_prefilter_matches_int_keys_against_bigint_column(spark):
    keys_df = spark.range(0, 30_000, 30).select(col("id").cast("int"))
    assert keys_df.exceptAll(
        prefilter_by_keys(spark.range(30_000), keys_df, "id")
    ).isEmpty()


def test_small_batch_skips_most_stored_feed_rows(spark, output_dir, monkeypatch):
    def make_feed_df(ids_df):
        return ids_df.selectExpr("id", "'x'", "'N'", "'2024.05.9'", "NULL").toDF(
            *TRACKING_FEED.empty(spark).columns
        )

    feed_table = TRACKING_FEED.at(spark, output_dir).insert_ignore(
        make_feed_df(spark.range(0, 80_000, 2))
    )
    feed_table.insert_ignore(make_feed_df(make_df(spark, [(None,)], "id bigint")))
    for file in feed_table.read().inputFiles():
        stored_ids = pq.read_table(file, partitioning=None)["order_id"].to_pylist()
        assert stored_ids == sorted(stored_ids)

    scanned_dfs = []
    original_missing_rows = merges.missing_rows
    monkeypatch.setattr(
        merges,
        "missing_rows",
        lambda *args: scanned_dfs.append(args[1]) or original_missing_rows(*args),
    )
    # These keys fall within every file's min/max range, so only the Bloom filters can rule them out.
    new_keys = [(order_id,) for order_id in range(1, 80_000, 2000)]
    for batch in (new_keys, [(500,), (None,), *new_keys]):
        feed_table.insert_ignore(make_feed_df(make_df(spark, batch, "id bigint")))
    assert feed_table.read().count() == 40_001 + len(new_keys)
    assert (
        count_scanned_rows(scanned_dfs[0]) == 1
        and count_scanned_rows(scanned_dfs[1]) < 16_000
    )
