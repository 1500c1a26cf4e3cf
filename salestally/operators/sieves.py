"""Prefilter a large table by join key before any aggregation or shuffle.

Lines have no date column, but a daily job needs only a few weeks of them and a stream only one batch.
A prefilter keeps every matching row and the downstream join removes false positives, so unusual
keys affect performance but never correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    getbit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from salestally.operators.key_ranges import (
    as_key,
    compute_key_cover,
    is_string_key,
    key_block,
    to_sql_literal,
)

# Maximum size of an IN list, which also lets the scan use buckets, dictionaries and Bloom filters.
MAX_LISTED_KEYS = 256
# Processing rows for this many extra keys is cheaper than building a Bloom filter to drop them.
SPARE_KEYS = 2**17
# Maximum number of rows a prefilter broadcasts, regardless of table size.
MAX_FILTER_WORDS = 2**21
# These settings give a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4

Prefilter = Callable[[DataFrame], DataFrame]


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, column: str, *series: str
) -> DataFrame:
    """Return the ``rows`` that may match a key in ``keys_df``."""
    return build_key_filter(keys_df, column, *series)(rows)


def build_key_filter(keys_df: DataFrame, column: str, *series: str) -> Prefilter:
    """Build a prefilter that drops most rows with no match in ``keys_df`` on ``column`` and ``series``.

    Documents are numbered sequentially within each series, so the keys cluster in a few ranges.
    These are pushed down to the scan, which skips the files, row groups and pages outside them.
    Unless the keys are few or the ranges are dense, a Bloom filter then drops the rows in the gaps.
    """
    cover = compute_key_cover(keys_df, column, *series)
    keys = keys_df.select(column, *series).dropna()
    range_predicate = cover.bisecting_sql()
    if 0 < cover.rows <= MAX_LISTED_KEYS:
        in_list = ", ".join(
            sorted(
                {
                    to_sql_literal(key)
                    for (key,) in keys.select(as_key(keys, column)).collect()
                }
            )
        )
        return lambda rows: rows.filter(
            f"{range_predicate} AND {column} IN ({in_list})"
        )
    if cover.width() <= 2 * cover.rows + SPARE_KEYS:
        return lambda rows: rows.filter(range_predicate)
    key, *other_keys = (
        col(name).cast("string" if is_string_key(keys, name) else "bigint")
        for name in keys.columns
    )
    if cover.rows > MAX_FILTER_WORDS * KEYS_PER_WORD:
        # This many keys would saturate the Bloom filter, so hash their numeric blocks instead.
        block = key_block(keys, column)
        key, other_keys = when(block.isNull(), key), [block, *other_keys]
    bloom_filter = build_bloom_filter(keys, [key, *other_keys], cover.rows)
    return lambda rows: bloom_filter(rows.filter(range_predicate))


def build_bloom_filter(
    keys_df: DataFrame, key: Sequence[Column], expected_keys: int
) -> Prefilter:
    """Build a prefilter that keeps rows whose ``key`` may be present in ``keys_df``.

    Implements a blocked Bloom filter, following Putze, Sanders and Singler, "Cache-, Hash- and
    Space-Efficient Bloom Filters" (2007): each key sets a few bits of one 64-bit word. The words are
    built by an aggregation and probed by a broadcast join, so no row leaves Spark's generated code.
    """
    key_hash = xxhash64(*key)
    num_words = min(MAX_FILTER_WORDS, expected_keys // KEYS_PER_WORD + 1)
    word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
    bit_positions = [
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions),
    )
    filter_words = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    all_bits_set = reduce(
        and_,
        (getbit("_bits", pos) == 1 for pos in bit_positions),
        word_index == col("_word"),
    )
    return lambda rows: rows.join(filter_words, all_bits_set, "left_semi")
