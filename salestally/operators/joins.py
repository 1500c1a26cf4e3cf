"""Null-safe joins and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# A key is hot if it has at least HOT_KEY_ROWS rows and at least 1 / HOT_KEY_SHARE of all rows.
# Adaptive query execution handles milder skew.
HOT_KEY_ROWS = 20_000
HOT_KEY_SHARE = 500
SALTS = 1024
# Cap the number of top-k sketches used to detect hot keys, because a single task merges them.
MAX_SKETCHES = 2048


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of each key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``rows``, or None if there are none.

    This eagerly scans the key columns once into a fixed-size sketch, so pass a plain scan or a
    checkpointed DataFrame. At most ``HOT_KEY_SHARE`` keys are matched.
    """
    key_hash = xxhash64(*keys)
    top_k = call_function(
        "approx_top_k", col("key"), lit(HOT_KEY_SHARE), lit(8 * HOT_KEY_SHARE)
    )
    total_rows, candidates = (
        rows.select(key_hash.alias("key"))
        .coalesce(MAX_SKETCHES)
        .agg(F.count("*"), top_k)
        .first()
    )
    hot_hashes = [
        key
        for key, count in candidates
        if count >= max(HOT_KEY_ROWS, total_rows / HOT_KEY_SHARE)
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to spread them across tasks.

    Use this when ``rows`` cannot be pre-aggregated. Only lookup rows with hot keys are replicated,
    and the result matches an unsalted join. If ``rows`` is expensive to compute, pass its upstream
    DataFrame as ``origin`` to detect hot keys there instead.
    """
    if [rows.schema[key].dataType for key in keys] != [
        lookup.schema[key].dataType for key in keys
    ]:
        raise TypeError(
            f"Both sides of a salted join must have the same types for {', '.join(keys)}."
        )
    is_hot = build_hot_key_predicate(rows if origin is None else origin, keys)
    if is_hot is None:
        return rows.join(lookup, list(keys), how)
    num_salts = when(is_hot, SALTS).otherwise(1)
    # Hashing the partition ID spreads out rows that are identical in every column. Unlike a random
    # salt, it stays the same when a task is retried.
    row_hash = F.hash(*rows.columns, spark_partition_id())
    salted = rows.withColumn("_salt", pmod(row_hash, num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
