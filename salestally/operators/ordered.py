"""Window operations for groups too large to process in a single task, as a standard window would."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from salestally.operators.joins import build_hot_key_predicate
from salestally.session import checkpoint

# An aggregate function that can merge its own partial results (e.g. sum, min or max), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates over all preceding rows with the same ``keys``; null for a group's first row.

    Intended for a few very large groups or ungrouped data. ``order_by`` must be unique within a group.
    Rows are range-partitioned into roughly equal sizes, and each partition is windowed independently,
    starting from a seed row that holds the aggregate of the preceding partitions.
    """
    inputs = rows.withColumns({name: value for name, (_, value) in aggregates.items()})
    # Range bounds are sampled, so checkpoint to ensure both consumers below see the same partitions.
    partitioned = checkpoint(
        inputs.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    def aggregate_preceding(window) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggregates.items()
        }

    seeds = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_slice")))
        .withColumn("_is_seed", lit(True))
    )
    return (
        partitioned.withColumn("_is_seed", lit(False))
        .unionByName(seeds, allowMissingColumns=True)
        # Hash partitioning on the range ID would give some tasks several ranges and others none.
        .repartitionById(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_slice"
        )
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "_slice").orderBy(desc("_is_seed"), *order_by)
            )
        )
        .filter(~col("_is_seed"))
        .drop("_slice", "_is_seed")
    )


def distinct_with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    output_col: str,
) -> DataFrame:
    """Return the distinct ``keys`` and ``order_by`` rows, each with the next row's ``order_by`` values as a struct.

    Intended for many groups, a few of which are very large. Regular groups need one shuffle. Hot
    groups are split by ``block``, which must be non-null and keep consecutive rows together, so
    only the first and last row of each block are shuffled to a single task.
    """
    rows = rows.select(*keys, *order_by)
    current_values = struct(*order_by)
    next_values = lead(current_values)

    def deduplicate_with_lead(groups: DataFrame) -> DataFrame:
        with_next = groups.withColumn(
            output_col, next_values.over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return with_next.filter(~current_values.eqNullSafe(col(output_col)))

    is_hot = build_hot_key_predicate(rows, keys)
    if is_hot is None:
        return deduplicate_with_lead(rows)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    is_boundary = (col("_place") == 1) | col(output_col).isNull()
    boundary_window = Window.partitionBy(
        *keys, when(~is_boundary, col("_block"))
    ).orderBy(*order_by)
    hot_rows = (
        rows.filter(is_hot)
        .distinct()
        .withColumn("_block", block)
        .withColumns(
            {
                output_col: next_values.over(block_window),
                "_place": row_number().over(block_window),
            }
        )
        .select(
            *keys,
            *order_by,
            coalesce(output_col, next_values.over(boundary_window)).alias(output_col),
        )
    )
    return deduplicate_with_lead(rows.filter(~is_hot)).unionByName(hot_rows)


def row_index_in_partition() -> Column:
    """Return a row's zero-based index in its partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def with_row_numbers(rows: DataFrame, output_col: str) -> DataFrame:
    """Number rows from 1 to n in their current order, without shuffling them."""
    indexed = checkpoint(
        rows.withColumns(
            {"_slice": spark_partition_id(), output_col: row_index_in_partition() + 1}
        )
    )
    preceding_count = F.sum("count").over(Window.orderBy("_slice")) - col("count")
    # Safe to broadcast: one row per partition, regardless of data volume.
    offsets = (
        indexed.groupBy("_slice")
        .count()
        .select("_slice", preceding_count.alias("_offset"))
    )
    numbered = indexed.join(broadcast(offsets), "_slice").withColumn(
        output_col, col(output_col) + col("_offset")
    )
    return numbered.drop("_slice", "_offset")
