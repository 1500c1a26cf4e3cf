"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from salestally.operators.joins import salted_join
from salestally.session import checkpoint

# Maximum row count that ``join_lookup`` broadcasts, assuming each row holds a few numbers or one vector.
BROADCAST_ROWS = 10_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return documents.select(
        col(id_column).cast("bigint").alias("doc_id"),
        coalesce(text_column, lit("")).alias("text"),
    )


def pack_row_struct() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with an operator's internal columns."""
    return struct("*").alias("row")


def get_columns_except(rows: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the column names not in ``excluded`` (given in lowercase), matching case-insensitively like Spark."""
    return [name for name in rows.columns if name.lower() not in excluded]


def unpack_row_struct(column_names: Sequence[str]) -> list[Column]:
    """Extract the given columns from the struct built by ``pack_row_struct``."""
    return [col("row").getField(name).alias(name) for name in column_names]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a narrow, checkpointed lookup: a broadcast join if its row count is small, else a salted join."""
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def checkpoint_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and have Spark delete upstream shuffle files immediately, not at the next garbage collection."""
    conf = rows.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        # Spark reads this setting when a DataFrame is created, so it applies only to this one.
        cleanup_df = rows.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, original_value)
    return checkpoint(cleanup_df)
