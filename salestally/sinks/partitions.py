"""Partitioning strategies for published tables.

Each strategy bounds the partition count, by the calendar or by a constant, and co-locates rows
that arrive together, so that a batch rewrites only a small part of the table.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from salestally.functions.dates import to_local_date, month_start

Partitioning = Callable[[], Column]


def unpartitioned() -> Column:
    """Use a single partition, for reports that stay small."""
    return lit("all")


def by_month(column: str) -> Partitioning:
    """Partition by the month of a date or local timestamp."""
    return lambda: month_start(to_local_date(column))


def by_dotted_month(column: str) -> Partitioning:
    """Partition by the month of a date string formatted like ``2024.05.9``."""
    return lambda: substring_index(column, ".", 2)


def by_id_block(
    column: str, *series_columns: str, block_digits: int = 6, num_partitions: int = 1024
) -> Partitioning:
    """Hash-partition by series and ID block. IDs in a block differ only in their last ``block_digits`` digits."""

    def build_partition_key() -> Column:
        id_string = col(column).cast("string")
        return pmod(
            xxhash64(
                left(id_string, length(id_string) - block_digits), *series_columns
            ),
            lit(num_partitions),
        )

    return build_partition_key
