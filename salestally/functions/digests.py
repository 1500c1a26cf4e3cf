"""Order-independent digests that support partial aggregation, for row sets too large to collect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, shiftrightunsigned, when, xxhash64

# Hashes are summed in chunks of this many bits so that integer sums can cover trillions of rows without overflow.
DIGEST_PART_BITS = 22


def content_digest(
    columns: list[Column | str], condition: Column | None = None
) -> Column:
    """Aggregate a group's rows into a 128-bit multiset hash, optionally filtered by ``condition``."""
    return concat_ws(":", *content_digest_parts(columns, condition))


def content_digest_parts(
    columns: list[Column | str], condition: Column | None = None
) -> list[Column]:
    """Return the ``content_digest`` as two 64-bit integers, which are cheaper to shuffle and sort than a string."""

    def aggregate_hashes(seed: int) -> Column:
        row_hash = xxhash64(lit(seed), *columns)
        row_hash = row_hash if condition is None else when(condition, row_hash)
        chunks = (
            shiftrightunsigned(row_hash, shift).bitwiseAND(2**DIGEST_PART_BITS - 1)
            for shift in range(0, 64, DIGEST_PART_BITS)
        )
        return xxhash64(*map(F.sum, chunks))

    return [aggregate_hashes(0), aggregate_hashes(1)]
