"""Uniform random shuffle of a DataFrame into shards of exact sizes.

Implements Gustedt, "Efficient Sampling of Random Permutations" (2008). A communication matrix gives
the number of rows each input block sends to each output segment, and is sampled from the
distribution induced by a uniform permutation. Rows are permuted within each block, exchanged
according to the matrix, and permuted again within each segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from salestally.llm.batches import lengths_to_offsets, find_run_offsets
from salestally.llm.frames import get_columns_except, unpack_row_struct, pack_row_struct
from salestally.session import checkpoint, add_package_to_worker_path

# A block is one input partition, or a slice of 2**BLOCK_BITS rows from a larger partition.
BLOCK_BITS = 21


def shard_rows(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows uniformly, adding a zero-based ``shard`` and a consecutive ``slot`` within the shard.

    Shard sizes differ by at most one row, with the larger shards first. Each shard is built from
    segments about the size of an input partition, so parallelism scales with the input rather than
    the shard count. Only one count per block is collected to the driver; each task samples its own
    row of the communication matrix.

    The input is checkpointed so that retried tasks see the same rows in the same order. The result
    is deterministic for a given seed and partitioning. Column values are never inspected, so nulls,
    long texts, duplicate rows and duplicate texts are distributed like any other rows. Existing
    ``shard`` or ``slot`` columns are replaced. With fewer rows than shards, the last shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    indexed_df = checkpoint(
        df.select(pack_row_struct(), monotonically_increasing_id().alias("number"))
    )
    block_counts = (
        indexed_df.groupBy(shiftright("number", BLOCK_BITS).alias("block"))
        .count()
        .toArrow()
        .sort_by("block")
    )
    exchange = Exchange.plan(
        block_counts["block"].to_numpy(),
        block_counts["count"].to_numpy(),
        num_shards,
        seed,
    )
    broadcast_exchange = df.sparkSession.sparkContext.broadcast(exchange)
    add_package_to_worker_path(df.sparkSession)

    @arrow_udf("segment int, first_slot bigint, draw bigint")
    def assign_destinations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_assignments = lru_cache(maxsize=1)(broadcast_exchange.value.deal)
        for row_ids in batches:
            blocks, positions = np.divmod(row_ids.to_numpy(), 2**BLOCK_BITS)
            offsets = find_run_offsets(blocks)
            yield pa.concat_arrays(
                [
                    get_assignments(blocks[start]).take(positions[start:stop])
                    for start, stop in zip(offsets, offsets[1:])
                ]
            )

    segment_position = (
        row_number().over(Window.partitionBy("segment").orderBy("draw", "number")) - 1
    )
    return (
        indexed_df.withColumn("destination", assign_destinations("number"))
        .select("row", "number", "destination.*")
        .repartitionById(exchange.segment_sizes.size, "segment")
        .withColumn(
            "shard", floor(col("segment") / exchange.segment_sizes.shape[1]).cast("int")
        )
        .withColumn("slot", col("first_slot") + segment_position)
        .select(
            *unpack_row_struct(get_columns_except(df, ("shard", "slot"))),
            "shard",
            "slot",
        )
    )


def write_shards(df: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write shuffled rows as Parquet to a new directory. Each ``shard=N`` has one file per segment, sorted by slot."""
    shard_rows(df, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


@dataclass(frozen=True, eq=False)
class Exchange:
    """Row and column totals of the communication matrix. ``segment_sizes`` has one row per shard."""

    blocks: np.ndarray
    block_offsets: np.ndarray
    segment_sizes: np.ndarray
    seed: int

    @classmethod
    def plan(
        cls, blocks: np.ndarray, block_sizes: np.ndarray, num_shards: int, seed: int
    ) -> Exchange:
        """Plan an exchange for the given block sizes, with about as many segments as blocks."""
        segments_per_shard = max(1, -(-len(blocks) // num_shards))
        shard_sizes = _split_evenly(int(block_sizes.sum()), num_shards)
        return cls(
            blocks,
            lengths_to_offsets(block_sizes),
            np.array([_split_evenly(n, segments_per_shard) for n in shard_sizes]),
            seed,
        )

    def matrix_row(self, block_index: int) -> np.ndarray:
        """Return the number of rows that the block at ``block_index`` sends to each segment.

        The block range is bisected repeatedly, and segment capacity is divided between the halves by
        a sample seeded with that range. All tasks therefore derive the same matrix without coordination.
        """
        low = 0
        high = len(self.blocks)
        counts = self.segment_sizes.ravel()
        while high - low > 1:
            middle = (low + high) // 2
            sample_size = int(self.block_offsets[middle] - self.block_offsets[low])
            lower_counts = draw_without_replacement(
                np.random.default_rng([self.seed, low, high]), counts, sample_size
            )
            low, high, counts = (
                (low, middle, lower_counts)
                if block_index < middle
                else (middle, high, counts - lower_counts)
            )
        return counts

    def deal(self, block: int) -> pa.StructArray:
        """Assign each row in a block a segment, that segment's first slot, and a random sort key within it."""
        block_index = int(np.searchsorted(self.blocks, block))
        rng = np.random.default_rng([self.seed, block_index, block_index + 1])
        segments = np.repeat(
            np.arange(self.segment_sizes.size, dtype=np.int32),
            self.matrix_row(block_index),
        )
        rng.shuffle(segments)
        first_slots = (
            np.cumsum(self.segment_sizes, axis=1) - self.segment_sizes
        ).ravel()
        sort_keys = rng.integers(2**63, size=len(segments))
        return pa.StructArray.from_arrays(
            [segments, first_slots[segments], sort_keys],
            ["segment", "first_slot", "draw"],
        )


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample of any size; NumPy's sampler is limited to a billion items.

    Bernoulli sampling gives a uniform sample of approximately the requested size. Excess items are
    removed, or missing items added, by the same method until the size is exact.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - int(sampled.sum()):
        population = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            population, abs(shortfall) / int(population.sum())
        )
    return sampled


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
