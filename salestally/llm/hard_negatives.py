"""Mines training triplets: an anchor, a same-label positive, and negatives from other labels that score almost as high."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_sort,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
)
from pyspark.sql.types import IntegralType

from salestally.llm.frames import join_lookup, get_shuffle_partitions
from salestally.llm.residues import ExactInnerProducts
from salestally.llm.score_windows import ScoreWindowTopK
from salestally.llm.vectors import as_matrix, is_finite_vector
from salestally.session import checkpoint, add_package_to_worker_path

# A task holds one block of anchors and one tile of rows, each capped at roughly this many bytes and vectors.
TILE_BYTES = 2**25
TILE_VECTORS = 2**16
# Tiles shrink, down to this many vectors, when there are fewer tiles than partitions.
MIN_TILE_VECTORS = 2**12
# Scores are computed in batches of this many anchors and rows, sized to fit the CPU cache.
ANCHOR_BATCH_SIZE = 128
ROW_BATCH_SIZE = 512
# Spark types used to shuffle vector components, keyed by byte width.
COMPONENT_TYPES = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint"}

MATCH_SCHEMA = pa.schema(
    {
        "anchor_id": pa.int64(),
        "slot": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)
LOWEST, HIGHEST = -(2**63), 2**63 - 1


class _SearchSpec(NamedTuple):
    """A search for the top ``count`` rows per anchor and score window whose ``differing`` column differs from the anchor's."""

    differing: str
    windows: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    count: int


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent_window: tuple[int, int] = (80, 100),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return triplets as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Vectors must contain integers, and a row's score is its exact inner product with the anchor.
    Rows are ranked by descending score, with ties broken by the smaller ID. An anchor's positives are
    the top ``positives`` other rows with the same label. Each positive's negatives are the top
    ``negatives`` rows with other labels that score within ``percent_window`` (inclusive) of the
    positive's score. ``rank`` is 1-based. A positive with an empty window produces no triplets.

    Anchor blocks are cogrouped with row tiles twice, first within each label and then globally, so
    no vectors are broadcast and a skewed label or vector only adds tiles. Vectors are downcast to the
    narrowest type that fits before the shuffle. Each tile is scored using ``residues`` and emits
    only its top matches per window.

    Rows with a null ID, label, vector or vector component are dropped. Rows are deduplicated by ID,
    keeping the smallest label and vector. Shorter vectors are zero-padded, and scores that overflow
    64 bits raise an error. Other columns are visible only to ``is_anchor``, and empty input
    produces an empty result.
    """
    if (
        min(positives, negatives) < 1
        or not 0 <= percent_window[0] <= percent_window[1] <= 100
    ):
        raise ValueError(
            "Mining needs a positive, a negative and a window between 0 and 100 percent."
        )
    valid_df = _select_valid_rows(
        embeddings, is_anchor, id_column, vector_column, label_column
    )
    min_max_exprs = F.min(array_min("vector")), F.max(array_max("vector"))
    stats = valid_df.agg(
        F.count("*"), count_if("is_anchor"), F.max(size("vector")), *min_max_exprs
    ).first()
    row_count, anchor_count, dimension, min_value, max_value = (
        value or 0 for value in stats
    )
    byte_width = next(
        width
        for width in COMPONENT_TYPES
        if max(~min_value, max_value) < 2 ** (8 * width - 1)
    )
    valid_df = valid_df.withColumn(
        "vector", col("vector").cast(f"array<{COMPONENT_TYPES[byte_width]}>")
    )
    dimension = max(dimension, 1)
    block_size, tile_size = _choose_block_and_tile_sizes(
        anchor_count,
        row_count,
        dimension * byte_width,
        get_shuffle_partitions(valid_df),
    )

    label_grids_df = valid_df.groupBy("label").agg(
        ceil(count_if("is_anchor") / block_size).alias("blocks"),
        ceil(F.count("*") / tile_size).alias("tiles"),
    )
    per_label_df = join_lookup(
        valid_df, checkpoint(label_grids_df.filter(col("blocks") > 0)), ["label"]
    )
    spec = _SearchSpec("vec_id", _unbounded_score_windows, positives)
    ranked_positives = array_sort(collect_list(struct("rank", "vec_id", "score")))
    positives_df = checkpoint(
        _select_top_k(
            per_label_df.filter("is_anchor"), per_label_df, ["label"], spec, dimension
        )
        .groupBy("anchor_id")
        .agg(
            ranked_positives["vec_id"].alias("positive_ids"),
            ranked_positives["score"].alias("positive_scores"),
        )
    )

    num_blocks = math.ceil(anchor_count / block_size)
    num_tiles = math.ceil(row_count / tile_size)
    corpus_df = valid_df.withColumns(
        {"blocks": lit(max(num_blocks, 1)), "tiles": lit(max(num_tiles, 1))}
    )
    anchors_df = corpus_df.filter("is_anchor").join(
        positives_df.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
    )
    spec = _SearchSpec(
        "label",
        partial(_negative_score_windows, percent_window=percent_window),
        negatives,
    )
    return (
        _select_top_k(anchors_df.drop("positive_ids"), corpus_df, [], spec, dimension)
        .join(positives_df, "anchor_id")
        .select(
            "anchor_id",
            col("positive_ids")[col("slot")].alias("positive_id"),
            "rank",
            col("vec_id").alias("negative_id"),
            col("positive_scores")[col("slot")].alias("positive_score"),
            col("score").alias("negative_score"),
        )
    )


def _select_valid_rows(
    embeddings: DataFrame,
    is_anchor: Column,
    id_column: str,
    vector_column: str,
    label_column: str,
) -> DataFrame:
    if not isinstance(
        embeddings.select(vector_column).schema[0].dataType.elementType, IntegralType
    ):
        raise TypeError(
            "Hard negatives are mined from vectors of whole numbers; see vectors.quantised."
        )
    row = struct(
        col(label_column).alias("label"),
        col(vector_column).cast("array<bigint>").alias("vector"),
    )
    return checkpoint(
        embeddings.select(
            col(id_column).cast("bigint").alias("vec_id"),
            row.alias("row"),
            is_anchor.alias("wanted"),
        )
        .filter(
            isnotnull("vec_id")
            & isnotnull("row.label")
            & is_finite_vector(col("row.vector"))
        )
        .groupBy("vec_id")
        .agg(
            F.min("row").alias("row"),
            bool_or(col("wanted").eqNullSafe(True)).alias("is_anchor"),
        )
        .select("vec_id", "row.*", "is_anchor")
    )


def _choose_block_and_tile_sizes(
    anchors: int, rows: int, vector_bytes: int, num_partitions: int
) -> tuple[int, int]:
    """Return the anchors per block and rows per tile. Larger sizes reduce vector replication in the shuffle."""
    max_size = max(1, min(TILE_VECTORS, TILE_BYTES // vector_bytes))
    rows_per_partition = math.ceil(
        rows * math.ceil(anchors / max_size) / num_partitions
    )
    return max_size, min(max_size, max(MIN_TILE_VECTORS, rows_per_partition))


def _select_top_k(
    anchors: DataFrame,
    rows: DataFrame,
    keys: list[str],
    spec: _SearchSpec,
    dimension: int,
) -> DataFrame:
    """Return the top-k rows with matching ``keys`` for each anchor and window ``slot``, with their ``rank``.

    Both inputs must have ``blocks`` and ``tiles`` columns: the number of anchor blocks and row tiles per key.
    """

    def group_by_grid_cell(df: DataFrame, hash_column: str, replicate_column: str):
        replica_index = explode(sequence(lit(0), col(replicate_column) - 1))
        replicated_df = df.withColumn(
            hash_column, pmod(F.hash("vec_id"), hash_column)
        ).withColumn(replicate_column, replica_index)
        # Tiles are far more compute-heavy than their size suggests, so AQE must not coalesce their partitions.
        return replicated_df.repartition(
            get_shuffle_partitions(df), *cell_keys
        ).groupBy(*cell_keys)

    def search_tile(block: pa.Table, tile: pa.Table) -> pa.Table:
        is_empty = not len(block) or not len(tile)
        return pa.Table.from_batches(
            [] if is_empty else _select_top_k_in_tile(block, tile, spec, dimension),
            MATCH_SCHEMA,
        )

    cell_keys = [*keys, "blocks", "tiles"]
    add_package_to_worker_path(rows.sparkSession)
    # Both sides derive from the same table, so re-alias the columns to avoid ambiguous references.
    cogrouped = group_by_grid_cell(
        anchors.toDF(*anchors.columns), "blocks", "tiles"
    ).cogroup(group_by_grid_cell(rows, "tiles", "blocks"))
    rank = row_number().over(
        Window.partitionBy("anchor_id", "slot").orderBy(desc("score"), "vec_id")
    )
    matches_df = cogrouped.applyInArrow(
        search_tile, ", ".join(f"{name} bigint" for name in MATCH_SCHEMA.names)
    )
    return matches_df.withColumn("rank", rank).filter(col("rank") <= spec.count)


def _select_top_k_in_tile(
    block: pa.Table, tile: pa.Table, spec: _SearchSpec, dimension: int
) -> Iterator[pa.RecordBatch]:
    sides = (block, tile.sort_by("vec_id"))
    distinct_values = tile[spec.differing].unique()
    anchor_codes, row_codes = (
        pc.index_in(side[spec.differing], distinct_values).fill_null(-1).to_numpy()
        for side in sides
    )
    anchor_ids, row_ids = (side["vec_id"].to_numpy() for side in sides)
    products = ExactInnerProducts(
        *(as_matrix(side["vector"], dimension) for side in sides)
    )
    lower_bounds, upper_bounds = spec.windows(block)
    # Start with small batches, because the score windows have not narrowed yet.
    boundaries = [
        0,
        ROW_BATCH_SIZE // 16,
        ROW_BATCH_SIZE // 4,
        *range(ROW_BATCH_SIZE, len(tile) + ROW_BATCH_SIZE, ROW_BATCH_SIZE),
    ]
    row_slices = [
        slice(start, stop) for start, stop in pairwise(boundaries) if start < len(tile)
    ]
    for anchor_start in range(0, len(block), ANCHOR_BATCH_SIZE):
        anchor_slice = slice(anchor_start, anchor_start + ANCHOR_BATCH_SIZE)
        top_k = ScoreWindowTopK(
            lower_bounds[anchor_slice], upper_bounds[anchor_slice], spec.count
        )
        for row_slice in row_slices:
            top_k.offer(
                products.between(anchor_slice, row_slice),
                anchor_codes[anchor_slice, None] != row_codes[row_slice],
                row_slice.start,
            )
        anchor_idx, slots, row_idx, scores = top_k.leaders()
        yield pa.record_batch(
            [anchor_ids[anchor_slice][anchor_idx], slots, row_ids[row_idx], scores],
            MATCH_SCHEMA,
        )


def _unbounded_score_windows(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.full((len(anchors), 1), LOWEST), np.full((len(anchors), 1), HIGHEST)


def _negative_score_windows(
    anchors: pa.Table, percent_window: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one score window per positive, highest first. Anchors with fewer positives are padded with empty windows."""
    positive_counts = pc.list_value_length(anchors["positive_scores"]).to_numpy()
    quotient, remainder = np.divmod(
        as_matrix(anchors["positive_scores"], positive_counts.max()), 100
    )
    has_positive = np.arange(positive_counts.max()) < positive_counts[:, None]
    min_percent, max_percent = percent_window
    lower_bounds = np.where(
        has_positive,
        quotient * min_percent + (remainder * min_percent + 99) // 100,
        HIGHEST,
    )
    upper_bounds = np.where(
        has_positive, quotient * max_percent + remainder * max_percent // 100, LOWEST
    )
    return lower_bounds, upper_bounds
