"""Exact top-k maximum inner product search for query and candidate tables of any size."""

from __future__ import annotations

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType

from salestally.llm.norm_buckets import Hits, bucket_by_norm, search
from salestally.llm.vectors import as_matrix, is_finite_vector
from salestally.session import checkpoint, add_package_to_worker_path

# Each task holds one query block and one candidate tile, with at most this many vector components in each.
TILE_COMPONENTS = 2**21
MIN_TILE_VECTORS = 128
LENGTH_BANDS = 64


class Tiling(NamedTuple):
    """The expression that assigns candidates to tiles, plus the maximum norm and tile count of each norm band."""

    tile: Column
    longest: list[float]
    tiles: list[int]


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Candidates are partitioned into tiles by norm. Each query first searches a tile of the
    highest-norm candidates to get a score threshold. It is then routed only to tiles whose norms are
    large enough to reach that threshold. Nothing is broadcast, and ``norm_buckets`` prunes within
    each task.

    Scores are exact 64-bit integers that saturate on overflow if both tables hold integers, and
    doubles otherwise. Ties go to the smaller id. ``skip_own`` excludes candidates with the same id as
    the query. Rows are dropped if the id or vector is null, or if any component is null or
    non-finite. Vectors with fewer dimensions are zero-padded. Duplicate candidates are retained;
    duplicate query ids are deduplicated, keeping the lexicographically smallest vector. Other
    columns are ignored, and empty input returns an empty result.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for.")
    element_types = [
        df.select(vector_column).schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector_column, score_type)
        for df in (queries, candidates)
    )
    queries = _with_norm_and_hash(
        queries.groupBy(col("vec_id").alias("query_id")).agg(
            F.min("vector").alias("vector")
        )
    )
    candidates = _with_norm_and_hash(candidates)

    size_aggs = (count("*"), coalesce(F.max(size("vector")), lit(0)))
    probabilities = [band / LENGTH_BANDS for band in range(LENGTH_BANDS)]
    query_count, query_dimension = queries.agg(*size_aggs).first()
    candidate_count, dimension, quantiles = candidates.agg(
        *size_aggs, percentile_approx("length", probabilities, 1000)
    ).first()
    dimension = max(dimension, query_dimension, 1)
    max_vectors = max(1, TILE_COMPONENTS // dimension)
    vectors_per_task = math.ceil(
        candidate_count / queries.sparkSession.sparkContext.defaultParallelism
    )
    tiling = _tile_by_norm(
        candidates,
        candidate_count,
        quantiles or [],
        min(max_vectors, max(vectors_per_task, MIN_TILE_VECTORS)),
    )
    num_blocks = max(1, math.ceil(query_count / max_vectors))
    queries = queries.withColumn("block", pmod("spread", lit(num_blocks)))
    candidates = candidates.withColumn("tile", tiling.tile)

    def search_tile(query_block: pa.Table, tile: pa.Table) -> pa.Table:
        query_ids = query_block["query_id"].to_numpy()
        query_vectors = as_matrix(query_block["vector"], dimension)
        buckets = (
            bucket_by_norm(
                tile["vec_id"].to_numpy(), as_matrix(tile["vector"], dimension)
            )
            if len(query_ids)
            else []
        )
        hits = search(
            query_ids,
            query_vectors,
            query_block["floor"].to_numpy(),
            buckets,
            k,
            skip_own,
        )
        query_indices, candidate_ids, scores = map(
            np.concatenate, zip(Hits.none(query_vectors.dtype), *hits)
        )
        return pa.table(
            {
                "query_id": query_ids[query_indices],
                "vec_id": candidate_ids,
                "score": scores,
            }
        )

    def search_tiles(routed_queries: DataFrame, tiles: DataFrame) -> DataFrame:
        block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
        replicated_tiles = tiles.select(
            "tile", "vec_id", "vector", block_ids.alias("block")
        )
        return (
            routed_queries.select("tile", "block", "query_id", "vector", "floor")
            .groupBy("tile", "block")
            .cogroup(replicated_tiles.groupBy("tile", "block"))
            .applyInArrow(
                search_tile, f"query_id bigint, vec_id bigint, score {score_type}"
            )
        )

    add_package_to_worker_path(queries.sparkSession)
    is_first_tile = col("tile") == 0
    initial_queries = queries.withColumns({"tile": lit(0), "floor": lit(-math.inf)})
    initial_hits = checkpoint(
        search_tiles(initial_queries, candidates.filter(is_first_tile))
    )
    remaining_hits = search_tiles(
        _route_queries_to_tiles(queries, initial_hits, k, tiling),
        candidates.filter(~is_first_tile),
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        initial_hits.unionByName(remaining_hits)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(
    table: DataFrame, id_column: str, vector_column: str, kind: str
) -> DataFrame:
    vectors = table.select(
        col(id_column).cast("bigint").alias("vec_id"),
        col(vector_column).cast(f"array<{kind}>").alias("vector"),
    )
    return vectors.filter(col("vec_id").isNotNull() & is_finite_vector(col("vector")))


def _with_norm_and_hash(rows: DataFrame) -> DataFrame:
    """Add the L2 norm (``length``) and a checkpointed hash (``spread``) that distributes even duplicate rows."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return checkpoint(
        rows.withColumns(
            {
                "length": sqrt(squared_norm),
                "spread": F.hash(monotonically_increasing_id()),
            }
        )
    )


def _tile_by_norm(
    candidates: DataFrame,
    candidate_count: int,
    quantiles: list[float],
    vectors_per_tile: int,
) -> Tiling:
    """Bucket candidates into quantile bands by descending norm. Oversized bands (e.g. from ties) are hashed into tiles."""
    step = math.ceil(LENGTH_BANDS * vectors_per_tile / max(candidate_count, 1))
    edges = lit(sorted(set(quantiles[step::step]))).cast("array<double>")
    band = size(F.filter(edges, lambda edge: edge > col("length")))
    band_stats = candidates.groupBy(band).agg(count("*"), F.max("length")).collect()
    max_norms = [0.0] * LENGTH_BANDS
    tile_counts = [0] * LENGTH_BANDS
    for band_index, band_size, max_norm in band_stats:
        max_norms[band_index], tile_counts[band_index] = max_norm, max(
            1, round(band_size / vectors_per_tile)
        )
    tile_offsets = lit(list(accumulate(tile_counts, initial=0)))
    return Tiling(
        tile_offsets[band] + pmod("spread", lit(tile_counts)[band]),
        max_norms,
        tile_counts,
    )


def _route_queries_to_tiles(
    queries: DataFrame, initial_hits: DataFrame, k: int, tiling: Tiling
) -> DataFrame:
    """Return one row per query and remaining ``tile`` that could reach the query's score threshold (``floor``)."""
    thresholds = initial_hits.groupBy("query_id").agg(
        when(count("*") == k, F.min("score")).cast("double").alias("floor")
    )

    def count_eligible_tiles(max_norm: Column, tile_count: Column) -> Column:
        return when(
            max_norm * col("length") * (1 + 1e-9) >= col("floor"), tile_count
        ).otherwise(0)

    num_tiles = aggregate(
        zip_with(lit(tiling.longest), lit(tiling.tiles), count_eligible_tiles),
        lit(0),
        lambda acc, x: acc + x,
    )
    return (
        queries.join(thresholds, "query_id", "left")
        .withColumn("floor", coalesce("floor", lit(-math.inf)))
        .withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
        .filter(col("tile") > 0)
    )
