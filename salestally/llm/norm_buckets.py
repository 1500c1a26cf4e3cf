"""Maximum inner product search over one tile of vectors.

Follows Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (2015). An inner product is the product of two norms and a cosine, so within a bucket of
similar norms a query's score threshold becomes a local cosine threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from salestally.llm.batches import ranges, find_run_offsets
from salestally.llm.vectors import directions, paired_dot_products

# A bucket ends where norms fall below this fraction of its maximum norm, subject to the size limits below.
BUCKET_NORM_RATIO = 0.9
MIN_BUCKET, MAX_BUCKET = 32, 2048
QUERY_BATCH_SIZE = 256

FOCUS_COORDINATES = 4
# Below this local threshold a coordinate's feasible range is too wide to be worth looking up.
COORDINATE_COSINE = 0.7
# Cost of a candidate from a coordinate range lookup, relative to a candidate in a matrix product.
COORDINATE_COST = 16
# Relative tolerance applied to every bound so that rounding errors never prune a valid result.
TOLERANCE = 1e-7
MAX_SCORE = 2**63 - 1


class Hits(NamedTuple):
    """Search results as parallel arrays of query indices, matched vector ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls, score_dtype: np.dtype) -> Hits:
        """Return an empty result set."""
        return cls(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, score_dtype)
        )


class Vectors:
    """Vectors with their ids, L2 norms and unit directions."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids = ids
        self.values = values
        self.lengths = np.linalg.norm(values.astype(np.float64), axis=1)
        self.directions = directions(values)


class Bucket(Vectors):
    """Vectors with similar norms, sorted by descending norm."""

    def candidates(
        self, queries: Vectors, thresholds: np.ndarray, k: int, skip_own: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of all pairs that could be in the query's top ``k``."""
        # Minimum norm needed to reach the threshold at cosine 1; a zero query scores 0 against every vector.
        min_norms = np.divide(
            thresholds,
            queries.lengths,
            np.full(len(thresholds), -np.inf),
            where=queries.lengths > 0,
        )
        min_norms -= TOLERANCE * self.lengths[0]
        scan_limits = np.searchsorted(-self.lengths, -min_norms, "right")

        selective_idx = np.flatnonzero(
            (scan_limits > 0) & (min_norms > COORDINATE_COSINE * self.lengths[0])
        )
        min_cosines = min_norms[selective_idx] / self.lengths[0]
        is_cheaper, coord_query_idx, coord_vector_idx = self.by_coordinates(
            queries.directions[selective_idx], min_cosines, scan_limits[selective_idx]
        )
        scan_limits[selective_idx[is_cheaper]] = 0
        if skip_own:
            is_not_self = (
                queries.ids[selective_idx[coord_query_idx]]
                != self.ids[coord_vector_idx]
            )
            coord_query_idx = coord_query_idx[is_not_self]
            coord_vector_idx = coord_vector_idx[is_not_self]

        remaining_idx = np.flatnonzero(scan_limits)
        exclude_ids = queries.ids[remaining_idx] if skip_own else None
        norm_query_idx, norm_vector_idx = self.by_length(
            queries.directions[remaining_idx],
            min_norms[remaining_idx],
            scan_limits.max(),
            k,
            exclude_ids,
        )
        return np.append(
            selective_idx[coord_query_idx], remaining_idx[norm_query_idx]
        ), np.append(coord_vector_idx, norm_vector_idx)

    def by_length(
        self,
        queries: np.ndarray,
        min_norms: np.ndarray,
        scan_limit: int,
        k: int,
        exclude_ids: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate pairs by norm pruning: only the first ``scan_limit`` vectors have a large enough norm."""
        products = queries @ self.directions[:scan_limit].T * self.lengths[:scan_limit]
        if exclude_ids is not None:
            products[exclude_ids[:, None] == self.ids[:scan_limit]] = -np.inf
        if scan_limit > k:
            min_norms = np.maximum(
                min_norms,
                np.partition(products, -k, axis=1)[:, -k] - TOLERANCE * self.lengths[0],
            )
        return np.nonzero((products >= min_norms[:, None]) & (products > -np.inf))

    def by_coordinates(
        self, queries: np.ndarray, min_cosines: np.ndarray, scan_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the queries for which coordinate pruning is cheaper, and their candidate pairs.

        If a vector is within a given angle of the query, their angles to any axis differ by at
        most that amount. The query's largest coordinates by magnitude give the narrowest ranges.
        """
        if not len(queries):
            return np.zeros(0, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        focus_dims = np.argsort(-np.abs(queries), axis=1)[:, :FOCUS_COORDINATES]
        axis_angles = np.arccos(
            np.take_along_axis(queries, focus_dims, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(min_cosines.clip(-1, 1))[:, None]
        lower_bounds = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - TOLERANCE
        upper_bounds = np.cos(np.maximum(axis_angles - max_angles, 0)) + TOLERANCE

        values, positions = self._sorted_coordinates
        starts = np.searchsorted(values, lower_bounds + 4 * focus_dims)
        counts = (
            np.searchsorted(values, upper_bounds + 4 * focus_dims, "right") - starts
        )
        narrowest_idx = (np.arange(len(queries)), counts.argmin(axis=1))
        is_cheaper = counts[narrowest_idx] * COORDINATE_COST < scan_limits
        counts = counts[narrowest_idx] * is_cheaper
        query_idx = np.repeat(np.arange(len(queries)), counts)
        vector_idx = positions[ranges(starts[narrowest_idx], counts)]
        coords = self.directions[vector_idx[:, None], focus_dims[query_idx]]
        is_feasible = (
            (coords >= lower_bounds[query_idx]) & (coords <= upper_bounds[query_idx])
        ).all(axis=1) & (vector_idx < scan_limits[query_idx])
        return is_cheaper, query_idx[is_feasible], vector_idx[is_feasible]

    @cached_property
    def _sorted_coordinates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all coordinate values in one sorted array (dimension f offset by 4f), and their vector indices."""
        shifted = (self.directions + 4 * np.arange(self.directions.shape[1])).T
        positions = np.argsort(shifted, axis=1)
        return np.take_along_axis(
            shifted, positions, axis=1
        ).ravel(), positions.ravel().astype(np.int32)


def bucket_by_norm(ids: np.ndarray, values: np.ndarray) -> list[Bucket]:
    """Partition vectors into buckets in descending order of norm."""
    norms = np.linalg.norm(values.astype(np.float64), axis=1)
    order = np.lexsort((ids, -norms))
    negated_norms = -norms[order]
    buckets = []
    start = 0
    while start < len(order):
        cutoff_idx = np.searchsorted(
            negated_norms, negated_norms[start] * BUCKET_NORM_RATIO, "right"
        )
        member_idx = order[
            start : np.clip(cutoff_idx, start + MIN_BUCKET, start + MAX_BUCKET)
        ]
        buckets.append(Bucket(ids[member_idx], values[member_idx]))
        start += len(member_idx)
    return buckets


def search(
    ids: np.ndarray,
    values: np.ndarray,
    min_scores: np.ndarray,
    buckets: list[Bucket],
    k: int,
    skip_own: bool,
) -> Iterator[Hits]:
    """Yield each query's top ``k`` hits, breaking ties by smaller id. Hits below ``min_scores`` may be omitted."""
    for start in range(0, len(ids), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        queries = Vectors(ids[batch], values[batch])
        thresholds = min_scores[batch].copy()
        top_hits = Hits.none(values.dtype)
        for bucket in buckets:
            query_idx, vector_idx = bucket.candidates(queries, thresholds, k, skip_own)
            bucket_hits = Hits(
                query_idx,
                bucket.ids[vector_idx],
                _compute_exact_scores(queries, bucket, query_idx, vector_idx),
            )
            top_hits, kth_hits = _keep_top_k(
                Hits(*map(np.append, top_hits, bucket_hits)), k
            )
            thresholds[kth_hits.queries] = np.maximum(
                thresholds[kth_hits.queries], kth_hits.scores
            )
        yield top_hits._replace(queries=top_hits.queries + start)


def _compute_exact_scores(
    queries: Vectors, bucket: Bucket, query_idx: np.ndarray, vector_idx: np.ndarray
) -> np.ndarray:
    scores = paired_dot_products(queries.values, bucket.values, query_idx, vector_idx)
    if scores.dtype.kind == "i":
        for pair in np.flatnonzero(
            queries.lengths[query_idx] * bucket.lengths[vector_idx] > MAX_SCORE / 2
        ):
            exact_score = queries.values[query_idx[pair]].astype(
                object
            ) @ bucket.values[vector_idx[pair]].astype(object)
            scores[pair] = max(-MAX_SCORE, min(exact_score, MAX_SCORE))
    return scores


def _keep_top_k(hits: Hits, k: int) -> tuple[Hits, Hits]:
    """Return each query's top ``k`` hits, and the k-th hit of each query that has at least ``k``."""
    order = np.lexsort((hits.ids, -hits.scores, hits.queries))
    counts = np.diff(find_run_offsets(hits.queries[order]))
    ranks = ranges(np.ones_like(counts), counts)
    return tuple(
        Hits(*(column[order[mask]] for column in hits))
        for mask in (ranks <= k, ranks == k)
    )
