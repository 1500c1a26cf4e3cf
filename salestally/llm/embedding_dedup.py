"""Finds near-duplicate embeddings by generating candidate pairs from binary codes and verifying only those."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    format_string,
    lit,
    pmod,
    posexplode,
    size,
    unhex,
    when,
    xxhash64,
)

from salestally.llm import links
from salestally.llm.batches import (
    Batches,
    map_batches,
    pack_binary,
    split_by_weight,
    unpack_binary,
)
from salestally.llm.binary_codes import (
    Quantiser,
    estimate_inner_products,
    compute_standard_error_bounds,
)
from salestally.llm.direction_buckets import NO_BUCKET, CrossPolytopeLSH
from salestally.llm.frames import join_lookup
from salestally.llm.vectors import (
    MAX_GATHER_ELEMENTS,
    as_matrix,
    directions,
    is_finite_vector,
    paired_dot_products,
)
from salestally.session import checkpoint, add_package_to_worker_path

# Fewer than one pair in a billion is underestimated by this many standard errors.
STANDARD_ERRORS = 6.0
MISS_RATE = 1e-6
# Labels with more blocks than this are centred on the mean of a sample of about this size. Both only affect performance.
CENTRED_BLOCKS = 8
VECTOR_SAMPLE_SIZE = 512
# A cluster gets a centre if it exceeds this fraction of its label's sample.
CLUSTER_FRACTION = 0.02
# Each tile has a fixed overhead, so small buckets are shuffled in bundles that fill about this fraction of a block.
BUNDLE_FRACTION = 0.6

BUNDLE_KEYS = ["label", "split", "bundle"]
ENCODED_SCHEMA = "code binary, factor double, sketch binary, step double, radius double, buckets array<int>"


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (smallest ID in the connected component) and ``kept`` per row.

    Two rows are linked when they share a label and their cosine similarity is at least ``threshold``.
    Each distinct vector is stored with a binary code of its direction from the label's centre, plus
    correction factors. Pair distances are estimated from these, and verified in double precision
    only if the estimate's confidence bound reaches the threshold, so there are no false positives.
    The first pass shuffles only codes. The second shuffles the full vectors of candidate pairs.

    Larger labels are split into more buckets; see ``direction_buckets``. A pair at the threshold
    shares no bucket with probability at most ``miss_rate``; a rate of 0 disables splitting.
    Oversized buckets are tiled, never truncated.

    A row has no links if its ID, label or vector is null, or if the vector is zero or contains a
    null or non-finite component. Shorter vectors are zero-padded. Duplicate rows link to each
    other, and are all kept if they have the smallest ID. A row with a null ID is kept and has no
    component. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or not 0 <= miss_rate < 1:
        raise ValueError(
            "The threshold must lie in (0, 1] and the miss rate in [0, 1)."
        )
    label = col(label_column)
    vector = col(vector_column)
    vec_id = col(id_column).cast("bigint")
    is_valid = (
        vec_id.isNotNull()
        & label.isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda x: x != 0)
    )
    digest = unhex(
        format_string(
            "%016x%016x", *(xxhash64(lit(salt), label, vector) for salt in range(2))
        )
    )
    keyed_df = embeddings.select(
        vec_id.alias("vec_id"),
        when(is_valid, digest).alias("key"),
        label.alias("label"),
        vector.alias("vector"),
    )
    distinct_df = checkpoint(
        keyed_df.filter(col("key").isNotNull())
        .groupBy("label", "key")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    dimension = distinct_df.agg(F.max(size("vector"))).first()[0] or 1
    quantiser = embeddings.sparkSession.sparkContext.broadcast(
        Quantiser.draw(dimension, seed)
    )
    # The epsilon absorbs rounding error, even at a threshold of 1. Either pass may miss a pair, so halve the miss rate.
    splitter = CrossPolytopeLSH(
        math.sqrt(2 - 2 * threshold) + 1e-6, miss_rate / 2, seed
    )
    find_centres = partial(_find_centres, dimension=dimension, threshold=threshold)
    distinct_df = links.with_cliques(
        distinct_df,
        distinct_df.select("key", "label", "vector"),
        ["label"],
        lit(1),
        find_centres,
    )

    codes_df = _assign_buckets(distinct_df, quantiser, splitter).drop(
        "vector", "buckets"
    )
    candidate_links_df = links.link_in_tiles(
        codes_df,
        BUNDLE_KEYS,
        lit(1),
        partial(_find_candidate_pairs, distance=splitter.distance),
    )
    candidates_df = _assign_buckets(
        checkpoint(distinct_df.join(candidate_links_df, "key", "left_semi")),
        quantiser,
        splitter,
    )
    verify_pairs = partial(
        _find_similar_pairs,
        dimension=dimension,
        threshold=threshold,
        distance=splitter.distance,
    )
    verified_links_df = links.link_in_tiles(
        candidates_df, BUNDLE_KEYS, lit(1), verify_pairs
    )
    components_df = links.with_components(
        keyed_df.select("vec_id", "key"),
        "vec_id",
        distinct_df.withColumn("links", col("copies") - 1),
        verified_links_df,
    )
    return components_df.withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _assign_buckets(
    distinct_df: DataFrame, quantiser: Broadcast, splitter: CrossPolytopeLSH
) -> DataFrame:
    """Encode the vectors and emit one row per assigned ``split`` and ``bucket``, with earlier splits in ``buckets``."""
    layouts_df = _compute_label_layouts(
        distinct_df, len(quantiser.value.rotation), splitter
    )
    joined_df = join_lookup(distinct_df, layouts_df, ["label"], "left").select(
        *distinct_df.columns, "bundles", "centre", "bits"
    )
    encode = partial(_encode_batches, quantiser=quantiser, splitter=splitter)
    return (
        checkpoint(
            map_batches(
                joined_df,
                encode,
                f"{distinct_df.schema.toNullable().toDDL()}, bundles bigint, {ENCODED_SCHEMA}",
            )
        )
        .select("*", posexplode("buckets").alias("split", "bucket"))
        .filter(col("bucket") != NO_BUCKET)
        .withColumn("buckets", F.slice("buckets", 1, col("split")))
        .withColumn("bundle", col("bucket") % coalesce("bundles", lit(1)))
        .drop("bundles")
    )


def _compute_label_layouts(
    distinct_df: DataFrame, dimension: int, splitter: CrossPolytopeLSH
) -> DataFrame:
    """Compute the ``centre``, bucket ``bits`` and number of ``bundles`` for each large label."""
    block_size = links.BLOCK_MEMBERS

    def compute_layout(sample: pa.Table) -> pa.Table:
        unit_vectors = directions(as_matrix(sample.sort_by("key")["vector"], dimension))
        centre = unit_vectors.mean(axis=0)
        label_size = sample["count"][0].as_py()
        bits = splitter.choose_bits(unit_vectors - centre, label_size, block_size)
        num_bundles = math.ceil(label_size / (BUNDLE_FRACTION * block_size))
        return pa.table(
            {
                "label": sample["label"][:1],
                "centre": [centre],
                "bits": [bits],
                "bundles": [num_bundles],
            }
        )

    add_package_to_worker_path(distinct_df.sparkSession)
    large_labels_df = checkpoint(
        distinct_df.groupBy("label")
        .count()
        .filter(col("count") > CENTRED_BLOCKS * block_size)
    )
    sample_df = join_lookup(distinct_df, large_labels_df, ["label"]).filter(
        pmod(xxhash64("key"), "count") < VECTOR_SAMPLE_SIZE
    )
    schema = f"{distinct_df.select('label').schema.toDDL()}, centre array<double>, bits bigint, bundles bigint"
    return checkpoint(sample_df.groupBy("label").applyInArrow(compute_layout, schema))


def _encode_batches(
    batches: Batches, quantiser: Broadcast, splitter: CrossPolytopeLSH
) -> Batches:
    """Append the code, sketch, norm (``radius``) and buckets of each vector's residual from its label's centre."""
    dimension, code_bits = quantiser.value.rotation.shape
    for input_batch in batches:
        for row_slice in split_by_weight(
            np.full(len(input_batch), code_bits), MAX_GATHER_ELEMENTS
        ):
            batch = input_batch[row_slice]
            centres = as_matrix(batch["centre"].fill_null([]), dimension)
            residuals = directions(as_matrix(batch["vector"], dimension)) - centres
            codes, factors = quantiser.value.encode(directions(residuals))
            sketches, steps = quantiser.value.sketch(residuals)
            yield (
                batch.drop_columns(["centre", "bits"])
                .append_column(
                    "code",
                    pack_binary(
                        codes.ravel(), np.arange(len(batch) + 1) * codes.shape[1]
                    ),
                )
                .append_column("factor", factors)
                .append_column(
                    "sketch",
                    pack_binary(
                        sketches.ravel(), np.arange(len(batch) + 1) * sketches.shape[1]
                    ),
                )
                .append_column("step", steps)
                .append_column("radius", np.linalg.norm(residuals, axis=1))
                .append_column(
                    "buckets",
                    splitter.buckets(residuals, batch["bits"].fill_null(0).to_numpy()),
                )
            )


def _find_centres(
    sample: pa.Table, members: pa.Table, dimension: int, threshold: float
) -> np.ndarray:
    """Return each member's centre hash, or 0. Centres are the sample clusters' mean directions, tried largest first."""
    sample_vectors, member_vectors = (
        directions(as_matrix(table["vector"], dimension)) for table in (sample, members)
    )
    adjacency = sample_vectors @ sample_vectors.T >= threshold
    # Cosine of half the threshold angle, plus a margin for rounding error.
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-12
    centre_hashes = np.zeros(len(members), np.uint64)
    while (cluster := adjacency[adjacency.sum(axis=1).argmax()].copy()).sum() > max(
        1, CLUSTER_FRACTION * len(sample)
    ):
        (centre,) = directions(sample_vectors[cluster].sum(axis=0, keepdims=True))
        centre_hashes[
            (centre_hashes == 0) & (member_vectors @ centre >= min_cosine)
        ] = xxhash.xxh3_64_intdigest(centre.tobytes())
        adjacency[:, cluster] = False
    return centre_hashes


def _find_candidate_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, distance: float
) -> links.Pairs:
    """Return same-bucket pairs that may be within ``distance``, which also bounds their offset from the coded direction."""
    codes, sketches = (
        unpack_binary(tile[name], np.uint8)[0].reshape(len(tile), -1)
        for name in ("code", "sketch")
    )
    factors, steps, radii, buckets = (
        tile[name].to_numpy() for name in ("factor", "step", "radius", "bucket")
    )

    def is_candidate(
        left_idx: np.ndarray,
        right_idx: np.ndarray,
        estimate: np.ndarray,
        step: np.ndarray,
    ) -> np.ndarray:
        # The epsilon absorbs single-precision rounding error.
        margin = (
            STANDARD_ERRORS
            * compute_standard_error_bounds(codes, factors[left_idx], distance, step)
            + 1e-4
        )
        return (
            radii[left_idx] * (radii[left_idx] - 2 * margin - 2 * estimate)
            <= distance**2 - radii[right_idx] ** 2
        )

    candidates = [np.empty((2, 0), np.int64)]
    for bucket in np.intersect1d(buckets[left], buckets[right]):
        code_idx, sketch_idx = (side[buckets[side] == bucket] for side in (left, right))
        estimates = estimate_inner_products(
            codes[code_idx], factors[code_idx], sketches[sketch_idx], steps[sketch_idx]
        )
        # Prefilter with one margin per row, based on the largest quantisation step. This prunes nearly all pairs.
        rows, columns = np.nonzero(
            is_candidate(
                code_idx[:, None], sketch_idx, estimates, steps[sketch_idx].max()
            )
        )
        pairs = left_idx, right_idx = np.stack((code_idx[rows], sketch_idx[columns]))
        candidates.append(
            pairs[
                :,
                (left_idx < right_idx)
                & is_candidate(
                    left_idx, right_idx, estimates[rows, columns], steps[right_idx]
                ),
            ]
        )
    return tuple(np.hstack(candidates))


def _find_similar_pairs(
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    dimension: int,
    threshold: float,
    distance: float,
) -> links.Pairs:
    left_idx, right_idx = _find_candidate_pairs(tile, left, right, distance)
    # Deduplicate across splits: emit a pair only from the first split in which it collides.
    for prev_buckets in (
        as_matrix(tile["buckets"], tile["split"][0].as_py()).T if len(left_idx) else ()
    ):
        is_new_pair = (prev_buckets[left_idx] != prev_buckets[right_idx]) | (
            prev_buckets[left_idx] == NO_BUCKET
        )
        left_idx = left_idx[is_new_pair]
        right_idx = right_idx[is_new_pair]
    unit_vectors = directions(as_matrix(tile["vector"], dimension))
    is_linked = (
        paired_dot_products(unit_vectors, unit_vectors, left_idx, right_idx)
        >= threshold
    )
    return left_idx[is_linked], right_idx[is_linked]
