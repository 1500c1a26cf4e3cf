"""Cross-polytope LSH: buckets a large label repeatedly so that similar vectors collide with high probability.

Each split (an independent hash table) draws random axes through the label's mean. A vector's bucket
is the axis with the largest absolute projection, together with its sign, as in Andoni et al.,
"Practical and Optimal LSH for Angular Distance" (2015). This balances the buckets even if all vectors
point the same way, and separates similar vectors far less often than sign-bit hashing with as many buckets.

The angle between two similar vectors, measured from the mean, grows as they approach it, so each
vector's number of splits depends on its distance from the mean. Vectors too close to the mean for
any number of splits form the label's *core*, which is one additional bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from salestally.llm.batches import lengths_to_offsets
from salestally.llm.vectors import directions

# Enough to partition a label of a trillion vectors into single-block buckets.
MAX_BUCKET_BITS = 30
# Maximum bucket ID bits from one hash function. Wider IDs concatenate several hashes.
BITS_PER_HASH = 10
# Core radius, as a multiple of the distance threshold.
CORE_RADIUS = 1.5
# Sentinel that replaces the core bucket ID for vectors outside the core.
NO_BUCKET = -1
# Angle resolution and projection grid used to integrate collision probabilities numerically.
ANGLE_STEP = math.radians(2)
PROJECTION_STEP = 0.01
MAX_PROJECTION = 6


def min_collision_probability(angles: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
    """Return, for each angle, a lower bound on the probability that two vectors collide in one split."""
    steps, inverse = np.unique(
        np.ceil(angles / ANGLE_STEP).clip(1, None).astype(int), return_inverse=True
    )
    probs = np.array(
        [_hash_collision_probabilities(step) for step in steps.tolist()]
    ).reshape(-1, BITS_PER_HASH + 1)
    full_hashes, remaining_bits = np.divmod(bits, BITS_PER_HASH)
    return probs[inverse, BITS_PER_HASH] ** full_hashes * probs[inverse, remaining_bits]


@cache
def _hash_collision_probabilities(angle_steps: int) -> tuple[float, ...]:
    """Return the collision probabilities of a single hash, indexed by bit count and valid in any dimension.

    The two vectors' projections onto an axis are normal, with the cosine as their correlation. Other
    axes count as smaller only if they fall in strictly lower grid cells, so the result is conservative.
    """
    cosine = math.cos(angle_steps * ANGLE_STEP)
    variance = max(1 - cosine**2, PROJECTION_STEP**2)
    projections = np.arange(PROJECTION_STEP / 2, MAX_PROJECTION, PROJECTION_STEP)
    same_sign, opposite_sign = (
        np.exp(
            -(
                projections**2
                + (projections[:, None] - sign * cosine * projections) ** 2 / variance
            )
            / 2
        )
        * (PROJECTION_STEP**2 / math.pi / math.sqrt(variance))
        for sign in (1, -1)
    )
    axis_cdf = np.pad(
        (same_sign + opposite_sign).cumsum(axis=0).cumsum(axis=1), (1, 0)
    )[:-1, :-1]
    probs, other_axes_cdf = [1.0], 1.0
    for num_axes in 2 ** np.arange(BITS_PER_HASH):
        probs.append(num_axes * np.sum(same_sign * other_axes_cdf))
        other_axes_cdf = other_axes_cdf**2 * axis_cdf
    return tuple(probs)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH for unit vectors within ``distance`` of each other, with a false negative rate of at most ``miss_rate``."""

    distance: float
    miss_rate: float
    seed: int = 0

    def splits_needed(self, radii: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Return the split count for each distance from the mean. A zero-bit label is all core and needs none."""
        if not np.any(bits):
            return np.zeros(len(radii), np.int64)
        max_angles = np.arcsin(
            self.distance / np.maximum(radii, CORE_RADIUS * self.distance)
        )
        collision_probs = min_collision_probability(max_angles, np.maximum(bits, 1))
        return np.where(
            bits, np.ceil(math.log(self.miss_rate) / np.log1p(-collision_probs)), 0
        ).astype(np.int64)

    def choose_bits(self, sample: np.ndarray, label_size: int, block_size: int) -> int:
        """Choose the bits per split that minimize estimated cost, given a mean-centred sample of a label.

        The cost model treats shuffling a vector to a tile as equal to comparing it with a full block.
        """
        radii = np.linalg.norm(sample, axis=1)
        products = sample @ sample.T
        # Exclude linked pairs, which must be compared regardless of the bit count.
        is_unlinked = np.triu(
            radii[:, None] ** 2 + radii**2 - 2 * products > self.distance**2
        )
        cosines = (directions(sample) @ directions(sample).T)[is_unlinked]
        angles, pair_counts = np.unique(
            np.arccos(cosines.clip(-1, 1)).round(2), return_counts=True
        )
        core_fraction = np.mean(radii < CORE_RADIUS * self.distance)

        def bucket_cost(fraction: float) -> float:
            num_blocks = label_size * fraction / block_size
            return max(1, math.ceil(num_blocks)) + num_blocks

        def cost_per_vector(bits: int) -> float:
            if not bits:
                return bucket_cost(1)
            fraction = (
                2
                * pair_counts
                @ min_collision_probability(angles, bits)
                / len(sample) ** 2
            )
            return self.splits_needed(radii, bits).mean() * bucket_cost(
                fraction
            ) + core_fraction * bucket_cost(core_fraction)

        return min(
            range(MAX_BUCKET_BITS + 1 if self.miss_rate else 1), key=cost_per_vector
        )

    def buckets(self, residuals: np.ndarray, bits: np.ndarray) -> pa.ListArray:
        """Return each mean-centred vector's bucket IDs: the core bucket or ``NO_BUCKET``, then one per split."""
        radii = np.linalg.norm(residuals, axis=1)
        vectors = residuals.astype(np.float32)
        split_counts = self.splits_needed(radii, bits)
        offsets = lengths_to_offsets(split_counts + 1)
        buckets = np.empty(offsets[-1], np.int32)
        buckets[offsets[:-1]] = np.where(
            (bits == 0) | (radii < CORE_RADIUS * self.distance), 0, NO_BUCKET
        )
        for split in range(1, split_counts.max() + 1):
            for bit_width in np.unique(bits[split_counts >= split]).tolist():
                rows = np.flatnonzero((split_counts >= split) & (bits == bit_width))
                buckets[offsets[rows] + split] = self.bucket_numbers(
                    vectors[rows], bit_width, split
                )
        return pa.ListArray.from_arrays(offsets, buckets)

    def bucket_numbers(self, vectors: np.ndarray, bits: int, split: int) -> np.ndarray:
        """Hash each vector to one of the ``2**bits`` buckets of the given split."""
        rng = np.random.default_rng([self.seed, split])
        bucket_ids = np.zeros(len(vectors), np.int64)
        for bit_offset in range(0, bits, BITS_PER_HASH):
            num_axes = 2 ** (min(BITS_PER_HASH, bits - bit_offset) - 1)
            projections = vectors @ rng.standard_normal(
                (vectors.shape[1], num_axes), np.float32
            )
            max_axis = np.abs(projections).argmax(axis=1)
            bucket_ids |= (
                2 * max_axis + (projections[np.arange(len(vectors)), max_axis] > 0)
            ) << bit_offset
        return bucket_ids
