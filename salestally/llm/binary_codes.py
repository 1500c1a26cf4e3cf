"""Randomly rotated binary codes for unbiased inner product estimation with a known error bound.

The codes, estimator and error bound follow Gao and Long, "RaBitQ: Quantizing High-Dimensional
Vectors with a Theoretical Error Bound" (2024). In each pair, one vector is quantised to a *code*
(1 bit per component) and the other to a *sketch* (4 bits per component).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Number of quantisation levels on each side of zero for a sketch component.
SKETCH_STEPS = 7
# With fewer bits, nearly every vector in a large label group would have a pair with an inconclusive estimate.
MIN_CODE_BITS = 128


@dataclass(frozen=True, eq=False)
class Quantiser:
    """A vector quantiser with a random rotation and per-component dither for unbiased rounding."""

    rotation: np.ndarray
    dither: np.ndarray

    @classmethod
    def draw(cls, dimension: int, seed: int = 0) -> Quantiser:
        """Sample a uniformly random quantiser with one code bit per component, rounded up to 64-bit words."""
        rng = np.random.default_rng(seed)
        n_bits = max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64))
        q, r = np.linalg.qr(rng.standard_normal((n_bits, dimension)))
        return cls((q * np.sign(np.diag(r))).T, rng.random(n_bits))

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each rotated unit vector's sign bits and correction factor (its cosine similarity to its code)."""
        rotated = unit_vectors @ self.rotation
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1), np.where(factors > 0, factors, 1)

    def sketch(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rotate and quantise vectors, returning the sketches (two components per byte) and per-vector step sizes."""
        rotated = vectors @ self.rotation
        step_sizes = np.abs(rotated).max(axis=1) / SKETCH_STEPS
        levels = (
            rotated / np.where(step_sizes > 0, step_sizes, 1)[:, None]
            + SKETCH_STEPS
            + self.dither
        ).astype(np.uint8)
        high_nibbles, low_nibbles = np.hsplit(levels, 2)
        return high_nibbles << 4 | low_nibbles, step_sizes


def estimate_inner_products(
    codes: np.ndarray, factors: np.ndarray, sketches: np.ndarray, step_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the pairwise inner products between encoded unit vectors and sketched vectors."""
    signs = 2.0 * np.unpackbits(codes, axis=1) - 1
    corrected = signs / (factors[:, None] * math.sqrt(signs.shape[1]))
    dequantised = (
        np.hstack((sketches >> 4, sketches & 15)) - float(SKETCH_STEPS)
    ) * step_sizes[:, None]
    return corrected.astype(np.float32) @ dequantised.astype(np.float32).T


def compute_standard_error_bounds(
    codes: np.ndarray,
    factors: np.ndarray,
    orthogonal_norm: float,
    step_size: np.ndarray,
) -> np.ndarray:
    """Return a bound on the standard error of the inner product estimate for each code.

    ``orthogonal_norm`` is the norm of the sketched vector's component orthogonal to the encoded
    vector, and ``step_size`` is the sketch's quantisation step.
    """
    code_variance = (
        orthogonal_norm**2 * np.maximum(factors**-2 - 1, 0) / (8 * codes.shape[1] - 1)
    )
    return np.sqrt(code_variance + (step_size / 2 / factors) ** 2)
