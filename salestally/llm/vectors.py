"""Utilities for converting embedding columns between Spark and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when

# Maximum number of elements that ``paired_dot_products`` gathers from each matrix per batch.
MAX_GATHER_ELEMENTS = 2**19


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is non-null and all its components are finite. Never returns null."""
    # Spark orders NaN above infinity.
    return forall(
        vector, lambda value: F.abs(value.cast("double")) < math.inf
    ).eqNullSafe(True)


def quantise(vector: Column, steps: int) -> Column:
    """Multiply each component by ``steps`` and floor it. Non-finite values become null."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * steps
        return when(F.abs(scaled) < math.inf, floor(scaled))

    return transform(vector, quantise_component)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert Arrow vectors to a matrix with one row per vector, zero-padded to ``dimension``."""
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimension), components.dtype)
    matrix[np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix


def directions(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, avoiding overflow and underflow. Zero rows stay zero."""
    matrix = matrix.astype(np.float64)
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    matrix /= np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[i]`` and ``right[j]`` for each index pair, in batches."""
    products = np.empty(len(left_idx), left.dtype)
    batch_size = max(1, MAX_GATHER_ELEMENTS // max(left.shape[1], 1))
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    return products
