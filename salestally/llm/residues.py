"""Exact integer matrix multiplication using float32 matrix products in a residue number system.

Modulo a small prime, every partial sum is an integer that float32 represents exactly, regardless
of summation order. The signed product is then reconstructed with the Chinese remainder theorem,
using the mixed-radix form from Garner, "The Residue Number System" (1959).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

# The largest primes below 256. Together, their residues uniquely identify every 64-bit integer.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
# Keeps each sum of residue products below 2**22, where its quotient by a prime still rounds correctly in float32.
MAX_TERMS_PER_SUM = 256


class ExactInnerProducts:
    """Computes exact inner products between rows of two integer matrices, stored as one byte per element and prime."""

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        max_sq_norms = (
            np.einsum("ij,ij->i", side, side, dtype=np.float64).max(initial=0)
            for side in (left, right)
        )
        self._primes = select_primes(math.sqrt(math.prod(max_sq_norms)) * (1 + 1e-9))
        self._sides = [
            (_to_residues(left, prime), _to_residues(right, prime), prime)
            for prime in self._primes
        ]

    def between(self, left_rows: slice, right_rows: slice) -> np.ndarray:
        """Return the inner products between the selected rows of the left and right matrices."""
        residues = [
            _modular_matmul(left[left_rows], right[right_rows], prime)
            for left, right, prime in self._sides
        ]
        return _from_residues(residues, self._primes)


def select_primes(bound: float) -> Sequence[int]:
    """The fewest primes that tell apart all whole numbers from ``-bound`` to ``bound``."""
    if bound >= 2**63:
        raise OverflowError(
            "The vectors are too long for their inner products to fit 64 bits."
        )
    return next(
        PRIMES[:count]
        for count in range(1, len(PRIMES) + 1)
        if math.prod(PRIMES[:count]) > 2 * bound
    )


def _to_residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    residues = (matrix % np.int16(prime)).astype(np.int16, copy=False)
    return np.where(residues > prime // 2, residues - prime, residues).astype(np.int8)


def _symmetric_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce values modulo ``prime`` to the residues nearest to zero."""
    return values - prime * np.rint(values / prime)


def _modular_matmul(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, left.shape[1], MAX_TERMS_PER_SUM):
        block = slice(start, start + MAX_TERMS_PER_SUM)
        total = _symmetric_mod(
            total
            + left[:, block].astype(np.float32) @ right[:, block].astype(np.float32).T,
            prime,
        )
    return total


def _from_residues(residues: Sequence[np.ndarray], primes: Sequence[int]) -> np.ndarray:
    """Reconstruct the integers nearest to zero with these residues. Signed mixed-radix digits preserve the sign."""
    digits = []
    for digit, prime in zip(residues, primes):
        for lower_digit, radix in zip(digits, primes):
            digit = _symmetric_mod((digit - lower_digit) * pow(radix, -1, prime), prime)
        digits.append(digit)
    values = digits.pop().astype(np.int64)
    for digit, radix in reversed(list(zip(digits, primes))):
        values = values * radix + digit.astype(np.int64)
    return values
