"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2017).

The top bits of a hash select a bucket. Each bucket stores its minimum hash in a floating-point
encoding: six bits for the leading-zero count and ten for the mantissa. This takes a quarter of the
space of MinHash, at the cost of rare random collisions, which the estimator corrects for.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np

from quadloom.llm.words import hash_windows

_BUCKET_BITS, _MANTISSA_BITS = 8, 10
_FRACTION_BITS = 52
NUM_BUCKETS = 1 << _BUCKET_BITS


def sketch_sets(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a row of registers per consecutive set of sorted ``hashes``; empty buckets are 0."""
    buckets = (hashes >> (64 - _BUCKET_BITS)).astype(np.int64)
    register_indices = np.repeat(np.arange(len(sizes)) * NUM_BUCKETS, sizes) + buckets
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    remaining_bits = (hashes[min_indices] << _BUCKET_BITS >> (64 - _FRACTION_BITS)) | 1
    fraction, exponent = np.frexp(remaining_bits.astype(float))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros(len(sizes) * NUM_BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        _FRACTION_BITS - exponent + 1
    ) << _MANTISSA_BITS | mantissa
    return registers.reshape(-1, NUM_BUCKETS)


def choose_bands(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the most selective LSH band count and width meeting ``miss_rate`` at ``threshold``."""
    for band_width in range(32, 0, -1):
        mismatch_prob = 1 - threshold**band_width
        n_bands = (
            math.ceil(math.log(miss_rate) / math.log(mismatch_prob))
            if 0 < mismatch_prob < 1
            else 1
        )
        if mismatch_prob < 1 and n_bands * band_width <= NUM_BUCKETS:
            return n_bands, band_width
    raise ValueError(
        f"{NUM_BUCKETS} registers cannot find pairs at {threshold} that surely"
    )


def band_keys(registers: np.ndarray, n_bands: int, band_width: int) -> np.ndarray:
    """Hash each LSH band of each sketch.

    Small sets leave buckets empty, which would match across unrelated sets. Sketches are therefore
    densified first: each empty bucket copies the first non-empty one in its own random permutation.
    """
    dense = registers.astype(np.uint64) | np.arange(NUM_BUCKETS, dtype=np.uint64) << 16
    for row, is_filled in zip(dense, registers > 0):
        filled = np.flatnonzero(is_filled)
        empty = np.flatnonzero(~is_filled)
        if len(filled) and len(empty):
            row[empty] = row[
                filled[_densification_ranks()[empty][:, filled].argmin(axis=1)]
            ]
    indexed = (
        dense[:, : n_bands * band_width]
        | np.arange(n_bands * band_width, dtype=np.uint64) << 32
    )
    return hash_windows(indexed.ravel(), range(band_width))[::band_width].reshape(
        -1, n_bands
    )


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one non-empty set and each of several others.

    Returns the estimates and the number of buckets each is based on.
    """
    is_filled = sketch > 0
    n_matches = ((other_sketches == sketch) & is_filled).sum(axis=1)
    n_used = ((other_sketches > 0) | is_filled).sum(axis=1)
    collisions = expected_collisions(size, other_sizes)
    return np.maximum(0, n_matches - collisions) / (n_used - collisions), n_used


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's two minima are exponential with rates a and b. They collide if they fall in the same
    mantissa step, whose average width at x is x / (2 ln 2 * 2^10). The result integrates over x.
    """
    a = size / NUM_BUCKETS
    b = other_sizes / NUM_BUCKETS
    total_rate = a + b
    integral = (
        a
        * b
        * (-np.expm1(-total_rate) - total_rate * np.exp(-total_rate))
        / total_rate**2
    )
    return NUM_BUCKETS * integral / (2 * math.log(2) * (1 << _MANTISSA_BITS))


@cache
def _densification_ranks() -> np.ndarray:
    """Return a matrix whose row i ranks all buckets as sources for filling empty bucket i."""
    pairs = np.arange(NUM_BUCKETS * NUM_BUCKETS, dtype=np.uint64)
    return (
        hash_windows(pairs, [0, 0, 0], 1)
        .reshape(NUM_BUCKETS, -1)
        .argsort(axis=1)
        .astype(np.uint8)
    )
