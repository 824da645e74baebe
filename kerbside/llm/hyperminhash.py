"""HyperMinHash (Yu and Weber, 2017): MinHash in one byte per bucket.

The top bits of a hash select its bucket. Each register encodes its bucket's minimum hash like a small
float: four bits for the leading zero count, and the four bits after the leading one. Smaller hashes
give larger register values and 0 means empty, so the sketch of a union is the element-wise maximum.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from kerbside.llm.words import mix

BUCKET_BITS = 9
BUCKETS = 2**BUCKET_BITS

_MANTISSAS = 2**4
_MAX_ZEROS = 14

# Use the longest LSH bands for which a pair at the threshold is missed with less than this probability.
_FALSE_NEGATIVE_RATE = 1e-5


def compute_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a row of `BUCKETS` registers for each set of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    row_indices = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    scaled_hashes = ((hashes << BUCKET_BITS) >> 11).astype(np.int64) / 2**53
    fraction, exponent = np.frexp(np.maximum(scaled_hashes, 0.5 ** (_MAX_ZEROS + 1)))
    leading_zeros = -exponent
    mantissa = ((2 * fraction - 1) * _MANTISSAS).astype(np.int32)
    values = (leading_zeros + 1) * _MANTISSAS + (_MANTISSAS - 1 - mantissa)
    registers = np.zeros(len(hash_sets) * BUCKETS, np.uint8)
    np.maximum.at(registers, row_indices * BUCKETS + buckets, values.astype(np.uint8))
    return registers.reshape(-1, BUCKETS)


def estimate_jaccard(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of a non-empty sketch to each candidate, correcting for collisions.

    Two different minima with the same leading zero count share a mantissa with probability 1/16. So one
    random collision is expected for every 15 buckets that differ only in the mantissa.
    """
    differences = candidates ^ sketch
    num_occupied = _count((candidates | sketch) != 0)
    num_equal = _count(differences == 0)
    mantissa_mismatches = _count(differences < _MANTISSAS) - num_equal
    return (
        num_equal - (BUCKETS - num_occupied) - mantissa_mismatches / (_MANTISSAS - 1)
    ) / num_occupied


def may_reach_threshold(
    sketch: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether each estimate reaches the threshold, allowing five standard errors plus one register."""
    tolerance = 5 * np.sqrt(
        threshold * (1 - threshold) / BUCKETS
    ) + 1 / np.count_nonzero(sketch)
    return estimate_jaccard(sketch, candidates) >= threshold - tolerance


def band_length(threshold: float) -> int:
    """Return the number of registers per LSH band for a threshold, e.g. 8 for 0.8, giving 64 bands."""
    lengths = range(1, 33)
    return max(
        (
            n
            for n in lengths
            if (1 - threshold**n) ** (BUCKETS // n) < _FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Return a 64-bit key for each LSH band of each non-empty sketch.

    Short texts leave buckets empty, and empty bands would all match. Sketches are therefore densified:
    each empty bucket copies the first occupied bucket in its own fixed random order (Shrivastava, 2017).
    """
    ranks = _densification_ranks()
    source_buckets = (
        np.array([ranks[sketch != 0].min(axis=0) for sketch in registers]) % BUCKETS
    )
    densified = np.take_along_axis(registers, source_buckets, axis=1)
    register_hashes = mix(
        (np.arange(BUCKETS) * BUCKETS + source_buckets) * 256 + densified
    )
    bands = register_hashes[:, : BUCKETS // band_size * band_size].reshape(
        len(registers), -1, band_size
    )
    return bands.sum(axis=2).view(np.int64)


@cache
def _densification_ranks() -> np.ndarray:
    """Build a [source, target] rank matrix with the source in the low bits. Each bucket ranks itself first."""
    ranks = (mix(np.arange(BUCKETS**2)) >> 44).astype(np.int32).reshape(
        BUCKETS, BUCKETS
    ) + 1
    np.fill_diagonal(ranks, 0)
    return ranks * BUCKETS + np.arange(BUCKETS, dtype=np.int32)[:, None]


def _count(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(mask.view(np.uint64)).sum(axis=-1, dtype=np.int64)
