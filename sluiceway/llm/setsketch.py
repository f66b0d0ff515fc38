"""SetSketch: a compact sketch, mergeable like HyperLogLog and locality-sensitive like MinHash.

This follows Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). For each
register, every element is hashed to an exponentially distributed value. The register stores the
minimum, rounded to a power of ``BASE`` and clipped to one byte. The sketch of a union is the
element-wise maximum of the input sketches, and the probability that two sets match in a register is
at least their Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from sluiceway.llm.hashing import mix64, generate_seeds
from sluiceway.llm.ragged import RaggedArray

NUM_REGISTERS = 192
BASE = 1.1
RATE = 8.0
# Maximum probability that LSH banding misses a pair exactly at the similarity threshold.
MISS_PROBABILITY = 1e-6

_GRID = np.linspace(0, 1, 51)
_EPSILON = 1e-12


def compute_sketches(sets: RaggedArray) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. Empty sets get all zeros."""
    non_empty_rows = np.flatnonzero(sets.lengths)
    elements = (sets.values >> 32).astype(np.uint32) | 1
    starts = sets.offsets[non_empty_rows]
    min_hashes = [
        np.minimum.reduceat(elements * s, starts)
        for s in generate_seeds(NUM_REGISTERS).astype(np.uint32)
    ]
    exponential = (
        -np.log1p(-np.stack(min_hashes, axis=1).astype(np.float64) / 2**32) / RATE
    )
    registers = np.zeros((len(sets), NUM_REGISTERS), np.uint8)
    registers[non_empty_rows] = np.floor(1 - np.log(exponential) / math.log(BASE)).clip(
        0, 255
    )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(left, right)


def band_width(similarity: float) -> int:
    """Return the largest band width that meets ``MISS_PROBABILITY`` at this similarity, or 1."""
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = [
        w
        for w in widths
        if (1 - similarity**w) ** (NUM_REGISTERS // w) <= MISS_PROBABILITY
    ]
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute each sketch's LSH keys by hashing every band's index and register values."""
    num_bands = NUM_REGISTERS // width
    weighted = (registers[:, : num_bands * width] + np.uint64(1)) * generate_seeds(
        num_bands * width
    )
    return mix64(weighted.reshape(len(registers), num_bands, width).sum(axis=2)).view(
        np.int64
    )


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of a non-empty set to several others, given their sizes.

    The maximum-likelihood estimate uses the counts of greater, smaller and equal registers.
    """
    relative_size = (size / (size + other_sizes))[:, None]
    grid = (
        _GRID * (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[:, None]
    )
    p_greater = _prob_register_greater(relative_size - (1 - relative_size) * grid)
    p_smaller = _prob_register_greater(1 - relative_size - relative_size * grid)
    num_greater = (sketch > other_sketches).sum(axis=1)[:, None]
    num_smaller = (sketch < other_sketches).sum(axis=1)[:, None]
    log_likelihood = (
        num_greater * np.log(p_greater)
        + num_smaller * np.log(p_smaller)
        + (NUM_REGISTERS - num_greater - num_smaller)
        * np.log(np.maximum(1 - p_greater - p_smaller, _EPSILON))
    )
    return grid[np.arange(len(grid)), log_likelihood.argmax(axis=1)]


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set's register is greater), given the fraction of the union unique to that set."""
    return np.maximum(
        -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE), _EPSILON
    )


def estimate_lower_bound(similarity: float) -> float:
    """Return a high-confidence lower bound on the estimate for a pair with this true similarity."""
    return (
        similarity
        - 6 * math.sqrt(similarity * (1 - similarity) / NUM_REGISTERS)
        - _GRID[1]
    )
