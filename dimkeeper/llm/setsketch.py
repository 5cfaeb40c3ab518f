"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each element generates an exponentially distributed value for every register. A register stores only
the truncated logarithm of its minimum value, in 16 bits. Sketches are merged by element-wise maximum,
and the probability that two sets match in a register approximates their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from dimkeeper.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    list_parent_indices,
    hash_to_uniform,
)

# The paper's parameters b, a and q + 1 for two-byte registers.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 65_535

_SEARCH_STEPS = 20


def sketch(elements: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers for each list of 64-bit hashes. An empty list yields all zeros.

    An element's values are drawn in ascending order, with exponential spacings, and each is assigned
    to a random register. Drawing stops once the value can no longer update any register of its set.
    In a large set this happens after the first draw, so the cost scales with
    ``len(elements) + n_registers`` rather than their product.
    """
    counts = np.diff(offsets)
    minima = np.full((len(counts), n_registers), np.inf)
    set_indices = list_parent_indices(counts)
    last_values = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draw_indices = np.arange(
            n_drawn, n_drawn + max(n_drawn // 2, 1), dtype=np.uint64
        )
        draws = mix64(elements + draw_indices[:, None] * GOLDEN_RATIO_64)
        values = last_values - np.cumsum(np.log(hash_to_uniform(draws)), axis=0)
        register_indices = ((draws & 0xFFFFFF) * n_registers >> 24).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (set_indices * n_registers + register_indices).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_values = values[-1][active]
        n_drawn += len(draw_indices)
    register_values = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return register_values.clip(0, MAX_REGISTER_VALUE).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity for each pair of sketches of non-empty sets.

    The joint likelihood depends on how many registers are higher, lower and equal. It is concave, so
    a ternary search finds its maximum.
    """
    n_higher = (left > right).sum(axis=1)
    n_lower = (left < right).sum(axis=1)
    outcome_counts = np.stack([n_higher, n_lower, left.shape[1] - n_higher - n_lower])
    relative_sizes = np.stack([left_sizes, right_sizes]) / (left_sizes + right_sizes)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        p_higher = -np.log1p(
            (relative_sizes - relative_sizes[::-1] * similarity) * (1 - BASE) / BASE
        ) / np.log(BASE)
        probabilities = np.vstack([p_higher, 1 - p_higher.sum(axis=0)])
        return (outcome_counts * np.log(probabilities)).sum(axis=0)

    low = np.zeros(len(left))
    high = relative_sizes.min(axis=0) / relative_sizes.max(axis=0)
    for _ in range(_SEARCH_STEPS):
        third = (high - low) / 3
        is_increasing = log_likelihood(low + third) < log_likelihood(high - third)
        low = low + third * is_increasing
        high = high - third * ~is_increasing
    return (low + high) / 2
