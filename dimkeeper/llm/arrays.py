"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets.

List ``i`` of a ragged array is ``values[offsets[i] : offsets[i + 1]]``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed 64-bit hash of each integer (SplitMix64). Distinct inputs never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map the high bits of each hash to a float in the open interval (0, 1)."""
    return ((hashes >> 12).view(np.int64) + 0.5) * 2.0**-52


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of ``2 ** num_bits`` entries."""
    return (hashes >> (64 - num_bits)).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def list_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def list_element_positions(counts: np.ndarray) -> np.ndarray:
    """Return the position of each value within its list."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def reduce_lists(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list with ``ufunc`` (sum by default). Empty lists reduce to zero."""
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros((len(is_nonempty), *values.shape[1:]), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(counts)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return each list's bytes as an Arrow binary value, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binaries(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class HashIndex:
    """Index over a small set of hashes, for fast bulk lookups."""

    _FILTER_BITS = 20

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        self._filter = np.zeros(1 << self._FILTER_BITS, bool)
        self._filter[top_bits(hashes, self._FILTER_BITS)] = True

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of every matching pair, in ``hashes`` (ascending) and in the indexed array."""
        candidates = np.flatnonzero(self._filter[top_bits(hashes, self._FILTER_BITS)])
        starts = np.searchsorted(self._sorted, hashes[candidates])
        counts = (
            np.searchsorted(self._sorted, hashes[candidates], side="right") - starts
        )
        return (
            np.repeat(candidates, counts),
            self._order[np.repeat(starts, counts) + list_element_positions(counts)],
        )
