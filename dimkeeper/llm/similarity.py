"""The similarity criterion for near-duplicate texts, and the batch operations that evaluate it."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from dimkeeper.llm import setsketch
from dimkeeper.llm.arrays import (
    GOLDEN_RATIO_64,
    deduplicate_lists,
    from_binaries,
    mix64,
    counts_to_offsets,
    list_parent_indices,
    list_element_positions,
    reduce_lists,
    to_binaries,
    to_lists,
    top_bits,
)
from dimkeeper.llm.execution import Columns
from dimkeeper.llm.texts import TextBuffer

# A candidate pair is pruned only if its estimate is this many standard errors below the threshold.
_ERROR_MARGIN_FACTOR = 6


@dataclass(frozen=True)
class Similarity:
    """Texts are near-duplicates if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is a sequence of ``words`` consecutive words, split on ASCII whitespace with A-Z
    lowercased, and is stored as a 64-bit hash. A shorter text is one shingle; a text without words has
    none. Two texts become an LSH candidate pair if their sketches match in all ``band_registers`` of
    at least one of the ``bands``. With the defaults, the false negative rate for pairs exactly at the
    threshold is about one in twenty million.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands, self.band_registers) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the counts positive"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def suffices[T: (Column, np.ndarray)](
        self, intersection_size: T, union_size: T
    ) -> T:
        """Check whether the set sizes meet the threshold, using integer arithmetic to avoid rounding."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def buckets(self, registers: Column) -> Column:
        """Return one LSH bucket hash per band. Sketches that match in a band share its bucket."""
        band_bytes = 2 * self.band_registers
        bands = [
            substring(registers, band * band_bytes + 1, band_bytes)
            for band in range(self.bands)
        ]
        return array(
            *[xxhash64(lit(band), values) for band, values in enumerate(bands)]
        )

    def sketch(self, strings: pa.Array) -> Columns:
        """Compute the ``size``, 128-bit ``digest`` and sketch ``registers`` of each text's shingle set."""
        shingles, offsets = self._sets(strings)
        digests = np.column_stack(
            [reduce_lists(shingles, offsets), reduce_lists(mix64(shingles), offsets)]
        )
        registers = setsketch.sketch(shingles, offsets, self.registers)
        row_offsets = np.arange(len(offsets))
        return {
            "size": np.diff(offsets),
            "digest": to_binaries(digests.ravel(), 2 * row_offsets),
            "registers": to_binaries(registers.ravel(), self.registers * row_offsets),
        }

    def estimate(
        self,
        left: pa.Array,
        left_sizes: pa.Array,
        right: pa.Array,
        right_sizes: pa.Array,
    ) -> Columns:
        """Flag sketch pairs as ``plausible`` if their estimate meets the threshold minus an error margin."""
        sketches = [
            from_binaries(side)[0].view("<u2").reshape(-1, self.registers)
            for side in (left, right)
        ]
        estimates = setsketch.estimate_jaccard(
            *sketches, left_sizes.to_numpy(), right_sizes.to_numpy()
        )
        std_error = max(
            math.sqrt(self.threshold * (1 - self.threshold) / self.registers),
            1 / self.registers,
        )
        return {
            "plausible": estimates >= self.threshold - _ERROR_MARGIN_FACTOR * std_error
        }

    def verify(self, left: pa.Array, right: pa.Array) -> Columns:
        """Flag text pairs as ``alike`` by exact Jaccard similarity. Both texts must contain words."""
        texts = pa.concat_arrays([left, right]).dictionary_encode()
        shingles, offsets = self._sets(texts.dictionary)
        sets = np.split(shingles, offsets[1:-1])
        pairs = texts.indices.to_numpy().reshape(2, -1)
        overlap = np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in pairs.T
            ]
        )
        return {
            "alike": self.suffices(
                overlap, np.diff(offsets)[pairs].sum(axis=0) - overlap
            )
        }

    def count_shingles(self, counts: np.ndarray, strings: pa.Array) -> None:
        """Add the texts' shingles to the ``counts`` table in place. Its size must be a power of two."""
        np.add.at(
            counts.ravel(),
            top_bits(self._sets(strings)[0], counts.size.bit_length() - 1),
            1,
        )

    def rare_shingles(self, counts: np.ndarray, strings: pa.Array) -> Columns:
        """Apply prefix filtering to each text's shingles, ordered from rarest to most frequent.

        Return each ``shingle`` that could be the rarest one shared with a near-duplicate. ``reach`` is
        the maximum overlap in that case: that shingle plus the more frequent ones. The bound holds for
        any global order, so counter collisions cost time but never cause a missed match.
        """
        shingles, offsets = self._sets(strings)
        sizes = np.diff(offsets)
        frequencies = counts.ravel()[top_bits(shingles, counts.size.bit_length() - 1)]
        order = np.lexsort((shingles, frequencies, list_parent_indices(sizes)))
        max_overlap = sizes.repeat(sizes) - list_element_positions(sizes)
        selected = np.flatnonzero(
            self.suffices(max_overlap, sizes.repeat(sizes)) & (frequencies[order] > 1)
        )
        fields = {
            "shingle": shingles[order[selected]].view(np.int64),
            "reach": max_overlap[selected],
        }
        return {
            "rare": to_lists(
                pa.record_batch(fields).to_struct_array(),
                np.searchsorted(selected, offsets),
            )
        }

    def _sets(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBuffer(strings)
        words = texts.words()
        hashes = words.hashes(texts.ascii_lowered())
        shingles, start_indices = words.ngrams(hashes, self.words)
        offsets = np.searchsorted(start_indices, words.offsets)

        is_short = (words.counts > 0) & (words.counts < self.words)
        short_rows = np.flatnonzero(is_short)
        short_hashes = np.zeros(len(short_rows), np.uint64)
        for step in range(self.words - 1):
            active = words.counts[short_rows] > step
            short_hashes[active] = (
                short_hashes[active] * GOLDEN_RATIO_64
                + hashes[words.offsets[short_rows[active]] + step]
            )
        return deduplicate_lists(
            np.insert(shingles, offsets[short_rows], mix64(short_hashes)),
            offsets + counts_to_offsets(is_short),
        )
