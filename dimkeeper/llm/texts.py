"""Vectorized splitting and hashing of a batch of texts stored in a single byte array."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from dimkeeper.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binaries,
    mix64,
    counts_to_offsets,
    list_parent_indices,
    list_element_positions,
)

# Character classes, as bit flags. Whitespace has no flag set.
LETTER = 1
MARK = 2
DIGIT = 4
SIGN = 8
CAPITAL = 16
ALPHANUMERIC = LETTER | MARK | DIGIT
_CHAR_CLASS_PATTERNS = {
    LETTER: r"\p{L}+",
    MARK: r"\p{M}+",
    DIGIT: r"\p{N}+",
    SIGN: r"[^\s\p{L}\p{M}\p{N}]+",
    CAPITAL: r"\p{Lu}+",
}

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Spans:
    """Byte ranges in text order. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return list_parent_indices(self.counts)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )

        long_spans = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * (list_element_positions(n_tail_chunks) + 1)
        tail_chunks = uint64_view[
            np.repeat(self.starts[long_spans], n_tail_chunks) + chunk_offsets
        ]
        tail_chunks &= _LOW_BYTE_MASKS.take(
            np.repeat(lengths[long_spans], n_tail_chunks) - chunk_offsets, mode="clip"
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_chunks + mix64(chunk_offsets)),
            counts_to_offsets(n_tail_chunks)[:-1],
        )
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        return hashes

    def ngrams(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first span index of each n-gram of ``length`` spans within a text."""
        count = max(len(hashes) - length + 1, 0)
        ngram_hashes = hashes[:count].copy()
        for step in range(1, length):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += hashes[step : step + count]
        start_indices = np.flatnonzero(
            self.owners[:count] == self.owners[length - 1 : length - 1 + count]
        )
        return mix64(ngram_hashes[start_indices]), start_indices


class TextBuffer:
    """Concatenated valid UTF-8 texts, each terminated by a line feed. Null texts are treated as empty."""

    def __init__(self, strings: pa.Array) -> None:
        empty = pa.scalar("", strings.type)
        line_feed = pa.scalar("\n", strings.type)
        terminated = pc.binary_join_element_wise(
            strings, empty, line_feed, null_handling="replace"
        )
        self.data, self.offsets = from_binaries(terminated)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int32).astype(np.int64)

    def having(self, char_classes: int) -> np.ndarray:
        """Return a mask of the bytes whose character is in any of ``char_classes``."""
        return self._kinds & char_classes != 0

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude line feeds."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(boundaries[::2].copy(), boundaries[1::2])

    def words(self) -> Spans:
        """Split the texts into words on ASCII whitespace."""
        return self.runs(~is_whitespace(self.data))

    def tokens(self) -> Spans:
        """Split the texts into alphanumeric runs and runs of punctuation and symbols."""
        token_classes = self.having(ALPHANUMERIC) | self._kinds & SIGN
        boundaries = np.flatnonzero(np.diff(token_classes, prepend=np.uint8(0)) != 0)
        token_runs = np.flatnonzero(token_classes[boundaries] != 0)
        return self._spans(boundaries[token_runs], boundaries[token_runs + 1])

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == 0x0A)
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def ascii_lowered(self) -> np.ndarray:
        return np.frombuffer(bytearray(self.data).lower(), np.uint8)

    def lowered(self) -> np.ndarray:
        """Return the lowercased bytes, leaving as is the few letters whose encoded length would change."""
        positions, code_points = self._beyond_ascii
        data = self.ascii_lowered()
        data[positions] = bytearray(
            _lowercase_table()[code_points].tobytes().decode("utf-32-le").encode()
        )
        return data

    def starts_character(self) -> np.ndarray:
        return self.data & 0xC0 != 0x80

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    @cached_property
    def _beyond_ascii(self) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(self.data >= 0x80)
        return positions, np.frombuffer(
            self.data[positions].tobytes().decode().encode("utf-32-le"), "<u4"
        )

    @cached_property
    def _kinds(self) -> np.ndarray:
        table = _char_class_table()
        positions, code_points = self._beyond_ascii
        char_classes = translate_bytes(self.data, table[:256].tobytes())
        char_classes[positions] = table[code_points][
            np.cumsum(self.data[positions] >= 0xC0) - 1
        ]
        return char_classes


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8).reshape(data.shape)


@cache
def _char_class_table() -> np.ndarray:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(characters), np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] |= char_class
    return table


@cache
def _lowercase_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    for uppercase in map(chr, np.flatnonzero(_char_class_table() & CAPITAL)):
        lowercase = uppercase.lower()
        if len(lowercase) == 1 and len(lowercase.encode()) == len(uppercase.encode()):
            table[ord(uppercase)] = ord(lowercase)
    return table
