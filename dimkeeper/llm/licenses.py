"""Licence notice detection.

Each template's word trigrams are winnowed to fingerprints and stored in an inverted index. A text's
trigrams are looked up in the index, and each hit votes for a (template, offset) pair. Candidates with
enough votes are verified by banded alignment, which gives the coverage and span of the match. The index
is only as large as the templates and is broadcast, so the scan is a single narrow stage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from dimkeeper.llm.alignment import align, winnow
from dimkeeper.llm.arrays import HashIndex, run_offsets
from dimkeeper.llm.execution import Columns, valid_utf8_col, with_arrow_columns
from dimkeeper.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from dimkeeper.llm.texts import ALPHANUMERIC, Spans, TextBuffer

# Any GRAM + WINDOW - 1 consecutive words of a template contain at least one of its fingerprints.
GRAM, WINDOW = 3, 2
# Minimum fraction of a template's fingerprints that must match before a candidate is aligned.
MIN_VOTE_FRACTION = 0.15

_MATCHES_SCHEMA = (
    "matches array<struct<license string, coverage double, start long, end long>>"
)


class _Match(NamedTuple):
    score: int
    coverage: float
    template: int
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    *,
    min_coverage: float = 0.75,
    band: int = 12,
    text: str = "text",
) -> DataFrame:
    """Add ``matches`` in text order, their distinct ``licenses`` and maximum ``coverage`` to ``docs``.

    Each match has a ``license``, a ``coverage`` (the fraction of template words matched in order)
    and a span ``text[start:end]`` in code points. Case and punctuation are ignored, and words may
    be shifted by up to ``band`` positions. Overlapping matches are resolved by highest alignment
    score, then highest coverage, then template order.

    Null and empty texts have no matches and coverage 0. Texts are never truncated, duplicate rows get
    identical results, and empty input yields empty output. Existing columns with these names are
    overwritten. Raises ``ValueError`` if a template has fewer than ``GRAM`` words.
    """
    scanned_df = with_arrow_columns(
        docs,
        LicenseIndex(templates, min_coverage, band).scan,
        [valid_utf8_col(text)],
        _MATCHES_SCHEMA,
    )
    return scanned_df.withColumns(
        {
            "licenses": sort_array(array_distinct("matches.license")),
            "coverage": coalesce(array_max("matches.coverage"), lit(0.0)),
        }
    )


class LicenseIndex:
    """An inverted index mapping each fingerprint to the templates and positions where it occurs."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ) -> None:
        self._licenses = [template.license for template in templates]
        self._min_coverage = min_coverage
        self._band = band
        words, hashes = _tokenize_and_hash(
            TextBuffer(pa.array([template.text for template in templates], pa.string()))
        )
        if not len(templates) or words.counts.min() < GRAM:
            raise ValueError(f"there must be templates, each of at least {GRAM} words")
        self._patterns = np.split(hashes, words.offsets[1:-1])
        required_words, required_hashes = _tokenize_and_hash(
            TextBuffer(pa.array([template.required for template in templates]))
        )
        self._required = [
            set(part.tolist())
            for part in np.split(required_hashes, required_words.offsets[1:-1])
        ]

        ngrams, ngram_starts = words.ngrams(hashes, GRAM)
        template_ngrams = np.split(
            ngrams, np.searchsorted(ngram_starts, words.offsets[1:-1])
        )
        positions = [winnow(part, WINDOW) for part in template_ngrams]
        self._fingerprints = HashIndex(
            np.concatenate(
                [part[indices] for part, indices in zip(template_ngrams, positions)]
            )
        )
        self._places = np.concatenate(positions)
        self._templates = np.repeat(
            np.arange(len(templates)), [len(indices) for indices in positions]
        )
        self._needed = np.array(
            [MIN_VOTE_FRACTION * len(indices) for indices in positions]
        )

    def scan(self, strings: pa.Array) -> Columns:
        texts = TextBuffer(strings)
        words, hashes = _tokenize_and_hash(texts)
        matches = [[] for _ in range(len(texts))]
        for text_idx, candidates in groupby(
            self._candidates(words, hashes), itemgetter(0)
        ):
            word_slice = slice(*words.offsets[text_idx : text_idx + 2])
            alignments = [
                self._aligned(template_idx, hashes[word_slice], offset)
                for _, template_idx, offset in candidates
            ]
            start, end = texts.offsets[text_idx : text_idx + 2]
            char_offsets = start + np.flatnonzero(texts.data[start:end] & 0xC0 != 0x80)
            for match in _remove_overlaps(
                list(filter(None, alignments)), words.counts[text_idx]
            ):
                byte_span = (
                    words.starts[word_slice][match.first_word],
                    words.ends[word_slice][match.last_word],
                )
                license_id = self._licenses[match.template]
                matches[text_idx].append(
                    (license_id, match.coverage, *char_offsets.searchsorted(byte_span))
                )
        return {"matches": matches}

    def _candidates(
        self, words: Spans, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return each (text index, template index, word offset) with enough hits within the band."""
        ngrams, ngram_starts = words.ngrams(hashes, GRAM)
        hits, postings = self._fingerprints.matches(ngrams)
        text_indices = words.owners[ngram_starts[hits]]
        templates = self._templates[postings]
        offsets = (
            ngram_starts[hits] - words.offsets[text_indices] - self._places[postings]
        )
        vote_keys = ((text_indices * len(self._patterns) + templates) << 32) + offsets
        order = np.argsort(vote_keys)
        sorted_keys = vote_keys[order]
        unique_indices = order[run_offsets(sorted_keys)[:-1]]
        band_start, band_end = sorted_keys.searchsorted(
            vote_keys[unique_indices] + [[-self._band], [self._band + 1]]
        )
        selected = unique_indices[
            band_end - band_start >= self._needed[templates[unique_indices]]
        ]
        return zip(
            text_indices[selected].tolist(),
            templates[selected].tolist(),
            offsets[selected].tolist(),
        )

    def _aligned(
        self, template_idx: int, hashes: np.ndarray, offset: int
    ) -> _Match | None:
        pattern = self._patterns[template_idx]
        start = offset - self._band
        positions = np.arange(start, offset + len(pattern) + self._band)
        window = hashes.take(positions, mode="clip") * (
            (positions >= 0) & (positions < len(hashes))
        )
        score, pairs = align(pattern, window)
        coverage = len(pairs) / len(pattern)
        if coverage < self._min_coverage or self._required[template_idx] - {
            int(pattern[i]) for i, _ in pairs
        }:
            return None
        return _Match(
            score, coverage, template_idx, start + pairs[0][1], start + pairs[-1][1]
        )


def _tokenize_and_hash(texts: TextBuffer) -> tuple[Spans, np.ndarray]:
    words = texts.runs(texts.having(ALPHANUMERIC))
    return words, words.hashes(texts.lowered())


def _remove_overlaps(matches: list[_Match], num_words: int) -> list[_Match]:
    is_covered = np.zeros(num_words, bool)
    selected = []
    for match in sorted(
        matches, key=lambda match: (-match.score, -match.coverage, match.template)
    ):
        span = is_covered[match.first_word : match.last_word + 1]
        if not span.any():
            span[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
