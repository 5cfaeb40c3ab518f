"""The documents around the licence notices are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimkeeper.llm import queries
from dimkeeper.llm.alignment import GAP, MATCH, MISMATCH, align, winnow
from dimkeeper.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from dimkeeper.llm.licenses import LicenseIndex, scan_licenses
from tests.helpers import bag, records
from tests.llm.corpus import DOCS_SCHEMA, apply_random_edits, generate_words

SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=25)


def scanned(text: str) -> list[tuple]:
    return LicenseIndex(DEFAULT_TEMPLATES, 0.75, 12).scan(pa.array([text]))["matches"][
        0
    ]


@settings(deadline=None, database=None)
@given(SEQUENCES, st.integers(1, 5))
def test_fingerprints_include_minimum_hash_of_each_window(hashes, window):
    fingerprint_positions = winnow(np.array(hashes), window)
    for start in range(max(len(hashes) - window + 1, 1)):
        window_fingerprints = [
            hashes[pos]
            for pos in fingerprint_positions
            if start <= pos < start + window
        ]
        assert min(window_fingerprints) == min(hashes[start : start + window])


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_matches_naive_dynamic_programming(first, second):
    pattern, target = sorted([first, second], key=len)
    scores = {}
    for i, word in enumerate(pattern):
        for j in range(i, i + len(target) - len(pattern) + 1):
            diagonal = scores.get((i - 1, j - 1), 0) + (
                MATCH if word == target[j] else MISMATCH
            )
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) + GAP,
                scores.get((i, j - 1), 0) + GAP,
            )
    score, pairs = align(np.array(pattern), np.array(target))
    assert score == max(scores.values()) <= MATCH * len(pairs)
    assert all(pattern[i] == target[j] for i, j in pairs)


@pytest.mark.parametrize(
    "template", DEFAULT_TEMPLATES, ids=lambda template: template.license
)
def test_each_template_matches_uniquely_with_correct_span(template):
    text = f"Größe 😀 “{template.text.upper()}” ende"
    [(name, coverage, start, end)] = scanned(text)
    assert (name, coverage, text[start:end]) == (
        template.license,
        1.0,
        template.text.upper().rstrip("./"),
    )


def test_modified_notice_matches_with_partial_coverage():
    words = apply_random_edits(random.Random(0), DEFAULT_TEMPLATES[0].text.split(), 8)
    [(name, coverage, _, _)] = scanned(
        " ".join([*words[:30], "by", "the", "made", "up", "firm", *words[33:]])
    )
    assert name == "MIT" and 0.8 < coverage < 0.9
    assert (
        scanned(" ".join(words[:40]))
        == scanned("Released under the Homemade License")
        == []
    )


def test_custom_templates_are_validated_and_match_at_both_ends_of_long_text(frame):
    notice = "house rules apply here"
    text = " ".join(
        [notice, *generate_words(random.Random(0), 300_000), notice, notice]
    )
    [row] = scan_licenses(
        frame(DOCS_SCHEMA, (1, text)), [LicenseTemplate("House", notice)]
    ).collect()
    assert row.licenses == ["House"]
    assert [text[match.start : match.end] for match in row.matches] == [notice] * 3
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(frame(DOCS_SCHEMA), [LicenseTemplate("Short", "two words")])


def test_job_detects_exactly_the_expected_licenses(spark, sample_dir):
    notices = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "MIT": "the mit license",
    }
    expected = [
        (
            row["doc_id"],
            [name for name, notice in notices.items() if notice in row["text"].lower()],
        )
        for row in records(sample_dir, "documents")
    ]
    assert bag(
        queries.license_scan(spark, sample_dir).select("doc_id", "licenses")
    ) == bag(expected)
