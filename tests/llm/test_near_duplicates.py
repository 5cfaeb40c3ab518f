from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dimkeeper.llm import execution, near_duplicates, queries, setsketch
from dimkeeper.llm.arrays import mix64, counts_to_offsets
from dimkeeper.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from dimkeeper.llm.similarity import Similarity
from tests.helpers import bag, run_sql
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    apply_random_edits,
    find_connected_components,
    generate_words,
    split_words,
)


def sketches(*sets: range) -> np.ndarray:
    return setsketch.sketch(
        mix64(np.concatenate(sets)), counts_to_offsets(list(map(len, sets))), 128
    )


def test_sketch_is_batch_independent_and_merge_matches_union():
    small, large, union, empty = sketches(
        range(3), range(2, 5_000), range(5_000), range(0)
    )
    assert (setsketch.merge(small, large) == union).all() and (
        setsketch.merge(small, empty) == small
    ).all()
    assert (sketches(range(3))[0] == small).all()


@pytest.mark.parametrize(
    ("size", "other_size", "common"),
    [(90, 90, 80), (500, 100, 100), (9, 9, 0), (5, 5, 5)],
)
def test_jaccard_estimate_is_accurate_and_unbiased(size, other_size, common):
    starts = range(0, 200_000, 1_000)
    first = sketches(*[range(start, start + size) for start in starts])
    second = sketches(
        *[
            range(start + size - common, start + size - common + other_size)
            for start in starts
        ]
    )
    estimates = setsketch.estimate_jaccard(
        first, second, np.full(200, size), np.full(200, other_size)
    )
    assert estimates.mean() == pytest.approx(
        common / (size + other_size - common), abs=0.01
    )
    assert estimates.std() < 0.045


def reference_duplicate_groups(texts: list[str], shingle_size: int) -> list[tuple]:
    shingles = []
    for text in texts:
        words = split_words(text.encode().lower().decode())
        shingles.append(
            {
                tuple(words[pos : pos + shingle_size])
                for pos in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    pairs = combinations(enumerate(shingles), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    return [
        (n, len(shingles[n]), min_id, n == min_id)
        for n, min_id in find_connected_components(range(len(shingles)), edges).items()
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs in each round of comparisons."""
    pair_counts = []
    original_links = near_duplicates._SimilaritySearch._links

    def links_spy(search, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_links(search, pairs)

    monkeypatch.setattr(near_duplicates._SimilaritySearch, "_links", links_spy)
    return pair_counts


def test_duplicate_groups_match_brute_force_comparison(frame, monkeypatch, settings):
    monkeypatch.setattr(near_duplicates, "HAND", 20)
    monkeypatch.setattr(near_duplicates, "SHINGLE_COUNTERS", (256, 4))
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)
    base = generate_words(rng, 120)
    long_doc = generate_words(rng, 400)
    numbered_words = [f"w{n}" for n in range(13)]
    variants = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(150)]
    edited_variants = [apply_random_edits(rng, words, 2) for words in variants[:60]]
    sliding_windows = [long_doc[pos : pos + 100] for pos in range(0, 300, 8)]
    at_threshold = [numbered_words, numbered_words[:11], numbered_words[3:]]
    texts = [
        " ".join(words)
        for words in (*variants, *edited_variants, *sliding_windows, *at_threshold)
    ]
    texts += ["Two Words", "two\twords ", "words two", "É", "é", "", " "]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        frame(DOCS_SCHEMA, *enumerate(texts)), Similarity(words=4)
    )
    assert bag(result_df) == bag(reference_duplicate_groups(texts, 4))


def test_comparisons_are_bounded_for_large_clusters_near_misses_and_shared_passages(
    frame, compared
):
    rng = random.Random(1)
    base = generate_words(rng, 200)
    passage = generate_words(rng, 100)
    variants = [apply_random_edits(rng, base, 1) for _ in range(1_000)]
    shared_passage_docs = [
        passage + apply_random_edits(rng, generate_words(rng, 25), 25)
        for _ in range(500)
    ]
    # Five widely spaced edits are one more than the threshold allows. Each near miss shares one edit with another.
    near_misses = [
        [
            f"e{n // 2 if pos == 20 else n}" if pos % 40 == 20 else word
            for pos, word in enumerate(base)
        ]
        for n in range(500)
    ]
    texts = map(
        " ".join, [*variants, *shared_passage_docs, *near_misses, *[base] * 1_000]
    )
    result_df = find_near_duplicates(frame(DOCS_SCHEMA, *enumerate(texts)))
    expected = [
        *[0] * 2_000,
        *range(1_000, 1_500),
        *[n // 2 * 2 for n in range(1_500, 2_000)],
    ]
    assert bag(result_df.select("component_id")) == bag(zip(expected))
    assert sum(compared) < 10 * 2_000


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    long_doc = generate_words(random.Random(2), 300_000)
    rows = [
        *EDGE_CASE_ROWS,
        (None, "ONE"),
        (70, " ".join(long_doc)),
        (71, " ".join(long_doc[9:])),
        (72, " ".join(long_doc[:200_000])),
    ]
    docs_df = frame(DOCS_SCHEMA, *rows).withColumns(
        dict.fromkeys(["id", "kept", "size", "working", "a.b"], lit("mine"))
    )
    retained_rows = [(n, n, True) for n in (*range(7), 50, 50, 50, 70, 72, None, None)]
    result_df = find_near_duplicates(docs_df).drop("n_shingles")
    assert bag(result_df) == bag([*retained_rows, (None, 50, False), (71, 70, False)])
    assert bag(drop_near_duplicates(docs_df)) == bag(
        docs_df.filter("NOT (doc_id <=> 71 OR text <=> 'ONE')").distinct()
    )


def test_empty_input_returns_no_rows(frame):
    assert find_near_duplicates(frame(DOCS_SCHEMA)).collect() == []


def test_job_schema_and_rows_match_reference_sql(spark, sample_dir):
    result_df = queries.minhash_near_dedup(spark, sample_dir)
    expected_dtypes, expected_rows = run_sql(sample_dir, queries.NEAR_COPY_GROUPS_SQL)
    assert (result_df.dtypes, bag(result_df)) == (expected_dtypes, bag(expected_rows))
