from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dimkeeper.llm import queries
from dimkeeper.llm.mixing import DataMixture, cyclic_weights, round_pairwise
from tests.helpers import bag, records
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, split_words

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def reference_target_sizes(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        scale = Fraction(
            sizes.total() - sum(capped.values()),
            sum(weights[s] for s in sizes.keys() - capped),
        )
        if not (
            newly_capped := {
                s: 3 * sizes[s]
                for s in sizes.keys() - capped
                if scale * weights[s] > 3 * sizes[s]
            }
        ):
            return {
                source: float(capped.get(source, scale * weights[source]))
                for source in sizes
            }
        capped |= newly_capped


def check_plan(plan: list, docs: list[tuple]) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    rows_by_id = {row.doc_id: row for row in plan}
    assert len(plan) == len(docs)
    for doc_id, text, source in docs:
        assert rows_by_id[doc_id].size == len(split_words(text))
        sizes[source] += rows_by_id[doc_id].size
        rows_by_source[source].append(rows_by_id[doc_id])
    for source, target in reference_target_sizes(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 0.001
        )


def test_pairwise_rounding_preserves_sums_and_inclusion_probabilities():
    capacity = np.array([9_000, 1_000, 4_000, 2_000, 5_000])
    probabilities = [0.2, 0.9, 0.5, 0.3, 0.7]
    trials = 20_000
    mass = (capacity * probabilities).astype(int)
    offsets = np.arange(trials + 1) * 5
    rounded = round_pairwise(
        np.tile(mass, trials), np.tile(capacity, trials), np.arange(5 * trials), offsets
    ).reshape(-1, 5)
    assert (rounded.sum(axis=1) == mass.sum()).all()
    assert ((rounded > 0) & (rounded < capacity)).sum(axis=1).max() == 1
    assert (rounded / capacity).mean(axis=0) == pytest.approx(probabilities, abs=0.012)


def test_deep_tree_meets_capped_targets_regardless_of_partitioning(frame):
    rng = random.Random(0)
    counts = {"a": 3, "B": 900, "é": 100, "😀": 40, "￮": 200, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        *[(n, "w " * rng.randrange(60), source) for n, source in enumerate(sources)],
        (-1, None, "wordless"),
    ]
    docs_df = frame(DOCS_WITH_SOURCE_SCHEMA, *rows)
    mixture, repartitioned_mixture = (
        DataMixture(df, cyclic_weights(df, [5, 2, 1]), fan_in=12)
        for df in (docs_df, docs_df.repartition(5))
    )
    plan = mixture.plan().collect()
    check_plan(plan, rows)
    assert bag(repartitioned_mixture.plan()) == bag(plan)
    copies = {row.doc_id: row.copies for row in plan}
    assert bag(mixture.documents()) == bag(
        [row for row in rows for _ in range(copies[row[0]])]
    )


def test_handles_edge_case_rows_unlisted_sources_and_column_name_collisions(frame):
    rows = [
        *[(*row, None) for row in EDGE_CASE_ROWS],
        (80, "long " * 400_000, "unlisted"),
    ]
    docs_df = frame(DOCS_WITH_SOURCE_SCHEMA, *rows).withColumns(
        dict.fromkeys(["key", "row", "copies", "size", "a.b"], lit("mine"))
    )
    mixture = DataMixture(
        docs_df,
        frame(
            "source string, weight double",
            (None, 1.0),
            ("absent", 9.0),
            ("unlisted", None),
        ),
    )
    expected = [
        (doc_id, 3 if split_words(text) and source is None else 0)
        for doc_id, text, source in rows
    ]
    assert bag(mixture.plan().select("doc_id", "copies")) == bag(expected)
    assert bag(mixture.documents()) == bag(
        [(*row, *["mine"] * 5) for row in rows[:-1] if split_words(row[1])] * 3
    )


def test_empty_input_returns_no_rows(frame):
    docs_df = frame(DOCS_WITH_SOURCE_SCHEMA)
    assert DataMixture(docs_df, cyclic_weights(docs_df, [1])).plan().collect() == []


def test_job_samples_each_source_close_to_target_size(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"], row["source"])
        for row in records(sample_dir, "documents")
    ]
    check_plan(queries.source_mix(spark, sample_dir).collect(), docs)
