from __future__ import annotations

from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from dimkeeper.llm import queries
from dimkeeper.llm.embedding_duplicates import find_similar_vectors
from tests.helpers import bag, run_sql
from tests.llm.corpus import find_connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors() -> np.ndarray:
    """Generate a cluster with cosine similarities near 0.98, a random walk, exact duplicates and unrelated vectors."""
    rng = np.random.default_rng(0)
    cluster = np.ones(32) + 0.16 * rng.standard_normal((150, 32))
    random_walk = rng.standard_normal(32) + np.cumsum(
        0.1 * rng.standard_normal((60, 32)), axis=0
    )
    duplicates = cluster[:1].repeat(40, axis=0)
    unrelated = rng.standard_normal((100, 32))
    return np.vstack([cluster, random_walk, duplicates, unrelated]).astype(np.float32)


def test_tiled_buckets_match_brute_force_cosine_similarity(frame):
    vectors = generate_clustered_vectors().astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = frame(
        VECTORS_SCHEMA,
        *[(n, vector, None) for n, vector in enumerate(vectors.tolist())],
    )
    assert bag(find_similar_vectors(vectors_df, block=16)) == bag(
        [
            (n, adjacency[n].sum() - 1, component_ids[n], n == component_ids[n])
            for n in component_ids
        ]
    )


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(frame):
    unit = [1.0, 0, 0, 0]
    invalid = [None, [], [0.0] * 4, [1.0, None, 0, 0], [nan, 1, 0, 0], [-inf, 1, 0, 0]]
    unmatched = [
        *[(vector, 1) for vector in invalid * 2],
        (unit, None),
        (unit, None),
        (unit, 2),
        (unit[:3], 1),
    ]
    unmatched.append(([48.999, -9, -3, -3], 1))
    matched = [
        (100, unit, 1),
        (100, unit, 1),
        (None, [2.0**1000, 0, 0, 0], 1),
        (102, [49.0, 9, 3, 3], 1),
    ]
    vectors_df = frame(
        VECTORS_SCHEMA, *[(n, *row) for n, row in enumerate(unmatched)], *matched
    )
    result_df = find_similar_vectors(
        vectors_df.withColumns(dict.fromkeys(["id", "group", "kept"], lit(0))),
        within="label",
    )
    expected = [(n, 0, n, True) for n in range(len(unmatched))] + [
        (n, 3, 100, n == 100) for n, _, _ in matched
    ]
    assert bag(result_df) == bag(expected)


def test_empty_input_returns_no_rows(frame):
    assert find_similar_vectors(frame(VECTORS_SCHEMA)).collect() == []


def test_job_schema_and_rows_match_reference_sql(spark, tmp_path):
    vectors = generate_clustered_vectors()
    ids = np.arange(len(vectors))
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": list(vectors), "label": ids % 2}),
        tmp_path / "embeddings.parquet",
    )
    result_df = queries.embedding_near_dedup(spark, str(tmp_path))
    expected_dtypes, expected_rows = run_sql(
        str(tmp_path), queries.SIMILAR_VECTOR_GROUPS_SQL
    )
    assert (result_df.dtypes, bag(result_df)) == (expected_dtypes, bag(expected_rows))
