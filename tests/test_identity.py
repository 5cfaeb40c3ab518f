from __future__ import annotations

import random

from pyspark.sql.functions import col

from dimkeeper.operators.identity import cluster_keys
from tests.helpers import bag


def reference_clusters(pairs: list[tuple]) -> list[tuple]:
    cluster_by_key = {key: {key} for key, _ in pairs if key is not None}
    first_key_by_value = {}
    for key, value in pairs:
        if key is not None and value is not None:
            merged = (
                cluster_by_key[key]
                | cluster_by_key[first_key_by_value.setdefault(value, key)]
            )
            cluster_by_key.update(dict.fromkeys(merged, merged))
    return [
        (key, min(cluster), len(cluster)) for key, cluster in cluster_by_key.items()
    ]


def test_clusters_match_reference_for_chain_star_and_random_graphs(frame, scratch):
    rng = random.Random(1)
    keys = [str(number) for number in rng.sample(range(10_000), 900)]
    chain_edges = [
        (key, f"link {i + offset}")
        for i, key in enumerate(keys[:300])
        for offset in (0, 1)
    ]
    star_edges = [(key, "shared by a third") for key in keys[300:600]]
    random_edges = [
        (rng.choice(keys[600:]), f"knot {rng.randrange(250)}") for _ in range(400)
    ]
    pairs = [
        *chain_edges,
        *star_edges,
        *random_edges,
        (None, "link 1"),
        (None, "knot 1"),
        ("alone", None),
        ("", None),
    ]

    clusters_df = cluster_keys(
        frame("k string, v string", *pairs), "k", col("v"), scratch
    )
    assert bag(clusters_df) == bag(reference_clusters(pairs))


def test_keys_without_shared_values_form_singleton_clusters(frame, scratch):
    pairs = [("a", "1"), ("b", "2"), ("c", None)]
    clusters_df = cluster_keys(
        frame("k string, v string", *pairs), "k", col("v"), scratch
    )
    assert bag(clusters_df) == bag(reference_clusters(pairs))
