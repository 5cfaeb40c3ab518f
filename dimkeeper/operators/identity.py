"""Identity resolution: cluster business keys that share an attribute value, directly or transitively."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, when

from dimkeeper.functions.columns import ascii_lower, quoted_col
from dimkeeper.operators.components import connected_components, with_component_root
from dimkeeper.operators.salting import salted_join
from dimkeeper.sources.scratch import Scratch


def normalize_email(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters; return null if it has no ``@``."""
    return when(email.contains("@"), trim(ascii_lower(email)))


def cluster_keys(
    df: DataFrame, key_col: str, match_value: Column, scratch: Scratch
) -> DataFrame:
    """Return each distinct non-null key with its ``cluster_id`` (the minimum key) and ``cluster_size``.

    Keys that share a value are linked to their minimum rather than pairwise, so even a value shared
    by a third of all keys produces only one edge per key.
    """
    pairs = df.select(
        quoted_col(key_col).alias("node"), match_value.alias("value")
    ).dropna(subset=["node"])
    pairs = scratch.keep(pairs.distinct())
    non_null_pairs = pairs.dropna()
    min_key_per_value = (
        non_null_pairs.groupBy("value")
        .agg(F.min("node").alias("other"), count("*").alias("nodes"))
        .filter(col("nodes") > 1)
    )
    edges = salted_join(
        non_null_pairs,
        scratch.keep(min_key_per_value),
        ["value"],
        "inner",
        spread_by=["node"],
    ).drop("value")

    roots = connected_components(edges, scratch)
    members = scratch.keep(with_component_root(pairs.select("node").distinct(), roots))
    clusters = members.groupBy("root").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return salted_join(members, clusters, ["root"], "inner", spread_by=["node"]).select(
        col("node").alias(key_col), "cluster_id", "cluster_size"
    )
