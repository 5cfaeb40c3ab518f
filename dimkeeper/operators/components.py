"""Connected components by local contraction.

Each iteration merges every node into the lowest-hash node within two hops (Łącki, Mirrokni
and Włodarczyk, "Connected components at scale via local contractions", 2018). A star or a clique
contracts in one iteration and a chain loses two thirds of its nodes, so any graph converges in a
logarithmic number of iterations, each over less data than the last. Every step is a partial aggregate
or a join with one entry per node, so even a node with a third of all edges does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from dimkeeper.operators.keyed import lookup
from dimkeeper.sources.scratch import Scratch

EDGES_PER_FILE = 500_000


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges ``(node, other)``, return each connected ``node`` with its component's ``root``."""
    edges = scratch.keep(_deduplicate_edges(edges))
    iterations = []
    while edge_count := edges.count():
        sized_scratch = scratch.sized_for(edge_count, EDGES_PER_FILE)
        parents = sized_scratch.keep(_min_within_two_hops(edges, seed=len(iterations)))
        iterations.append((parents, sized_scratch))
        contracted = with_component_root(
            with_component_root(edges, parents, "node", into="node"),
            parents,
            "other",
            into="other",
        )
        edges = sized_scratch.keep(_deduplicate_edges(contracted))

    roots = iterations.pop()[0] if iterations else edges.toDF("node", "root")
    for parents, sized_scratch in reversed(iterations):
        roots = sized_scratch.keep(with_component_root(parents, roots, "root"))
    return roots


def with_component_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", into: str = "root"
) -> DataFrame:
    """Set ``into`` to the root of the node in ``node_col``; a node not in ``roots`` is its own root."""
    joined = lookup(df, roots.toDF(node_col, "__root"), [node_col])
    return joined.withColumn(into, coalesce("__root", node_col)).drop("__root")


def with_component_min(nodes: DataFrame, roots: DataFrame, value_col: str) -> DataFrame:
    """Replace ``value_col`` with its minimum per component. ``nodes`` must have one row per ``node``."""
    node_values = lookup(roots, nodes.select("node", value_col), ["node"])
    component_mins = node_values.groupBy("root").agg(F.min(value_col).alias("__least"))
    joined = lookup(
        nodes, lookup(roots, component_mins, ["root"]).drop("root"), ["node"]
    )
    return joined.withColumn(value_col, coalesce("__least", value_col)).drop("__least")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _min_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    def select_min_root(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node").agg(
            min_by("root", hash_node("root")).alias("root")
        )

    directed_edges = edges.union(edges.select("other", "node"))
    min_endpoint = when(hash_node("node") < hash_node("other"), col("node")).otherwise(
        col("other")
    )
    one_hop_roots = select_min_root(directed_edges.withColumn("root", min_endpoint))
    return select_min_root(
        lookup(directed_edges, one_hop_roots.toDF("other", "root"), ["other"])
    )
