"""Near-duplicate vector detection using random-hyperplane LSH (Charikar, 2002).

Identical vectors are deduplicated into one node. In each hash table, a node is bucketed by the signs
of its random projections. Cosine similarities within a bucket are computed exactly by matrix
multiplication. Large buckets are split into blocks, and each pair of blocks forms a tile that can be
processed independently. A tile emits only a link count and a spanning edge per vector, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from dimkeeper.functions.columns import quoted_col
from dimkeeper.llm.arrays import from_lists, mix64, reduce_lists, to_lists
from dimkeeper.llm.execution import (
    Columns,
    broadcast_if_small,
    map_groups,
    with_arrow_columns,
)
from dimkeeper.operators.components import connected_components, with_component_min
from dimkeeper.operators.keyed import null_safe_join, lookup
from dimkeeper.sources.scratch import Scratch

_COSINE_BATCH_SIZE = 1 << 20
_HASH_BATCH_SIZE = 1024


@dataclass(frozen=True)
class HyperplaneLSH:
    tables: int
    bits: int
    seed: int

    @classmethod
    def for_search(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> HyperplaneLSH:
        """Choose enough bits to make unrelated vectors rarely collide, and enough tables to meet ``miss_rate``."""
        # Random hyperplane signs are not independent, so use 25% more bits than the vector count needs.
        num_bits = max(math.ceil(1.25 * num_vectors.bit_length()), 16)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), num_bits, seed
        )

    def buckets(self, vectors: pa.ListArray, groups: pa.Array) -> np.ndarray:
        """Return a bucket id per vector and table, hashed from the group, dimension, table index and sign bits."""
        values, offsets = from_lists(vectors)
        dims = np.diff(offsets)
        signatures = np.zeros((len(vectors), self.tables), np.int64)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            planes = np.random.default_rng(self.seed).standard_normal(
                (dim, self.tables * self.bits)
            )
            signs = _to_scaled_matrix(values, offsets[rows], dim) @ planes > 0
            signatures[rows] = signs.reshape(len(rows), self.tables, self.bits) @ (
                1 << np.arange(self.bits)
            )
        namespaces = mix64(mix64(groups.to_numpy()) + dims.view(np.uint64))[:, None]
        return mix64(
            mix64(namespaces + np.arange(self.tables, dtype=np.uint64))
            + signatures.view(np.uint64)
        )

    def list_buckets(self, vectors: pa.ListArray, groups: pa.Array) -> Columns:
        buckets = self.buckets(vectors, groups).view(np.int64)
        return {
            "buckets": to_lists(
                buckets.ravel(), np.arange(len(buckets) + 1) * self.tables
            )
        }


def find_similar_vectors(
    df: DataFrame,
    *,
    threshold: float = 0.98,
    within: str | None = None,
    miss_rate: float = 1e-6,
    block: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold`` and
    they have the same value in the ``within`` column. ``miss_rate`` is the false negative rate for
    pairs exactly at the threshold; it is lower for more similar pairs. ``component_id`` is the
    minimum id in the row's connected component, and ``kept`` is true for rows with that id. Counting
    links is quadratic in the size of a near-duplicate cluster, but is distributed across tasks.
    Exact duplicates add no comparisons.

    A row has no links if its ``within`` value is null, or if its vector is null, empty, all zeros or
    has a null or non-finite element. Vectors of different dimensions are not compared. Duplicate
    rows count as separate vectors, and ``component_id`` is null only if every id in the component is
    null. Empty input returns no rows, and other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    group = lit(0) if within is None else quoted_col(within)
    df = df.select(
        quoted_col(id_column).alias("id"),
        group.alias("group"),
        quoted_col(vector_column).alias("vector"),
    )
    digest_parts = [
        xxhash64(lit(part), "group", "vector").alias(part) for part in ("high", "low")
    ]
    is_valid = col("group").isNotNull() & _is_valid_vector(col("vector"))
    df = df.withColumn("digest", when(is_valid, struct(*digest_parts)))

    with Scratch(df.sparkSession) as scratch:
        nodes_df = scratch.keep(
            df.filter(is_valid)
            .groupBy("digest", xxhash64("group").alias("group"), "vector")
            .agg(F.min("id").alias("least_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        planes = HyperplaneLSH.for_search(nodes_df.count(), threshold, miss_rate, seed)
        tiles_df = _assign_tiles(nodes_df, planes, block, scratch)
        compare = partial(_compare_tiles, planes, threshold)
        schema = "node long, other long, links long"
        edges_df = scratch.keep(
            map_groups(
                tiles_df, ["bucket", "low", "high"], ["is_high"], compare, schema
            )
        )

        components_df = connected_components(edges_df.select("node", "other"), scratch)
        labelled_df = with_component_min(
            nodes_df.select("node", "digest", "copies", "least_id"),
            components_df,
            "least_id",
        )
        link_counts_df = labelled_df.join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        component_id = coalesce("least_id", "id")
        result_df = lookup(
            df.select("id", "digest"), link_counts_df, ["digest"]
        ).select(
            col("id").alias(id_column),
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
        return Scratch.for_session(df.sparkSession).keep(result_df)


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (size(array_compact(vector)) == size(vector))
    )


def _assign_tiles(
    nodes_df: DataFrame, planes: HyperplaneLSH, block: int, scratch: Scratch
) -> DataFrame:
    """Replicate each node in a multi-node bucket to every tile ``(bucket, low, high)`` that includes its block."""
    hashed_df = with_arrow_columns(
        nodes_df, planes.list_buckets, ["vector", "group"], "buckets array<long>"
    )
    hashed_df = scratch.keep(hashed_df.select("node", "buckets"))
    members_df = hashed_df.select(
        "node", posexplode("buckets").alias("table", "bucket")
    )
    shared_buckets_df = scratch.keep(
        members_df.groupBy("bucket").count().filter("count > 1")
    )
    num_blocks = ceil(col("count") / block)
    block_id = pmod(xxhash64("node"), num_blocks)
    return (
        null_safe_join(
            members_df, broadcast_if_small(shared_buckets_df), ["bucket"], "inner"
        )
        .join(nodes_df.select("node", "group", "vector", "copies"), "node")
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least(block_id, "partner"), "high": greatest(block_id, "partner")}
        )
        .withColumn("is_high", block_id > col("partner"))
        .drop("count", "partner")
    )


def _compare_tiles(
    planes: HyperplaneLSH, threshold: float, batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    nodes, copies, table_ids = (
        batch[name].to_numpy() for name in ("node", "copies", "table")
    )
    buckets = np.empty((planes.tables, len(batch)), np.uint64)
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for pairs in _find_similar_pairs(batch, tiles, threshold):
        # Count each pair only in the first hash table where it collides. Rehashing its vectors here is
        # cheaper than shuffling every vector's buckets to each of its tiles.
        paired_rows = np.flatnonzero(np.bincount(pairs.ravel()))
        for start in range(0, len(paired_rows), _HASH_BATCH_SIZE):
            rows = paired_rows[start : start + _HASH_BATCH_SIZE]
            buckets[:, rows] = planes.buckets(
                batch["vector"].take(rows), batch["group"].take(rows)
            ).T
        for table_id, bucket_ids in enumerate(
            buckets[: table_ids[pairs[0]].max(initial=0)]
        ):
            pairs = pairs[
                :,
                (bucket_ids[pairs[0]] != bucket_ids[pairs[1]])
                | (table_ids[pairs[0]] <= table_id),
            ]
        np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
        roots = _union_components(roots, pairs)
    has_links = link_counts > 0
    yield pa.record_batch(
        {
            "node": nodes[has_links],
            "other": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _find_similar_pairs(
    batch: pa.RecordBatch, tiles: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield each tile's row pairs with cosine similarity of at least ``threshold``, batching tiles by shape."""
    values, offsets = from_lists(batch["vector"])
    starts = tiles[:-1]
    is_diagonal = (batch["low"].to_numpy() == batch["high"].to_numpy())[starts]
    high_counts = reduce_lists(batch["is_high"].to_numpy(zero_copy_only=False), tiles)
    low_counts = np.diff(tiles) - high_counts
    shapes = np.column_stack(
        [
            low_counts,
            np.where(is_diagonal, low_counts, high_counts),
            np.diff(offsets)[starts],
        ]
    )
    for height, width, dim in np.unique(shapes[shapes.all(axis=1)], axis=0).tolist():
        same_shape_tiles = np.flatnonzero((shapes == (height, width, dim)).all(axis=1))
        chunk_size = max(_COSINE_BATCH_SIZE // (height * width), 1)
        for chunk in np.split(
            same_shape_tiles, range(chunk_size, len(same_shape_tiles), chunk_size)
        ):
            left = starts[chunk, None] + np.arange(height)
            right = tiles[chunk + 1, None] - width + np.arange(width)
            left_vecs = _to_scaled_matrix(values, offsets[left], dim)
            right_vecs = _to_scaled_matrix(values, offsets[right], dim)
            norms = (
                np.linalg.norm(left_vecs, axis=2)[:, :, None]
                * np.linalg.norm(right_vecs, axis=2)[:, None, :]
            )
            is_similar = (left_vecs @ right_vecs.mT / norms >= threshold) & (
                left[:, :, None] < right[:, None, :]
            )
            tile_idx, left_idx, right_idx = np.nonzero(is_similar)
            yield np.stack([left[tile_idx, left_idx], right[tile_idx, right_idx]])


def _to_scaled_matrix(values: np.ndarray, starts: np.ndarray, dim: int) -> np.ndarray:
    """Return the vectors at ``starts`` as doubles, each scaled by a power of two to avoid overflow when squared."""
    vectors = values[starts[..., None] + np.arange(dim)].astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each row's root after merging ``pairs``, using union by minimum root and path compression."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
