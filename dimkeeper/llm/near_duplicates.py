"""Near-duplicate detection using MinHash over SetSketch registers.

1. Sketch every text in a single pass. Texts with identical shingle sets collapse into one node.
2. Group nodes that match on a band of registers into an LSH bucket. Each node is compared with one
   pivot per bucket, which connects a near-duplicate cluster of any size in linear time.
3. Compare bucket members that are still in different components with each other, so that no edge
   that would merge two components is missed.
4. If a bucket has many such members, e.g. because many texts quote the same passage, first regroup
   its members by their rarest shingles (prefix filtering; Xiao et al., 2008). This step is exact,
   and shingles common to all members generate no candidate pairs.

Each comparison estimates similarity from the two sketches and, unless that rules the pair out,
verifies it on the full shingle sets. Intermediate results are materialised in the shared scratch directory.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from dimkeeper.functions.columns import quoted_col, columns
from dimkeeper.llm.execution import (
    broadcast_if_small,
    aggregate_to_array,
    valid_utf8_col,
    with_arrow_columns,
)
from dimkeeper.llm.similarity import Similarity
from dimkeeper.operators.components import (
    connected_components,
    with_component_min,
    with_component_root,
)
from dimkeeper.operators.keyed import null_safe_join, lookup
from dimkeeper.sources.scratch import Scratch

# A bucket is considered large if more than this many members are outside its largest component.
LARGE_BUCKET_THRESHOLD = 16
# Approximate number of members per salt value when a bucket is split across tasks.
HAND = 2048
SHINGLES_PER_FILE = 4_000_000
SHINGLE_COUNTERS = (1 << 15, 64)

# ``reach`` is an upper bound on the shingle overlap of any pair that relies on this bucket to be found.
# If two ``regrouped`` members are similar, they are paired in another bucket.
_MEMBER_COLUMNS = ["bucket", "node", "root", "size", "reach", "regrouped"]
_ROW_KEY_COLUMNS = ["id", "text_hash"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if it
    equals the row's own id. Texts are never truncated. Null texts and texts with no words match
    nothing. Matching uses only the text, so duplicate rows get identical results. A null id is the
    minimum only if the component has no other id. Empty input gives empty output, and other
    columns are ignored.
    """
    return _cluster_documents(docs, similarity, id_column, text).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    row_struct = struct(*columns(docs.columns))
    rows = docs.select(
        quoted_col(id_column), xxhash64(quoted_col(text)), row_struct
    ).toDF(*_ROW_KEY_COLUMNS, "row")

    def join_on_row_key(keys_df: DataFrame, how: str) -> DataFrame:
        return null_safe_join(
            rows,
            broadcast_if_small(keys_df.select(*_ROW_KEY_COLUMNS)),
            _ROW_KEY_COLUMNS,
            how,
        )

    key_counts = (
        _cluster_documents(docs, similarity, id_column, text)
        .groupBy(*_ROW_KEY_COLUMNS, "kept")
        .count()
    )
    duplicate_keys = Scratch.for_session(docs.sparkSession).keep(
        key_counts.filter("NOT kept OR count > 1")
    )
    deduped_df = join_on_row_key(duplicate_keys, "left_anti")
    if not (exact_duplicate_keys := duplicate_keys.filter("kept")).isEmpty():
        deduped_df = deduped_df.union(
            join_on_row_key(exact_duplicate_keys, "left_semi").dropDuplicates(
                _ROW_KEY_COLUMNS
            )
        )
    return deduped_df.select("row.*")


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, id_column: str, text: str
) -> DataFrame:
    spark = docs.sparkSession
    rows = docs.select(
        quoted_col(id_column), xxhash64(quoted_col(text)), valid_utf8_col(text)
    ).toDF(*_ROW_KEY_COLUMNS, "text")
    with Scratch(spark) as scratch_dir:
        schema = "size long, digest binary, registers binary"
        sketches = scratch_dir.keep(
            with_arrow_columns(rows, similarity.sketch, ["text"], schema).drop("text")
        )
        total_size = (
            sketches.agg(F.sum(col("size") + similarity.registers)).first()[0] or 0
        )
        scratch = scratch_dir.sized_for(total_size, SHINGLES_PER_FILE)
        nodes = scratch.keep(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("id").alias("least_id"),
                F.min(struct(*_ROW_KEY_COLUMNS, "size", "registers")).alias("one"),
            )
            .select(
                monotonically_increasing_id().alias("node"),
                "digest",
                "least_id",
                "one.*",
            )
        )
        roots = _SimilaritySearch(rows, nodes, similarity, scratch).components()
        component_ids = with_component_min(
            nodes.select("node", "digest", "least_id"), roots, "least_id"
        )
        clustered_df = (
            lookup(sketches, component_ids, ["digest"])
            .select(
                *_ROW_KEY_COLUMNS,
                "size",
                coalesce("least_id", "id").alias("component_id"),
            )
            .withColumn("kept", expr("component_id <=> id"))
        )
        return (
            Scratch.for_session(spark)
            .sized_for(total_size, SHINGLES_PER_FILE)
            .keep(clustered_df)
        )


class _SimilaritySearch:
    """Find near-duplicate edges among ``nodes``. Only texts that share a bucket are re-read."""

    def __init__(
        self,
        rows: DataFrame,
        nodes: DataFrame,
        similarity: Similarity,
        scratch: Scratch,
    ) -> None:
        self.similarity = similarity
        self.scratch = scratch
        self.members = self._members(nodes)
        candidates = scratch.keep(
            nodes.join(self.members.select("node").distinct(), "node")
        )
        sketch_bytes = 2 * similarity.registers + 32
        self.sketches = broadcast_if_small(
            candidates.select("node", "registers", "size"), sketch_bytes
        )
        texts = null_safe_join(
            rows,
            broadcast_if_small(candidates.select(*_ROW_KEY_COLUMNS, "node")),
            _ROW_KEY_COLUMNS,
            "inner",
        )
        self.texts = scratch.keep(texts.select("node", "text").dropDuplicates(["node"]))

    def components(self) -> DataFrame:
        non_pivots = self.members.filter("node != pivot")
        edges = self._links(non_pivots.select("node", col("pivot").alias("other")))
        roots = connected_components(edges, self.scratch)

        members = with_component_root(non_pivots, roots).withColumns(
            {"reach": col("size"), "regrouped": lit(False)}
        )
        unresolved_df = self._without_crowds(self._contested(members))
        # ``distinct`` forces a shuffle, so verification is not coalesced into the few write tasks.
        cross_edges = self.scratch.keep(
            self._links(self._pairs_across_components(unresolved_df)).distinct()
        )
        return (
            roots
            if cross_edges.isEmpty()
            else connected_components(cross_edges.union(roots), self.scratch)
        )

    def _members(self, nodes: DataFrame) -> DataFrame:
        """Return the members of shared buckets. ``pivot`` is the member with the most collisions across all buckets."""
        buckets = explode(self.similarity.buckets(col("registers")))
        banded_df = nodes.select("node", "size", buckets.alias("bucket"))
        shared_buckets = self.scratch.keep(
            banded_df.groupBy("bucket").count().filter("count > 1")
        )
        members = null_safe_join(
            banded_df, broadcast_if_small(shared_buckets), ["bucket"], "inner"
        )
        collision_count = F.sum("count").over(Window.partitionBy("node"))
        members = self.scratch.keep(members.withColumn("met", collision_count))
        pivots = members.groupBy("bucket").agg(
            max_by("node", struct("met", "node")).alias("pivot")
        )
        return self.scratch.keep(
            lookup(members.select("bucket", "node", "size"), pivots, ["bucket"])
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate ``(node, other)`` pairs to verified near-duplicates."""
        sketches = _join_pair_endpoints(pairs.distinct(), self.sketches)
        input_columns = ["node_registers", "node_size", "other_registers", "other_size"]
        estimated_df = with_arrow_columns(
            sketches, self.similarity.estimate, input_columns, "plausible boolean"
        )
        texts = _join_pair_endpoints(
            estimated_df.filter("plausible").select("node", "other"), self.texts
        )
        verified_df = with_arrow_columns(
            texts, self.similarity.verify, ["node_text", "other_text"], "alike boolean"
        )
        return verified_df.filter("alike").select("node", "other")

    def _contested(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple components, with per-bucket statistics."""
        members = members.select(*_MEMBER_COLUMNS)
        bucket_stats = (
            members.groupBy("bucket", "root")
            .agg(count("*").alias("members"), F.min("size").alias("smallest"))
            .groupBy("bucket")
            .agg(
                max_by("root", struct("members", "root")).alias("main_root"),
                F.sum("members").alias("members"),
                (F.sum("members") - F.max("members")).alias("strays"),
                F.min("smallest").alias("smallest"),
            )
        )
        return self.scratch.keep(
            null_safe_join(
                members, bucket_stats.filter("strays > 0"), ["bucket"], "inner"
            )
        )

    def _without_crowds(self, members: DataFrame) -> DataFrame:
        """Replace the large buckets in ``members`` with buckets keyed by rare shingles."""
        is_large = col("strays") > LARGE_BUCKET_THRESHOLD
        if (large_buckets := members.filter(is_large)).isEmpty():
            return members
        nodes = broadcast_if_small(
            self.scratch.keep(large_buckets.select("node", "root", "size").distinct())
        )
        regrouped_flags = nodes.select("node", lit(True).alias("regrouped"))
        small_buckets = (
            members.filter(~is_large)
            .drop("regrouped")
            .join(regrouped_flags, "node", "left")
            .fillna(False)
        )
        return self._contested(
            self.scratch.keep(self._by_rare_shingles(nodes)).union(
                small_buckets.select(*_MEMBER_COLUMNS)
            )
        )

    def _by_rare_shingles(self, nodes: DataFrame) -> DataFrame:
        """Assign each text to one bucket per rare shingle. Tasks count shingles in a fixed-size table."""
        texts = self.texts.join(nodes, "node")
        counts = aggregate_to_array(
            texts.select("text"), self.similarity.count_shingles, SHINGLE_COUNTERS
        )
        select_rare_shingles = partial(
            self.similarity.rare_shingles,
            counts.astype(np.min_scalar_type(counts.max())),
        )
        return (
            with_arrow_columns(
                texts,
                select_rare_shingles,
                ["text"],
                "rare array<struct<shingle long, reach long>>",
            )
            .select(
                "node", "root", "size", inline("rare"), lit(False).alias("regrouped")
            )
            .withColumnRenamed("shingle", "bucket")
            .select(*_MEMBER_COLUMNS)
        )

    def _pairs_across_components(self, members: DataFrame) -> DataFrame:
        """Pair each member outside its bucket's largest component with candidates from other components."""

        def can_meet_threshold(overlap: Column, other_size: Column) -> Column:
            return self.similarity.suffices(overlap, col("size") + other_size - overlap)

        candidates = members.filter(
            can_meet_threshold(col("reach"), greatest("smallest", "reach"))
        )
        num_salts = ceil(col("members") / HAND)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        salt = pmod(xxhash64("node"), num_salts)
        replicated_df = candidates.filter("root != main_root").select(
            *_MEMBER_COLUMNS, all_salts.alias("hand")
        )
        salted_df = candidates.select(
            "bucket",
            "main_root",
            salt.alias("hand"),
            struct(_MEMBER_COLUMNS).alias("its"),
        )
        return (
            replicated_df.join(salted_df, ["bucket", "hand"])
            .filter(
                "(its.root = main_root OR root < its.root) AND NOT (regrouped AND its.regrouped)"
            )
            .filter(can_meet_threshold(least("reach", "its.reach"), col("its.size")))
            .select("node", col("its.node").alias("other"))
        )


def _join_pair_endpoints(pairs: DataFrame, node_attributes: DataFrame) -> DataFrame:
    """Join ``node_attributes`` to both endpoints of ``pairs``, prefixing columns with ``node_`` and ``other_``.

    The pivot side is joined last, when its rows are large enough for Spark to detect and split skewed partitions.
    """
    for endpoint in ("node", "other"):
        prefixed_df = node_attributes.toDF(
            endpoint, *[f"{endpoint}_{name}" for name in node_attributes.columns[1:]]
        )
        pairs = null_safe_join(pairs, prefixed_df, [endpoint], "inner")
    return pairs
