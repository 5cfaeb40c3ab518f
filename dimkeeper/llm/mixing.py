"""Mix sources to target weights using pivotal rounding (Deville and Tillé, 1998).

If a source's target is 1.4 times its size, each document gets one copy, plus a second with
probability 0.4. Sampling independently would miss the target by many documents. Instead, documents
are paired and their expected word counts are randomly redistributed until one of the two is resolved.
This preserves each document's inclusion probability and the pair's expected word count. Unresolved
documents are paired again at the next level of a tree, so each source ends within half a document of
its target, and no task processes more than a few hundred documents of a source at once, regardless
of source size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dimkeeper.functions.columns import quoted_col, columns
from dimkeeper.llm.arrays import (
    mix64,
    list_parent_indices,
    list_element_positions,
    hash_to_uniform,
)
from dimkeeper.llm.execution import (
    Columns,
    map_groups,
    valid_utf8_col,
    with_arrow_columns,
)
from dimkeeper.llm.texts import TextBuffer
from dimkeeper.operators.keyed import null_safe_join, lookup
from dimkeeper.operators.numbering import ROW_NUMBER, number_rows
from dimkeeper.sources.scratch import Scratch

# Expected word counts are stored as fixed-point integers so that redistributing them is exact.
_FIXED_POINT_SCALE = 1 << 24


class DataMixture:
    """Compute how many copies of each document in ``docs`` to sample for the given ``weights``.

    ``weights`` has the columns ``source`` and ``weight``. Null is treated as a regular source,
    unlisted sources have zero weight, and duplicate entries are summed. A ``share`` of the total
    word count is allocated to the sources by weight. Each target is capped at ``max_copies`` times
    the source size, and the excess is redistributed among the other sources. ``fan_in`` is the
    number of documents per tree node.

    The result depends only on the rows and the ``seed``, not on row order or partitioning. Null or
    empty texts have size 0 and are never sampled; long texts are not truncated. Rows with the same
    id, source and text are rounded as one document and each get the same number of copies. Null is
    treated as a regular id. Empty input gives empty output, and other columns have no effect.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        *,
        share: float = 1.0,
        max_copies: int = 3,
        seed: int = 0,
        fan_in: int = 512,
        id_column: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ) -> None:
        if share < 0 or max_copies < 1 or fan_in < 2:
            raise ValueError(
                "share must be at least 0, max_copies at least 1 and fan_in at least 2"
            )
        self._docs, self._id_column = docs, id_column
        key = xxhash64(lit(seed), *columns([id_column, source, text]))
        self._identity = quoted_col(source).alias("source"), key.alias("key")

        scratch = Scratch.for_session(docs.sparkSession)
        keyed_df = docs.select(
            quoted_col(id_column).alias("id"),
            *self._identity,
            valid_utf8_col(text).alias("text"),
        )
        self._sizes = scratch.keep(
            with_arrow_columns(keyed_df, _count_words, ["text"], "size long").drop(
                "text"
            )
        )
        source_totals = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("rows")
        )
        source_weights = (
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources = lookup(source_totals, source_weights, ["source"]).fillna(
            0.0, "weight"
        )
        sources = scratch.keep(
            sources.withColumn("stratum", monotonically_increasing_id())
        )
        self.sources = sources.withColumn(
            "target", _compute_target_words(sources, share, max_copies)
        )
        self._copies = _round_copy_counts(self._sizes, self.sources, fan_in, scratch)

    def plan(self) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, ``taken`` (sampled words) and ``copies``."""
        joined_df = lookup(
            lookup(self._sizes, self._copies, ["source", "key"]),
            self.sources,
            ["source"],
        )
        copies = coalesce("copies", lit(0))
        sampled_words = (copies * col("size")).alias("taken")
        return joined_df.select(
            col("id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            sampled_words,
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: each row, with all its columns, repeated by its copy count."""
        keyed_df = self._docs.select(
            *self._identity, struct(*columns(self._docs.columns)).alias("row")
        )
        sampled_df = null_safe_join(
            keyed_df, self._copies.filter("copies > 0"), ["key", "source"], "inner"
        )
        return sampled_df.withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        ).select("row.*")


def cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], *, source: str = "source"
) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = docs.select(
        quoted_col(source).isNull().alias("is_null"), quoted_col(source).alias("source")
    ).distinct()
    numbered_df = number_rows(
        sources, [], ["is_null", "source"], Scratch.for_session(docs.sparkSession)
    )
    pattern_idx = ((col(ROW_NUMBER) - 1) % len(pattern)).cast("int")
    return numbered_df.select(
        "source",
        lit([float(weight) for weight in pattern])[pattern_idx].alias("weight"),
    )


def round_pairwise(
    mass: np.ndarray, capacity: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Redistribute ``mass`` between neighbours until at most one entry per list is neither 0 nor at ``capacity``.

    Each step preserves the pair's sum and the expected value of both entries. ``keys`` seeds the random draws.
    """
    mass = mass.copy()
    parent_idx = list_parent_indices(np.diff(offsets))
    unresolved = np.arange(len(mass))
    while True:
        unresolved = unresolved[
            (mass[unresolved] > 0) & (mass[unresolved] < capacity[unresolved])
        ]
        right_positions = np.flatnonzero(
            list_element_positions(np.bincount(parent_idx[unresolved])) % 2
        )
        if not len(right_positions):
            return mass
        left = unresolved[right_positions - 1]
        right = unresolved[right_positions]
        total = mass[left] + mass[right]
        low = np.maximum(total - capacity[right], 0)
        high = np.minimum(total, capacity[left])
        draws = hash_to_uniform(mix64(mix64(keys[left]) + keys[right].view(np.uint64)))
        mass[left] = np.where(draws * (high - low) < mass[left] - low, high, low)
        mass[right] = total - mass[left]


def _count_words(strings: pa.Array) -> Columns:
    return {"size": TextBuffer(strings).words().counts}


def _compute_target_words(sources: DataFrame, share: float, max_copies: int) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until no more sources hit their cap."""
    weight = col("weight")
    cap = col("source_size") * max_copies
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, weight))
        num_capped, new_level = sources.agg(
            count_if(is_capped), try_divide(remaining_words, uncapped_weight)
        ).first()
        if num_capped == prev_num_capped or new_level is None:
            return least(cap, level * weight)
        level = max(new_level, level)
        prev_num_capped = num_capped


def _round_copy_counts(
    sizes: DataFrame, sources: DataFrame, fan_in: int, scratch: Scratch
) -> DataFrame:
    """Return the number of ``copies`` for each ``source`` and ``key`` with at least one word."""
    capacities = (
        sizes.filter("size > 0")
        .groupBy("source", "key")
        .agg((F.sum("size") * _FIXED_POINT_SCALE).alias("capacity"))
    )
    rate = col("target") / col("source_size")
    num_leaves = ceil(col("rows") / fan_in)
    pending_df = lookup(capacities, sources, ["source"]).select(
        "source",
        "key",
        "stratum",
        pmod("key", num_leaves).alias("node"),
        floor(rate).alias("whole"),
        "capacity",
        F.round((rate - floor(rate)) * col("capacity")).cast("long").alias("mass"),
    )
    is_resolved = expr("mass in (0, capacity)")
    resolved_dfs = []
    num_nodes = sources.agg(F.max(num_leaves)).first()[0] or 1
    while num_nodes:
        # Pair documents of similar size so a long one does not stay unresolved against many short ones.
        order = col("capacity").desc(), "key"
        level_df = scratch.keep(
            map_groups(
                pending_df,
                ["stratum", "node"],
                order,
                _round_node_masses,
                pending_df.schema,
            )
        )
        resolved_dfs.append(level_df.filter(is_resolved))
        pending_df = level_df.filter(~is_resolved).withColumn(
            "node", expr(f"node div {fan_in}")
        )
        num_nodes = -(-num_nodes // fan_in) if num_nodes > 1 else 0
    # Round each source's last unresolved document to the nearest whole copy.
    copies = col("whole") + (2 * col("mass") >= col("capacity")).cast("long")
    return reduce(DataFrame.union, resolved_dfs, pending_df).select(
        "source", "key", copies.alias("copies")
    )


def _round_node_masses(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    mass = round_pairwise(
        *(batch[name].to_numpy() for name in ("mass", "capacity", "key")), offsets
    )
    yield batch.set_column(batch.schema.get_field_index("mass"), "mass", pa.array(mass))
