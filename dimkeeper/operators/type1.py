"""Type 1 dimensions: each key keeps only its latest values."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from dimkeeper.dimension import Dimension
from dimkeeper.feed import BATCH_COL, Feed
from dimkeeper.functions.columns import columns, quote_identifier, comparable_struct
from dimkeeper.operators.keyed import (
    null_safe_join,
    get_latest_rows,
    lookup,
    semi_join,
    anti_join,
)
from dimkeeper.operators.projections import add_digests
from dimkeeper.operators.salting import salted_join


class Absent(Enum):
    """Policy for stored keys that are missing from a batch."""

    DROP = "drop"
    """Delete the key: the batch is a full extract."""

    DROP_IN_LOADED_PARTITIONS = "drop_in_loaded_partitions"
    """Delete the key if the batch has rows for its partition; an unpartitioned table is one partition."""

    KEEP = "keep"
    """Keep the key: the batch is a delta."""

    def applied_to(self, dimension: Dimension) -> Absent:
        by_partition = self is Absent.DROP_IN_LOADED_PARTITIONS
        return Absent.DROP if by_partition and not dimension.partition_by else self


def changed_rows(
    source: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return source rows with no identical stored row; ``change`` is 'new' for new keys, else 'changed'."""
    existing_keys = (
        stored.select(*columns(dimension.keys))
        .distinct()
        .withColumn("__known", lit(True))
    )
    flagged_source = salted_join(
        source, existing_keys, dimension.keys, "left", spread_by=source.columns
    )
    unmatched = anti_join(
        _with_payload_struct(flagged_source, dimension),
        _with_payload_struct(stored, dimension),
        [*dimension.keys, "__values"],
    )
    change_type = when(col("__known"), "changed").otherwise("new")
    return unmatched.select(*columns(source.columns), change_type.alias("change"))


def unchanged_rows(
    source: DataFrame,
    stored: DataFrame,
    dimension: Dimension,
    load_date_col: str | None = None,
) -> DataFrame:
    """Return stored rows that exactly match a source row, once each even if the source has duplicates.

    If ``load_date_col`` names a source column, its maximum value is added as ``last_confirmed``.
    """
    join_keys = [*dimension.keys, "__values"]
    incoming = _with_payload_struct(source, dimension)
    if load_date_col:
        incoming = incoming.groupBy(*columns(join_keys)).agg(
            F.max(quote_identifier(load_date_col)).alias("last_confirmed")
        )
    else:
        incoming = incoming.select(*columns(join_keys)).distinct()
    return null_safe_join(
        _with_payload_struct(stored, dimension), incoming, join_keys, "inner"
    ).drop("__values")


def surviving_batch_rows(
    deduped_feed: Feed, dimension: Dimension, absent_policy: Absent
) -> DataFrame:
    """Return the source rows that remain after applying all batches in order, with digests.

    A row is retained unless a later batch contains its key or overwrites its partition, so any number
    of batches is resolved in one pass. ``deduped_feed`` must have one row per key and batch.
    """
    absent_policy = absent_policy.applied_to(dimension)
    if deduped_feed.is_single:
        rows = deduped_feed.rows
    elif absent_policy is Absent.DROP:
        rows = deduped_feed.latest().rows
    else:
        rows = get_latest_rows(deduped_feed.rows, dimension.keys, [BATCH_COL])
        if absent_policy is Absent.DROP_IN_LOADED_PARTITIONS:
            latest_batch_by_partition = deduped_feed.rows.groupBy(
                *columns(dimension.partition_by)
            ).agg(F.max(BATCH_COL).alias(BATCH_COL))
            rows = null_safe_join(
                rows,
                latest_batch_by_partition,
                latest_batch_by_partition.columns,
                "left_semi",
            )
    return add_digests(rows.select(*columns(deduped_feed.source_columns)), dimension)


def merge(
    stored: DataFrame,
    deduped_feed: Feed,
    dimension: Dimension,
    absent_policy: Absent = Absent.DROP,
) -> DataFrame:
    """Return the dimension after applying ``deduped_feed``, which must have one row per key and batch."""
    absent_policy = absent_policy.applied_to(dimension)
    incoming = surviving_batch_rows(deduped_feed, dimension, absent_policy).select(
        *columns(stored.columns)
    )
    if absent_policy is Absent.DROP:
        return incoming
    if absent_policy is Absent.DROP_IN_LOADED_PARTITIONS:
        stored = anti_join(stored, deduped_feed.rows, dimension.partition_by)
    return anti_join(stored, deduped_feed.rows, dimension.keys).unionByName(incoming)


def newer_rows(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, unless ``stored`` (one row per key) has one at least as recent.

    The stored row's ``carry`` columns are included in the ``__stored`` struct. Stored rows are first
    filtered to the incoming keys, so that a small delta does not shuffle the whole table.
    """
    matched_stored = semi_join(stored, rows, keys).select(
        *columns(keys),
        struct(*columns(order_by)).alias("__stored_order"),
        *([struct(*columns(carry)).alias("__stored")] if carry else []),
    )
    is_newer = coalesce(struct(*columns(order_by)) > col("__stored_order"), lit(True))
    return (
        lookup(get_latest_rows(rows, keys, order_by), matched_stored, keys)
        .filter(is_newer)
        .drop("__stored_order")
    )


def preview_load(
    stored: DataFrame, batch: DataFrame, dimension: Dimension
) -> DataFrame:
    """Count, per partition, the rows that loading ``batch`` (one row per key) would add, change and remove.

    ``inserted``, ``updated`` and ``unchanged`` classify the batch's rows. ``moved_out`` counts stored
    rows whose key moves to another partition, and ``dropped`` those deleted from a loaded partition.
    """
    keys = columns(dimension.keys)
    partition = struct(*columns(dimension.partition_by))
    incoming = _with_payload_struct(batch, dimension).select(
        *keys, "__values", partition.alias("__new_home")
    )
    is_unchanged = comparable_struct(stored, dimension.payload) == col("__values")
    stored_summary = (
        lookup(stored, incoming, dimension.keys)
        .groupBy(*keys, partition.alias("__home"), "__new_home")
        .agg(count("*").alias("__rows"), bool_or(is_unchanged).alias("__same"))
    )
    stored_status = (
        when(col("__new_home").isNull(), "absent")
        .when(col("__new_home") != col("__home"), "moved_out")
        .otherwise("replaced")
    )
    unchanged_flags = stored_summary.groupBy(*keys).agg(
        bool_or("__same").alias("__same")
    )
    batch_status = (
        when(col("__same").isNull(), "inserted")
        .when(col("__same"), "unchanged")
        .otherwise("updated")
    )
    classified = stored_summary.select(
        "__home", stored_status.alias("__fate"), "__rows"
    ).union(
        lookup(incoming, unchanged_flags, dimension.keys).select(
            "__new_home", batch_status, lit(1)
        )
    )
    statuses = ["inserted", "updated", "unchanged", "moved_out", "absent"]
    counts = classified.groupBy("__home").agg(
        *[
            F.sum(when(col("__fate") == status, col("__rows")).otherwise(0)).alias(
                status
            )
            for status in statuses
        ]
    )
    is_loaded = col("inserted") + col("updated") + col("unchanged") > 0
    dropped_count = when(is_loaded, col("absent")).otherwise(0)
    return counts.select(
        "__home.*",
        is_loaded.alias("loaded"),
        *statuses[:-1],
        dropped_count.alias("dropped"),
    )


def _with_payload_struct(rows: DataFrame, dimension: Dimension) -> DataFrame:
    return rows.withColumn("__values", comparable_struct(rows, dimension.payload))
