"""Streaming sinks for source feeds: dimension updates, deduplication and volume monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from dimkeeper.dimension import Dimension
from dimkeeper.feed import Feed
from dimkeeper.functions.columns import quoted_col, columns, quote_identifier
from dimkeeper.functions.validity import is_late_arriving
from dimkeeper.operators.keyed import null_safe_join
from dimkeeper.operators.projections import add_digests, blank_to_null
from dimkeeper.operators.type1 import newer_rows
from dimkeeper.plans.loads import upsert_rows
from dimkeeper.plans.splicing import SplicedHistory
from dimkeeper.sources.buckets import KeyBuckets
from dimkeeper.sources.publish import Change, finish_pending, publish
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table
from dimkeeper.streaming.portions import MicroBatch, for_each_micro_batch


def upsert_type1(
    stream_df: DataFrame,
    table: Table,
    dimension: Dimension,
    order_cols: Sequence[str],
    key_buckets: int | None = None,
) -> DataStreamWriter:
    """Upsert the latest row per key by ``order_cols``, which are stored so stale rows cannot overwrite it.

    For a large table, set ``key_buckets`` (see :mod:`dimkeeper.sources.buckets`) at creation so
    that each micro-batch reads and rewrites only the buckets containing its keys.
    """
    keys = dimension.keys
    source_df = blank_to_null(
        stream_df.select(*columns([*dimension.columns, *order_cols])),
        dimension.partition_by,
    )
    KeyBuckets(keys, key_buckets).create(
        table, add_digests(source_df, dimension), dimension.partition_by
    )
    buckets = KeyBuckets.of(table, keys)

    def upsert_batch(batch: MicroBatch) -> None:
        finish_pending(table)
        target_df = buckets.read(table, batch.rows)
        # Each update carries the partition values of the row it replaces, avoiding a second lookup.
        updates_df = batch.scratch.keep(
            newer_rows(
                batch.rows, target_df, keys, order_cols, table.partition_by or keys
            )
        )
        partition_ids = table.partitions_of(
            updates_df.filter("__stored IS NOT NULL").select("__stored.*")
        )
        unchanged_df = null_safe_join(
            table.read(partition_ids), updates_df, keys, "left_anti"
        )
        incoming_df = buckets.assign(
            add_digests(updates_df.drop("__stored"), dimension)
        )
        publish(Change(table, unchanged_df.unionByName(incoming_df), partition_ids))

    return for_each_micro_batch(source_df, upsert_batch)


def splice_type2(
    stream_df: DataFrame,
    table: Table,
    dimension: Dimension,
    load_date_col: str,
    sequence_col: str,
    key_buckets: int | None = None,
) -> DataStreamWriter:
    """Maintain an SCD Type 2 history in which every row, however late, takes effect on its load date."""
    source_df = stream_df.select(
        *columns([*dimension.columns, load_date_col, sequence_col])
    )
    feed = Feed.dated(source_df, load_date_col, sequence=sequence_col)
    history = SplicedHistory(table, dimension, key_buckets)
    history.create(feed)
    return for_each_micro_batch(
        feed.rows, lambda batch: history.splice(Feed(batch.rows), batch.scratch)
    )


def append_deduplicated(
    stream_df: DataFrame,
    table: Table,
    dedup_keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataStreamWriter:
    """Append one row for each combination of ``dedup_keys`` that is not already in ``table``.

    Partition by columns that match across duplicates, such as the load date, because each
    micro-batch is compared only with the partitions it touches.
    """
    table.create(stream_df.schema, partition_by)
    return for_each_micro_batch(
        stream_df,
        lambda batch: append_new_records(table, batch.rows, dedup_keys, batch.scratch),
    )


def append_new_records(
    table: Table, df: DataFrame, dedup_keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Append one row per new key and return the contents of the partitions that ``df`` touches.

    Duplicates are combined before the shuffle, which a streaming ``dropDuplicates`` would not do.
    The table is semi-joined to the batch, so a small batch is broadcast and the table is not shuffled.
    """
    finish_pending(table)
    deduped_df = scratch.keep(
        blank_to_null(df, table.partition_by).dropDuplicates(list(dedup_keys))
    )
    partition_ids = table.partitions_of(deduped_df)
    existing_df = null_safe_join(
        table.read(partition_ids), deduped_df, dedup_keys, "left_semi"
    )
    publish(
        Change(table, null_safe_join(deduped_df, existing_df, dedup_keys, "left_anti"))
    )
    return table.read(partition_ids)


def monitor_feed(
    stream_df: DataFrame,
    table: Table,
    key_col: str,
    load_date_col: str,
    arrival_col: str,
) -> DataStreamWriter:
    """Count total rows, null keys and late-arriving rows by arrival hour and load date.

    The streaming state is three counters per hour and load date, regardless of input volume.
    """
    counts_df = (
        stream_df.groupBy(
            window(quoted_col(arrival_col), "1 hour"), quote_identifier(load_date_col)
        )
        .agg(
            count("*").alias("row_count"),
            count_if(quoted_col(key_col).isNull()).alias("null_keys"),
            count_if(is_late_arriving(arrival_col, load_date_col)).alias("late_rows"),
        )
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
    table.create(counts_df.schema)

    def upsert_counts(batch: MicroBatch) -> None:
        finish_pending(table)
        upsert_rows(
            table, batch.scratch.keep(batch.rows), ["hour_start", load_date_col]
        )

    return for_each_micro_batch(counts_df, upsert_counts).outputMode("update")
