"""Duplicate key checks applied to every batch before it is loaded."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from dimkeeper.dimension import Dimension
from dimkeeper.errors import LoadRefused, DuplicateKeyError
from dimkeeper.feed import BATCH_COL, SEQUENCE_COL, Feed
from dimkeeper.functions.columns import columns
from dimkeeper.operators.keyed import lookup
from dimkeeper.operators.projections import blank_to_null
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table

logger = logging.getLogger(__name__)


def superseded_rows_table(target: Table) -> Table:
    """Return the quarantine table for superseded rows: the feed's columns, partitioned by batch."""
    return target.beside("superseded")


def rejected_keys_table(target: Table) -> Table:
    """Return the table listing the duplicate keys of rejected batches: ``key, copies, batch``."""
    return target.beside("refused")


def deduplicate_feed(
    feed: Feed, dimension: Dimension, target: Table, scratch: Scratch
) -> tuple[Feed, int]:
    """Keep the latest row per key and batch, and quarantine the rest.

    Returns the deduplicated feed and the number of quarantined rows.

    Only keys are shuffled to find duplicates. There are usually few, so Spark broadcasts them and
    avoids shuffling the full rows.
    """
    df = blank_to_null(feed.rows, dimension.partition_by)
    duplicate_keys_df = scratch.keep(
        _find_duplicate_keys(feed.with_rows(df), dimension)
    )
    superseded_by_batch = dict(
        duplicate_keys_df.groupBy(_batch_label())
        .agg(F.sum(col("__copies") - 1))
        .collect()
    )
    superseded_count = sum(superseded_by_batch.values())
    if None in superseded_by_batch:
        raise LoadRefused("some rows belong to no batch")
    if not superseded_count:
        return feed.with_rows(df), 0
    if not feed.is_sequenced:
        raise DuplicateKeyError(
            f"{superseded_count} rows repeat a key, and the feed has no sequence column"
        )

    joined_df = lookup(df, duplicate_keys_df, [*dimension.keys, BATCH_COL])
    is_latest = col("__copies").isNull() | col(SEQUENCE_COL).eqNullSafe(col("__last"))
    superseded_df = joined_df.filter(~is_latest).select(*columns(df.columns))
    quarantine_df = superseded_df.withColumns(
        {name: col(name).cast("string") for name in (SEQUENCE_COL, BATCH_COL)}
    )
    quarantine_table = superseded_rows_table(target).store(quarantine_df, [BATCH_COL])
    if (
        quarantine_table.read()
        .filter(col(BATCH_COL).isin(list(superseded_by_batch)))
        .count()
        < superseded_count
    ):
        raise DuplicateKeyError("the last rows of a key share one sequence value")
    return (
        feed.with_rows(joined_df.filter(is_latest).select(*columns(df.columns))),
        superseded_count,
    )


def reject_batches_with_duplicates(
    feed: Feed, dimension: Dimension, target: Table
) -> Feed:
    """Return the batches without duplicate keys, and report the duplicate keys of the others."""
    df = blank_to_null(feed.rows, dimension.partition_by)
    with Scratch(target.spark) as scratch:
        duplicate_keys_df = scratch.keep(
            _find_duplicate_keys(feed.with_rows(df), dimension)
        )
        rejected_batches = dict(duplicate_keys_df.groupBy(BATCH_COL).count().collect())
        report_df = duplicate_keys_df.select(
            struct(*columns(dimension.keys)).alias("key"),
            col("__copies").alias("copies"),
            _batch_label(),
        )
        report_table = rejected_keys_table(target).store(report_df, ["batch"])
    for batch, key_count in sorted(rejected_batches.items()):
        logger.warning(
            "Refused batch %s: %d repeated keys, listed in %s",
            batch,
            key_count,
            report_table.name,
        )
    return feed.only(batch for batch in feed.batches() if batch not in rejected_batches)


def _batch_label() -> Column:
    return col(BATCH_COL).cast("string").alias("batch")


def _find_duplicate_keys(feed: Feed, dimension: Dimension) -> DataFrame:
    """Find keys duplicated within a batch and, in the same pass, keys with a null batch ID."""
    sequence_aggs = [F.max(SEQUENCE_COL).alias("__last")] if feed.is_sequenced else []
    grouped = feed.rows.groupBy(*columns(dimension.keys), BATCH_COL)
    key_counts_df = grouped.agg(count("*").alias("__copies"), *sequence_aggs)
    return key_counts_df.filter((col("__copies") > 1) | col(BATCH_COL).isNull())
