"""Running totals over a fact stream with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from dimkeeper.functions.columns import columns, quote_identifier
from dimkeeper.plans.loads import pending_batches
from dimkeeper.sources.publish import overwrite_table
from dimkeeper.sources.tables import Table
from dimkeeper.streaming.feeds import append_new_records
from dimkeeper.streaming.portions import MicroBatch, for_each_micro_batch


def running_totals(
    facts_df: DataFrame,
    totals_table: Table,
    dedup_keys: Sequence[str],
    period: Column,
    aggregate: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str],
) -> DataStreamWriter:
    """Add each fact to ``totals_table`` exactly once, no matter how late its duplicates arrive.

    ``aggregate`` must return one row per ``group_cols``, with all other columns additive. Processed
    facts are stored in a companion table partitioned by ``period``, which must match across duplicates.
    Each fact is tagged with its micro-batch id, and the totals' load log records the applied batches.
    """
    tagged_df = facts_df.withColumn("seen_period", period)
    seen_table = totals_table.beside("seen").create(
        tagged_df.withColumn("seen_in_portion", lit("")).schema, ["seen_period"]
    )
    if not totals_table.exists():
        totals_table.create(aggregate(seen_table.read()).schema)

    def update_totals(batch: MicroBatch) -> None:
        if not pending_batches(totals_table, [batch.id]):
            return
        batch_df = batch.rows.withColumn("seen_in_portion", lit(batch.id))
        affected_partitions_df = append_new_records(
            seen_table, batch_df, dedup_keys, batch.scratch
        )
        increments_df = aggregate(
            affected_partitions_df.filter(col("seen_in_portion") == batch.id)
        )
        sums = [
            F.sum(quote_identifier(name)).alias(name)
            for name in increments_df.columns
            if name not in group_cols
        ]
        updated_df = (
            totals_table.read()
            .unionByName(increments_df)
            .groupBy(*columns(group_cols))
            .agg(*sums)
        )
        overwrite_table(totals_table, updated_df, batches=[batch.id])

    return for_each_micro_batch(tagged_df, update_totals)
