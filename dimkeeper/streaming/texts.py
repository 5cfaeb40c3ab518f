"""Streaming text anonymisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from dimkeeper.functions.columns import columns
from dimkeeper.functions.masking import DEFAULT_MASKING, Masking
from dimkeeper.operators.tagging import Tagger, anonymize
from dimkeeper.plans.loads import pending_batches
from dimkeeper.sources.publish import Change, publish
from dimkeeper.sources.tables import Table
from dimkeeper.streaming.portions import MicroBatch, for_each_micro_batch


def anonymize_stream(
    stream_df: DataFrame,
    id_cols: Sequence[str],
    text_col: str,
    tagger: Tagger,
    table: Table,
    masking: Masking = DEFAULT_MASKING,
) -> DataStreamWriter:
    """Write the ``id_cols`` and ``masked_text`` of each row. The original text is never persisted.

    Each micro-batch is committed together with its load log entry, so it is appended exactly once.
    """
    table.create(
        stream_df.select(*columns(id_cols), lit("").alias("masked_text")).schema
    )

    def write_batch(batch: MicroBatch) -> None:
        if pending_ids := pending_batches(table, [batch.id]):
            masked_df = anonymize(batch.rows, id_cols, text_col, tagger, masking)
            publish(
                Change(table, masked_df.select(*columns(id_cols), "masked_text")),
                batches=pending_ids,
            )

    return for_each_micro_batch(stream_df, write_batch)
