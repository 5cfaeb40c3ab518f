"""A ``foreachBatch`` wrapper that passes each micro-batch of a stream to regular batch code."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dimkeeper.sources.scratch import Scratch


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, with a scratch directory that is deleted after processing.

    The ``id`` is stable when the batch is replayed after a restart. A new checkpoint resets batch
    numbers to 0 but also gets a new query id, so the ``id`` includes the query id to stay unique.
    """

    rows: DataFrame
    id: str
    scratch: Scratch


def for_each_micro_batch(
    stream_df: DataFrame, handler: Callable[[MicroBatch], object]
) -> DataStreamWriter:
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with Scratch(spark) as scratch:
            handler(MicroBatch(batch_df, f"{query_id}/{batch_id}", scratch))

    return stream_df.writeStream.foreachBatch(process_batch)
