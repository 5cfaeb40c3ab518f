"""Run streaming queries over available data, and replay archived rows or files as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from dimkeeper.functions.columns import quoted_col
from dimkeeper.sources import files
from dimkeeper.sources.landing import build_inbox_path, restore_files
from dimkeeper.sources.scratch import Scratch


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from ``checkpoint_dir``, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_table(
    df: DataFrame,
    arrival_col: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Replay ``df`` through a streaming job in evenly sized batches, ordered by ``arrival_col``.

    The job stops after each batch and resumes from its checkpoint for the next, as it would under
    a scheduler. Use this to backfill a stream's tables from an archive. Set ``state_partitions``
    when the job's state is too small to justify one state store per shuffle partition.
    """
    spark = df.sparkSession
    if state_partitions:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    arrival_micros = unix_micros(quoted_col(arrival_col).cast("timestamp"))
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        df.agg(percentile_approx(arrival_micros, percentiles)).collect()[0][0] or []
    )[:-1]
    batch_index_expr = sum(
        (when(arrival_micros > boundary, 1).otherwise(0) for boundary in boundaries),
        lit(0),
    )

    with Scratch(spark) as scratch:
        staging_dir = scratch.new_path()
        inbox = scratch.new_path()
        checkpoint_dir = scratch.new_path()
        df.withColumn("__portion", batch_index_expr).write.partitionBy(
            "__portion"
        ).parquet(staging_dir)
        files.make_folder(spark, inbox)
        writer = build_writer(
            spark.readStream.schema(df.schema).parquet(inbox, recursiveFileLookup=True)
        )
        for batch_index in range(num_batches):
            if files.exists(
                spark, batch_dir := f"{staging_dir}/__portion={batch_index}"
            ):
                files.move(spark, batch_dir, f"{inbox}/{batch_index}")
                run_available_now(writer, checkpoint_dir)


def replay_files(
    listing_df: DataFrame,
    lines_df: DataFrame,
    build_writer: Callable[[str], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay archived files (see ``restore_files``) into a new inbox polled by a streaming job.

    Files are delivered in landing order, one batch at a time, and the job is restarted for each batch.
    """
    spark = listing_df.sparkSession
    with Scratch(spark) as scratch:
        deliveries = restore_files(listing_df, lines_df, scratch.new_path())
        inbox = scratch.new_path()
        checkpoint_dir = scratch.new_path()
        files.make_folder(spark, inbox)
        writer = build_writer(inbox)
        for batch_index in range(num_batches):
            start, end = (
                len(deliveries) * boundary // num_batches
                for boundary in (batch_index, batch_index + 1)
            )
            for delivery in deliveries[start:end]:
                files.move(spark, delivery.path, build_inbox_path(inbox, delivery))
            run_available_now(writer, checkpoint_dir)
