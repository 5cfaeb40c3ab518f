"""Skew-resistant row numbering per key, without sending all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from dimkeeper.functions.columns import columns
from dimkeeper.operators.keyed import lookup
from dimkeeper.sources.scratch import Scratch

ROW_NUMBER = "__number"
PREVIOUS = "__previous"

# Stride between the first ``monotonically_increasing_id`` values of consecutive partitions.
_IDS_PER_PARTITION = 2**33


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add a 1-based ``ROW_NUMBER`` within each key, and the previous row's ``order_by`` values.

    Rows are range-partitioned evenly on (keys, order_by), so a hot key spans many partitions. Each
    partition is numbered independently, then offset by the row counts of earlier partitions. Without
    keys, a row's position in its partition is recorded on write, so ``ROW_NUMBER`` alone needs no
    second shuffle.
    """
    partitioned_df = df.repartitionByRange(*columns([*keys, *order_by]))
    if not keys:
        position = monotonically_increasing_id() % _IDS_PER_PARTITION + 1
        partitioned_df = partitioned_df.sortWithinPartitions(
            *columns(order_by)
        ).withColumn("__place", position)
    materialized_df = scratch.keep(
        partitioned_df.withColumn("__slice", spark_partition_id())
    )
    sort_key = struct(*columns(order_by))

    offset_window = Window.partitionBy(*columns(keys)).orderBy("__slice")
    offsets_df = (
        materialized_df.groupBy(*columns(keys), "__slice")
        .agg(count("*").alias("__rows"), F.max(sort_key).alias("__last"))
        .select(
            *columns(keys),
            "__slice",
            (F.sum("__rows").over(offset_window) - col("__rows")).alias("__offset"),
            lag("__last").over(offset_window).alias("__carried"),
        )
        .filter(col("__offset") > 0)
    )

    # Safe to broadcast: at most one key spans each boundary, so there are fewer offsets than partitions.
    joined_df = lookup(materialized_df, broadcast(offsets_df), [*keys, "__slice"])
    local_window = Window.partitionBy(*columns(keys), "__slice").orderBy(
        *columns(order_by)
    )
    local_row_number = row_number().over(local_window) if keys else col("__place")
    return joined_df.select(
        *columns(df.columns),
        (local_row_number + coalesce("__offset", lit(0))).alias(ROW_NUMBER),
        coalesce(lag(sort_key).over(local_window), "__carried").alias(PREVIOUS),
    )
