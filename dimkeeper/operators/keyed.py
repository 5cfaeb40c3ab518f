"""Skew-tolerant joins and aggregations by key.

Aggregations benefit from Spark's partial aggregation before the shuffle. Joins are null-safe and have
at most one right-hand row per key, so only the left side can be skewed. Because a null-safe join
never inherits the partitioning of an upstream aggregate, both sides are plain shuffles, which is the
plan shape adaptive query execution (AQE) needs to split a skewed partition across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from dimkeeper.functions.columns import quoted_col, columns, quote_identifier


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key, with nulls sorting lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*columns(value_cols)), struct(*columns(order_cols)))
    grouped = df.groupBy(*columns(keys)).agg(latest.alias("__latest"))
    return grouped.select(
        *[
            (
                quote_identifier(name)
                if name in keys
                else f"__latest.{quote_identifier(name)}"
            )
            for name in df.columns
        ]
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    aliases = {name: f"__right_key_{position}" for position, name in enumerate(keys)}
    renamed = right.toDF(*[aliases.get(name, name) for name in right.columns])
    join_conditions = [
        quoted_col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return left.join(renamed, reduce(and_, join_conditions), how).drop(
        *aliases.values()
    )


def lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per key."""
    return null_safe_join(df, lookup_df, keys, "left")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``."""
    return null_safe_join(
        left, right.select(*columns(keys)).distinct(), keys, "left_semi"
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``."""
    return null_safe_join(
        left, right.select(*columns(keys)).distinct(), keys, "left_anti"
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores, as each would otherwise run in a single task.

    Intended for freshly read input before expensive per-row work; larger scans are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() <= parallelism
    )
    return df.repartition(parallelism) if is_small else df
