"""A salted join that distributes hot keys across all tasks up front.

Adaptive query execution splits a skewed partition only once its compressed size is large. That is
too late when the rows of a hot key are highly compressible, or when each joined row is expensive to
process.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, when, xxhash64

from dimkeeper.functions.columns import columns, comparable_struct
from dimkeeper.operators.estimates import find_hot_keys
from dimkeeper.operators.keyed import null_safe_join

HOT_KEY_SHARE = 0.01


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a salted 'inner' or 'left' ``null_safe_join``. Keys must be unique in ``lookup_df``.

    One pass over the keys of ``df``, which should be cheap to read, estimates which hold at least
    ``HOT_KEY_SHARE`` of the rows; there can only be a few. Their rows are salted by a hash of the
    ``spread_by`` columns, and only their lookup rows are replicated to every salt bucket.
    """
    if any(
        df.schema[name].dataType != lookup_df.schema[name].dataType for name in keys
    ):
        # Equal keys of different types hash differently, so the two sides would disagree on hot keys.
        return null_safe_join(df, lookup_df, keys, how)
    key_hash = xxhash64(*columns(keys))
    hot_keys = find_hot_keys(
        df.select(key_hash.alias("key")), "key", HOT_KEY_SHARE
    ).collect()
    num_salt_buckets = 4 * df.sparkSession.sparkContext.defaultParallelism
    buckets_per_key = when(
        key_hash.isin([row.key for row in hot_keys]), num_salt_buckets
    ).otherwise(1)
    salted_df = df.withColumn(
        "__salt", pmod(F.hash(comparable_struct(df, spread_by)), buckets_per_key)
    )
    replicated_df = lookup_df.withColumn(
        "__salt", explode(sequence(lit(0), buckets_per_key - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "__salt"], how).drop(
        "__salt"
    )
