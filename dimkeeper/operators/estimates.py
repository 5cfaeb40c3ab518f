"""Cheap estimates for sizing loads. Each shuffles fixed-size summaries instead of rows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    datediff,
    greatest,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
)

from dimkeeper.dimension import END_DATE_COL, START_DATE_COL, Dimension
from dimkeeper.functions.columns import quoted_col, quote_identifier, comparable_struct
from dimkeeper.functions.validity import is_open
from dimkeeper.operators.keyed import null_safe_join, lookup
from dimkeeper.sources.scratch import Scratch

# A theta sketch of 2^14 entries (128 KB) is exact below that size, and within about 0.8% above it.
SKETCH_SIZE_LOG2 = 14
_HASH_RANGE = float(2**63)


def build_key_summaries(df: DataFrame, key_col: str, batch_col: str) -> DataFrame:
    """Return each batch's ``row_count`` and a ``key_sketch`` of its non-null keys, ready to be stored."""
    key_hash = when(
        quoted_col(key_col).isNotNull(), xxhash64(quote_identifier(key_col))
    )
    return df.groupBy(quote_identifier(batch_col)).agg(
        count("*").alias("row_count"), _sketch(key_hash).alias("key_sketch")
    )


def estimate_key_growth(summaries: DataFrame, batch_col: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct key counts from one summary per batch."""
    cumulative_sketch = theta_union_agg("key_sketch", SKETCH_SIZE_LOG2).over(
        Window.orderBy(quote_identifier(batch_col))
    )
    return summaries.select(
        quote_identifier(batch_col),
        "row_count",
        theta_sketch_estimate("key_sketch").alias("batch_keys"),
        theta_sketch_estimate(cumulative_sketch).alias("total_keys"),
    )


def estimate_change_volume(
    df: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    batch_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Estimate each batch's distinct ``records`` and how many of them match no open history row.

    The change rate is measured on a sample of records whose hash is below a per-batch threshold,
    chosen so the sample is about the sketch size. Unlike the difference of two sketches, this stays
    accurate for a batch much smaller than the history, and the history is scanned but not shuffled.
    """
    fingerprints = df.select(quote_identifier(batch_col), _fingerprint(df, dimension))
    batch_sizes = scratch.keep(
        fingerprints.groupBy(quote_identifier(batch_col)).agg(
            count("*").alias("row_count"),
            theta_sketch_estimate(_sketch(col("__record"))).alias("records"),
        )
    )
    threshold = _HASH_RANGE * 2**SKETCH_SIZE_LOG2 / col("records")
    sample = scratch.keep(
        lookup(fingerprints, batch_sizes, [batch_col])
        .filter(shiftrightunsigned("__record", 1) <= threshold)
        .select(quote_identifier(batch_col), "__record")
        .distinct()
    )
    open_fingerprints = history.filter(is_open()).select(
        _fingerprint(history, dimension)
    )
    matched = null_safe_join(
        open_fingerprints, sample, ["__record"], "left_semi"
    ).distinct()
    change_rates = (
        lookup(sample, matched.withColumn("__found", lit(True)), ["__record"])
        .groupBy(quote_identifier(batch_col))
        .agg(avg(col("__found").isNull().cast("int")).alias("__share"))
    )
    changed_count = F.round(col("records") * col("__share")).cast("long")
    return (
        lookup(batch_sizes, change_rates, [batch_col])
        .withColumn("changed_records", changed_count)
        .drop("__share")
    )


def find_hot_keys(df: DataFrame, key_col: str, min_fraction: float) -> DataFrame:
    """Return every key with at least ``min_fraction`` of the rows, and none with under half of that.

    A single frequent-items sketch gives ``est_rows`` to within ``min_fraction / 10`` of the row count.
    """
    max_items_tracked = ceil(40 / min_fraction)
    top_k = call_function(
        "approx_top_k",
        quoted_col(key_col),
        lit(ceil(2 / min_fraction)),
        lit(max_items_tracked),
    )
    return (
        df.agg(count("*").alias("__rows"), top_k.alias("__top"))
        .select("__rows", inline("__top"))
        .filter(col("count") >= 0.75 * min_fraction * col("__rows"))
        .select(col("item").alias(key_col), col("count").alias("est_rows"))
    )


def version_lifetimes(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the number of closed versions and their lifetime percentiles in days, per start year."""
    lifetime = greatest(datediff(END_DATE_COL, START_DATE_COL) + 1, lit(0))
    quantiles = percentile_approx(
        lifetime, [percentile / 100 for percentile in percentiles]
    )
    return (
        history.filter(~is_open())
        .groupBy(year(START_DATE_COL).alias("start_year"))
        .agg(count("*").alias("versions"), quantiles.alias("__days"))
        .select(
            "start_year",
            "versions",
            *[
                col("__days")[i].alias(f"p{percentile}_days")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def _sketch(hash_value: Column) -> Column:
    return theta_sketch_agg(hash_value, SKETCH_SIZE_LOG2)


def _fingerprint(df: DataFrame, dimension: Dimension) -> Column:
    """Return a 64-bit hash of a record. Spark's hash skips nulls, so their positions are hashed too."""
    null_flags = [quoted_col(name).isNull() for name in dimension.columns]
    return xxhash64(comparable_struct(df, dimension.columns), *null_flags).alias(
        "__record"
    )
