"""Derive Type 2 versions from a feed, without reading stored history.

The ``counted`` feeds are deduplicated (see ``Feed.counted``) to at most one row per key and batch,
so each key's window is bounded by the number of batches, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from dimkeeper.dimension import END_DATE_COL, OPEN_END, START_DATE_COL, Dimension
from dimkeeper.feed import BATCH_COL, LOAD_DATE_COL, SEQUENCE_COL, Feed
from dimkeeper.functions.columns import (
    quoted_col,
    columns,
    quote_identifier,
    comparable_struct,
)
from dimkeeper.functions.validity import end_date_before, active_flag_value
from dimkeeper.operators.keyed import lookup
from dimkeeper.operators.projections import add_digests, blank_to_null

IS_FIRST = "__is_first"


def versions_of(counted: Feed, dimension: Dimension) -> DataFrame:
    """Collapse each key's consecutive identical payloads into one version.

    Returns the source columns, the validity period and ``IS_FIRST``. A key missing from a batch is
    left unchanged, and reverting to earlier values creates a new version.
    """
    output_cols = [
        *columns(counted.source_columns),
        col(LOAD_DATE_COL).alias(START_DATE_COL),
    ]
    if counted.is_single:
        return counted.rows.select(
            *output_cols, lit(OPEN_END).alias(END_DATE_COL), lit(True).alias(IS_FIRST)
        )
    key_window = _timeline_window(dimension)
    # Lag each column separately: a lagged struct would be built first and shuffled alongside its source columns.
    lagged_cols = {
        f"__before_{i}": lag(quoted_col(name)).over(key_window)
        for i, name in enumerate(dimension.payload)
    }
    rows = counted.rows.withColumns(
        {**lagged_cols, IS_FIRST: row_number().over(key_window) == 1}
    )
    changes = rows.filter(
        col(IS_FIRST)
        | (
            comparable_struct(rows, dimension.payload)
            != comparable_struct(rows, lagged_cols)
        )
    )
    return changes.select(
        *output_cols,
        end_date_before(lead(LOAD_DATE_COL).over(key_window)).alias(END_DATE_COL),
        IS_FIRST,
    )


def to_stored_layout(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Project versions to the table schema: source columns, digests, validity period and active flag."""
    source_cols = [name for name in versions.columns if name in dimension.columns]
    hashed = add_digests(
        versions.select(START_DATE_COL, END_DATE_COL, *columns(source_cols)), dimension
    )
    flag = active_flag_value(dimension.flag).alias(dimension.flag.name)
    return hashed.select(
        *columns(hashed.columns[2:]), START_DATE_COL, END_DATE_COL, flag
    )


def build_history(counted: Feed, dimension: Dimension) -> DataFrame:
    """Build the history that loading the batches sequentially into an empty dimension would produce."""
    return to_stored_layout(versions_of(counted, dimension), dimension)


def build_hybrid_history(
    counted: Feed, dimension: Dimension, overwritten: Sequence[str]
) -> DataFrame:
    """Build a history in which the ``overwritten`` (Type 1) columns hold their latest value on every version."""
    unbounded_window = _timeline_window(dimension).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_values = {
        name: last(quote_identifier(name)).over(unbounded_window)
        for name in overwritten
    }
    return build_history(
        counted.with_rows(counted.rows.withColumns(latest_values)), dimension
    )


def full_extract_versions_of(counted: Feed, dimension: Dimension) -> DataFrame:
    """Derive versions from full extracts, treating a key missing from a batch as deleted.

    ``end_reason`` is 'changed' or 'deleted' on closed versions. A key that reappears after a
    deletion starts a new version even if its values are unchanged. ``IS_FIRST`` marks the versions that
    start in the first extract, as only those can continue a stored version.
    """
    # An unpartitioned window is safe here: there is only one row per batch.
    batch_window = Window.orderBy(BATCH_COL)
    extracts = counted.rows.select(BATCH_COL, LOAD_DATE_COL).distinct()
    batch_sequence = extracts.select(
        BATCH_COL,
        lag(BATCH_COL).over(batch_window).isNull().alias(IS_FIRST),
        lead(BATCH_COL).over(batch_window).alias("__next_batch"),
        lead(LOAD_DATE_COL).over(batch_window).alias("__next_date"),
    )
    key_window = _timeline_window(dimension)
    payload = comparable_struct(counted.rows, dimension.payload)
    is_missing_next = ~lead(BATCH_COL).over(key_window).eqNullSafe(col("__next_batch"))
    end_reason = when(is_missing_next, "deleted").when(
        lead(payload).over(key_window) != payload, "changed"
    )
    version_start = when(
        col("__starts"), struct(col(LOAD_DATE_COL).alias(START_DATE_COL), IS_FIRST)
    )
    return (
        lookup(counted.rows, batch_sequence, [BATCH_COL])
        .withColumn("end_reason", end_reason)
        .withColumn(
            "__starts", lag(col("end_reason").isNotNull(), 1, True).over(key_window)
        )
        .withColumn("__opening", last(version_start, ignorenulls=True).over(key_window))
        .filter(col("end_reason").isNotNull() | col("__next_batch").isNull())
        .select(
            *columns(counted.source_columns),
            "__opening.*",
            end_date_before(col("__next_date")).alias(END_DATE_COL),
            "end_reason",
        )
    )


def find_restatements(
    before: DataFrame, after: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return versions present in only one of two histories; ``change`` is 'removed' or 'added'."""
    version_cols = [*columns(dimension.columns), START_DATE_COL, END_DATE_COL]
    signed = before.select(*version_cols, lit(-1).alias("__sign")).union(
        after.select(*version_cols, lit(1))
    )
    net_counts = signed.groupBy(*version_cols).agg(F.sum("__sign").alias("__sign"))
    change_type = when(col("__sign") < 0, "removed").otherwise("added")
    return net_counts.filter(col("__sign") != 0).select(
        change_type.alias("change"), *version_cols
    )


def summarize_load_activity(feed: Feed, dimension: Dimension) -> DataFrame:
    """Count the inserted, updated, unchanged and absent keys in each batch of a raw, sequenced feed."""
    rows = blank_to_null(feed.rows, dimension.partition_by)
    per_key = rows.groupBy(*columns(dimension.keys), BATCH_COL, LOAD_DATE_COL).agg(
        count("*").alias("__rows"),
        max_by(comparable_struct(rows, dimension.payload), SEQUENCE_COL).alias(
            "__values"
        ),
    )
    is_unchanged = lag("__values").over(_timeline_window(dimension)) == col("__values")
    per_batch = (
        per_key.withColumn("__same", is_unchanged)
        .groupBy(BATCH_COL, LOAD_DATE_COL)
        .agg(
            F.sum("__rows").alias("rows_read"),
            F.sum(col("__rows") - 1).alias("superseded"),
            count_if(col("__same").isNull()).alias("inserted"),
            count_if(~col("__same")).alias("updated"),
            count_if("__same").alias("unchanged"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per batch.
    cumulative_key_count = F.sum("inserted").over(Window.orderBy(BATCH_COL))
    absent_count = (
        cumulative_key_count - col("inserted") - col("updated") - col("unchanged")
    )
    return (
        per_batch.withColumn("absent", absent_count)
        .drop(BATCH_COL)
        .withColumnRenamed(LOAD_DATE_COL, "load_date")
    )


def _timeline_window(dimension: Dimension) -> WindowSpec:
    return Window.partitionBy(*columns(dimension.keys)).orderBy(BATCH_COL)
