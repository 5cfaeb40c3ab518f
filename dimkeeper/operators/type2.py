"""Merge incoming versions into a stored Type 2 history.

Only a key's first incoming version, its *successor*, is compared with the stored rows; later ones
are already end-dated against each other. Any number of batches therefore needs only one comparison
with the table. Stored histories may be corrupt (several open rows for a key, incorrect flags), so
each open row is evaluated independently.

:func:`merge` returns the full updated history. A load splits the same work into
:func:`detect_changes` and :func:`apply_changes`, and identifies the affected partitions in between.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_sub,
    first,
    lit,
    nullif,
    struct,
    when,
)

from dimkeeper.dimension import END_DATE_COL, OPEN_END, START_DATE_COL, Dimension
from dimkeeper.feed import Feed
from dimkeeper.functions.columns import quoted_col, columns, comparable_struct
from dimkeeper.functions.validity import active_flag_value, is_open
from dimkeeper.operators.keyed import null_safe_join, lookup, anti_join
from dimkeeper.operators.projections import align_to_target, strip_derivable_digests
from dimkeeper.operators.versions import IS_FIRST, to_stored_layout, versions_of

CONFIRMED = "__confirmed"
SUCCESSOR = "__successor"
CLOSES_ON = "__closes_on"


def merge(stored: DataFrame, deduped_feed: Feed, dimension: Dimension) -> DataFrame:
    """Return the history after applying ``deduped_feed``, which must have one row per key and batch.

    A changed key's open row ends the day before the load, even if that precedes its own start date.
    Keys missing from a batch stay open.
    """
    versions = versions_of(deduped_feed, dimension)
    open_rows = stored.filter(is_open()).withColumns(
        {"__values": comparable_struct(stored, dimension.payload), IS_FIRST: lit(True)}
    )
    incoming = versions.withColumn(
        "__values", comparable_struct(versions, dimension.payload)
    )
    new_versions = anti_join(
        incoming, open_rows, [*dimension.keys, "__values", IS_FIRST]
    )
    return _build_next_state(
        stored, _select_successors(versions, dimension), new_versions, dimension
    )


def delta(stored: DataFrame, deduped_feed: Feed, dimension: Dimension) -> DataFrame:
    """Return only the rows that :func:`merge` inserts or expires.

    ``change`` is 'inserted' for a key without an open row, otherwise 'new_version' or 'expired'.
    """
    versions = versions_of(deduped_feed, dimension)
    flag = dimension.flag
    version_cols = columns(
        [*dimension.columns, START_DATE_COL, END_DATE_COL, flag.name]
    )
    is_new_key = col(IS_FIRST) & col(CONFIRMED).isNull()
    new_versions = (
        _drop_confirmed_versions(
            versions, detect_changes(stored, versions, dimension), dimension
        )
        .withColumn(
            flag.name, active_flag_value(flag).cast(stored.schema[flag.name].dataType)
        )
        .select(
            when(is_new_key, "inserted").otherwise("new_version").alias("change"),
            *version_cols,
        )
    )
    with_closing_date = _expire_open_rows(
        stored, _select_successors(versions, dimension), dimension
    )
    return new_versions.union(
        with_closing_date.filter(col(CLOSES_ON).isNotNull()).select(
            lit("expired"), *version_cols
        )
    )


def detect_changes(
    stored: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    *extra_aggs: Column,
    deleted_on: date | None = None,
) -> DataFrame:
    """Return one comparison result per key that has both open rows and incoming versions.

    ``CONFIRMED`` is true if an open row already has the successor's values. ``SUCCESSOR`` is null
    unless an open row must be expired, which keeps the results for unchanged keys small.
    ``extra_aggs`` are computed over the key's open rows and may reference ``CLOSES_ON``. If
    ``deleted_on`` is set, open keys without a successor are also returned, to expire the day before.
    """
    open_rows = stored.filter(is_open())
    successors = _select_successors(versions, dimension)
    if deleted_on:
        tombstone = struct(
            lit(None).alias("values"),
            *[lit(deleted_on).alias(name) for name in (START_DATE_COL, END_DATE_COL)],
        )
        joined = lookup(open_rows, successors, dimension.keys)
        joined = joined.withColumn(SUCCESSOR, coalesce(SUCCESSOR, tombstone))
    else:
        joined = null_safe_join(open_rows, successors, dimension.keys, "inner")
    successor_if_expiring = when(col(CLOSES_ON).isNotNull(), col(SUCCESSOR))
    return (
        _with_closing_date(joined, dimension)
        .groupBy(*columns(dimension.keys))
        .agg(
            bool_or(_equals_successor(stored, dimension)).alias(CONFIRMED),
            first(successor_if_expiring, ignorenulls=True).alias(SUCCESSOR),
            *extra_aggs,
        )
    )


def apply_changes(
    stored: DataFrame,
    versions: DataFrame,
    changes: DataFrame,
    dimension: Dimension,
    *,
    folded: bool = False,
) -> DataFrame:
    """Expire the superseded rows in ``stored`` and append the new versions.

    ``stored`` may be any subset of the history that includes the rows to expire. If ``folded`` is set,
    derivable digests are stripped before the join (see ``strip_derivable_digests``) and the caller
    must restore them.
    """
    successors = changes.filter(col(SUCCESSOR).isNotNull()).select(
        *columns(dimension.keys), SUCCESSOR
    )
    return _build_next_state(
        stored,
        successors,
        _drop_confirmed_versions(versions, changes, dimension),
        dimension,
        folded,
    )


def _build_next_state(
    stored: DataFrame,
    successors: DataFrame,
    new_versions: DataFrame,
    dimension: Dimension,
    folded: bool = False,
) -> DataFrame:
    """Build the updated history. Rows that are already closed bypass the join."""
    new_versions = align_to_target(
        to_stored_layout(new_versions, dimension), stored.schema
    )
    if folded:
        stored = strip_derivable_digests(stored, dimension)
        new_versions = strip_derivable_digests(new_versions, dimension)
    return (
        stored.filter(~is_open().eqNullSafe(True))
        .union(
            _expire_open_rows(stored, successors, dimension).select(
                *columns(stored.columns)
            )
        )
        .union(new_versions)
    )


def _select_successors(versions: DataFrame, dimension: Dimension) -> DataFrame:
    successor = struct(
        comparable_struct(versions, dimension.payload).alias("values"),
        START_DATE_COL,
        END_DATE_COL,
    )
    return versions.filter(IS_FIRST).select(
        *columns(dimension.keys), successor.alias(SUCCESSOR)
    )


def _drop_confirmed_versions(
    versions: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    confirmed_flags = changes.select(*columns(dimension.keys), CONFIRMED)
    already_stored = col(IS_FIRST) & col(CONFIRMED).eqNullSafe(True)
    return lookup(versions, confirmed_flags, dimension.keys).filter(~already_stored)


def _expire_open_rows(
    stored: DataFrame, successors: DataFrame, dimension: Dimension
) -> DataFrame:
    with_closing_date = _with_closing_date(
        lookup(stored.filter(is_open()), successors, dimension.keys), dimension
    )
    flag = dimension.flag
    closed_flag = lit(flag.closed).cast(stored.schema[flag.name].dataType)
    return with_closing_date.withColumns(
        {
            END_DATE_COL: coalesce(CLOSES_ON, END_DATE_COL),
            flag.name: when(col(CLOSES_ON).isNull(), quoted_col(flag.name)).otherwise(
                closed_flag
            ),
        }
    )


def _with_closing_date(open_rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Add ``CLOSES_ON``, the new end date of each open row, or null if it stays open.

    A row with the same payload as its successor takes the successor's end date. Other rows end the
    day before their successor starts.
    """
    successor = col(SUCCESSOR)
    closing_date = when(
        _equals_successor(open_rows, dimension),
        nullif(successor[END_DATE_COL], lit(OPEN_END)),
    ).otherwise(date_sub(successor[START_DATE_COL], 1))
    return open_rows.withColumn(CLOSES_ON, closing_date)


def _equals_successor(rows: DataFrame, dimension: Dimension) -> Column:
    return comparable_struct(rows, dimension.payload) == col(f"{SUCCESSOR}.values")
