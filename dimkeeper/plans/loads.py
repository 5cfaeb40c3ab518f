"""Load batches into SCD Type 1 and Type 2 tables.

A load creates its table if needed, applies any number of batches in a single pass, and writes
through :mod:`dimkeeper.sources.publish` so that a failure cannot lose existing rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    date_add,
    explode,
    lit,
    when,
)

from dimkeeper.dimension import START_DATE_COL, Dimension
from dimkeeper.errors import BackdatedLoadError, LoadRefused
from dimkeeper.feed import BATCH_COL, BatchId, Feed
from dimkeeper.operators import type1, type2
from dimkeeper.operators.keyed import null_safe_join
from dimkeeper.operators.projections import cast_like, unfold_digests
from dimkeeper.operators.type1 import Absent
from dimkeeper.operators.versions import (
    IS_FIRST,
    to_stored_layout,
    full_extract_versions_of,
    versions_of,
)
from dimkeeper.plans.gate import deduplicate_feed
from dimkeeper.plans.migration import backfill_added_columns, rebuilt_table
from dimkeeper.plans.settings import (
    Settings,
    reconcile_with_table,
    create_dimension_table,
)
from dimkeeper.sources.buckets import KeyBuckets
from dimkeeper.sources.publish import (
    Batches,
    Change,
    finish_pending,
    load_log_table,
    overwrite_table,
    publish,
    rewrite_partitions,
    get_unlogged_batches,
)
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Whether a load created its table, and how many source rows it quarantined."""

    created: bool
    superseded: int


def load_type1(
    table: Table,
    feed: Feed,
    dimension: Dimension,
    *,
    absent: Absent = Absent.DROP_IN_LOADED_PARTITIONS,
    log_as: Batches = (),
    source_names: Mapping[str, str] | None = None,
) -> LoadReport:
    """Upsert the feed's rows by key; ``absent`` controls how keys missing from the feed are handled.

    A key whose partition changes is removed from its old partition. ``log_as`` is written to the
    table's load log, and ``source_names`` to the ``Settings`` of a new table.
    """
    is_new_table, feed, dimension = _prepare_load(table, feed, Settings(1, dimension))
    absent = absent.applied_to(dimension)
    with Scratch(table.spark) as scratch:
        deduped_feed, superseded_count = deduplicate_feed(
            feed, dimension, table, scratch
        )
        if is_new_table:
            initial_df = type1.surviving_batch_rows(deduped_feed, dimension, absent)
            create_dimension_table(
                table, initial_df, Settings(1, dimension, source_names or {})
            )
            publish(Change(table, initial_df), batches=log_as)
        elif absent is Absent.DROP:
            overwrite_table(
                table,
                type1.surviving_batch_rows(deduped_feed, dimension, absent),
                log_as,
            )
        else:
            deduped_feed = deduped_feed.with_rows(scratch.keep(deduped_feed.rows))
            publish(
                _plan_type1_change(table, deduped_feed, dimension, absent),
                batches=log_as,
            )
    return LoadReport(is_new_table, superseded_count)


def load_type2(
    table: Table,
    feed: Feed,
    dimension: Dimension,
    *,
    close_absent: bool = False,
    refuse_backdated: bool = False,
    log_as: Batches = (),
    source_names: Mapping[str, str] | None = None,
) -> LoadReport:
    """Insert a version for each new or changed key, and close the version it replaces.

    With ``close_absent``, each non-empty batch is treated as a full extract, and keys missing from it
    are closed. With ``refuse_backdated``, a load dated before the start of a version it would close
    is rejected. ``log_as`` is written to the table's load log, and ``source_names`` to the
    ``Settings`` of a new table.
    """
    is_new_table, feed, dimension = _prepare_load(table, feed, Settings(2, dimension))
    with Scratch(table.spark) as scratch:
        deduped_feed, superseded_count = deduplicate_feed(
            feed, dimension, table, scratch
        )
        versions_df = (full_extract_versions_of if close_absent else versions_of)(
            deduped_feed, dimension
        )
        if is_new_table:
            initial_df = to_stored_layout(versions_df, dimension)
            create_dimension_table(
                table, initial_df, Settings(2, dimension, source_names or {})
            )
            publish(Change(table, initial_df), batches=log_as)
        else:
            versions_df = scratch.keep(versions_df)
            backfill_added_columns(table, versions_df, dimension, scratch)
            changes_df = scratch.keep(
                _detect_type2_changes(table, versions_df, dimension, close_absent)
            )
            if refuse_backdated and (
                key_count := changes_df.filter("__backdated").count()
            ):
                raise BackdatedLoadError(
                    f"{key_count} keys of {table.name} have a version that starts after the load"
                )
            publish(
                _plan_type2_change(table, versions_df, changes_df, dimension),
                batches=log_as,
            )
    return LoadReport(is_new_table, superseded_count)


def catch_up(
    load_fn: Callable[..., LoadReport],
    table: Table,
    feed: Feed,
    dimension: Dimension,
    *,
    max_batches: int | None = None,
) -> list[BatchId]:
    """Run ``load_fn`` on the oldest batches missing from the table's load log, and return their IDs.

    Rows and log entries are published together, so a run can be interrupted at any point and
    restarted without applying a batch twice. ``max_batches`` limits the batches per run. A batch
    that arrives after a newer one was applied is rejected, since it would overwrite newer data.
    """
    load_dates = feed.load_dates()
    pending = pending_batches(table, list(load_dates))[:max_batches]
    if pending:
        _reject_backdated_batch(table, feed, pending[0])
        load_fn(
            table,
            feed.only(pending),
            dimension,
            log_as={batch: load_dates[batch] for batch in pending},
        )
        logger.info(
            "Applied batches %s to %s", ", ".join(map(str, pending)), table.name
        )
    return pending


def pending_batches(table: Table, batches: Sequence[BatchId]) -> list[BatchId]:
    """Return the ``batches`` that have not been applied to the table."""
    finish_pending(table)
    if load_log_table(table).exists() and not table.exists():
        raise RuntimeError(
            f"{table.name} is gone but its load log is not; drop that to start anew"
        )
    return get_unlogged_batches(table, batches)


def upsert_rows(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``df``, which must have one row per key, replacing matching rows in any partition."""
    buckets = KeyBuckets.of(table, keys)
    rewrite_partitions(
        table,
        null_safe_join(buckets.read(table, df), df, keys, "left_semi"),
        lambda existing_df: null_safe_join(
            existing_df, df, keys, "left_anti"
        ).unionByName(buckets.assign(df)),
    )


def _reject_backdated_batch(table: Table, feed: Feed, batch: BatchId) -> None:
    log_df = load_log_table(table).read_if_exists()
    is_newer = col("batch").try_cast(feed.rows.schema[BATCH_COL].dataType) > lit(batch)
    if log_df is not None and not log_df.filter(is_newer).isEmpty():
        raise BackdatedLoadError(
            f"batch {batch} is older than one that {table.name} has taken"
        )


def _prepare_load(
    table: Table, feed: Feed, settings: Settings
) -> tuple[bool, Feed, Dimension]:
    """Validate the load and return whether the table is new, plus the feed and dimension aligned to it."""
    settings.dimension.check_source(feed.source_columns, settings.scd_type)
    if not table.exists():
        if rebuilt_table(table).exists():
            raise LoadRefused(
                f"{table.name} is half migrated; run the migration again first"
            )
        return True, feed, settings.dimension
    dimension = reconcile_with_table(table, settings)
    finish_pending(table)
    return False, feed.with_rows(cast_like(feed.rows, table.schema)), dimension


def _plan_type1_change(
    table: Table, deduped_feed: Feed, dimension: Dimension, absent: Absent
) -> Change:
    """Plan a Type 1 write.

    Partitions that the feed replaces are never read. The others are rewritten only if they contain
    an incoming key.
    """
    replaced_partitions = (
        set() if absent is Absent.KEEP else table.partitions_of(deduped_feed.rows)
    )
    other_df = table.read().filter(~table.in_partitions(replaced_partitions))
    matched_partitions = table.partitions_of(
        null_safe_join(other_df, deduped_feed.rows, dimension.keys, "left_semi")
    )
    retained_df = null_safe_join(
        table.read(matched_partitions), deduped_feed.rows, dimension.keys, "left_anti"
    )
    incoming_df = type1.surviving_batch_rows(deduped_feed, dimension, absent)
    return Change(
        table,
        retained_df.unionByName(incoming_df),
        replaced_partitions | matched_partitions,
    )


def _detect_type2_changes(
    table: Table, versions_df: DataFrame, dimension: Dimension, close_absent: bool
) -> DataFrame:
    """Detect changes against the table, collecting the partitions in which each key has rows to close."""
    close_date = col(type2.CLOSES_ON)
    return type2.detect_changes(
        table.read(),
        versions_df,
        dimension,
        collect_set(when(close_date.isNotNull(), table.partition_id())).alias(
            "__homes"
        ),
        bool_or(date_add(close_date, 1) < col(START_DATE_COL)).alias("__backdated"),
        deleted_on=(
            versions_df.filter(IS_FIRST).agg(F.min(START_DATE_COL)).collect()[0][0]
            if close_absent
            else None
        ),
    )


def _plan_type2_change(
    table: Table, versions_df: DataFrame, changes_df: DataFrame, dimension: Dimension
) -> Change:
    """Plan a Type 2 write that rewrites partitions with rows to close and only appends to the others."""
    affected_partitions = {
        row[0] for row in changes_df.select(explode("__homes")).distinct().collect()
    }
    merged_df = type2.apply_changes(
        table.read(affected_partitions), versions_df, changes_df, dimension, folded=True
    )
    return Change(
        table,
        merged_df,
        affected_partitions,
        partial(unfold_digests, dimension=dimension),
    )
