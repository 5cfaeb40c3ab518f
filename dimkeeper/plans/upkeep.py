"""Maintenance jobs for dimension tables. Each job is safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_distinct,
    date_add,
    lit,
    when,
    year,
)

from dimkeeper.dimension import END_DATE_COL, RECORD_HASH_COL, START_DATE_COL, Dimension
from dimkeeper.feed import LOAD_DATE_COL, Feed
from dimkeeper.functions.columns import quoted_col, columns
from dimkeeper.functions.digests import digest
from dimkeeper.functions.validity import is_open
from dimkeeper.operators import history, type2
from dimkeeper.operators.keyed import null_safe_join, lookup
from dimkeeper.operators.temporal_joins import inferred_members
from dimkeeper.operators.versions import to_stored_layout
from dimkeeper.plans.copies import get_lineage_tables, record_copy
from dimkeeper.plans.splicing import sightings_table
from dimkeeper.sources.publish import (
    Change,
    finish_pending,
    load_log_table,
    publish,
    rewrite_partitions,
)
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table

ARCHIVE_PARTITION = "end_year"


def roll_back(table: Table, dimension: Dimension, as_of_date: date) -> None:
    """Restore the table to its state at the end of ``as_of_date``.

    Later batches are also removed from the load log and the sightings table, so they can be reloaded.
    """
    finish_pending(table)
    stored_df, flag = table.read(), dimension.flag
    open_flag = lit(flag.open).cast(stored_df.schema[flag.name].dataType)
    is_open_and_flagged = is_open() & quoted_col(flag.name).eqNullSafe(open_flag)
    is_affected = (col(START_DATE_COL) > lit(as_of_date)) | (
        (col(END_DATE_COL) >= lit(as_of_date)) & ~is_open_and_flagged
    )
    partitions = table.partitions_of(stored_df.filter(is_affected))
    changes = [
        Change(
            table,
            history.roll_back(table.read(partitions), dimension, as_of_date),
            partitions,
        )
    ]

    if (load_log := load_log_table(table)).exists():
        is_rolled_back = coalesce(col("load_date") > lit(as_of_date), lit(False))
        changes.insert(
            0,
            Change(
                load_log, load_log.read().filter(~is_rolled_back), load_log.partitions()
            ),
        )
    if (sightings := sightings_table(table)).exists():
        rolled_back_df = sightings.read().filter(col(LOAD_DATE_COL) > lit(as_of_date))
        changes.insert(
            0,
            Change(
                sightings,
                rolled_back_df.limit(0),
                sightings.partitions_of(rolled_back_df),
            ),
        )
    publish(*changes)


def archive_closed_versions(
    live_table: Table, archive_table: Table, cutoff_date: date, location: str
) -> None:
    """Move versions that ended before ``cutoff_date`` to an external table partitioned by end year.

    Both writes are published together, so a failure between them cannot lose or duplicate rows.
    """
    finish_pending(live_table)
    should_archive = coalesce(col(END_DATE_COL) < lit(cutoff_date), lit(False))
    partitions = live_table.partitions_of(live_table.read().filter(should_archive))
    affected_df = live_table.read(partitions)
    archive_df = affected_df.filter(should_archive).withColumn(
        ARCHIVE_PARTITION, year(END_DATE_COL)
    )
    archive_table.create(archive_df.schema, [ARCHIVE_PARTITION], location=location)
    record_copy(live_table, archive_table)
    publish(
        Change(archive_table, archive_df),
        Change(live_table, affected_df.filter(~should_archive), partitions),
    )


def erase_keys(
    table: Table, dimension: Dimension, keys_df: DataFrame, column_names: Sequence[str]
) -> None:
    """Set ``column_names`` to null for the given keys, in the table and all its downstream tables.

    This includes its quarantine and sightings tables, archives, repaired copies and published deltas.
    Values are erased before rows are staged, and the affected partitions are overwritten, so the
    values remain neither in those tables' files nor in a temporary copy. Files left behind by
    earlier killed runs are not scanned.
    """
    with Scratch(table.spark) as scratch:
        distinct_keys_df = scratch.keep(
            keys_df.select(*columns(dimension.keys)).distinct()
        )
        for lineage_table in get_lineage_tables(table):
            _erase_in_table(lineage_table, dimension, distinct_keys_df, column_names)


def write_repaired_history(
    source: Table | DataFrame, dimension: Dimension, target: Table
) -> Table:
    """Write the repaired history, backing up dropped or modified rows to the ``__originals`` companion table.

    If ``source`` is a table, later erasures in it propagate to both outputs.
    """
    source_df = _rows_for_copy(source, target)
    with Scratch(target.spark) as scratch:
        target.beside("originals").store(
            history.find_rows_changed_by_repair(source_df, dimension, scratch)
        )
    return target.store(history.repair(source_df, dimension))


def add_inferred_members(
    table: Table,
    dimension: Dimension,
    facts_df: DataFrame,
    join_keys: Sequence[str],
    date_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Append versions with a null payload for early-arriving facts, and return their validity periods.

    The placeholders cover those facts from then on, so a rerun adds nothing.
    """
    finish_pending(table)
    stored_df = table.read()
    members_df = scratch.keep(
        inferred_members(facts_df, stored_df, dimension, join_keys, date_col)
    )
    null_payload = {
        name: lit(None).cast(stored_df.schema[name].dataType)
        for name in dimension.payload
    }
    publish(
        Change(table, to_stored_layout(members_df.withColumns(null_payload), dimension))
    )
    return members_df


def publish_delta(
    target: Table, source: Table | DataFrame, feed: Feed, dimension: Dimension
) -> None:
    """Write the versions a load inserts and expires to a table partitioned by each change's ``load_date``.

    A rerun overwrites those partitions instead of duplicating their rows. If ``source`` is
    a table, later erasures in it propagate to ``target``.
    """
    load_date = when(col("change") == "expired", date_add(END_DATE_COL, 1)).otherwise(
        col(START_DATE_COL)
    )
    delta_df = type2.delta(_rows_for_copy(source, target), feed, dimension)
    target.store(delta_df.withColumn("load_date", load_date), ["load_date"])


def compact_small_files(
    table: Table, *, small_file_bytes: int = 8 * 2**20, tolerated: int = 50
) -> None:
    """Compact partitions with more than ``tolerated`` small files, without changing their rows.

    Closed history and load logs gain a file with every load, so run this periodically.
    """
    finish_pending(table)
    partition_cols = columns(table.partition_by)
    fragmented_partitions_df = (
        table.read()
        .filter(col("_metadata.file_size") < small_file_bytes)
        .groupBy(*partition_cols)
        .agg(count_distinct("_metadata.file_name").alias("__files"))
        .filter(col("__files") > tolerated)
    )
    rewrite_partitions(table, fragmented_partitions_df, lambda df: df.hint("rebalance"))


def _rows_for_copy(source: Table | DataFrame, target: Table) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    finish_pending(source)
    record_copy(source, target)
    return source.read()


def _erase_in_table(
    table: Table, dimension: Dimension, keys_df: DataFrame, column_names: Sequence[str]
) -> None:
    def apply_erasure(df: DataFrame) -> DataFrame:
        flagged_df = lookup(
            df, keys_df.withColumn("__erase", lit(True)), dimension.keys
        )
        return history.erase(flagged_df, dimension, column_names, col("__erase")).drop(
            "__erase"
        )

    finish_pending(table)
    stored_df = table.read()
    erasure_conditions = [quoted_col(name).isNotNull() for name in column_names]
    if RECORD_HASH_COL in stored_df.columns:
        erasure_conditions.append(
            col(RECORD_HASH_COL) != digest(stored_df, dimension.payload)
        )
    candidates_df = stored_df.filter(array_contains(array(*erasure_conditions), True))
    rewrite_partitions(
        table,
        null_safe_join(candidates_df, keys_df, dimension.keys, "left_semi"),
        apply_erasure,
    )
