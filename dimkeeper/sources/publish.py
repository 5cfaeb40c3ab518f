"""Staged commits for safely updating a table with rows derived from that same table.

Plain Parquet tables have no transactions, so a change is published in three steps:

1. Stage: the new rows are written once, in their final layout, to a directory next to the table.
   A failure here leaves the table untouched.
2. Commit: a table property is set to the manifest path. The change is now considered committed.
3. Apply: the replaced partitions are cleared, the staged files are moved in, and the property is
   removed. If this is interrupted, :func:`finish_pending` resumes it.

Only partitions with deleted or updated rows are rewritten; the others are appended to. Concurrent
writers are not supported, and readers may see a partially applied change during step 3.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from dimkeeper.feed import BatchId
from dimkeeper.sources import files
from dimkeeper.sources.literals import literal_frame
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Finish, Table

logger = logging.getLogger(__name__)

# Batch ids for the load log, optionally mapped to effective dates. A date id defaults to that date.
Batches = Sequence[BatchId] | Mapping[BatchId, date | None]

_PENDING = "pending"


@dataclass(frozen=True)
class Change:
    """A write that clears the ``replaced`` partitions and inserts ``rows``, which may target any partition."""

    table: Table
    rows: DataFrame
    replaced: Collection[str] = ()
    finish: Finish | None = None


@dataclass(frozen=True)
class _StagedChange:
    table: str
    folder: str
    replaced: list[str]

    def apply(self, spark: SparkSession) -> None:
        """Apply idempotently: a marker records the clear before any file moves, and each file moves once."""
        table = Table(spark, self.table)
        cleared_marker = f"{self.folder}/_cleared"
        if not files.exists(spark, self.folder):
            raise FileNotFoundError(
                f"{self.folder}, the staged change of {self.table}, is gone"
            )
        if self.replaced and not files.exists(spark, cleared_marker):
            table.clear(self.replaced)
            files.make_folder(spark, cleared_marker)
        table.adopt(self.folder)


def publish(*changes: Change, batches: Batches = ()) -> None:
    """Apply the changes in order and record ``batches`` in the load log of the last change's table.

    That table also stores the pending marker used to recover an interrupted run.
    """
    for change in changes:
        if change.table.note(_PENDING):
            raise RuntimeError(
                f"{change.table.name} is half changed; call finish_pending first"
            )
    primary_table = changes[-1].table
    staging_dirs = []
    staged_changes = []
    with ExitStack() as failure_cleanup:
        for change in (
            *changes,
            *([_build_log_change(primary_table, batches)] if batches else []),
        ):
            staging_dirs.append(
                failure_cleanup.enter_context(
                    Scratch(primary_table.spark, beside=change.table.location)
                )
            )
            staged_changes.append(
                _StagedChange(
                    change.table.name,
                    staging_dirs[-1].new_path(),
                    sorted(change.replaced),
                )
            )
            change.table.write_beside(
                change.rows, staged_changes[-1].folder, change.finish
            )
        manifest_path = staging_dirs[len(changes) - 1].new_path()
        files.write_text(
            primary_table.spark,
            manifest_path,
            json.dumps([asdict(change) for change in staged_changes]),
        )
        success_cleanup = failure_cleanup.pop_all()

    primary_table.set_note(_PENDING, manifest_path)
    for change in staged_changes:
        change.apply(primary_table.spark)
    primary_table.set_note(_PENDING, None)
    success_cleanup.close()


def overwrite_table(table: Table, df: DataFrame, batches: Batches = ()) -> None:
    """Overwrite the entire table with ``df``, which may be derived from it."""
    publish(Change(table, df, table.partitions()), batches=batches)


def rewrite_partitions(
    table: Table, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``transform`` to the partitions containing rows of ``affected_df`` and write back the result."""
    partition_ids = table.partitions_of(affected_df)
    publish(Change(table, transform(table.read(partition_ids)), partition_ids))


def finish_pending(table: Table) -> bool:
    """Complete any interrupted change and return whether one was pending.

    Every job calls this before reading a table it is going to modify.
    """
    manifest_path = table.note(_PENDING) if table.exists() else None
    if manifest_path is None:
        return False
    for entry in json.loads(b"".join(files.read_chunks(table.spark, manifest_path))):
        _StagedChange(**entry).apply(table.spark)
        logger.warning(
            "Finished a change of %(table)s; %(folder)s is no longer needed", entry
        )
    table.set_note(_PENDING, None)
    return True


def load_log_table(table: Table) -> Table:
    """Return the companion table that logs each applied ``batch`` (as a string), ``load_date`` and ``applied_at``."""
    return table.beside("loads")


def get_unlogged_batches(table: Table, batches: Sequence[BatchId]) -> list[BatchId]:
    """Return the ``batches`` that are not recorded in the table's load log."""
    if not (log_table := load_log_table(table)).exists():
        return list(batches)
    finish_pending(log_table)
    log_df = (
        log_table.read()
        .select("batch")
        .filter(col("batch").isin(list(map(str, batches))))
    )
    logged_ids = {row.batch for row in log_df.collect()}
    return [batch for batch in batches if str(batch) not in logged_ids]


def _build_log_change(table: Table, batches: Batches) -> Change:
    load_dates = batches if isinstance(batches, Mapping) else {}
    rows = [
        (str(b), load_dates.get(b) or (b if isinstance(b, date) else None))
        for b in batches
    ]
    log_df = literal_frame(table.spark, rows, "batch string, load_date date")
    log_df = log_df.withColumn("applied_at", current_timestamp()).coalesce(1)
    return Change(load_log_table(table).create(log_df.schema), log_df)
