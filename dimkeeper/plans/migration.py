"""Schema migrations for dimension tables: add a column, or change the key and partitioning."""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, lit, struct, when
from pyspark.sql.types import StructField

from dimkeeper.dimension import KEY_HASH_COL, RECORD_HASH_COL, Dimension
from dimkeeper.errors import ColumnMismatchError
from dimkeeper.functions.columns import quoted_col, columns, comparable_struct
from dimkeeper.functions.digests import digest
from dimkeeper.functions.validity import is_open
from dimkeeper.operators.keyed import null_safe_join, get_latest_rows, lookup
from dimkeeper.operators.projections import add_digests, blank_to_null
from dimkeeper.operators.versions import IS_FIRST
from dimkeeper.plans.copies import get_lineage_tables, record_copy
from dimkeeper.plans.settings import (
    Settings,
    reconcile_with_table,
    create_dimension_table,
    record_settings,
    read_settings,
)
from dimkeeper.sources.publish import Change, finish_pending, overwrite_table, publish
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table

_ADDED = "__added_column"


def add_tracked_column(
    table: Table, new_dimension: Dimension, field: StructField
) -> None:
    """Add ``field``, a payload column of ``new_dimension``, to a Type 2 table.

    Existing rows, including those in quarantine tables and other copies, get null and no files are
    rewritten. That null means 'not yet known': the first load containing a key backfills its open
    version instead of creating a new one, provided nothing else changed. After that, the column is
    tracked like any other. This operation is idempotent.
    """
    if (
        field.name not in new_dimension.payload
        or field.name in new_dimension.partition_by
    ):
        raise ColumnMismatchError(
            f"{field.name} must be a payload column that the table is not partitioned by"
        )
    finish_pending(table)
    settings = read_settings(table)
    if settings and field.name in settings.dimension.payload:
        return
    if field.name not in table.schema.names:
        old_dimension = replace(
            new_dimension,
            payload=[name for name in new_dimension.payload if name != field.name],
        )
        old_dimension = reconcile_with_table(table, Settings(2, old_dimension))
        record_settings(table, settings := settings or Settings(2, old_dimension))
        open_keys_df = (
            table.read()
            .filter(is_open())
            .select(*columns(new_dimension.keys))
            .distinct()
        )
        _pending_backfill_table(table).store(
            open_keys_df.withColumn(_ADDED, lit(field.name)), [_ADDED]
        )
        # Alter the main table last so that a retry after an interruption repeats every step.
        for lineage_table in reversed(get_lineage_tables(table)):
            lineage_table.add_column(field)
    elif settings is None:
        raise ColumnMismatchError(f"{table.name} has the column {field.name} already")
    payload = list(settings.dimension.payload)
    payload.insert(new_dimension.payload.index(field.name), field.name)
    record_settings(
        table, replace(settings, dimension=replace(settings.dimension, payload=payload))
    )


def backfill_added_columns(
    table: Table, versions_df: DataFrame, dimension: Dimension, scratch: Scratch
) -> None:
    """Backfill columns added by :func:`add_tracked_column`, as the first step of a Type 2 load."""
    if not (pending := _pending_backfill_table(table)).exists() or not (
        pending_partitions := pending.partitions()
    ):
        return
    key_cols = columns(dimension.keys)
    first_versions_df = versions_df.filter(IS_FIRST).select(
        *key_cols,
        struct(*columns(dimension.payload)).alias("__offer"),
        comparable_struct(versions_df, dimension.payload).alias("__values"),
    )
    pending_keys_df = (
        pending.read().groupBy(*key_cols).agg(collect_set(_ADDED).alias("__unknown"))
    )
    incoming_df = scratch.keep(
        null_safe_join(first_versions_df, pending_keys_df, dimension.keys, "inner")
    )

    def apply_backfill(df: DataFrame) -> DataFrame:
        """Backfill open rows that differ from the incoming row only in columns pending backfill.

        These rows are flagged in ``__fits``.
        """
        joined_df = lookup(df, incoming_df, dimension.keys).withColumn(
            "__stored", struct(*columns(df.columns))
        )
        backfill_exprs = {
            name: when(
                array_contains("__unknown", name), col("__offer")[name]
            ).otherwise(quoted_col(name))
            for name in dimension.payload
        }
        can_backfill = is_open() & (
            comparable_struct(df, dimension.payload) == col("__values")
        )
        filled_df = joined_df.withColumns(backfill_exprs).withColumn(
            RECORD_HASH_COL, digest(df, dimension.payload)
        )
        row_struct = when(can_backfill, struct(*columns(df.columns))).otherwise(
            col("__stored")
        )
        return filled_df.select(
            row_struct.alias("__row"), can_backfill.alias("__fits")
        ).select("__row.*", "__fits")

    affected_partitions = table.partitions_of(
        apply_backfill(table.read().filter(is_open())).filter("__fits")
    )
    publish(
        Change(
            pending,
            null_safe_join(pending.read(), incoming_df, dimension.keys, "left_anti"),
            pending_partitions,
        ),
        Change(
            table,
            apply_backfill(table.read(affected_partitions)).drop("__fits"),
            affected_partitions,
        ),
    )


def migrate_type1(table: Table, dimension: Dimension) -> None:
    """Rebuild a Type 1 table under the same name with the key and partitioning of ``dimension``.

    Rows are deduplicated on the new key: the row with the greatest payload is kept, with recomputed
    digests, and the others go to the ``__displaced`` companion table. The new table is built
    separately and swapped in with two renames. The old one remains as a backup, ``__before_1`` (or
    2, and so on), for its owner to drop. An interrupted migration is safe to retry, and rerunning a
    completed one is a no-op.
    """
    new_table = rebuilt_table(table)
    if table.exists():
        finish_pending(table)
        old_settings = read_settings(table)
        if old_settings and old_settings.dimension == dimension:
            return
        existing_df = table.read()
        df = existing_df.drop(KEY_HASH_COL, RECORD_HASH_COL)
        dimension.check_source(df.columns, 1)
        df = blank_to_null(df, dimension.partition_by)
        deduped_df = add_digests(
            get_latest_rows(df, dimension.keys, dimension.payload or dimension.keys),
            dimension,
        )
        new_settings = Settings(
            1, dimension, old_settings.source_names if old_settings else {}
        )
        reconcile_with_table(
            create_dimension_table(new_table, deduped_df, new_settings), new_settings
        )
        finish_pending(new_table)
        overwrite_table(new_table, deduped_df)

        migration_number = next(
            n for n in count(1) if not table.beside(f"before_{n}").exists()
        )
        duplicates_df = df.exceptAll(new_table.read().select(*columns(df.columns)))
        quarantine_table = table.beside("displaced").store(
            duplicates_df.withColumn("__migration", lit(migration_number)),
            ["__migration"],
        )
        backup_table = table.beside(f"before_{migration_number}")
        record_copy(new_table, quarantine_table, backup_table, inherit_from=table)
        table.rename(backup_table)
    new_table.rename(table)


def rebuilt_table(table: Table) -> Table:
    """Return the staging table that :func:`migrate_type1` builds and then swaps in for ``table``."""
    return table.beside("rebuilt")


def _pending_backfill_table(table: Table) -> Table:
    """Return the table of keys not loaded since a column was added, partitioned by column name."""
    return table.beside("unfilled")
