"""Surrogate keys for SCD Type 2 versions, and the fact tables that reference them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, year

from dimkeeper.dimension import END_DATE_COL, START_DATE_COL, Dimension
from dimkeeper.functions.columns import quoted_col, columns
from dimkeeper.functions.validity import has_nonempty_period, version_precedence
from dimkeeper.operators.keyed import null_safe_join, lookup
from dimkeeper.operators.numbering import ROW_NUMBER, number_rows
from dimkeeper.operators.temporal_joins import find_effective_versions
from dimkeeper.sources.publish import (
    Change,
    finish_pending,
    publish,
    rewrite_partitions,
)
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table

VERSION_KEY = "version_key"
FIRST_KEY = "first_version_key"
NO_VERSION = 0

_YEAR = "fact_year"


@dataclass(frozen=True)
class VersionKeys:
    """Positive surrogate keys for ``history``, one per distinct business key, start date and payload.

    The keys are stored in the append-only companion table ``__version_keys``, so they stay
    stable when a load closes a version or a rollback reopens it.
    """

    history: Table
    dimension: Dimension

    @property
    def table(self) -> Table:
        return self.history.beside("version_keys")

    @property
    def _identity(self) -> list[str]:
        return [*self.dimension.keys, START_DATE_COL, *self.dimension.payload]

    def assign(self) -> None:
        """Assign surrogate keys to new versions, continuing from the current maximum."""
        finish_pending(self.history)
        versions_df = self.history.read().select(*columns(self._identity))
        finish_pending(
            self.table.create(
                versions_df.withColumn(VERSION_KEY, lit(0).cast("long")).schema
            )
        )
        existing_df = self.table.read()
        max_key = existing_df.agg(F.max(VERSION_KEY)).collect()[0][0] or NO_VERSION
        # A single aggregation both deduplicates versions and checks for an existing surrogate key.
        new_df = (
            versions_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*columns(self._identity))
            .agg(F.min(VERSION_KEY).alias(VERSION_KEY))
            .filter(col(VERSION_KEY).isNull())
        )
        with Scratch(self.history.spark) as scratch:
            new_df = number_rows(new_df, [], self._identity, scratch).withColumn(
                VERSION_KEY, col(ROW_NUMBER) + max_key
            )
            publish(Change(self.table, new_df.select(*columns(existing_df.columns))))

    def in_force(
        self, facts_df: DataFrame, join_keys: Sequence[str], date_col: str
    ) -> DataFrame:
        """Return the effective ``VERSION_KEY`` per distinct fact key and date, or ``NO_VERSION`` if none."""
        key_dimension = Dimension(self.dimension.keys, [VERSION_KEY])
        effective_df = find_effective_versions(
            facts_df, self._numbered_periods(), key_dimension, join_keys, date_col
        )
        version_key = coalesce(f"version.{VERSION_KEY}", lit(NO_VERSION))
        return effective_df.select(
            *columns([*join_keys, date_col]), version_key.alias(VERSION_KEY)
        )

    def _numbered_periods(self) -> DataFrame:
        """Return the highest-precedence version's end date and surrogate key per business key and start date.

        Both aggregations and the join share one partitioning, and the payload is not carried downstream.
        """
        group_cols = [*self.dimension.keys, START_DATE_COL]
        end_date = col(f"__winner.{END_DATE_COL}")
        top_versions_df = (
            self.history.read()
            .filter(has_nonempty_period())
            .groupBy(*columns(group_cols))
            .agg(F.max(version_precedence(self.dimension)).alias("__winner"))
        )
        # Erasure can make two versions identical, so break ties with the lowest surrogate key.
        version_key = F.min(
            when(
                version_precedence(self.dimension) == col("__winner"), col(VERSION_KEY)
            )
        )
        candidates_df = top_versions_df.join(
            self.table.read(), group_cols, "left"
        ).withColumn(END_DATE_COL, end_date)
        return candidates_df.groupBy(*columns(group_cols), END_DATE_COL).agg(
            version_key.alias(VERSION_KEY)
        )


@dataclass(frozen=True)
class FactTable:
    """A fact table, unique on ``ids``, referencing the version of join key ``on`` effective on ``day``.

    Alongside ``VERSION_KEY``, each row keeps its original surrogate key in ``FIRST_KEY`` so that
    restated facts can be identified. The table is partitioned by the year of ``day``: most loads
    change only recent history, in which case only recent partitions are rewritten.
    """

    table: Table
    versions: VersionKeys
    ids: Sequence[str]
    on: Sequence[str]
    day: str

    def add(self, facts_df: DataFrame) -> None:
        """Insert facts whose IDs are not yet in the table. Rows sharing an ID must be exact duplicates."""
        self.versions.assign()
        finish_pending(self.table)
        new_df = facts_df.dropDuplicates(list(self.ids))
        if self.table.exists():
            new_df = null_safe_join(new_df, self.table.read(), self.ids, "left_anti")
        with Scratch(self.table.spark) as scratch:
            new_df = scratch.keep(new_df)
            keyed_df = lookup(
                new_df,
                self.versions.in_force(new_df, self.on, self.day),
                [*self.on, self.day],
            )
            output_df = keyed_df.withColumns(
                {FIRST_KEY: col(VERSION_KEY), _YEAR: year(quoted_col(self.day))}
            )
            publish(Change(self.table.create(output_df.schema, [_YEAR]), output_df))

    def refresh(self) -> None:
        """Update the surrogate keys of facts that resolve to a different version after a history change."""
        self.versions.assign()
        finish_pending(self.table)
        facts_df = self.table.read()
        join_keys = [*self.on, self.day]
        current_keys_df = self.versions.in_force(
            facts_df, self.on, self.day
        ).withColumnRenamed(VERSION_KEY, "__now")
        stored_keys_df = facts_df.select(*columns(join_keys), VERSION_KEY, _YEAR)
        with Scratch(self.table.spark) as scratch:
            stale_df = null_safe_join(
                stored_keys_df, current_keys_df, join_keys, "inner"
            ).filter(col(VERSION_KEY) != col("__now"))
            updates_df = scratch.keep(stale_df.drop(VERSION_KEY).distinct())

            def apply_key_updates(df: DataFrame) -> DataFrame:
                joined_df = lookup(df, updates_df.drop(_YEAR), join_keys)
                return joined_df.withColumn(
                    VERSION_KEY, coalesce("__now", VERSION_KEY)
                ).drop("__now")

            rewrite_partitions(self.table, updates_df, apply_key_updates)
