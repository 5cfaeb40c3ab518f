"""Merge out-of-order rows into an SCD Type 2 table at their effective dates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from dimkeeper.dimension import END_DATE_COL, START_DATE_COL, Dimension
from dimkeeper.errors import LoadRefused
from dimkeeper.feed import LOAD_DATE_COL, Feed
from dimkeeper.functions.columns import columns
from dimkeeper.operators.keyed import null_safe_join
from dimkeeper.operators.projections import (
    cast_like,
    strip_derivable_digests,
    unfold_digests,
)
from dimkeeper.operators.versions import (
    to_stored_layout,
    build_history,
    find_restatements,
    versions_of,
)
from dimkeeper.plans.settings import (
    Settings,
    reconcile_with_table,
    create_dimension_table,
)
from dimkeeper.sources.buckets import KeyBuckets
from dimkeeper.sources.publish import Change, finish_pending, publish
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table


def sightings_table(target: Table) -> Table:
    return target.beside("sightings")


class SplicedHistory:
    """A Type 2 history that supports late-arriving rows from a feed with one batch per load date.

    Versions alone are not enough: when a late row splits a version, the second half starts on the
    next date the old values were observed. Every observation of a key is therefore stored in the
    ``__sightings`` companion table, partitioned by load date. A delivery rebuilds each key's history
    from that key's earliest incoming row, so its cost depends on how late the data is rather than on
    the length of the history. With ``key_buckets`` (see :mod:`dimkeeper.sources.buckets`), the cost
    is also independent of the number of other keys.
    """

    def __init__(
        self, table: Table, dimension: Dimension, key_buckets: int | None = None
    ) -> None:
        self.table = table
        self._dimension = dimension
        self._buckets = KeyBuckets(dimension.keys, key_buckets)
        self._sightings = sightings_table(table)

    def create(self, feed: Feed) -> None:
        """Create the tables from the schema of ``feed`` if they do not exist."""
        self._dimension.check_source(feed.source_columns, 2)
        if not feed.is_sequenced:
            raise LoadRefused(
                "late rows need a sequence column to rank them within their batch"
            )
        settings = Settings(2, self._dimension)
        if self.table.exists():
            if not self._sightings.exists():
                raise LoadRefused(
                    f"{self.table.name} was not built from stored sightings"
                )
            self._dimension = reconcile_with_table(self.table, settings)
            self._buckets = KeyBuckets.of(self.table, self._dimension.keys)
        else:
            self._buckets.create(self._sightings, feed.rows, [LOAD_DATE_COL])
            template_df = build_history(feed, self._dimension)
            create_dimension_table(
                self.table, template_df, settings, self._buckets.count
            )

    def splice(self, feed: Feed, scratch: Scratch) -> DataFrame:
        """Merge the feed into the history and return the 'removed' and 'added' versions.

        The result is valid until the next call. An interrupted call must be retried with the same
        rows, which is safe: merging the same rows again does not change any version.
        """
        self.create(feed)
        finish_pending(self._sightings)
        finish_pending(self.table)
        dimension = self._dimension
        buckets = self._buckets
        restore_digests = partial(unfold_digests, dimension=dimension)
        if self.table.read().isEmpty():
            self._sightings.append(buckets.assign(feed.counted(dimension).rows))
            observations_df = self._sightings.read().repartition(
                *columns(dimension.keys)
            )
            history_df = build_history(
                Feed(observations_df).counted(dimension), dimension
            )
            publish(
                Change(self.table, self._folded(history_df), finish=restore_digests)
            )
            return find_restatements(history_df.limit(0), self.table.read(), dimension)

        incoming_df = scratch.keep(feed.counted(dimension).rows)
        self._sightings.append(buckets.assign(incoming_df))
        existing_df = buckets.read(self.table, incoming_df)
        restated_df = scratch.keep(self._restated_by(incoming_df, existing_df, scratch))
        removed_df = restated_df.filter(col("change") == "removed")
        added_df = self._folded(
            to_stored_layout(restated_df.filter(col("change") == "added"), dimension)
        )
        join_keys = [*dimension.keys, START_DATE_COL]
        partitions = self.table.partitions_of(
            null_safe_join(existing_df, removed_df, join_keys, "left_semi")
        )
        retained_df = null_safe_join(
            strip_derivable_digests(self.table.read(partitions), dimension),
            removed_df,
            join_keys,
            "left_anti",
        )
        publish(
            Change(
                self.table,
                retained_df.unionByName(added_df),
                partitions,
                restore_digests,
            )
        )
        return restated_df

    def _folded(self, versions_df: DataFrame) -> DataFrame:
        """Assign buckets to new versions, cast them to the table's types and strip derivable digests."""
        return strip_derivable_digests(
            cast_like(self._buckets.assign(versions_df), self.table.schema),
            self._dimension,
        )

    def _restated_by(
        self, incoming_df: DataFrame, existing_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the versions that the incoming rows remove and add.

        Each key is rebuilt from its earliest incoming load date. The version in effect just before
        that date is used in place of all earlier observations.

        The date is attached with a window instead of a null-safe join, whose partitioning later steps
        could not reuse, so versions and observations are each shuffled once. Windows stay small even
        for hot keys, because a delivery stores at most one observation per key and batch.
        """
        dimension = self._dimension
        key_cols = columns(self._dimension.keys)
        rebuild_date = col("__since")
        rebuild_dates_df = scratch.keep(
            incoming_df.groupBy(*key_cols).agg(F.min(LOAD_DATE_COL).alias("__since"))
        )
        min_rebuild_date = lit(
            rebuild_dates_df.agg(F.min(rebuild_date)).collect()[0][0]
        )

        def filter_to_rebuild_range(
            df: DataFrame, date_col: str, lookback_days: int
        ) -> DataFrame:
            """Filter by the global cutoff, which is pushed down to the scan, then by each key's cutoff."""
            pruned_df = df.filter(
                col(date_col) >= date_sub(min_rebuild_date, lookback_days)
            )
            return (
                pruned_df.unionByName(rebuild_dates_df, allowMissingColumns=True)
                .withColumn(
                    "__since", F.min(rebuild_date).over(Window.partitionBy(*key_cols))
                )
                .filter(col(date_col) >= date_sub(rebuild_date, lookback_days))
            )

        old_df = filter_to_rebuild_range(existing_df, END_DATE_COL, 1)
        seed_df = old_df.filter(col(START_DATE_COL) < rebuild_date).select(
            *columns(dimension.columns), START_DATE_COL
        )
        observations_df = filter_to_rebuild_range(
            self._buckets.read(self._sightings, incoming_df), LOAD_DATE_COL, 0
        )
        deduped_feed = Feed(
            observations_df.select(*columns(incoming_df.columns))
        ).counted(dimension)
        timeline_df = deduped_feed.rows.unionByName(
            Feed.dated(seed_df, START_DATE_COL).rows, allowMissingColumns=True
        )
        return find_restatements(
            old_df, versions_of(Feed(timeline_df), dimension), dimension
        )
