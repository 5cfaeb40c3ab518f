"""Config-driven loading: route delivered files to their target tables and load each table."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dimkeeper.dimension import ACTIVE_FLAG, Dimension, sanitize_column_names
from dimkeeper.errors import LoadRefused
from dimkeeper.feed import Feed
from dimkeeper.operators.routing import FIRST_LOAD, MERGE, SETTINGS_TYPE, route
from dimkeeper.plans.loads import load_type1, load_type2, pending_batches
from dimkeeper.plans.settings import Settings, reconcile_with_table, read_settings
from dimkeeper.sources.config import read_load_config
from dimkeeper.sources.delimited import (
    LANDING_DATE,
    LANDING_ID,
    LINE_NUMBER,
    Delivery,
    ParsedFiles,
    deliveries_frame,
    read_headers,
)
from dimkeeper.sources.landing import register_files
from dimkeeper.sources.literals import literal_frame
from dimkeeper.sources.publish import load_log_table
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table
from dimkeeper.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CONTROL_SCHEMA = "load_control"
OUT_OF_ORDER = "overtaken"
FILES_PER_PASS = 2_000
PARALLEL_TARGETS = 4


@dataclass(frozen=True)
class RoutedFile:
    """A delivery with its status (see ``routing.route``) and, if loadable, its table and settings."""

    delivery: Delivery
    status: str
    target: str | None
    table: Table | None = None
    settings: Settings | None = None
    columns: tuple[str, ...] = ()


class ConfiguredLoad:
    """Loads delimited files into the target tables defined in a config file.

    Control tables live in the warehouse's ``load_control`` schema: ``skipped_files`` (with skip
    reasons), ``badly_quoted_lines``, and ``deliveries`` (files passed as plain paths).
    """

    def __init__(self, config_path: str, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._config_path = config_path
        self._warehouse = warehouse
        self.register = warehouse.table(CONTROL_SCHEMA, "deliveries")
        self.skipped_files = warehouse.table(CONTROL_SCHEMA, "skipped_files")
        self.badly_quoted_lines = warehouse.table(CONTROL_SCHEMA, "badly_quoted_lines")

    def load_paths(
        self, paths: Sequence[str], load_date: date | None = None
    ) -> list[RoutedFile]:
        """Register and load paths in the given order. An unmodified file is loaded only once."""
        return self.load(register_files(self.register, paths, load_date))

    def plan_paths(self, paths: Sequence[str]) -> list[RoutedFile]:
        """Return how :meth:`load_paths` would route each file, without writing anything."""
        return self.plan(
            [Delivery(index, path, date.today()) for index, path in enumerate(paths)]
        )

    def load(self, deliveries: Sequence[Delivery]) -> list[RoutedFile]:
        """Load pending deliveries and return every delivery with its status.

        All files are routed before anything is written. Each table's files are loaded in one pass,
        with the same result as loading them sequentially, and tables are loaded in parallel. A file
        that arrives after a newer one was loaded into its table would overwrite newer data, so it is
        skipped as ``OUT_OF_ORDER``. To load both in order, roll the table back and redeliver them.
        """
        routed = self.plan(deliveries)
        pending = [
            file
            for files in _group_by_target(routed)
            for file in _filter_pending_files(files)
        ]
        late_ids = {
            landing_id
            for files in _group_by_target(pending)
            for landing_id in _find_out_of_order_ids(files)
        }
        routed = [
            (
                RoutedFile(file.delivery, OUT_OF_ORDER, file.target)
                if file.delivery.landing_id in late_ids
                else file
            )
            for file in routed
        ]
        pending = [file for file in pending if file.delivery.landing_id not in late_ids]
        self._report_skipped([file for file in routed if file.table is None])
        for offset in range(0, len(pending), FILES_PER_PASS):
            self._load_pass(pending[offset : offset + FILES_PER_PASS])
        return routed

    def plan(self, deliveries: Sequence[Delivery]) -> list[RoutedFile]:
        """Route deliveries using only their headers, without writing anything."""
        deliveries_by_id = {
            file.landing_id: file for file in read_headers(self._spark, deliveries)
        }
        if len(deliveries_by_id) < len(deliveries):
            raise LoadRefused("two deliveries share a landing_id")
        config = read_load_config(self._spark, self._config_path)
        matched_config = config.filter(
            col("file_name").isin(list({d.name for d in deliveries}))
        )
        files_df = deliveries_frame(self._spark, list(deliveries_by_id.values()))
        rows = route(
            files_df, config, self._settings_of(self._tables_in(matched_config))
        ).collect()
        routed = [self._checked(deliveries_by_id[row.landing_id], row) for row in rows]
        table_names = [files[0].table.name for files in _group_by_target(routed)]
        if len(set(table_names)) < len(table_names):
            raise LoadRefused(
                "the config spells one target table in different letter cases"
            )
        return sorted(routed, key=lambda file: file.delivery.landing_id)

    def targets(self) -> dict[str, Table]:
        """Return the existing target tables, keyed by their 'schema.table' name in the config."""
        return self._tables_in(read_load_config(self._spark, self._config_path))

    def _tables_in(self, config: DataFrame) -> dict[str, Table]:
        """Return existing targets. An invalid table name is rejected only when a file is routed to it."""
        tables = {}
        for name_parts in filter(
            all, config.select("target_schema", "target_table").distinct().collect()
        ):
            with suppress(LoadRefused):
                tables[".".join(name_parts)] = self._warehouse.table(*name_parts)
        return {target: table for target, table in tables.items() if table.exists()}

    def _settings_of(self, tables: dict[str, Table]) -> DataFrame:
        rows = []
        for target, table in tables.items():
            if settings := read_settings(table):
                dimension = settings.dimension
                keys, partition_by, column_names = map(
                    settings.as_in_source,
                    (dimension.keys, dimension.partition_by, dimension.columns),
                )
                rows.append(
                    (
                        target,
                        (settings.scd_type, keys, partition_by, sorted(column_names)),
                    )
                )
        return literal_frame(
            self._spark, rows, f"target string, settings {SETTINGS_TYPE}"
        )

    def _checked(self, delivery: Delivery, row: Row) -> RoutedFile:
        """Build a ``RoutedFile``, validating the schema of tables that have no recorded settings."""
        delivery = replace(delivery, field_sep=row.field_sep)
        if row.status not in (FIRST_LOAD, MERGE):
            return RoutedFile(delivery, row.status, row.target)
        scd_type = row.settings.scd_type
        column_map = sanitize_column_names(row.header, scd_type)
        column_names = tuple(column_map[name] for name in dict.fromkeys(row.header))
        partition_map = column_map | (
            {ACTIVE_FLAG.name: ACTIVE_FLAG.name} if scd_type == 2 else {}
        )
        keys = map(column_map.get, row.settings["keys"])
        partition_by = map(partition_map.get, row.settings.partition_by)
        source_names = {new: old for old, new in column_map.items() if new != old}
        settings = Settings(
            scd_type,
            Dimension.of(column_names, list(keys), list(partition_by)),
            source_names,
        )
        table = self._warehouse.table(row.target_schema, row.target_table)
        status = row.status
        if status == FIRST_LOAD and table.exists():
            reconcile_with_table(table, settings)
            status = MERGE
        return RoutedFile(delivery, status, row.target, table, settings, column_names)

    def _report_skipped(self, skipped: Sequence[RoutedFile]) -> None:
        for file in skipped:
            logger.warning(
                "Skipped %s (%s): %s",
                file.delivery.name,
                file.delivery.path,
                file.status,
            )
        skipped_df = literal_frame(
            self._spark,
            [
                (f.delivery.landing_id, f.delivery.name, f.target, f.status)
                for f in skipped
            ],
            "landing_id long, file_name string, target string, reason string",
        )
        reported_df = self.skipped_files.create(skipped_df.schema).read()
        if skipped:
            unreported_df = skipped_df.join(reported_df, "landing_id", "left_anti")
            self.skipped_files.append(unreported_df.coalesce(1))

    def _load_pass(self, files: Sequence[RoutedFile]) -> None:
        with Scratch(self._spark) as scratch, ThreadPoolExecutor(
            PARALLEL_TARGETS
        ) as pool:
            parsed = ParsedFiles([file.delivery for file in files], scratch)
            parsed.quarantine(self.badly_quoted_lines)
            # Wrap once per table so that threads do not share Spark job properties.
            futures = [
                pool.submit(
                    inheritable_thread_target(self._spark)(_load_target), group, parsed
                )
                for group in _group_by_target(files)
            ]
            for future in futures:
                future.result()


def _load_target(files: Sequence[RoutedFile], parsed: ParsedFiles) -> None:
    first = files[0]
    load_dates = {file.delivery.landing_id: file.delivery.load_date for file in files}
    landing_ids = list(load_dates)
    records_df = parsed.records(
        first.settings.as_in_source(first.columns), first.columns
    )
    feed = Feed.dated(
        records_df, LANDING_DATE, sequence=LINE_NUMBER, batch=LANDING_ID
    ).only(landing_ids)
    load_fn = load_type1 if first.settings.scd_type == 1 else load_type2
    load_fn(
        first.table,
        feed,
        first.settings.dimension,
        log_as=load_dates,
        source_names=first.settings.source_names,
    )
    logger.info("Loaded deliveries %s into %s", landing_ids, first.table.name)


def _group_by_target(routed: Sequence[RoutedFile]) -> list[list[RoutedFile]]:
    groups = defaultdict(list)
    for file in routed:
        if file.table is not None:
            groups[file.target].append(file)
    return list(groups.values())


def _filter_pending_files(files: Sequence[RoutedFile]) -> list[RoutedFile]:
    pending_ids = set(
        pending_batches(files[0].table, [file.delivery.landing_id for file in files])
    )
    return [file for file in files if file.delivery.landing_id in pending_ids]


def _find_out_of_order_ids(files: Sequence[RoutedFile]) -> list[int]:
    """Return the landing IDs of files older than one already loaded into their table."""
    if (log_df := load_log_table(files[0].table).read_if_exists()) is None:
        return []
    max_id, max_date = log_df.agg(
        F.max(col("batch").try_cast("long")), F.max("load_date")
    ).collect()[0]
    return [
        delivery.landing_id
        for delivery in (file.delivery for file in files)
        if (max_id is not None and delivery.landing_id < max_id)
        or (
            delivery.is_dated_by_modification
            and max_date is not None
            and delivery.load_date < max_date
        )
    ]
