"""Ingest files from a landing directory. See :mod:`dimkeeper.sources.landing` for path conventions.

Files must appear atomically, through a rename or a completed upload. Spark's file source tracks
only paths, so it would miss a daily file that overwrites the previous one. Each trigger therefore
joins the directory listing to a table of already processed paths and modification times.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_set
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from dimkeeper.plans.configured import ConfiguredLoad
from dimkeeper.plans.loads import pending_batches
from dimkeeper.sources.delimited import (
    LANDING_DATE,
    LANDING_ID,
    LINE_NUMBER,
    Delivery,
    ParsedFiles,
    read_headers,
    filter_by_required_columns,
)
from dimkeeper.sources.landing import (
    FILE_VERSION_SCHEMA,
    resolve_deliveries,
    list_inbox,
)
from dimkeeper.sources.literals import literal_frame
from dimkeeper.sources.publish import Change, publish
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table

logger = logging.getLogger(__name__)

# The whole backlog is sorted first, then processed in chunks of this many deliveries.
DELIVERIES_AT_ONCE = 10_000


def load_landed_files(inbox: str, load: ConfiguredLoad) -> DataStreamWriter:
    """Load each file that lands in ``inbox`` into its configured target table."""
    return _for_each_landed_batch(inbox, load.register, load.load)


def stage_landed_files(
    inbox: str,
    staging_table: Table,
    required_cols: Sequence[str],
    default_separator: str = ",",
) -> DataStreamWriter:
    """Append, exactly once, the records of each landed file whose header has all ``required_cols``.

    The staging table contains ``landing_id`` and the required columns, partitioned by ``load_date``.
    Lines with malformed quoting are quarantined in its ``__badly_quoted`` companion table.
    """
    spark = staging_table.spark
    data_fields = [StructField(name, StringType()) for name in required_cols]
    staging_fields = [
        StructField("landing_id", LongType()),
        *data_fields,
        StructField("load_date", DateType()),
    ]
    staging_table.create(StructType(staging_fields), ["load_date"])

    def stage_deliveries(deliveries: list[Delivery]) -> None:
        pending_ids = set(
            pending_batches(
                staging_table, [delivery.landing_id for delivery in deliveries]
            )
        )
        new_deliveries = [
            replace(delivery, field_sep=delivery.field_sep or default_separator)
            for delivery in deliveries
            if delivery.landing_id in pending_ids
        ]
        if not (
            valid_files := filter_by_required_columns(
                spark, read_headers(spark, new_deliveries), required_cols
            )
        ):
            return
        with Scratch(spark) as scratch:
            parsed_files = ParsedFiles(valid_files, scratch)
            parsed_files.quarantine(staging_table.beside("badly_quoted"))
            records_df = parsed_files.records(required_cols).drop(LINE_NUMBER)
            staging_df = records_df.withColumnsRenamed(
                {LANDING_ID: "landing_id", LANDING_DATE: "load_date"}
            )
            publish(
                Change(staging_table, staging_df),
                batches={file.landing_id: file.load_date for file in valid_files},
            )

    return _for_each_landed_batch(
        inbox, staging_table.beside("deliveries"), stage_deliveries
    )


def _for_each_landed_batch(
    inbox: str, registry_table: Table, handler: Callable[[list[Delivery]], object]
) -> DataStreamWriter:
    """Poll ``inbox``, using the stream only as a timer. A restart may replay the last deliveries to ``handler``."""
    spark = registry_table.spark
    processed_table = registry_table.beside("handled").create(
        StructType.fromDDL(FILE_VERSION_SCHEMA)
    )

    def poll_inbox(_batch_df: DataFrame, _batch_id: int) -> None:
        history_df = (
            processed_table.read()
            .groupBy("path")
            .agg(collect_set("modified").alias("before"))
        )
        is_new = col("before").isNull() | ~array_contains("before", col("modified"))
        new_files_df = (
            list_inbox(spark, inbox).join(history_df, "path", "left").filter(is_new)
        )
        sorted_files = new_files_df.orderBy(
            "landing_id", "modified", "path"
        ).toLocalIterator()
        for rows in batched(sorted_files, DELIVERIES_AT_ONCE):
            for row in rows:
                if row.before and row.landing_id is not None:
                    logger.warning(
                        "%s was replaced, but each landing_id loads only once", row.path
                    )
            file_versions = {row.path: row.modified for row in rows}
            handler(resolve_deliveries(file_versions, registry_table))
            processed_table.append(
                literal_frame(
                    spark, file_versions.items(), FILE_VERSION_SCHEMA
                ).coalesce(1)
            )

    timer_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return timer_df.writeStream.foreachBatch(poll_inbox)
