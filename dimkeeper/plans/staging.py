"""Stage delimited files that match a glob pattern, without a predefined schema or separator."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql.functions import col, transform
from pyspark.sql.types import StructType

from dimkeeper.functions.delimited import field_at
from dimkeeper.plans.loads import pending_batches
from dimkeeper.sources import files
from dimkeeper.sources.delimited import (
    Delivery,
    ParsedFiles,
    read_headers,
    fill_empty_column_names,
)
from dimkeeper.sources.landing import register_files
from dimkeeper.sources.literals import literal_frame
from dimkeeper.sources.publish import Change, publish
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table

# Candidate separators. The most frequent one in a file's header is used; ties go to the first listed.
SEPARATORS = (",", "\t", "|")
FILES_PER_PASS = 10_000

_FILES_SCHEMA = (
    "landing_id long, path string, field_sep string, column_names array<string>"
)
_RECORDS_SCHEMA = (
    "landing_id long, column_names array<string>, field_values array<string>"
)


def stage_matching_files(pattern: str, staging: Table) -> Table:
    """Append the records of every file that matches ``pattern`` and has not been staged yet.

    Files may differ in separator, columns and line endings (CR, LF or CRLF), so each record is
    stored as parallel ``column_names`` and ``field_values`` arrays, with null for empty or missing
    values. File metadata goes to ``staged_files_table``, and lines with malformed quoting go to the
    ``__badly_quoted`` companion table. A modified file is treated as a new file.
    """
    staging.create(StructType.fromDDL(_RECORDS_SCHEMA))
    staged_files_table(staging).create(StructType.fromDDL(_FILES_SCHEMA))
    for paths in batched(files.expand_glob(staging.spark, pattern), FILES_PER_PASS):
        deliveries = register_files(staging.beside("deliveries"), paths)
        pending_ids = set(
            pending_batches(staging, [delivery.landing_id for delivery in deliveries])
        )
        if pending := [
            delivery for delivery in deliveries if delivery.landing_id in pending_ids
        ]:
            _stage_deliveries(
                [
                    _detect_separator(delivery)
                    for delivery in read_headers(staging.spark, pending)
                ],
                staging,
            )
    return staging


def staged_files_table(staging: Table) -> Table:
    """Return the file metadata table: ``landing_id, path, field_sep, column_names``.

    It has one row per staged file, including files with no records.
    """
    return staging.beside("files")


def _detect_separator(delivery: Delivery) -> Delivery:
    return replace(
        delivery,
        field_sep=max(SEPARATORS, key=delivery.header_line.count),
        cr_ends_lines=True,
    )


def _stage_deliveries(deliveries: Sequence[Delivery], staging: Table) -> None:
    file_metadata = [
        (
            file.landing_id,
            file.path,
            file.field_sep,
            fill_empty_column_names(file.header_line.split(file.field_sep)),
        )
        for file in deliveries
    ]
    files_df = literal_frame(staging.spark, file_metadata, _FILES_SCHEMA)
    field_values = transform(
        "column_names", lambda _, index: field_at(col("fields"), index)
    ).alias("field_values")
    with Scratch(staging.spark) as scratch:
        parsed = ParsedFiles(deliveries, scratch)
        parsed.quarantine(staging.beside("badly_quoted"))
        records_df = (
            parsed.field_lists()
            .join(files_df, "landing_id")
            .select("landing_id", "column_names", field_values)
        )
        publish(
            Change(staged_files_table(staging), files_df.coalesce(1)),
            Change(staging, records_df),
            batches={file.landing_id: file.load_date for file in deliveries},
        )
