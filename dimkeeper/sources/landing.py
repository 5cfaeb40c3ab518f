"""Resolve deliveries from landing directory paths, and restore them from an archive.

A path can carry delivery metadata in ``key=value`` directory names, with percent-encoded values::

    <inbox>/landing_id=7/load_date=2024-01-08/field_sep=%7C/people.dat

Each label is optional. A ``file_name=people.dat`` directory of part files can be used in place of the file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lpad,
    regexp_extract,
    regexp_replace,
    row_number,
    spark_partition_id,
    unix_millis,
    when,
)

from dimkeeper.operators.routing import base_name
from dimkeeper.sources import files
from dimkeeper.sources.delimited import Delivery
from dimkeeper.sources.literals import literal_frame
from dimkeeper.sources.tables import Table

# A delivery's full path and modification time in milliseconds. An overwritten file is a new delivery.
FILE_VERSION_SCHEMA = "path string, modified long"

_REGISTRY_SCHEMA = f"{FILE_VERSION_SCHEMA}, landing_id long, load_date date"


def register_files(
    registry: Table, paths: Sequence[str], load_date: date | None = None
) -> list[Delivery]:
    """Register plain paths as deliveries, assigning IDs in input order after the registry's highest ID.

    A path keeps its landing ID and load date until the file is modified, so rerunning the same list
    loads nothing twice. The load date defaults to the date the file is first registered.
    """
    file_versions = dict(files.get_file_version(registry.spark, path) for path in paths)
    entries = _register_versions(
        registry, file_versions, dict.fromkeys(file_versions, load_date or date.today())
    )
    return [
        Delivery(entries[path][0], path, entries[path][1]) for path in file_versions
    ]


def list_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """List deliveries under ``inbox`` as ``FILE_VERSION_SCHEMA`` rows, plus the ``landing_id`` in each path."""
    files_df = spark.read.format("binaryFile").load(inbox, recursiveFileLookup=True)
    delivery_path = regexp_replace("path", r"(?s)(/file_name=[^/]*)/.*", "$1").alias(
        "path"
    )
    versions_df = files_df.groupBy(delivery_path).agg(
        unix_millis(F.max("modificationTime")).alias("modified")
    )
    raw_landing_id = regexp_extract("path", r"(?s).*/landing_id=([^/]*)/", 1)
    return versions_df.withColumn("landing_id", raw_landing_id.try_cast("long"))


def resolve_deliveries(
    file_versions: Mapping[str, int], registry: Table
) -> list[Delivery]:
    """Build deliveries from :func:`list_inbox` rows, given as a mapping of path to modification time.

    Paths without a ``landing_id`` directory are assigned an ID in ``registry``, in input order. An inbox
    should not mix the two ID schemes. The load date defaults to the file's modification date.
    """
    labels_by_path = {path: _parse_path_labels(path) for path in file_versions}
    load_dates = {
        path: date.fromtimestamp(modified_ms / 1000)
        for path, modified_ms in file_versions.items()
    }
    load_dates |= {
        path: date.fromisoformat(labels["load_date"])
        for path, labels in labels_by_path.items()
        if "load_date" in labels
    }
    versions_without_id = {
        path: modified_ms
        for path, modified_ms in file_versions.items()
        if "landing_id" not in labels_by_path[path]
    }
    entries = (
        _register_versions(registry, versions_without_id, load_dates)
        if versions_without_id
        else {}
    )
    return [
        Delivery(
            entries[path][0] if path in entries else int(labels["landing_id"]),
            path,
            load_dates[path],
            labels.get("field_sep"),
            labels.get("file_name"),
            is_dated_by_modification=path in entries and "load_date" not in labels,
        )
        for path, labels in labels_by_path.items()
    ]


def build_inbox_path(inbox: str, delivery: Delivery) -> str:
    """Build the inbox directory path for a delivery's part files, encoding its metadata in the path."""
    labels = {
        "landing_id": delivery.landing_id,
        "load_date": delivery.load_date,
        "field_sep": delivery.field_sep,
        "file_name": delivery.name,
    }
    segments = [
        f"{key}={quote(str(v), safe='')}" for key, v in labels.items() if v is not None
    ]
    return "/".join([inbox, *segments])


def restore_files(
    manifest_df: DataFrame, lines_df: DataFrame, output_dir: str, line_sep: str = "\r\n"
) -> list[Delivery]:
    """Restore archived lines to files with headers in a new directory, returning deliveries in landing order.

    ``manifest_df`` has one row per file: ``landing_id, file_path, load_date, field_sep, header_line``.
    ``lines_df`` has ``landing_id``, a unique ``line_id`` and ``line_text``. Lines are evenly range-partitioned,
    and each file gets one part per partition it spans, so even the largest file is written in parallel.
    The default separator keeps a trailing carriage return in the text from being read as the line ending.
    """
    # Add a placeholder row per file so that empty files still get a header.
    body_df = lines_df.select("landing_id", "line_id", "line_text").unionByName(
        manifest_df.select("landing_id"), allowMissingColumns=True
    )
    # Zero-pad so that part names sort in numeric order.
    part_id = lpad(spark_partition_id().cast("string"), 10, "0")
    is_first_in_part = (
        row_number().over(Window.partitionBy("landing_id", "part").orderBy("line_id"))
        == 1
    )
    (
        body_df.join(manifest_df.select("landing_id", "header_line"), "landing_id")
        .repartitionByRange("landing_id", "line_id")
        .withColumn("part", part_id)
        .withColumn(
            "text",
            concat_ws(
                line_sep, when(is_first_in_part, col("header_line")), "line_text"
            ),
        )
        .sortWithinPartitions("landing_id", "part", "line_id")
        .select("landing_id", "part", "text")
        .write.partitionBy("landing_id", "part")
        .text(output_dir, lineSep=line_sep)
    )
    metadata_df = manifest_df.select(
        "landing_id", "load_date", "field_sep", base_name(col("file_path"))
    )
    return [
        Delivery(
            landing_id,
            f"{output_dir}/landing_id={landing_id}",
            load_date,
            field_sep,
            file_name,
        )
        for landing_id, load_date, field_sep, file_name in sorted(metadata_df.collect())
    ]


def _register_versions(
    registry: Table, file_versions: Mapping[str, int], load_dates: Mapping[str, date]
) -> dict[str, tuple[int, date]]:
    """Return the landing ID and load date for each path, appending new file versions to the registry."""
    spark = registry.spark
    incoming_df = literal_frame(spark, file_versions.items(), FILE_VERSION_SCHEMA)
    registry_df = registry.create(
        literal_frame(spark, [], _REGISTRY_SCHEMA).schema
    ).read()
    existing_entries = {
        row.path: (row.landing_id, row.load_date)
        for row in registry_df.join(incoming_df, incoming_df.columns).collect()
    }
    max_id = registry_df.agg(F.max("landing_id")).collect()[0][0] or 0

    new_paths = [path for path in file_versions if path not in existing_entries]
    new_entries = {
        path: (landing_id, load_dates[path])
        for landing_id, path in enumerate(new_paths, start=max_id + 1)
    }
    if new_entries:
        rows = [
            (path, file_versions[path], *entry) for path, entry in new_entries.items()
        ]
        registry.append(literal_frame(spark, rows, _REGISTRY_SCHEMA).coalesce(1))
    return existing_entries | new_entries


def _parse_path_labels(path: str) -> dict[str, str]:
    """Parse the ``key=value`` directory names in a delivery's path."""
    *dir_names, basename = path.split("/")
    parsed_segments = (
        segment.partition("=")
        for segment in [*dir_names, basename * basename.startswith("file_name=")]
    )
    return {key: unquote(value) for key, is_label, value in parsed_segments if is_label}
