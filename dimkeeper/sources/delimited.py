"""Read delimited files in parallel as string columns, tracking source line numbers.

A *delivery* is a single file, or a directory of part files that each start with the header and are
ordered by name. The header is the first non-blank line. Each record is one line. Lines end in LF or
CRLF; a bare CR also ends a line if the file's header ends in one. See
:mod:`dimkeeper.functions.delimited` for quoting rules.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    raise_error,
    size,
    transform,
    when,
)

from dimkeeper.functions.delimited import (
    field_at,
    parse_header,
    is_blank,
    separator_pattern,
    split_fields,
)
from dimkeeper.session import temporary_setting
from dimkeeper.sources import files
from dimkeeper.sources.literals import literal_frame
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table

LANDING_ID = "__landing_id"
LANDING_DATE = "__landing_date"
LINE_NUMBER = "__line_number"

_PARALLEL_HEADER_READS = 8
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_LINES_SCHEMA = (
    "landing_id long, part string, block long, counter long, line_text string"
)
_HEADER_PATTERN = re.compile(rb"(?:[ \t]*+(?:[\r\n]|\Z))*+([^\r\n]*+)(\r?\n?)")


@dataclass(frozen=True)
class Delivery:
    """An input file. Deliveries are loaded in ``landing_id`` order, and each ID is loaded only once.

    ``file_name`` is matched against the load config and defaults to the path's base name. A
    ``path`` that does not exist is treated as a glob pattern whose matches are the part files.
    """

    landing_id: int
    path: str
    load_date: date
    field_sep: str | None = None
    file_name: str | None = None
    is_dated_by_modification: bool = False
    header_line: str | None = None
    parts: tuple[str, ...] = ()
    cr_ends_lines: bool = False

    @property
    def name(self) -> str:
        return (
            self.path.rstrip("/").rpartition("/")[2]
            if self.file_name is None
            else self.file_name
        )

    def with_header(self, spark: SparkSession) -> Delivery:
        """Return a copy with the part files and header populated. A blank file has an empty header."""
        roots = (
            [self.path]
            if files.exists(spark, self.path)
            else files.expand_glob(spark, self.path)
        )
        parts = tuple(
            part
            for root in roots or [self.path]
            for part in files.list_readable_files(spark, root)
        )
        headers = (_read_header(spark, unquote(part)) for part in parts)
        line, line_sep = next((header for header in headers if header[0]), (b"", b""))
        return replace(
            self,
            header_line=line.decode(errors="replace"),
            parts=parts,
            cr_ends_lines=line_sep == b"\r",
        )


def read_headers(spark: SparkSession, deliveries: Iterable[Delivery]) -> list[Delivery]:
    """Return the deliveries with their headers populated. Reads are I/O-bound, so they run concurrently."""
    with ThreadPoolExecutor(_PARALLEL_HEADER_READS) as pool:
        return list(pool.map(lambda delivery: delivery.with_header(spark), deliveries))


def deliveries_frame(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    return literal_frame(
        spark,
        [
            (d.landing_id, d.name, d.load_date, d.field_sep, d.header_line)
            for d in deliveries
        ],
        "landing_id long, file_name string, load_date date, field_sep string, header_line string",
    )


def filter_by_required_columns(
    spark: SparkSession, deliveries: Sequence[Delivery], required_cols: Sequence[str]
) -> list[Delivery]:
    """Return the deliveries that contain all of ``required_cols``. Headers must already have been read."""
    header = parse_header(col("header_line"), col("field_sep"))
    headers = dict(
        deliveries_frame(spark, deliveries).select("landing_id", header).collect()
    )
    return [
        delivery
        for delivery in deliveries
        if set(required_cols) <= set(headers[delivery.landing_id])
    ]


def fill_empty_column_names(column_names: Sequence[str]) -> list[str]:
    """Replace each empty column name with ``_c`` followed by its zero-based position."""
    return [name or f"_c{position}" for position, name in enumerate(column_names)]


def read_delivery_lines(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read the lines of all deliveries, using one scan for each of the two line ending modes.

    A task reads each ``block`` of a ``part`` sequentially, so ``counter`` gives the line order within it.
    """
    parts_by_line_sep = defaultdict(list)
    for delivery in deliveries:
        for part in delivery.parts:
            parts_by_line_sep[None if delivery.cr_ends_lines else "\n"].append(
                (delivery.landing_id, part)
            )
    scans = [
        _scan_lines(spark, parts, line_sep)
        for line_sep, parts in parts_by_line_sep.items()
    ]
    return (
        reduce(DataFrame.union, scans)
        if scans
        else literal_frame(spark, [], _LINES_SCHEMA)
    )


class ParsedFiles:
    """The lines of one or more deliveries, parsed into fields once and materialized in ``scratch``.

    Each delivery must have ``field_sep`` set and its header read. Blank lines are skipped. If ``headed``
    is false, the first line is also a record, and the columns are named ``_c0``, ``_c1`` and so on.
    """

    def __init__(
        self, deliveries: Sequence[Delivery], scratch: Scratch, *, headed: bool = True
    ):
        spark = scratch.spark
        header = parse_header(col("header_line"), col("field_sep"))
        if not headed:
            header = transform(
                header, lambda _, index: concat(lit("_c"), index.cast("string"))
            )
        self._files = deliveries_frame(spark, deliveries).withColumns(
            {"pattern": separator_pattern(col("field_sep")), "header": header}
        )
        parsed_df = scratch.keep(
            _parse_lines(
                read_delivery_lines(spark, deliveries).join(self._files, "landing_id")
            )
        )
        self._lines = _number_lines(parsed_df, scratch, headed)

    def headers(self) -> dict[int, list[str]]:
        """Return each delivery's column names, keyed by ``landing_id``."""
        return dict(self._files.select("landing_id", "header").collect())

    def field_lists(self) -> DataFrame:
        """Return the ``landing_id``, ``line_number`` and ``fields`` of each successfully parsed line."""
        return self._lines.filter(col("fields").isNotNull()).select(
            "landing_id", "line_number", "fields"
        )

    def records(
        self, column_names: Sequence[str], aliases: Sequence[str] | None = None
    ) -> DataFrame:
        """Select ``column_names`` from the valid lines, skipping deliveries that lack any of them.

        ``LANDING_ID``, ``LANDING_DATE`` and ``LINE_NUMBER`` identify the source of each record.
        """
        required_cols = lit(list(column_names))
        positions = transform(
            required_cols, lambda name: array_position("header", name).cast("int") - 1
        )
        positions_df = self._files.filter(
            size(array_except(required_cols, "header")) == 0
        ).select("landing_id", "load_date", positions.alias("positions"))
        valid_df = self.field_lists().join(positions_df, "landing_id")
        return valid_df.select(
            *[
                field_at(col("fields"), col("positions")[index]).alias(name)
                for index, name in enumerate(aliases or column_names)
            ],
            col("landing_id").alias(LANDING_ID),
            col("load_date").alias(LANDING_DATE),
            col("line_number").alias(LINE_NUMBER),
        )

    def badly_quoted(self) -> DataFrame:
        """Return the raw lines that failed to parse because of an unterminated quoted field."""
        malformed_df = self._lines.filter(col("line_text").isNotNull())
        return malformed_df.select("line_number", "line_text", "landing_id")

    def quarantine(self, table: Table) -> None:
        """Write malformed lines to ``table``, overwriting any previously stored for the same deliveries."""
        table.store(self.badly_quoted(), ["landing_id"])


def read_delimited(
    spark: SparkSession,
    path: str,
    *,
    separator: str = ",",
    header: bool = True,
    quarantine: Table | None = None,
) -> DataFrame:
    """Read a delimited file, or a directory or glob of files with the same header, as string columns.

    For duplicate column names, the first occurrence is used. Lines with malformed quoting are written
    to ``quarantine``. Without a quarantine table they raise an error, so none is silently dropped.
    """
    delivery = Delivery(0, path, date.today(), separator).with_header(spark)
    parsed = ParsedFiles([delivery], Scratch.for_session(spark), headed=header)
    if quarantine is not None:
        parsed.quarantine(quarantine)
    elif malformed_count := parsed.badly_quoted().count():
        raise ValueError(
            f"{path} has {malformed_count} badly quoted lines and no quarantine was given"
        )
    column_names = fill_empty_column_names(parsed.headers()[delivery.landing_id])
    output_cols = [
        field_at(col("fields"), column_names.index(name)).alias(name)
        for name in dict.fromkeys(column_names)
    ]
    return parsed.field_lists().select(*output_cols)


def _read_header(spark: SparkSession, path: str) -> tuple[bytes, bytes]:
    """Return a file's first non-blank line and its line ending."""
    buffer = b""
    header_match = _HEADER_PATTERN.match(b"")
    with closing(files.read_chunks(spark, path)) as chunks:
        for chunk in chunks:
            buffer += chunk
            header_match = _HEADER_PATTERN.match(
                buffer, len(BOM_UTF8) * buffer.startswith(BOM_UTF8)
            )
            if header_match.end() < len(buffer):
                break
    return header_match.groups()


def _scan_lines(
    spark: SparkSession, parts: Sequence[tuple[int, str]], line_sep: str | None
) -> DataFrame:
    paths = sorted({files.escape_glob(unquote(part)) for _, part in parts})
    # Cap listing parallelism: Spark would run one task per path, which is slower than reading small files.
    with temporary_setting(
        spark, _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
    ):
        raw_df = spark.read.text(paths, lineSep=line_sep, recursiveFileLookup=True)
    lines_df = raw_df.selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS counter",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
    # A URI without a host can have one slash or three, so match both forms.
    normalized_parts = [
        (landing_id, part.replace(":///", ":/", 1)) for landing_id, part in parts
    ]
    uri_variants = [
        *normalized_parts,
        *[
            (landing_id, part.replace(":/", ":///", 1))
            for landing_id, part in normalized_parts
        ],
    ]
    joined_df = lines_df.join(
        literal_frame(spark, uri_variants, "landing_id long, part string"),
        "part",
        "left",
    )
    unmatched_error = raise_error(concat("part", lit(" belongs to no delivery")))
    return joined_df.select(
        coalesce("landing_id", unmatched_error).alias("landing_id"), *lines_df.columns
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into ``fields``. Malformed lines keep ``line_text``; both are null for blank lines."""
    line = when(~is_blank(col("line_text")), col("line_text"))
    return lines_df.withColumn("fields", split_fields(line, col("pattern"))).select(
        "landing_id",
        "part",
        "block",
        "counter",
        "fields",
        (line == col("header_line")).alias("equals_header"),
        when(col("fields").isNull(), line).alias("line_text"),
    )


def _number_lines(parsed_df: DataFrame, scratch: Scratch, headed: bool) -> DataFrame:
    """Number each delivery's lines from 1 and drop the headers. Only per-block line counts are sorted."""
    block_keys = ["landing_id", "part", "block"]
    nonblank_counter = when(col("equals_header").isNotNull(), col("counter"))
    block_stats_df = parsed_df.groupBy(*block_keys).agg(
        count("*").alias("lines"),
        F.min("counter").alias("first"),
        F.min(nonblank_counter).alias("first_filled"),
        min_by("equals_header", nonblank_counter).alias("opens_with_header"),
    )
    delivery_window = Window.partitionBy("landing_id").orderBy("part", "block")
    nonblank_block_count = count("first_filled").over(
        Window.partitionBy("landing_id", "part").orderBy("block")
    )
    header_error = raise_error(
        concat("part", lit(" does not start with its folder's header"))
    )
    header_position = when(~col("opens_with_header"), header_error).otherwise(
        col("first_filled")
    )
    block_offsets_df = block_stats_df.select(
        *block_keys,
        "first",
        (F.sum("lines").over(delivery_window) - col("lines")).alias("lines_before"),
        when(lit(headed) & (nonblank_block_count == 1), header_position).alias(
            "header_at"
        ),
    )
    return (
        parsed_df.join(scratch.keep(block_offsets_df), block_keys)
        .filter(~col("counter").eqNullSafe(col("header_at")))
        .withColumn(
            "line_number", col("lines_before") + col("counter") - col("first") + 1
        )
    )
