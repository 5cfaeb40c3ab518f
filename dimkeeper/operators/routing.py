"""Config-driven routing of incoming files to target tables, and validation of their lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    lit,
    min_by,
    nullif,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from dimkeeper.dimension import ACTIVE_FLAG
from dimkeeper.functions.delimited import (
    parse_header,
    is_blank,
    separator_pattern,
    split_fields,
)
from dimkeeper.operators.keyed import lookup

# Files with these statuses are loaded. Any other status is the reason the file is skipped.
FIRST_LOAD = "first_load"
MERGE = "merge"

SETTINGS_TYPE = "struct<scd_type:int,keys:array<string>,partition_by:array<string>,columns:array<string>>"


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def route(
    files_df: DataFrame,
    config_df: DataFrame,
    existing_targets_df: DataFrame | None = None,
) -> DataFrame:
    """Join each file to its config row and add its parsed ``header``, ``settings`` and ``status``.

    ``files_df`` has ``landing_id`` (the load order), ``file_name``, ``header_line`` and ``field_sep``.
    A null ``field_sep`` falls back to the config's ``delimiter``, then to a tab for ``.tsv`` files or
    a comma otherwise. ``existing_targets_df`` has the ``target`` and ``settings`` of loaded tables.

    The first applicable status is used: 'unlisted', 'bad_config', 'missing_column', 'mismatch'
    (settings differ from the target's first load), 'first_load', then 'merge'.
    """
    default_sep = when(col("file_name").rlike(r"(?i)\.tsv\z"), "\t").otherwise(",")
    joined_df = (
        lookup(files_df, _first_config_per_file(config_df), ["file_name"])
        .withColumn("field_sep", coalesce("field_sep", "delimiter", default_sep))
        .withColumn("header", parse_header(col("header_line"), col("field_sep")))
    )

    generated_cols = when(col("scd_type") == 2, array(lit(ACTIVE_FLAG.name))).otherwise(
        array()
    )
    required_cols = concat("keys", array_except("partition_by", generated_cols))
    is_valid_config = (
        col("scd_type").isin(1, 2) & col("target").isNotNull() & (size("keys") > 0)
    )
    skip_reason = (
        when(col("config_line").isNull(), "unlisted")
        .when(~is_valid_config.eqNullSafe(True), "bad_config")
        .when(size(array_except(required_cols, "header")) > 0, "missing_column")
    )
    header_cols = sort_array(array_distinct("header")).alias("columns")
    validated_df = joined_df.withColumns(
        {
            "__fault": skip_reason,
            "settings": struct("scd_type", "keys", "partition_by", header_cols),
        }
    )

    loadable_df = validated_df.filter(col("__fault").isNull()).select(
        "target", "landing_id", "settings"
    )
    if existing_targets_df is not None:
        loadable_df = loadable_df.unionByName(
            existing_targets_df, allowMissingColumns=True
        )
    first_loads_df = loadable_df.groupBy("target").agg(
        F.min(struct("landing_id", "settings")).alias("__first")
    )
    is_subsequent_load = struct("landing_id", "settings") > col("__first")
    status = coalesce(
        "__fault",
        when(
            is_subsequent_load & (col("settings") != col("__first.settings")),
            "mismatch",
        )
        .when(is_subsequent_load, MERGE)
        .otherwise(FIRST_LOAD),
    )
    return lookup(validated_df, first_loads_df, ["target"]).select(
        *files_df.columns,
        "config_line",
        "target_schema",
        "target_table",
        "target",
        "header",
        "settings",
        status.alias("status"),
    )


def malformed_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the lines a load would drop, pad or truncate, with a ``reason`` and ``field_count``.

    ``lines_df`` has ``landing_id`` and ``line_text``; ``files_df`` has one row per ``landing_id``, with
    ``field_sep`` and ``header_line``.
    """
    formats_df = files_df.select(
        "landing_id",
        "header_line",
        separator_pattern(col("field_sep")).alias("__pattern"),
        size(parse_header(col("header_line"), col("field_sep"))).alias("__expected"),
    )
    line = col("line_text")
    fields = when(~is_blank(line), split_fields(line, col("__pattern")))
    # The explode blocks pushdown of the filter below, which would split each line once per condition.
    field_counts_df = lookup(lines_df, formats_df, ["landing_id"]).select(
        "*", explode(array(array_size(fields))).alias("field_count")
    )
    reason = (
        when(is_blank(line), "blank")
        .when(col("field_count").isNull(), "bad_quoting")
        .when(line == col("header_line"), "repeated_header")
        .when(col("field_count") < col("__expected"), "too_few")
        .when(col("field_count") > col("__expected"), "too_many")
    )
    return field_counts_df.filter(
        col("header_line").isNotNull() & reason.isNotNull()
    ).select(*lines_df.columns, reason.alias("reason"), "field_count")


def _first_config_per_file(config_df: DataFrame) -> DataFrame:
    """Return the first config row for each file name, with its column lists parsed into arrays."""

    def get_optional_setting(col_name: str) -> Column:
        return (
            nullif(col_name, lit(""))
            if col_name in config_df.columns
            else lit(None).cast("string")
        )

    def parse_column_list(col_name: str) -> Column:
        names = transform(
            split(coalesce(col_name, lit("")), ","), lambda part: trim(part)
        )
        return array_remove(names, "")

    entry = struct(
        "config_line",
        "scd_type",
        "target_schema",
        "target_table",
        concat(
            get_optional_setting("target_schema"),
            lit("."),
            get_optional_setting("target_table"),
        ).alias("target"),
        parse_column_list("primary_key").alias("keys"),
        parse_column_list("partition_column").alias("partition_by"),
        get_optional_setting("delimiter").alias("delimiter"),
    )
    by_file_name = config_df.filter(col("file_name").isNotNull()).groupBy("file_name")
    return by_file_name.agg(min_by(entry, "config_line").alias("entry")).select(
        "file_name", "entry.*"
    )
