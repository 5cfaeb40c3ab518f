"""Ingestion jobs for landing files, which are archived as lines and restored to files for reading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from dimkeeper.dimension import (
    END_DATE_COL,
    KEY_HASH_COL,
    RECORD_HASH_COL,
    START_DATE_COL,
    get_scd_metadata_columns,
)
from dimkeeper.jobs.insurer import PERSON, new_table, read
from dimkeeper.jobs.sql_parts import OPEN_END_DATE_SQL
from dimkeeper.operators.keyed import lookup
from dimkeeper.operators.routing import base_name, malformed_lines, route
from dimkeeper.plans.configured import ConfiguredLoad
from dimkeeper.plans.settings import read_settings
from dimkeeper.sources.config import write_load_config
from dimkeeper.sources.delimited import (
    LANDING_ID,
    ParsedFiles,
    read_headers,
    filter_by_required_columns,
)
from dimkeeper.sources.landing import restore_files
from dimkeeper.sources.literals import literal_frame
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.warehouse import Workspace

PARSED_LINES_SQL = r"""(
    SELECT * EXCLUDE (sep, field), trim(line_text, ' ' || chr(9)) = '' AS blank,
           CASE WHEN NOT blank AND regexp_full_match(field_sep || line_text, '(' || field || ')+')
           THEN list_transform(regexp_extract_all(field_sep || line_text, field, 1), lambda raw:
               nullif(if(raw LIKE '"%', regexp_replace(raw[2:-2], '\\(["\\])', '\1', 'g'), raw), ''))
           END AS fields
    FROM landing_lines JOIN (
        SELECT *, string_split(header_line, field_sep) AS header,
               printf('\x{%x}', ord(field_sep)) AS sep,
               sep || '("(?:[^"\\]|\\.)*"|[^"' || sep || '][^' || sep || ']*|)' AS field
        FROM landing_files
    ) USING (landing_id))"""


def records_sql(columns: tuple[str, ...]) -> str:
    """Build SQL selecting ``columns`` from the parseable lines of files that contain all of them."""
    select_list = ", ".join(
        f"fields[list_position(header, '{name}')] AS {name}" for name in columns
    )
    return f"""
    SELECT landing_id, {select_list}, load_date FROM {PARSED_LINES_SQL}
    WHERE fields IS NOT NULL AND list_has_all(header, {list(columns)})"""


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all person files as string columns, regardless of delimiter and column order."""
    scratch = Scratch.for_session(spark)
    landing_files = read_headers(
        spark, restore_files(*read_landing_archive(spark, data_dir), scratch.new_path())
    )
    parsed = ParsedFiles(
        filter_by_required_columns(spark, landing_files, PERSON.columns), scratch
    )
    parsed.quarantine(new_table(spark, "badly_quoted_line"))
    records = parsed.records(PERSON.columns)
    return records.select(col(LANDING_ID).alias("landing_id"), *PERSON.columns)


PERSON_RECORDS_SQL = (
    f"SELECT * EXCLUDE (load_date) FROM ({records_sql(PERSON.columns)})"
)


def find_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines that a load would drop, pad or truncate."""
    listing, lines = read_landing_archive(spark, data_dir)
    quarantine = new_table(spark, "malformed_line").store(
        malformed_lines(lines, listing)
    )
    return quarantine.read().select("line_id", "landing_id", "reason", "field_count")


MALFORMED_LINES_SQL = f"""
SELECT line_id, landing_id,
       CASE WHEN blank THEN 'blank' WHEN fields IS NULL THEN 'bad_quoting'
            WHEN line_text = header_line THEN 'repeated_header'
            WHEN len(fields) < len(header) THEN 'too_few'
            WHEN len(fields) > len(header) THEN 'too_many' END AS reason,
       len(fields)::INT AS field_count
FROM {PARSED_LINES_SQL} WHERE reason IS NOT NULL
"""


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the configured load and report each file's target table or skip reason."""
    listing, lines = read_landing_archive(spark, data_dir)
    with_file_names = listing.withColumn("file_name", base_name(col("file_path")))
    routed = route(with_file_names, read(spark, data_dir, "load_config"))
    counts_by_file = lines.groupBy("landing_id").count()
    line_count = coalesce("count", lit(0)).alias("line_count")
    return lookup(routed, counts_by_file, ["landing_id"]).select(
        "landing_id", "config_line", "target", "status", line_count
    )


_ROUTED_FILES_SQL = """(
    WITH entries AS (
        SELECT *, nullif(target_schema, '') || '.' || nullif(target_table, '') AS target,
               regexp_extract_all(coalesce(primary_key, ''), '[^, ](?:[^,]*[^, ])?') AS keys,
               regexp_extract_all(coalesce(partition_column, ''), '[^, ](?:[^,]*[^, ])?') AS parts
        FROM load_config QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY config_line) = 1
    ), checked AS (
        SELECT *, string_split(header_line, field_sep) AS header, CASE
            WHEN config_line IS NULL THEN 'unlisted'
            WHEN coalesce(scd_type, 0) NOT IN (1, 2) OR target IS NULL OR len(keys) = 0
                THEN 'bad_config'
            WHEN NOT list_has_all(header, keys)
              OR NOT list_has_all(header || if(scd_type = 2, ['activeflag'], []), parts)
                THEN 'missing_column' END AS fault,
            (scd_type, keys, parts, list_sort(list_distinct(header))) AS settings
        FROM landing_files LEFT JOIN entries ON file_name = string_split(file_path, '/')[-1]
    )
    SELECT *, first(header) OVER loads AS first_header, coalesce(fault, CASE
               WHEN row_number() OVER loads = 1 THEN 'first_load'
               WHEN settings <> first(settings) OVER loads THEN 'mismatch' ELSE 'merge' END) AS status
    FROM checked WINDOW loads AS (PARTITION BY target, fault ORDER BY landing_id))"""

FILE_ROUTES_SQL = f"""
SELECT landing_id, config_line, target, status,
       (SELECT count(*) FROM landing_lines l WHERE l.landing_id = f.landing_id) AS line_count
FROM {_ROUTED_FILES_SQL} f
"""


def configured_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing file into its SCD Type 1 or Type 2 table and return all target rows."""
    load = new_configured_load(spark, data_dir)
    with Scratch(spark) as scratch:
        load.load(
            restore_files(*read_landing_archive(spark, data_dir), scratch.new_path())
        )
    return read_target_rows(spark, load)


def _hash_named_fields_sql(columns_sql: str) -> str:
    value_sql = "coalesce(fields[list_position(l.header, name)], 'null') || '_'"
    return f"sha256(coalesce(array_to_string(list_transform({columns_sql}, lambda name: {value_sql}), ''), ''))"


TARGET_ROWS_SQL = f"""
WITH loaded AS (SELECT * FROM {_ROUTED_FILES_SQL} WHERE status IN ('first_load', 'merge')), counted AS (
    SELECT target, scd_type, landing_id, f.load_date,
           list_transform(keys, lambda name: fields[list_position(l.header, name)]) AS key,
           list_transform(parts, lambda name: fields[list_position(l.header, name)]) AS home,
           list_transform(first_header, lambda name: fields[list_position(l.header, name)]) AS cells,
           {_hash_named_fields_sql("keys")} AS primarykey,
           {_hash_named_fields_sql("payload")} AS recordhash
    FROM (SELECT *, list_filter(first_header, lambda name, place: NOT list_contains(keys, name)
                                AND list_position(first_header, name) = place) AS payload
          FROM loaded) f
    JOIN {PARSED_LINES_SQL} l USING (landing_id) WHERE fields IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY landing_id, key ORDER BY line_id DESC) = 1
)
SELECT target, primarykey, recordhash, NULL::DATE AS start_date, NULL::DATE AS end_date
FROM counted c
WHERE scd_type = 1 AND (len(home) > 0
    OR landing_id = (SELECT max(landing_id) FROM loaded f WHERE f.target = c.target))
QUALIFY landing_id = max(landing_id) OVER (PARTITION BY target, key)
    AND landing_id = max(landing_id) OVER (PARTITION BY target, home)
UNION ALL
SELECT target, primarykey, recordhash, load_date,
       coalesce(lead(load_date) OVER (PARTITION BY target, key ORDER BY landing_id) - 1, {OPEN_END_DATE_SQL})
FROM (SELECT * FROM counted WHERE scd_type = 2
      QUALIFY lag(cells) OVER (PARTITION BY target, key ORDER BY landing_id) IS DISTINCT FROM cells)
"""


def read_landing_archive(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the landing file listing and the archived lines."""
    return read(spark, data_dir, "landing_files"), read(
        spark, data_dir, "landing_lines"
    )


def new_configured_load(spark: SparkSession, data_dir: str) -> ConfiguredLoad:
    """Create a load in an empty workspace, configured by a CSV export of ``load_config``."""
    workspace = Workspace(spark)
    path = write_load_config(
        read(spark, data_dir, "load_config"), workspace.path("loads.csv")
    )
    return ConfiguredLoad(path, workspace)


def read_target_rows(spark: SparkSession, load: ConfiguredLoad) -> DataFrame:
    """Return the digests of all rows in all target tables, with validity dates for Type 2."""
    schema = f"target string, {KEY_HASH_COL} string, {RECORD_HASH_COL} string, {START_DATE_COL} date, {END_DATE_COL} date"
    target_dfs = [literal_frame(spark, [], schema)]
    for target, table in load.targets().items():
        metadata_cols = get_scd_metadata_columns(read_settings(table).scd_type)
        output_cols = [name for name in metadata_cols if name in target_dfs[0].columns]
        target_dfs.append(
            table.read().select(lit(target).alias("target"), *output_cols)
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        target_dfs,
    )
