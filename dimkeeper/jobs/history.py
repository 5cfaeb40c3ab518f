"""Query and maintenance jobs for the SCD Type 2 person history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dimkeeper.dimension import END_DATE_COL, START_DATE_COL
from dimkeeper.jobs.insurer import PERSON, SCHEMA, new_table, create_person_table, read
from dimkeeper.jobs.sql_parts import (
    PRECEDENCE_ORDER_SQL,
    OPEN_END_DATE_SQL,
    PERSON_HASHES_SQL,
    PERSONS_SQL,
    hash_sql,
    null_safe_equal_sql,
)
from dimkeeper.operators import history
from dimkeeper.operators.identity import cluster_keys, normalize_email
from dimkeeper.operators.keyed import lookup, anti_join
from dimkeeper.plans import upkeep
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.warehouse import Workspace

MID_2023 = date(2023, 6, 30)
END_OF_2022 = date(2022, 12, 31)
END_OF_2023 = date(2023, 12, 31)
ARCHIVE_CUTOFF_DATE = date(2023, 1, 1)
POPULATION_DATE_RANGE = (date(2021, 1, 1), date(2024, 1, 31))


def scd2_snapshot_as_of(
    spark: SparkSession, data_dir: str, day: date = MID_2023
) -> DataFrame:
    """Return a snapshot of the dimension as of ``day``, with one row per person."""
    return history.snapshot(read(spark, data_dir, "person_dim"), PERSON, day)


def _snapshot_sql(day: date) -> str:
    return f"""
    SELECT id, first_name, email, gender, start_date, end_date FROM person_dim
    WHERE DATE '{day}' BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {PRECEDENCE_ORDER_SQL}) = 1"""


SNAPSHOT_SQL = _snapshot_sql(MID_2023)


def scd2_diff_between_dates(
    spark: SparkSession,
    data_dir: str,
    old_day: date = END_OF_2022,
    new_day: date = END_OF_2023,
) -> DataFrame:
    """Return the persons added, removed or changed between two dates."""
    return history.diff(read(spark, data_dir, "person_dim"), PERSON, old_day, new_day)


SNAPSHOT_DIFF_SQL = f"""
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.start_date IS NULL THEN 'added'
            WHEN n.start_date IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.first_name AS old_first_name, o.email AS old_email, o.gender AS old_gender,
       n.first_name AS new_first_name, n.email AS new_email, n.gender AS new_gender
FROM ({_snapshot_sql(END_OF_2022)}) o
FULL JOIN ({_snapshot_sql(END_OF_2023)}) n ON {null_safe_equal_sql("o", "n", PERSON.keys)}
WHERE o.start_date IS NULL OR n.start_date IS NULL OR NOT {null_safe_equal_sql("o", "n", PERSON.payload)}
"""


def scd2_column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail per person, with change dates and old and new values."""
    person_dim = read(spark, data_dir, "person_dim")
    return history.column_change_log(person_dim, PERSON, Scratch.for_session(spark))


COLUMN_CHANGES_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_date, end_date,
              first_name NULLS FIRST, email NULLS FIRST, gender NULLS FIRST)::INT AS version_no
    FROM (SELECT DISTINCT id, start_date, end_date, first_name, email, gender FROM person_dim)
)
SELECT * FROM (
    SELECT n.id, n.version_no, n.start_date AS changed_on,
           unnest(['first_name', 'email', 'gender']) AS column_name,
           unnest([o.first_name, o.email, o.gender]) AS old_value,
           unnest([n.first_name, n.email, n.gender]) AS new_value
    FROM numbered o
    JOIN numbered n ON o.id IS NOT DISTINCT FROM n.id AND o.version_no + 1 = n.version_no
)
WHERE old_value IS DISTINCT FROM new_value
"""


def scd2_daily_population(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = POPULATION_DATE_RANGE
) -> DataFrame:
    """Count persons by gender for each day in a date range."""
    counts = history.daily_population(
        read(spark, data_dir, "person_dim"), PERSON, ["gender"], *days
    )
    return counts.withColumnRenamed("members", "persons")


DAILY_POPULATION_SQL = f"""
SELECT as_of::DATE AS as_of, gender, count(DISTINCT [id]) AS persons
FROM (
    SELECT id, gender, unnest(generate_series(greatest(start_date, DATE '{POPULATION_DATE_RANGE[0]}'),
                                              least(end_date, DATE '{POPULATION_DATE_RANGE[1]}'),
                                              INTERVAL 1 DAY)) AS as_of
    FROM person_dim
)
GROUP BY ALL
"""


def scd2_compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent versions with identical values and write the compacted history."""
    compacted = history.compact(read(spark, data_dir, "person_dim"), PERSON)
    return new_table(spark, "person_compact").store(compacted).read()


_SAME_VALUES = null_safe_equal_sql("s", "o", PERSON.columns)

COMPACTED_HISTORY_SQL = f"""
WITH periods AS (SELECT * FROM person_dim WHERE start_date <= end_date), openers AS (
    SELECT * FROM periods s WHERE NOT EXISTS (
        SELECT 1 FROM periods o
        WHERE {_SAME_VALUES} AND s.start_date - 1 BETWEEN o.start_date AND o.end_date)
)
SELECT id, first_name, email, gender, opened AS start_date, max(end_date) AS end_date,
       (max(end_date) = {OPEN_END_DATE_SQL})::INT AS activeflag, count(*) AS merged_rows
FROM (
    SELECT *, (SELECT max(o.start_date) FROM openers o
               WHERE {_SAME_VALUES} AND o.start_date <= s.start_date) AS opened
    FROM periods s
)
GROUP BY id, first_name, email, gender, opened
"""


def scd2_repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a contiguous history per person, saving the originals of changed rows to a side table."""
    table = new_table(spark, "person_repaired")
    upkeep.write_repaired_history(read(spark, data_dir, "person_dim"), PERSON, table)
    return table.read().select(
        *PERSON.columns, START_DATE_COL, END_DATE_COL, PERSON.flag.name
    )


REPAIRED_HISTORY_SQL = f"""
SELECT id, first_name, email, gender, start_date,
       coalesce(lead(start_date) OVER timeline - 1, {OPEN_END_DATE_SQL}) AS end_date,
       (lead(start_date) OVER timeline IS NULL)::INT AS activeflag
FROM (SELECT * FROM person_dim
      QUALIFY row_number() OVER (PARTITION BY id, start_date ORDER BY {PRECEDENCE_ORDER_SQL}) = 1)
WINDOW timeline AS (PARTITION BY id ORDER BY start_date)
"""


def scd2_rollback(
    spark: SparkSession, data_dir: str, day: date = MID_2023
) -> DataFrame:
    """Roll back all loads into the person table after ``day``."""
    table = create_person_table(spark, data_dir)
    upkeep.roll_back(table, PERSON, day)
    return table.read()


ROLLED_BACK_HISTORY_SQL = f"""
SELECT * REPLACE (if(end_date >= DATE '{MID_2023}', {OPEN_END_DATE_SQL}, end_date) AS end_date,
                  if(end_date >= DATE '{MID_2023}', 1, activeflag) AS activeflag)
FROM {PERSONS_SQL} WHERE start_date <= DATE '{MID_2023}'
"""


def scd2_archive_history(
    spark: SparkSession, data_dir: str, before: date = ARCHIVE_CUTOFF_DATE
) -> DataFrame:
    """Move versions closed before the cutoff to an external archive table.

    Return the archived and live rows, labelled by the ``store`` column.
    """
    live_table = create_person_table(spark, data_dir)
    workspace = Workspace(spark)
    archive_table = workspace.table(SCHEMA, "person_archive")
    upkeep.archive_closed_versions(
        live_table, archive_table, before, workspace.path("person_archive")
    )
    archived_df = archive_table.read().select(lit("archive").alias("store"), "*")
    live_df = live_table.read().select(lit("live").alias("store"), "*")
    return archived_df.unionByName(live_df, allowMissingColumns=True)


ARCHIVED_AND_LIVE_SQL = f"""
SELECT if(end_date < DATE '{ARCHIVE_CUTOFF_DATE}', 'archive', 'live') AS store, *,
       if(end_date < DATE '{ARCHIVE_CUTOFF_DATE}', year(end_date)::INT, NULL) AS end_year
FROM {PERSONS_SQL}
"""


def scd2_erase_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase name and email from all versions of persons who are no longer in the feed."""
    table = create_person_table(spark, data_dir)
    stored_ids = table.read().select("id").distinct()
    missing_ids = anti_join(stored_ids, read(spark, data_dir, "person_feed"), ["id"])
    ids_to_erase = Scratch.for_session(spark).keep(missing_ids)
    upkeep.erase_keys(table, PERSON, ids_to_erase, ["first_name", "email"])
    erased_flags = ids_to_erase.withColumn("erased", lit(True))
    return lookup(table.read(), erased_flags, ["id"]).fillna({"erased": False})


HISTORY_AFTER_ERASURE_SQL = f"""
SELECT * REPLACE (if(erased, NULL, first_name) AS first_name, if(erased, NULL, email) AS email,
                  if(erased, {hash_sql("NULL", "NULL", "gender")}, recordhash) AS recordhash)
FROM (
    SELECT *, NOT EXISTS (SELECT 1 FROM person_feed b WHERE {null_safe_equal_sql("s", "b", ["id"])}) AS erased
    FROM {PERSONS_SQL} s
)
"""


def rehash_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with recomputed digests, flagging those that were stale."""
    rehashed = history.rehash(read(spark, data_dir, "person_dim"), PERSON)
    return new_table(spark, "person_rehashed").store(rehashed).read()


REHASHED_HISTORY_SQL = f"""
SELECT * REPLACE ({PERSON_HASHES_SQL}),
       s.primarykey <> {hash_sql(*PERSON.keys)} AS key_stale,
       s.recordhash <> {hash_sql(*PERSON.payload)} AS record_stale
FROM person_dim s
"""


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that may belong to the same person, based on shared email addresses."""
    person_dim, person_feed = (
        read(spark, data_dir, name) for name in ("person_dim", "person_feed")
    )
    emails = person_dim.select("id", "email").union(person_feed.select("id", "email"))
    return cluster_keys(
        emails, "id", normalize_email(col("email")), Scratch.for_session(spark)
    )


IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT id, if(contains(email, '@'), translate(trim(email, ' '),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), NULL) AS address
    FROM (SELECT id, email FROM person_dim UNION ALL SELECT id, email FROM person_feed)
    WHERE id IS NOT NULL
), labels(id, cluster_id) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM uses
    UNION ALL
    SELECT b.id, min(l.cluster_id)
    FROM labels l JOIN uses a USING (id) JOIN uses b USING (address)
    JOIN recurring.labels known ON known.id = b.id AND l.cluster_id < known.cluster_id
    GROUP BY b.id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
"""
