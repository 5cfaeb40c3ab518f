"""SCD Type 2 load jobs for the person, site and policy dimensions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimkeeper.dimension import (
    END_DATE_COL,
    KEY_HASH_COL,
    RECORD_HASH_COL,
    START_DATE_COL,
)
from dimkeeper.feed import SEQUENCE_COL
from dimkeeper.functions.validity import active_flag_value, is_late_arriving
from dimkeeper.jobs.insurer import (
    PERSON,
    POLICY,
    SITE,
    SITE_HOLDING,
    build_feed,
    read_holding_feed,
    new_table,
    person_feed,
    create_person_table,
    read_persons,
    policy_feed,
    read,
)
from dimkeeper.jobs.sql_parts import (
    DEDUPED_PERSON_FEED_SQL,
    DEDUPED_POLICY_FEED_SQL,
    FIRST_PERSON_BATCH_SQL,
    OPEN_END_DATE_SQL,
    OPEN_PERSON_COLUMNS_SQL,
    PERSON_FEED_SQL,
    PERSONS_SQL,
    POLICY_HASHES_SQL,
    latest_per_batch_sql,
    null_safe_equal_sql,
    versions_sql,
)
from dimkeeper.operators import type2, versions
from dimkeeper.operators.change_set import ChangeSet
from dimkeeper.plans.gate import reject_batches_with_duplicates
from dimkeeper.plans.loads import catch_up, load_type2
from dimkeeper.plans.splicing import SplicedHistory
from dimkeeper.plans.upkeep import publish_delta
from dimkeeper.sources.readers import read_source
from dimkeeper.sources.scratch import Scratch

_OPEN_VERSION_JOIN_CONDITION = (
    f"s.end_date = {OPEN_END_DATE_SQL} AND {null_safe_equal_sql('s', 'b', PERSON.keys)}"
)
_SAME_PAYLOAD = null_safe_equal_sql("s", "b", PERSON.payload)
_SITE_KEY = "policy_id, site_code"
_DEDUPED_SITE_FEED_SQL = latest_per_batch_sql("site_feed", _SITE_KEY)


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the person table from the first batch, with one open version per key."""
    table = new_table(spark, "person")
    load_type2(table, person_feed(spark, data_dir).earliest(), PERSON)
    return table.read()


FIRST_BATCH_AS_VERSIONS_SQL = (
    f"SELECT {OPEN_PERSON_COLUMNS_SQL} FROM {FIRST_PERSON_BATCH_SQL} b"
)


def scd2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first batch to the existing history: expire changed versions and insert new ones."""
    table = create_person_table(spark, data_dir)
    load_type2(table, person_feed(spark, data_dir).earliest(), PERSON)
    return table.read()


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person history merged with the first batch, without writing it."""
    batch = person_feed(spark, data_dir).earliest().counted(PERSON)
    return type2.merge(read_persons(spark, data_dir), batch, PERSON)


HISTORY_AFTER_FIRST_BATCH_SQL = f"""
SELECT s.* REPLACE (coalesce(b.load_date - 1, s.end_date) AS end_date,
                    if(b.load_date IS NULL, s.activeflag, 0) AS activeflag)
FROM {PERSONS_SQL} s LEFT JOIN {FIRST_PERSON_BATCH_SQL} b ON {_OPEN_VERSION_JOIN_CONDITION} AND NOT {_SAME_PAYLOAD}
UNION ALL
{FIRST_BATCH_AS_VERSIONS_SQL}
WHERE NOT EXISTS (SELECT 1 FROM {PERSONS_SQL} s WHERE {_OPEN_VERSION_JOIN_CONDITION} AND {_SAME_PAYLOAD})
"""


def scd2_catch_up(spark: SparkSession, data_dir: str, first_run: int = 3) -> DataFrame:
    """Load all batches in two incremental runs: up to ``first_run`` batches, then the remainder."""
    table = create_person_table(spark, data_dir)
    feed = person_feed(spark, data_dir)
    catch_up(load_type2, table, feed, PERSON, max_batches=first_run)
    catch_up(load_type2, table, feed, PERSON)
    return table.read()


def after_all_batches_sql(history_sql: str) -> str:
    """Build SQL that applies each person feed batch, in order, to the result of ``history_sql``."""
    return f"""
WITH RECURSIVE batches AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY load_date) AS step FROM {DEDUPED_PERSON_FEED_SQL}
), states AS (
    SELECT 0::BIGINT AS step, * FROM ({history_sql} UNION ALL BY NAME SELECT NULL AS id)
    UNION ALL (
        SELECT s.* REPLACE (s.step + 1 AS step,
                            coalesce(b.load_date - 1, s.end_date) AS end_date,
                            if(b.load_date IS NULL, s.activeflag, 0) AS activeflag)
        FROM states s
        LEFT JOIN batches b ON b.step = s.step + 1 AND {_OPEN_VERSION_JOIN_CONDITION} AND NOT {_SAME_PAYLOAD}
        WHERE s.step < (SELECT max(step) FROM batches)
        UNION ALL
        SELECT step, {OPEN_PERSON_COLUMNS_SQL} FROM batches b
        WHERE step = (SELECT max(step) + 1 FROM states)
          AND NOT EXISTS (SELECT 1 FROM states s WHERE {_OPEN_VERSION_JOIN_CONDITION} AND {_SAME_PAYLOAD})
    )
)
SELECT * EXCLUDE (step) FROM states
WHERE step = (SELECT max(step) FROM states) AND start_date IS NOT NULL
"""


HISTORY_AFTER_ALL_BATCHES_SQL = after_all_batches_sql(PERSONS_SQL)


def scd2_load_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an unpartitioned site history from a typed source table with nested columns.

    The first extract creates the table, and the remaining extracts are merged into it.
    """
    extracts_df = read(spark, data_dir, "site_feed")
    source_table = new_table(spark, "site_extract").store(extracts_df, ["load_date"])
    feed = build_feed(read_source(spark, "table", source_table.name))
    table = new_table(spark, "site")
    first_batch = feed.earliest()
    load_type2(table, first_batch, SITE, log_as=first_batch.batches())
    catch_up(load_type2, table, feed, SITE)
    return table.read().drop(KEY_HASH_COL, RECORD_HASH_COL)


SITE_HISTORY_SQL = f"""
SELECT * EXCLUDE (row_id, load_date, activeflag), activeflag = 1 AS is_current
FROM {versions_sql(_DEDUPED_SITE_FEED_SQL, _SITE_KEY, SITE.payload)}
"""


def scd2_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of site holders and limits, rejecting extracts with duplicate keys."""
    table = new_table(spark, "site_holding")
    feed = read_holding_feed(spark, data_dir)
    load_type2(
        table, reject_batches_with_duplicates(feed, SITE_HOLDING, table), SITE_HOLDING
    )
    return table.read().drop(KEY_HASH_COL, RECORD_HASH_COL)


_VALID_SITE_EXTRACTS_SQL = f"""(
    SELECT * FROM site_feed WHERE load_date NOT IN (
        SELECT load_date FROM site_feed GROUP BY load_date, {_SITE_KEY} HAVING count(*) > 1))"""

HOLDINGS_FROM_VALID_EXTRACTS_SQL = f"""
SELECT {_SITE_KEY}, holder_id, eq_site_limit, start_date, end_date, activeflag
FROM {versions_sql(_VALID_SITE_EXTRACTS_SQL, _SITE_KEY, SITE_HOLDING.payload)}
"""


def scd2_close_absent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of site holders and limits, expiring sites missing from a full extract."""
    extracts = read_holding_feed(spark, data_dir).counted(SITE_HOLDING)
    active_flag = active_flag_value(SITE_HOLDING.flag).alias(SITE_HOLDING.flag.name)
    history_df = versions.full_extract_versions_of(extracts, SITE_HOLDING).select(
        *SITE_HOLDING.columns, START_DATE_COL, END_DATE_COL, active_flag, "end_reason"
    )
    return new_table(spark, "site_holding").store(history_df).read()


_SITE_PRESENCE_BY_EXTRACT_SQL = f"""(
    SELECT s.*, b.holder_id, b.eq_site_limit, b.row_id IS NOT NULL AS listed
    FROM (SELECT *, unnest((SELECT list(DISTINCT load_date) FROM site_feed)) AS load_date
          FROM (SELECT DISTINCT {_SITE_KEY} FROM site_feed)) s
    LEFT JOIN {_DEDUPED_SITE_FEED_SQL} b ON {null_safe_equal_sql("s", "b", [*SITE.keys, "load_date"])})"""

HOLDINGS_WITH_DELETIONS_SQL = f"""
SELECT {_SITE_KEY}, holder_id, eq_site_limit, start_date, end_date, activeflag,
       CASE lead(listed) OVER (PARTITION BY {_SITE_KEY} ORDER BY start_date)
           WHEN true THEN 'changed' WHEN false THEN 'deleted' END AS end_reason
FROM {versions_sql(_SITE_PRESENCE_BY_EXTRACT_SQL, _SITE_KEY, [*SITE_HOLDING.payload, "listed"])}
QUALIFY listed
"""


def scd2_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a Type 2 history for the Type 1 policy dimension from its archived batches."""
    table = new_table(spark, "policy_history")
    dimension = replace(POLICY, partition_by=["activeflag", "county"])
    load_type2(table, policy_feed(spark, data_dir), dimension)
    return table.read()


POLICY_HISTORY_SQL = f"""
SELECT policy_id, statecode, eq_site_limit, {POLICY_HASHES_SQL},
       start_date, end_date, activeflag, county
FROM {versions_sql(DEDUPED_POLICY_FEED_SQL, "policy_id", POLICY.payload)}
"""


def scd_mixed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hybrid person history: Type 2 for email and gender, Type 1 for the first name."""
    deduped_feed = person_feed(spark, data_dir).counted(PERSON)
    history_df = versions.build_hybrid_history(
        deduped_feed, PERSON, overwritten=["first_name"]
    )
    table = new_table(spark, "person").store(history_df, PERSON.partition_by)
    return table.read().select(
        *PERSON.columns, START_DATE_COL, END_DATE_COL, PERSON.flag.name
    )


MIXED_PERSON_HISTORY_SQL = f"""
SELECT id,
       (SELECT arg_max_null(first_name, load_date) FROM {DEDUPED_PERSON_FEED_SQL} b
        WHERE {null_safe_equal_sql("s", "b", PERSON.keys)}) AS first_name,
       email, gender, start_date, end_date, activeflag
FROM {versions_sql(DEDUPED_PERSON_FEED_SQL, "id", ["email", "gender"])} s
"""


def scd2_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the on-time rows, merge in the late-arriving rows, and return the restated versions."""
    feed_df = read(spark, data_dir, "person_feed")
    is_late = is_late_arriving("arrived_at", "load_date")
    history = SplicedHistory(new_table(spark, "person"), PERSON)
    scratch = Scratch.for_session(spark)
    history.splice(build_feed(feed_df.filter(~is_late)), scratch)
    return history.splice(build_feed(feed_df.filter(is_late)), scratch)


_DEDUPED_ON_TIME_FEED_SQL = latest_per_batch_sql(
    f"(SELECT * FROM {PERSON_FEED_SQL} WHERE arrived_at::DATE <= load_date)", "id"
)

RESTATED_VERSIONS_SQL = f"""
WITH on_time AS (
    SELECT id, first_name, email, gender, start_date, end_date
    FROM {versions_sql(_DEDUPED_ON_TIME_FEED_SQL, "id", PERSON.payload)}
), complete AS (
    SELECT id, first_name, email, gender, start_date, end_date
    FROM {versions_sql(DEDUPED_PERSON_FEED_SQL, "id", PERSON.payload)}
)
SELECT 'removed' AS change, * FROM (FROM on_time EXCEPT FROM complete)
UNION ALL
SELECT 'added', * FROM (FROM complete EXCEPT FROM on_time)
"""


def scd2_load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, unchanged and absent keys for each person batch."""
    return versions.summarize_load_activity(person_feed(spark, data_dir), PERSON)


PERSON_LOAD_ACTIVITY_SQL = f"""
WITH started AS {versions_sql(DEDUPED_PERSON_FEED_SQL, "id", PERSON.payload)},
first_seen AS (SELECT id, min(load_date) AS load_date FROM person_feed GROUP BY id),
batches AS (
    SELECT load_date, count(*) AS rows_read, count(DISTINCT [id]) AS counted,
           (SELECT count(*) FROM first_seen s WHERE s.load_date = b.load_date) AS inserted,
           (SELECT count(*) FROM first_seen s WHERE s.load_date <= b.load_date) AS known,
           (SELECT count(*) FROM started s WHERE s.load_date = b.load_date) AS opened
    FROM person_feed b GROUP BY load_date
)
SELECT load_date, rows_read, rows_read - counted AS superseded, inserted,
       opened - inserted AS updated, counted - opened AS unchanged, known - counted AS absent
FROM batches
"""


def scd2_delta_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the rows inserted or expired by the first batch to a change table."""
    change_table = new_table(spark, "person_change")
    batch = person_feed(spark, data_dir).earliest().counted(PERSON)
    publish_delta(change_table, read_persons(spark, data_dir), batch, PERSON)
    return change_table.read().drop("load_date")


FIRST_BATCH_DELTA_SQL = f"""
SELECT if(EXISTS (SELECT 1 FROM person_dim s WHERE {_OPEN_VERSION_JOIN_CONDITION}), 'new_version', 'inserted') AS change,
       id, first_name, email, gender, load_date AS start_date, {OPEN_END_DATE_SQL} AS end_date, 1 AS activeflag
FROM {FIRST_PERSON_BATCH_SQL} b
WHERE NOT EXISTS (SELECT 1 FROM {PERSONS_SQL} s WHERE {_OPEN_VERSION_JOIN_CONDITION} AND {_SAME_PAYLOAD})
UNION ALL
SELECT 'expired', s.id, s.first_name, s.email, s.gender, s.start_date, b.load_date - 1, 0
FROM {PERSONS_SQL} s JOIN {FIRST_PERSON_BATCH_SQL} b ON {_OPEN_VERSION_JOIN_CONDITION} AND NOT {_SAME_PAYLOAD}
"""


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target and first-batch values side by side, labelled INSERT, UPSERT or NOACTION."""
    target_df = read_persons(spark, data_dir).select(
        *PERSON.columns, START_DATE_COL, END_DATE_COL, PERSON.flag.name
    )
    change_set, _ = _build_first_batch_change_set(target_df, data_dir)
    return change_set.classified()


def scd2_match_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the target rows, including hashes, to the first batch, matching open versions only."""
    change_set, _ = _build_first_batch_change_set(
        read_persons(spark, data_dir), data_dir
    )
    return change_set.matched()


def scd2_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of :func:`scd2_match_current`, each labelled with its merge action."""
    change_set, _ = _build_first_batch_change_set(
        read_persons(spark, data_dir), data_dir
    )
    return change_set.classified()


CLASSIFIED_PAIRS_SQL = f"""
SELECT s.*, b.row_id AS src_row_id, b.id AS src_id, b.first_name AS src_first_name,
       b.email AS src_email, b.gender AS src_gender,
       CASE WHEN s.start_date IS NULL THEN 'INSERT'
            WHEN b.row_id IS NULL OR {_SAME_PAYLOAD} THEN 'NOACTION'
            ELSE 'UPSERT' END AS action
FROM {PERSONS_SQL} s
FULL JOIN (SELECT *, {OPEN_END_DATE_SQL} AS end_date FROM {FIRST_PERSON_BATCH_SQL}) b
       ON {null_safe_equal_sql("s", "b", ["id", "end_date"])}
"""

MATCHED_PAIRS_SQL = f"SELECT * EXCLUDE (action) FROM ({CLASSIFIED_PAIRS_SQL})"

CHANGE_SET_SQL = f"""
SELECT id, first_name, email, gender, start_date, end_date, activeflag, COLUMNS('^src_'), action
FROM ({CLASSIFIED_PAIRS_SQL})
"""


def scd2_carried_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target rows that the first batch leaves unchanged."""
    change_set, _ = _build_first_batch_change_set(
        read_persons(spark, data_dir), data_dir
    )
    return change_set.carried_rows()


UNCHANGED_ROWS_SQL = f"""
SELECT * FROM {PERSONS_SQL} s
WHERE NOT EXISTS (SELECT 1 FROM {FIRST_PERSON_BATCH_SQL} b WHERE {_OPEN_VERSION_JOIN_CONDITION} AND NOT {_SAME_PAYLOAD})
"""


def scd2_inserted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the first batch inserts for persons with no open version."""
    change_set, load_date = _build_first_batch_change_set(
        read_persons(spark, data_dir), data_dir
    )
    return change_set.inserted_rows(load_date)


INSERTED_ROWS_SQL = f"""
{FIRST_BATCH_AS_VERSIONS_SQL} WHERE NOT EXISTS (SELECT 1 FROM person_dim s WHERE {_OPEN_VERSION_JOIN_CONDITION})
"""


def scd2_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new versions from the first batch that supersede open ones."""
    change_set, load_date = _build_first_batch_change_set(
        read_persons(spark, data_dir), data_dir
    )
    return change_set.new_versions(load_date)


NEW_VERSIONS_SQL = f"""
{FIRST_BATCH_AS_VERSIONS_SQL}
WHERE EXISTS (SELECT 1 FROM person_dim s WHERE {_OPEN_VERSION_JOIN_CONDITION})
  AND NOT EXISTS (SELECT 1 FROM {PERSONS_SQL} s WHERE {_OPEN_VERSION_JOIN_CONDITION} AND {_SAME_PAYLOAD})
"""


def scd2_expired_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions expired by the first batch, end-dated the day before its load date."""
    change_set, load_date = _build_first_batch_change_set(
        read_persons(spark, data_dir), data_dir
    )
    return change_set.expired_versions(load_date)


EXPIRED_VERSIONS_SQL = f"""
SELECT s.* REPLACE (b.load_date - 1 AS end_date, 0 AS activeflag)
FROM {PERSONS_SQL} s JOIN {FIRST_PERSON_BATCH_SQL} b ON {_OPEN_VERSION_JOIN_CONDITION} AND NOT {_SAME_PAYLOAD}
"""


def _build_first_batch_change_set(
    target_df: DataFrame, data_dir: str
) -> tuple[ChangeSet, date]:
    first_batch = person_feed(target_df.sparkSession, data_dir).earliest()
    source_df = first_batch.counted(PERSON).rows.select(
        col(SEQUENCE_COL).alias("row_id"), *PERSON.columns
    )
    return ChangeSet(target_df, source_df, PERSON), min(
        first_batch.batches(), default=date.today()
    )
