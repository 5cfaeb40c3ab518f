"""Exact data quality checks on the feeds and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dimkeeper.jobs.insurer import PERSON, POLICY, SITE, read
from dimkeeper.jobs.sql_parts import OPEN_END_DATE_SQL, hash_sql
from dimkeeper.operators import audits, profiling


def batch_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids repeated within a person batch, as either exact duplicates or conflicting rows."""
    feed = read(spark, data_dir, "person_feed")
    return profiling.find_duplicate_keys(feed, PERSON, "load_date", "row_id")


DUPLICATE_KEYS_SQL = """
SELECT load_date, id, count(*) AS row_count,
       count(DISTINCT [first_name, email, gender]) AS payloads, max(row_id) AS kept_row_id
FROM person_feed GROUP BY load_date, id HAVING count(*) > 1
"""


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column per person batch to detect broken extracts."""
    return profiling.profile_columns(
        read(spark, data_dir, "person_feed"), PERSON.columns, "load_date"
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT load_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(cell) AS nulls, count(*) FILTER (cell = '') AS empties,
           count(*) FILTER (cell <> trim(cell, ' ')) AS padded,
           count(DISTINCT cell) AS distinct_values, max(length(cell))::INT AS max_length,
           max(occurrences) AS top_count
    FROM (SELECT load_date, {name} AS cell,
                 count({name}) OVER (PARTITION BY load_date, {name}) AS occurrences
          FROM person_feed)
    GROUP BY load_date""" for name in PERSON.columns)


def candidate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which combinations of policy, site code and holder are unique in each site extract."""
    extracts = read(spark, data_dir, "site_feed")
    return profiling.check_candidate_keys(
        extracts, [*SITE.keys, "holder_id"], "load_date"
    )


CANDIDATE_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT load_date, '{key}' AS key_columns, count(*) AS row_count,
           count(DISTINCT [{key}]) AS distinct_keys,
           count(*) FILTER (list_count([{key}]) < len([{key}])) AS null_rows,
           distinct_keys = row_count AS is_unique
    FROM site_feed GROUP BY load_date"""
    for key in (
        "policy_id",
        "site_code",
        "holder_id",
        "policy_id,site_code",
        "policy_id,holder_id",
        "site_code,holder_id",
        "policy_id,site_code,holder_id",
    )
)


def digest_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find digest collisions among distinct site keys and among distinct person payloads."""
    person_feed, person_dim = (
        read(spark, data_dir, name) for name in ("person_feed", "person_dim")
    )
    payloads = person_feed.select(*PERSON.payload).union(
        person_dim.select(*PERSON.payload)
    )
    key_collisions = audits.find_digest_collisions(
        read(spark, data_dir, "site_feed"), SITE.keys
    )
    payload_collisions = audits.find_digest_collisions(payloads, PERSON.payload)
    return key_collisions.select(lit("primarykey").alias("kind"), "*").union(
        payload_collisions.select(lit("recordhash"), "*")
    )


HASH_COLLISIONS_SQL = f"""
SELECT kind, digest, count(*) AS variants FROM (
    SELECT 'primarykey' AS kind, {hash_sql(*SITE.keys)} AS digest
    FROM (SELECT DISTINCT policy_id, site_code FROM site_feed)
    UNION ALL
    SELECT 'recordhash', {hash_sql(*PERSON.payload)}
    FROM (SELECT first_name, email, gender FROM person_feed
          UNION SELECT first_name, email, gender FROM person_dim)
)
GROUP BY kind, digest HAVING count(*) > 1
"""


def scd1_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicated policies: exact duplicates, conflicting rows or rows in multiple counties."""
    violations = audits.find_type1_violations(
        read(spark, data_dir, "policy_dim"), POLICY
    )
    return violations.withColumnRenamed("partitions", "counties")


POLICY_VIOLATIONS_SQL = """
SELECT policy_id, count(*) AS row_count, count(DISTINCT [county]) AS counties,
       count(DISTINCT [statecode, county, eq_site_limit]) AS payloads,
       CASE WHEN counties > 1 THEN 'several_partitions'
            WHEN payloads > 1 THEN 'conflict' ELSE 'copies' END AS fault
FROM policy_dim GROUP BY policy_id HAVING count(*) > 1
"""


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons with zero or multiple open versions, incorrect flags, overlaps or gaps."""
    return audits.find_type2_violations(read(spark, data_dir, "person_dim"), PERSON)


PERSON_VIOLATIONS_SQL = f"""
WITH periods AS (SELECT * FROM person_dim WHERE start_date <= end_date), stretches AS (
    SELECT id, border, lead(border) OVER (PARTITION BY id ORDER BY border) - border AS days,
           (SELECT count(*) FROM periods p
            WHERE p.id IS NOT DISTINCT FROM b.id AND border BETWEEN start_date AND end_date) AS depth
    FROM (SELECT id, start_date AS border FROM periods UNION SELECT id, end_date + 1 FROM periods) b
), coverage AS (
    SELECT id, sum(days) FILTER (depth > 1) AS doubled, sum(days) FILTER (depth = 0) AS uncovered
    FROM stretches GROUP BY id
)
SELECT p.id, count(*) AS versions, count(*) FILTER (end_date = {OPEN_END_DATE_SQL}) AS open_versions,
       count(*) FILTER (activeflag <> (end_date = {OPEN_END_DATE_SQL})::INT) AS flag_errors,
       coalesce(max(doubled), 0)::BIGINT AS overlap_days,
       coalesce(max(uncovered), 0)::BIGINT AS gap_days
FROM person_dim p LEFT JOIN coverage c ON p.id IS NOT DISTINCT FROM c.id
GROUP BY p.id HAVING open_versions <> 1 OR flag_errors + overlap_days + gap_days > 0
"""


def policy_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the policy dimension's counts and limit totals by county, by state and overall."""
    policy_dim = read(spark, data_dir, "policy_dim")
    totals = audits.control_totals(
        policy_dim, ["statecode", "county"], "policy_id", "eq_site_limit"
    )
    return totals.select(
        lit(["all", "state", "county"])[col("depth")].alias("level"),
        "statecode",
        "county",
        "row_count",
        col("distinct_keys").alias("policies"),
        "unusable",
        col("total").alias("total_limit"),
    )


CONTROL_TOTALS_SQL = r"""
SELECT CASE grouping(statecode, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END
           AS level,
       statecode, county, count(*) AS row_count, count(DISTINCT policy_id) AS policies,
       count(*) - count(amount) AS unusable, coalesce(sum(amount), 0)::DECIMAL(24, 2) AS total_limit
FROM (
    SELECT *, CASE WHEN regexp_full_match(eq_site_limit, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *')
                   THEN trim(eq_site_limit)::DECIMAL(14, 2) END AS amount
    FROM policy_dim
)
GROUP BY ROLLUP (statecode, county)
"""
