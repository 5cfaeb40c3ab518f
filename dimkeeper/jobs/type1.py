"""Jobs that maintain the policy table, an SCD Type 1 dimension partitioned by county."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.jobs.insurer import (
    POLICY,
    new_table,
    read_policies,
    policy_feed,
    create_policy_table,
    read,
)
from dimkeeper.jobs.sql_parts import (
    DEDUPED_POLICY_FEED_SQL,
    FIRST_POLICY_BATCH_SQL,
    POLICIES_SQL,
    POLICY_FEED_SQL,
    POLICY_COLUMNS_SQL,
    latest_per_batch_sql,
    null_safe_equal_sql,
)
from dimkeeper.operators import type1
from dimkeeper.operators.projections import blank_to_null
from dimkeeper.operators.type1 import Absent
from dimkeeper.plans.loads import catch_up, load_type1

_SAME_KEY = null_safe_equal_sql("s", "b", POLICY.keys)
_SAME_COUNTY = null_safe_equal_sql("s", "b", POLICY.partition_by)
_SAME_ROW = null_safe_equal_sql("s", "b", POLICY.columns)


def scd1_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the policy table from the first batch."""
    table = new_table(spark, "policy")
    load_type1(table, policy_feed(spark, data_dir).earliest(), POLICY)
    return table.read()


FIRST_BATCH_AS_STORED_SQL = f"SELECT {POLICY_COLUMNS_SQL} FROM {FIRST_POLICY_BATCH_SQL}"


def scd1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the first batch as a full extract and return the resulting policies without writing."""
    batch = policy_feed(spark, data_dir).earliest().counted(POLICY)
    return type1.merge(read_policies(spark, data_dir), batch, POLICY, Absent.DROP)


def scd1_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first batch, overwriting the county partitions it covers.

    Policies that changed county are removed from their previous partition.
    """
    table = create_policy_table(spark, data_dir)
    load_type1(table, policy_feed(spark, data_dir).earliest(), POLICY)
    return table.read()


POLICIES_AFTER_FIRST_BATCH_SQL = f"""
{FIRST_BATCH_AS_STORED_SQL}
UNION ALL
SELECT * FROM {POLICIES_SQL} s
WHERE NOT EXISTS (SELECT 1 FROM {FIRST_POLICY_BATCH_SQL} b WHERE {_SAME_KEY})
  AND NOT EXISTS (SELECT 1 FROM {FIRST_POLICY_BATCH_SQL} b WHERE {_SAME_COUNTY})
"""


def scd1_load_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully overwrite an unpartitioned policy table with the latest batch."""
    table = new_table(spark, "policy").store(read(spark, data_dir, "policy_dim"))
    load_type1(
        table, policy_feed(spark, data_dir).latest(), replace(POLICY, partition_by=())
    )
    return table.read()


LAST_BATCH_AS_STORED_SQL = f"""
SELECT {POLICY_COLUMNS_SQL} FROM {latest_per_batch_sql("policy_feed", "policy_id")}
WHERE load_date = (SELECT max(load_date) FROM policy_feed)
"""


def scd1_catch_up(spark: SparkSession, data_dir: str, first_run: int = 3) -> DataFrame:
    """Load up to ``first_run`` batches, then resume in a second run to load the remaining ones."""
    table = create_policy_table(spark, data_dir)
    feed = policy_feed(spark, data_dir)
    catch_up(load_type1, table, feed, POLICY, max_batches=first_run)
    catch_up(load_type1, table, feed, POLICY)
    return table.read()


POLICIES_AFTER_ALL_BATCHES_SQL = f"""
WITH ever_stored AS (
    SELECT *, DATE '0001-01-01' AS load_date FROM {POLICIES_SQL}
    UNION ALL
    SELECT {POLICY_COLUMNS_SQL}, load_date FROM {DEDUPED_POLICY_FEED_SQL}
)
SELECT * EXCLUDE (load_date) FROM ever_stored
QUALIFY load_date = max(load_date) OVER (PARTITION BY policy_id)
    AND load_date = max(load_date) OVER (PARTITION BY county)
"""


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per policy across all batches, keeping policies absent from the feed."""
    table = create_policy_table(spark, data_dir)
    load_type1(table, policy_feed(spark, data_dir), POLICY, absent=Absent.KEEP)
    return table.read()


POLICIES_AFTER_UPSERT_SQL = f"""
SELECT {POLICY_COLUMNS_SQL} FROM {POLICY_FEED_SQL}
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY load_date DESC, row_id DESC) = 1
UNION ALL
SELECT * FROM {POLICIES_SQL} s WHERE NOT EXISTS (SELECT 1 FROM policy_feed b WHERE {_SAME_KEY})
"""


def scd1_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows from any batch that are 'new' or 'changed' relative to the target table."""
    source = _read_policy_feed_rows(spark, data_dir).select(
        "row_id", "load_date", *POLICY.columns
    )
    return type1.changed_rows(source, read_policies(spark, data_dir), POLICY)


CHANGED_POLICY_ROWS_SQL = f"""
SELECT row_id, load_date, policy_id, statecode, county, eq_site_limit,
       if(EXISTS (SELECT 1 FROM policy_dim s WHERE {_SAME_KEY}), 'changed', 'new') AS change
FROM {POLICY_FEED_SQL} b
WHERE NOT EXISTS (SELECT 1 FROM {POLICIES_SQL} s WHERE {_SAME_ROW})
"""


def scd1_unchanged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing policies that exactly match a feed row, with the latest matching load date."""
    source = _read_policy_feed_rows(spark, data_dir)
    return type1.unchanged_rows(
        source, read_policies(spark, data_dir), POLICY, "load_date"
    )


UNCHANGED_POLICY_ROWS_SQL = f"""
SELECT * FROM (
    SELECT *, (SELECT max(load_date) FROM {POLICY_FEED_SQL} b WHERE {_SAME_ROW}) AS last_confirmed
    FROM {POLICIES_SQL} s
)
WHERE last_confirmed IS NOT NULL
"""


def scd1_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per county that loading the first batch would insert, update and delete."""
    batch = policy_feed(spark, data_dir).earliest().counted(POLICY)
    return type1.preview_load(read_policies(spark, data_dir), batch.rows, POLICY)


FIRST_BATCH_PREVIEW_SQL = f"""
WITH batch AS {FIRST_POLICY_BATCH_SQL}, held AS {POLICIES_SQL}, fates AS (
    SELECT county, CASE
        WHEN EXISTS (SELECT 1 FROM held s WHERE {_SAME_ROW}) THEN 'unchanged'
        WHEN EXISTS (SELECT 1 FROM held s WHERE {_SAME_KEY}) THEN 'updated'
        ELSE 'inserted' END AS fate, true AS in_batch
    FROM batch b
    UNION ALL
    SELECT county, CASE
        WHEN EXISTS (SELECT 1 FROM batch b WHERE {_SAME_KEY} AND {_SAME_COUNTY}) THEN 'replaced'
        WHEN EXISTS (SELECT 1 FROM batch b WHERE {_SAME_KEY}) THEN 'moved_out'
        WHEN EXISTS (SELECT 1 FROM batch b WHERE {_SAME_COUNTY}) THEN 'dropped' END, false
    FROM held s
)
SELECT county, bool_or(in_batch) AS loaded,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'updated') AS updated,
       count(*) FILTER (fate = 'unchanged') AS unchanged,
       count(*) FILTER (fate = 'moved_out') AS moved_out,
       count(*) FILTER (fate = 'dropped') AS dropped
FROM fates GROUP BY county
"""


def _read_policy_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_to_null(read(spark, data_dir, "policy_feed"), POLICY.partition_by)
