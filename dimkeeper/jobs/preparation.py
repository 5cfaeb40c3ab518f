"""Row-level load transformations, each run as a standalone job over a full feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimkeeper.jobs.insurer import PERSON, POLICY, SITE, read
from dimkeeper.jobs.sql_parts import (
    OPEN_END_DATE_SQL,
    PERSON_HASHES_SQL,
    PERSON_FEED_SQL,
    POLICY_COLUMNS_SQL,
    hash_sql,
)
from dimkeeper.operators import projections


def key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the composite key and key digest of each site extract row."""
    keys = read(spark, data_dir, "site_feed").select("row_id", *SITE.keys)
    return projections.add_key_digest(keys, SITE.keys)


SITE_KEY_HASHES_SQL = f"""
SELECT row_id, policy_id, site_code, {hash_sql(*SITE.keys)} AS primarykey FROM site_feed
"""


def record_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a digest of the payload columns to each person feed row."""
    source = read(spark, data_dir, "person_feed").select("row_id", *PERSON.columns)
    return projections.add_record_digest(source, PERSON.payload)


PERSON_RECORD_HASHES_SQL = f"""
SELECT row_id, id, first_name, email, gender, {hash_sql(*PERSON.payload)} AS recordhash
FROM person_feed
"""


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix the policy feed's columns to avoid name collisions with the target table."""
    return projections.prefix_columns(read(spark, data_dir, "policy_feed"))


PREFIXED_POLICY_FEED_SQL = r"SELECT COLUMNS('(.*)') AS 'src_\1' FROM policy_feed"


def add_validity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add validity columns marking each person feed row as an open version from its load date."""
    source = read(spark, data_dir, "person_feed").select(
        "row_id", *PERSON.columns, "load_date"
    )
    return projections.add_validity_columns(source, col("load_date")).drop("load_date")


PERSON_FEED_WITH_VALIDITY_SQL = f"""
SELECT row_id, id, first_name, email, gender,
       load_date AS start_date, {OPEN_END_DATE_SQL} AS end_date, 1 AS activeflag
FROM person_feed
"""


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add digests to the policy feed and align it to the policy table's column order and types."""
    source = read(spark, data_dir, "policy_feed").select(*POLICY.columns)
    target_schema = read(spark, data_dir, "policy_dim").schema
    return projections.align_to_target(
        projections.add_digests(source, POLICY), target_schema
    )


ALIGNED_POLICY_FEED_SQL = f"SELECT {POLICY_COLUMNS_SQL} FROM policy_feed"


def partition_columns_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder the policy feed so the partition columns, load date and county, come last."""
    feed = read(spark, data_dir, "policy_feed")
    return projections.partition_columns_last(feed, ["load_date", "county"])


POLICY_FEED_IN_PARTITION_ORDER_SQL = """
SELECT * EXCLUDE (load_date, county), load_date, county FROM policy_feed
"""


def prepare_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare person feed rows as new versions with digests, validity columns and prefixed names."""
    source = read(spark, data_dir, "person_feed").select(
        "row_id", "load_date", *PERSON.columns
    )
    return projections.prepare_source(source, PERSON, col("load_date"))


PREFIXED_PERSON_VERSIONS_SQL = rf"""
SELECT COLUMNS('(.*)') AS 'src_\1' FROM (
    SELECT row_id, load_date, id, first_name, email, gender, {PERSON_HASHES_SQL},
           load_date AS start_date, {OPEN_END_DATE_SQL} AS end_date, 1 AS activeflag
    FROM {PERSON_FEED_SQL}
)
"""
