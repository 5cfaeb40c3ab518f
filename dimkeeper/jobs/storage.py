"""Jobs that create, read and write catalog tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dimkeeper.jobs import insurer
from dimkeeper.jobs.insurer import POLICY, SCHEMA, new_table, read
from dimkeeper.jobs.sql_parts import (
    PERSONS_SQL,
    POLICIES_SQL,
    POLICY_FEED_SQL,
    POLICY_COLUMNS_SQL,
)
from dimkeeper.operators.projections import add_digests, blank_to_null
from dimkeeper.sources import publish
from dimkeeper.sources.readers import read_source
from dimkeeper.sources.warehouse import Workspace


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole partitioned policy table through the catalog."""
    return insurer.create_policy_table(spark, data_dir).read()


STORED_POLICIES_SQL = f"SELECT * FROM {POLICIES_SQL}"


def scan_table_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read active person versions whose gender is 'Female' or null, using partition pruning."""
    partition_filter = (col("activeflag") == 1) & (
        (col("gender") == "Female") | col("gender").isNull()
    )
    return insurer.create_person_table(spark, data_dir).read().filter(partition_filter)


OPEN_FEMALE_OR_UNKNOWN_SQL = f"""
SELECT * FROM {PERSONS_SQL} WHERE activeflag = 1 AND (gender = 'Female' OR gender IS NULL)
"""


def scan_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site extracts from a catalog table using the generic file and table reader."""
    extracts_table = new_table(spark, "site_extract").store(
        read(spark, data_dir, "site_feed")
    )
    return read_source(spark, "table", extracts_table.name)


SITE_EXTRACTS_SQL = "SELECT * FROM site_feed"


def scan_table_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the person history table, creating it first if it does not exist."""
    table = new_table(spark, "person")
    if table.read_if_exists() is None:
        table.store(insurer.read_persons(spark, data_dir), insurer.PERSON.partition_by)
    return table.read_if_exists()


STORED_PERSONS_SQL = f"SELECT * FROM {PERSONS_SQL}"


def create_managed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database and a managed table with the claims schema, load it and read it back."""
    claims = read(spark, data_dir, "claims")
    table = new_table(spark, "claim").create(claims.schema)
    table.append(claims)
    return table.read()


CLAIMS_SQL = "SELECT * FROM claims"


def create_managed_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the site extracts to a managed table partitioned by a date and a boolean column."""
    extracts = read(spark, data_dir, "site_feed")
    table = new_table(spark, "site_extract").create(
        extracts.schema, ["load_date", "inspected"]
    )
    table.append(extracts)
    return table.read()


PARTITIONED_SITE_EXTRACTS_SQL = """
SELECT * EXCLUDE (load_date, inspected), load_date, inspected FROM site_feed
"""


def create_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load site extracts into an external table, drop it, and recreate it over the same files."""
    extracts = read(spark, data_dir, "site_feed")
    workspace = Workspace(spark)
    location = workspace.path("site_extracts")
    table = workspace.table(SCHEMA, "site_extract").create(
        extracts.schema, location=location
    )
    table.append(extracts)
    table.detach()
    return table.create(extracts.schema, location=location).read()


def create_external_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an external table over existing policy files partitioned by state and county."""
    partition_by = ["statecode", "county"]
    policies = read(spark, data_dir, "policy_dim")
    workspace = Workspace(spark)
    location = workspace.path("policies")
    policies.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(
        location
    )
    table = workspace.table(SCHEMA, "policy")
    return table.create(policies.schema, partition_by, location=location).read()


POLICIES_BY_STATE_AND_COUNTY_SQL = f"""
SELECT * EXCLUDE (statecode, county), nullif(statecode, '') AS statecode, county FROM {POLICIES_SQL}
"""


def append_table(
    spark: SparkSession, data_dir: str, cut: date = date(2024, 1, 1)
) -> DataFrame:
    """Append the claims reported on or after ``cut`` to a table of earlier claims."""
    claims = read(spark, data_dir, "claims")
    is_before_cutoff = col("reported_at") < lit(cut)
    table = new_table(spark, "claim").store(claims.filter(is_before_cutoff))
    table.append(claims.filter(~is_before_cutoff))
    return table.read()


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every policy feed row, with its hash columns, to its county partition."""
    table = insurer.create_policy_table(spark, data_dir)
    source = read(spark, data_dir, "policy_feed").select(*POLICY.columns)
    table.append(add_digests(blank_to_null(source, POLICY.partition_by), POLICY))
    return table.read()


POLICIES_WITH_FEED_APPENDED_SQL = f"""
SELECT * FROM {POLICIES_SQL} UNION ALL SELECT {POLICY_COLUMNS_SQL} FROM {POLICY_FEED_SQL}
"""


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a claims table with its distinct rows to deduplicate redelivered claims."""
    table = new_table(spark, "claim").store(read(spark, data_dir, "claims"))
    publish.overwrite_table(table, table.read().distinct())
    return table.read()


DISTINCT_CLAIMS_SQL = "SELECT DISTINCT * FROM claims"


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the county partitions present in the latest policy batch, without matching keys."""
    existing_policies = read(spark, data_dir, "policy_dim").select(*POLICY.columns)
    table = new_table(spark, "policy").store(existing_policies, POLICY.partition_by)
    batch = insurer.policy_feed(spark, data_dir).latest()
    table.overwrite_partitions(batch.rows.select(*POLICY.columns))
    return table.read()


POLICIES_WITH_COUNTIES_OVERWRITTEN_SQL = f"""
WITH batch AS (
    SELECT * FROM {POLICY_FEED_SQL} WHERE load_date = (SELECT max(load_date) FROM policy_feed)
)
SELECT policy_id, statecode, eq_site_limit, county FROM batch
UNION ALL
SELECT policy_id, statecode, eq_site_limit, county FROM {POLICIES_SQL} s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.county IS NOT DISTINCT FROM s.county)
"""
