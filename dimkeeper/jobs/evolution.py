"""Jobs for schema evolution, table migration, fact table refresh and pseudonymisation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dimkeeper.dimension import (
    END_DATE_COL,
    KEY_HASH_COL,
    RECORD_HASH_COL,
    START_DATE_COL,
    Dimension,
)
from dimkeeper.jobs.insurer import (
    PERSON,
    new_table,
    person_feed,
    create_person_table,
    read_persons,
    create_policy_table,
    read,
)
from dimkeeper.jobs.sql_parts import (
    PRECEDENCE_ORDER_SQL,
    DEDUPED_PERSON_FEED_SQL,
    OPEN_END_DATE_SQL,
    PERSONS_SQL,
    hash_sql,
    null_safe_equal_sql,
)
from dimkeeper.jobs.type2 import HISTORY_AFTER_ALL_BATCHES_SQL, after_all_batches_sql
from dimkeeper.operators.keyed import lookup
from dimkeeper.plans.loads import catch_up, load_type2
from dimkeeper.plans.migration import add_tracked_column, migrate_type1
from dimkeeper.plans.pseudonyms import PseudonymizedCopy, publish_pseudonymized
from dimkeeper.plans.surrogates import FIRST_KEY, VERSION_KEY, FactTable, VersionKeys

POLICY_BY_STATE = Dimension(
    ["statecode", "policy_id"], ["county", "eq_site_limit"], ["statecode"]
)


def scd2_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``email`` as a tracked column to a person history stored without it, then load all batches."""
    existing_df = read_persons(spark, data_dir)
    feed = person_feed(spark, data_dir)
    table = new_table(spark, "person").store(
        existing_df.drop("email"), PERSON.partition_by
    )
    add_tracked_column(table, PERSON, feed.rows.schema["email"])
    catch_up(load_type2, table, feed, PERSON)
    return table.read().select(*existing_df.columns)


_PERSONS_WITH_FIRST_EMAIL = f"""(
    SELECT s.* REPLACE (b.email AS email, if(b.load_date IS NULL, s.recordhash,
                        {hash_sql("s.first_name", "b.email", "s.gender")}) AS recordhash)
    FROM {PERSONS_SQL} s LEFT JOIN (
        SELECT * FROM {DEDUPED_PERSON_FEED_SQL} QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date) = 1
    ) b ON s.end_date = {OPEN_END_DATE_SQL} AND {null_safe_equal_sql("s", "b", ["id", "first_name", "gender"])})"""

HISTORY_WITH_ADDED_EMAIL_SQL = after_all_batches_sql(_PERSONS_WITH_FIRST_EMAIL)


def migrate_table_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the policy table to a composite key of state and policy id, partitioned by state."""
    table = create_policy_table(spark, data_dir)
    migrate_type1(table, POLICY_BY_STATE)
    return table.read().select(
        "policy_id",
        *POLICY_BY_STATE.payload,
        KEY_HASH_COL,
        RECORD_HASH_COL,
        "statecode",
    )


POLICIES_BY_STATE_SQL = f"""
SELECT policy_id, county, eq_site_limit, {hash_sql(*POLICY_BY_STATE.keys)} AS primarykey,
       {hash_sql(*POLICY_BY_STATE.payload)} AS recordhash, statecode
FROM (SELECT policy_id, eq_site_limit, nullif(county, '') AS county, nullif(statecode, '') AS statecode
      FROM policy_dim)
QUALIFY row_number() OVER (PARTITION BY statecode, policy_id ORDER BY county DESC, eq_site_limit DESC) = 1
"""


def claims_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store claims with person surrogate keys, load all person batches, then refresh the claims' keys."""
    version_keys = VersionKeys(create_person_table(spark, data_dir), PERSON)
    claims_df = read(spark, data_dir, "claims").select(
        "claim_id", "person_id", "loss_date", "amount"
    )
    facts = FactTable(
        new_table(spark, "claim"),
        version_keys,
        ["claim_id"],
        ["person_id"],
        "loss_date",
    )
    facts.add(claims_df)
    catch_up(load_type2, version_keys.history, person_feed(spark, data_dir), PERSON)
    facts.refresh()
    return lookup(facts.table.read(), version_keys.table.read(), [VERSION_KEY]).select(
        *claims_df.columns,
        col(FIRST_KEY).alias("old_key"),
        col(VERSION_KEY).alias("person_key"),
        (col(FIRST_KEY) != col(VERSION_KEY)).alias("restated"),
        col(START_DATE_COL).alias("version_start"),
        "email",
    )


def _claim_versions_sql(history_sql: str) -> str:
    return f"""(
    SELECT claim_id, start_date, email, to_json([id, start_date::TEXT, first_name, email, gender]) AS version
    FROM claims LEFT JOIN {history_sql} ON id = person_id AND loss_date BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {PRECEDENCE_ORDER_SQL}) = 1)"""


# Surrogate key values are arbitrary, so this query returns the versions they should reference.
CLAIM_VERSIONS_BEFORE_AND_AFTER_SQL = f"""
SELECT claim_id, b.version AS before, a.version AS after, a.start_date AS version_start, a.email
FROM {_claim_versions_sql(PERSONS_SQL)} b
JOIN {_claim_versions_sql(f"({HISTORY_AFTER_ALL_BATCHES_SQL})")} a USING (claim_id)
"""


def pseudonymize_tables(
    spark: SparkSession, data_dir: str, secret: str = "demo-secret"
) -> DataFrame:
    """Publish pseudonymised copies of the person history, person feed and claims, and return their union.

    The default secret is for demos only and provides no security.
    """
    pii_columns = {name: name for name in ("id", "first_name", "email")}
    table_configs = {
        "person_dim": (pii_columns, PERSON),
        "person_feed": (pii_columns, None),
        "claims": ({"person_id": "id"}, None),
    }
    copies = {
        name: PseudonymizedCopy(
            read(spark, data_dir, name), pii_types, new_table(spark, name), dimension
        )
        for name, (pii_types, dimension) in table_configs.items()
    }
    publish_pseudonymized(copies.values(), secret)
    claim_to_feed_cols = {"claim_id": "row_id", "person_id": "id"}
    published_dfs = [
        copy.target.read()
        .withColumnsRenamed(claim_to_feed_cols)
        .withColumn("source", lit(name))
        for name, copy in copies.items()
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        published_dfs,
    )
    return combined_df.select(
        "source",
        "row_id",
        *PERSON.columns,
        KEY_HASH_COL,
        RECORD_HASH_COL,
        START_DATE_COL,
        END_DATE_COL,
    )
