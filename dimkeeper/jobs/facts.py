"""Temporal joins of claims and sites to the dimension versions effective at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.group import GroupedData

from dimkeeper.dimension import START_DATE_COL
from dimkeeper.jobs.insurer import PERSON, SITE, create_person_table, read
from dimkeeper.jobs.sql_parts import PRECEDENCE_ORDER_SQL, OPEN_END_DATE_SQL
from dimkeeper.operators.keyed import get_latest_rows, lookup
from dimkeeper.operators.temporal_joins import (
    current_version_join,
    period_join,
    point_in_time_join,
    find_effective_versions,
)
from dimkeeper.plans.upkeep import add_inferred_members
from dimkeeper.sources.scratch import Scratch

_TOTAL_AMOUNT_TYPE = "decimal(24,2)"
_VERSION_PAYLOAD = [f"version.{name}" for name in PERSON.payload]


def claims_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deduplicated claim to the person version effective on its loss date."""
    claims = _read_distinct_claims(spark, data_dir, "person_id", "loss_date", "amount")
    joined = with_person_at_loss(claims, read(spark, data_dir, "person_dim"))
    return joined.select(
        *claims.columns,
        *_VERSION_PAYLOAD,
        col(f"version.{START_DATE_COL}").alias("version_start"),
    )


CLAIMS_WITH_VERSIONS_SQL = f"""
SELECT claim_id, person_id, loss_date, amount, first_name, email, gender,
       start_date AS version_start
FROM claims LEFT JOIN person_dim ON id = person_id AND loss_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {PRECEDENCE_ORDER_SQL}) = 1
"""


def claims_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by policy county, the person's gender on the loss date and current gender.

    Claims are reduced to one row per person and date, or per policy and gender pair, before each
    dimension join, so hot person or policy keys do not skew those joins.
    """
    persons = read(spark, data_dir, "person_dim")
    counties = (
        read(spark, data_dir, "policy_dim")
        .dropna(subset=["policy_id"])
        .groupBy("policy_id")
        .agg(F.max("county").alias("county"))
    )
    claims = _read_distinct_claims(
        spark, data_dir, "policy_id", "person_id", "loss_date", "amount"
    )
    versions_at_loss = find_effective_versions(
        claims, persons, PERSON, ["person_id"], "loss_date"
    )
    genders = current_version_join(
        versions_at_loss, persons, PERSON, ["person_id"]
    ).select(
        "person_id",
        "loss_date",
        col("version.gender").alias("gender_then"),
        col("current.gender").alias("gender_now"),
    )
    with_genders = lookup(claims, genders, ["person_id", "loss_date"])
    policy_totals = aggregate_claims(
        with_genders.groupBy("policy_id", "gender_then", "gender_now")
    )
    return (
        lookup(policy_totals, counties, ["policy_id"])
        .groupBy("county", "gender_then", "gender_now")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            F.sum("total_amount").cast(_TOTAL_AMOUNT_TYPE).alias("total_amount"),
        )
    )


CLAIMS_BY_COUNTY_AND_GENDER_SQL = f"""
SELECT county, gender AS gender_then, gender_now, count(*) AS claim_count,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS total_amount
FROM ({CLAIMS_WITH_VERSIONS_SQL})
JOIN (SELECT DISTINCT claim_id, policy_id FROM claims) USING (claim_id)
LEFT JOIN (SELECT policy_id, max(county) AS county FROM policy_dim GROUP BY ALL) USING (policy_id)
LEFT JOIN (
    SELECT id AS person_id, gender AS gender_now FROM person_dim WHERE end_date = {OPEN_END_DATE_SQL}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {PRECEDENCE_ORDER_SQL}) = 1
) USING (person_id)
GROUP BY ALL
"""


def claims_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return inferred members for claims that predate their person's history."""
    claims = _read_distinct_claims(spark, data_dir, "person_id", "loss_date")
    table = create_person_table(spark, data_dir)
    scratch = Scratch.for_session(spark)
    members = add_inferred_members(
        table, PERSON, claims, ["person_id"], "loss_date", scratch
    )
    return members.withColumnRenamed("facts", "claim_count")


INFERRED_PERSONS_SQL = f"""
SELECT person_id AS id, min(loss_date) AS start_date,
       coalesce(first_start - 1, {OPEN_END_DATE_SQL}) AS end_date, (first_start IS NULL)::INT AS activeflag,
       count(DISTINCT claim_id) AS claim_count
FROM claims
LEFT JOIN (SELECT id, min(start_date) AS first_start FROM person_dim GROUP BY id) ON id = person_id
WHERE person_id IS NOT NULL AND loss_date IS NOT NULL AND coalesce(loss_date < first_start, true)
GROUP BY person_id, first_start
"""


def site_holder_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each site's latest cover period by the holder versions that overlap it."""
    cover_cols = ["holder_id", "cover_from", "cover_to"]
    extracts = read(spark, data_dir, "site_feed").select(
        *SITE.keys, *cover_cols, "load_date", "row_id"
    )
    sites = get_latest_rows(extracts, SITE.keys, ["load_date", "row_id"]).select(
        *SITE.keys, *cover_cols
    )
    persons = read(spark, data_dir, "person_dim")
    scratch = Scratch.for_session(spark)
    joined = period_join(
        sites, persons, PERSON, ["holder_id"], "cover_from", "cover_to", scratch
    )
    return joined.select(
        *SITE.keys, "holder_id", *_VERSION_PAYLOAD, "valid_from", "valid_to"
    )


COVER_BY_HOLDER_VERSION_SQL = f"""
SELECT policy_id, site_code, holder_id, first_name, email, gender,
       greatest(cover_from, start_date) AS valid_from,
       least(coalesce(cover_to, {OPEN_END_DATE_SQL}), end_date) AS valid_to
FROM (
    SELECT * FROM site_feed QUALIFY
    row_number() OVER (PARTITION BY policy_id, site_code ORDER BY load_date DESC, row_id DESC) = 1
)
JOIN (SELECT DISTINCT id, first_name, email, gender, start_date, end_date FROM person_dim)
  ON id = holder_id
WHERE cover_from IS NOT NULL AND valid_from <= valid_to
"""


def with_person_at_loss(claims: DataFrame, persons: DataFrame) -> DataFrame:
    """Add a ``version`` struct holding the person version effective on each claim's loss date."""
    return point_in_time_join(claims, persons, PERSON, ["person_id"], "loss_date")


def aggregate_claims(claims: GroupedData) -> DataFrame:
    total = coalesce(F.sum("amount"), lit(0)).cast(_TOTAL_AMOUNT_TYPE)
    return claims.agg(count("*").alias("claim_count"), total.alias("total_amount"))


def _read_distinct_claims(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and deduplicate claims. Redelivered rows are exact duplicates."""
    return read(spark, data_dir, "claims").select("claim_id", *columns).distinct()
