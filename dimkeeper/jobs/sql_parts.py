"""SQL fragments shared by the jobs' queries."""

from __future__ import annotations

from collections.abc import Sequence

OPEN_END_DATE_SQL = "DATE '9999-12-31'"
PRECEDENCE_ORDER_SQL = (
    "start_date DESC, end_date DESC, first_name DESC, email DESC, gender DESC"
)


def hash_sql(*columns: str) -> str:
    return (
        "sha256("
        + " || ".join(f"coalesce({name}, 'null') || '_'" for name in columns)
        + ")"
    )


def null_safe_equal_sql(left: str, right: str, columns: Sequence[str]) -> str:
    """Build a null-safe equality predicate on ``columns`` between two table aliases."""
    return (
        "("
        + " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns)
        + ")"
    )


def latest_per_batch_sql(feed: str, keys: str) -> str:
    return f"""(
        SELECT * FROM {feed}
        QUALIFY row_number() OVER (PARTITION BY {keys}, load_date ORDER BY row_id DESC) = 1)"""


def versions_sql(deduped_feed: str, keys: str, tracked_cols: Sequence[str]) -> str:
    """Build SQL selecting the rows that start a new version, with validity dates and active flag."""
    window = f"(PARTITION BY {keys} ORDER BY load_date)"
    has_changed = " OR ".join(
        f"lag({c}) OVER {window} IS DISTINCT FROM {c}" for c in tracked_cols
    )
    return f"""(
        SELECT *, load_date AS start_date,
               coalesce(lead(load_date) OVER {window} - 1, {OPEN_END_DATE_SQL}) AS end_date,
               (lead(load_date) OVER {window} IS NULL)::INT AS activeflag
        FROM (SELECT * FROM {deduped_feed} QUALIFY row_number() OVER {window} = 1 OR {has_changed}))"""


POLICY_HASHES_SQL = f"""{hash_sql("policy_id")} AS primarykey,
    {hash_sql("statecode", "county", "eq_site_limit")} AS recordhash"""
POLICY_COLUMNS_SQL = f"policy_id, statecode, eq_site_limit, {POLICY_HASHES_SQL}, county"
POLICIES_SQL = "(SELECT * REPLACE (nullif(county, '') AS county) FROM policy_dim)"
POLICY_FEED_SQL = "(SELECT * REPLACE (nullif(county, '') AS county) FROM policy_feed)"
DEDUPED_POLICY_FEED_SQL = latest_per_batch_sql(POLICY_FEED_SQL, "policy_id")
FIRST_POLICY_BATCH_SQL = f"""(
    SELECT * FROM {DEDUPED_POLICY_FEED_SQL} WHERE load_date = (SELECT min(load_date) FROM policy_feed))"""

PERSON_HASHES_SQL = f"""{hash_sql("id")} AS primarykey,
    {hash_sql("first_name", "email", "gender")} AS recordhash"""
OPEN_PERSON_COLUMNS_SQL = f"""id, first_name, email, {PERSON_HASHES_SQL},
    load_date AS start_date, {OPEN_END_DATE_SQL} AS end_date, 1 AS activeflag, gender"""
PERSONS_SQL = "(SELECT * REPLACE (nullif(gender, '') AS gender) FROM person_dim)"
PERSON_FEED_SQL = "(SELECT * REPLACE (nullif(gender, '') AS gender) FROM person_feed)"
DEDUPED_PERSON_FEED_SQL = latest_per_batch_sql(PERSON_FEED_SQL, "id")
FIRST_PERSON_BATCH_SQL = f"""(
    SELECT * FROM {DEDUPED_PERSON_FEED_SQL} WHERE load_date = (SELECT min(load_date) FROM person_feed))"""
