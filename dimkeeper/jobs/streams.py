"""Streaming jobs that replay archived tables in chunks, restarting the query after each chunk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from dimkeeper.dimension import (
    END_DATE_COL,
    KEY_HASH_COL,
    RECORD_HASH_COL,
    START_DATE_COL,
)
from dimkeeper.jobs.facts import (
    CLAIMS_WITH_VERSIONS_SQL,
    aggregate_claims,
    with_person_at_loss,
)
from dimkeeper.jobs.insurer import PERSON, POLICY, new_table, read
from dimkeeper.jobs.landing import (
    read_landing_archive,
    new_configured_load,
    records_sql,
    read_target_rows,
)
from dimkeeper.jobs.sql_parts import (
    DEDUPED_PERSON_FEED_SQL,
    POLICY_HASHES_SQL,
    POLICY_FEED_SQL,
    versions_sql,
)
from dimkeeper.jobs.texts import (
    NOTES_WITH_MASKED_TEXT_SQL,
    load_gazetteer_tagger,
    read_notes,
)
from dimkeeper.operators.keyed import semi_join
from dimkeeper.sources.buckets import choose_bucket_count
from dimkeeper.streaming.facts import running_totals
from dimkeeper.streaming.feeds import (
    append_deduplicated,
    monitor_feed,
    splice_type2,
    upsert_type1,
)
from dimkeeper.streaming.landing import load_landed_files, stage_landed_files
from dimkeeper.streaming.running import replay_files, replay_table
from dimkeeper.streaming.texts import anonymize_stream


def stream_configured_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from a landing directory into their configured tables and return all rows."""
    load = new_configured_load(spark, data_dir)
    replay_files(
        *read_landing_archive(spark, data_dir),
        lambda inbox: load_landed_files(inbox, load),
    )
    return read_target_rows(spark, load)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream policy files from a landing directory into a staging table, appending each line once."""
    staging = new_table(spark, "policy_staging")
    replay_files(
        *read_landing_archive(spark, data_dir),
        lambda inbox: stage_landed_files(inbox, staging, POLICY.columns),
    )
    return staging.read()


POLICY_RECORDS_SQL = records_sql(POLICY.columns)


def stream_scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per policy from a stream with late-arriving and duplicate rows."""
    table = new_table(spark, "policy")
    feed_df = read(spark, data_dir, "policy_feed")
    order_by = ["load_date", "row_id"]
    num_buckets = choose_bucket_count(feed_df.count())
    replay_table(
        feed_df,
        "arrived_at",
        lambda stream: upsert_type1(stream, table, POLICY, order_by, num_buckets),
    )
    return table.read().select(
        "policy_id",
        "statecode",
        "eq_site_limit",
        KEY_HASH_COL,
        RECORD_HASH_COL,
        "load_date",
        "county",
    )


LATEST_POLICIES_SQL = f"""
SELECT policy_id, statecode, eq_site_limit, {POLICY_HASHES_SQL}, load_date, county FROM {POLICY_FEED_SQL}
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY load_date DESC, row_id DESC) = 1
"""


def stream_scd2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 2 person history from a stream, inserting late rows by effective date."""
    table = new_table(spark, "person")
    feed_df = read(spark, data_dir, "person_feed")
    order_by = ["load_date", "row_id"]
    num_buckets = choose_bucket_count(feed_df.count())
    replay_table(
        feed_df,
        "arrived_at",
        lambda stream: splice_type2(stream, table, PERSON, *order_by, num_buckets),
    )
    return table.read().select(
        *PERSON.columns, START_DATE_COL, END_DATE_COL, PERSON.flag.name
    )


PERSON_HISTORY_SQL = f"""
SELECT id, first_name, email, gender, start_date, end_date, activeflag
FROM {versions_sql(DEDUPED_PERSON_FEED_SQL, "id", PERSON.payload)}
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the person stream within each load date, keeping each row's first occurrence."""
    table = new_table(spark, "person_first_sighting")
    dedup_keys = ["load_date", *PERSON.columns]
    replay_table(
        read(spark, data_dir, "person_feed"),
        "arrived_at",
        lambda stream: append_deduplicated(
            stream.drop("arrived_at"), table, dedup_keys, ["load_date"]
        ),
    )
    return table.read().select(*dedup_keys, "row_id")


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the person stream's rows, null keys and late rows by arrival hour and load date."""
    table = new_table(spark, "person_feed_volume")
    replay_table(
        read(spark, data_dir, "person_feed").select("id", "load_date", "arrived_at"),
        "arrived_at",
        lambda stream: monitor_feed(stream, table, "id", "load_date", "arrived_at"),
        state_partitions=4,
    )
    return table.read()


HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', arrived_at) AS hour_start, load_date, count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(*) FILTER (arrived_at::DATE > load_date) AS late_rows
FROM person_feed GROUP BY ALL
"""


def stream_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of deduplicated claims by loss month and gender as of the loss date."""
    totals = new_table(spark, "claim_total")
    persons = read(spark, data_dir, "person_dim")
    group_cols = {
        "loss_month": trunc("loss_date", "month"),
        "matched": col("version").isNotNull(),
        "gender": col("version.gender"),
    }

    def aggregate_batch(claims: DataFrame) -> DataFrame:
        claimants = semi_join(
            persons, claims.select(col("person_id").alias("id")), ["id"]
        )
        return aggregate_claims(
            with_person_at_loss(claims, claimants)
            .withColumns(group_cols)
            .groupBy(*group_cols)
        )

    quarter = trunc("reported_at", "quarter")
    replay_table(
        read(spark, data_dir, "claims").drop("policy_id"),
        "reported_at",
        lambda stream: running_totals(
            stream, totals, ["claim_id"], quarter, aggregate_batch, list(group_cols)
        ),
    )
    return totals.read()


MONTHLY_CLAIM_TOTALS_SQL = f"""
SELECT date_trunc('month', loss_date)::DATE AS loss_month, version_start IS NOT NULL AS matched,
       gender, count(*) AS claim_count, coalesce(sum(amount), 0)::DECIMAL(24, 2) AS total_amount
FROM ({CLAIMS_WITH_VERSIONS_SQL}) GROUP BY ALL
"""


def stream_anonymize_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask notes with the gazetteer as they arrive, so that only masked text is stored."""
    table = new_table(spark, "masked_note")
    tagger = load_gazetteer_tagger(spark, data_dir)
    replay_table(
        read_notes(spark, data_dir),
        "saved_at",
        lambda stream: anonymize_stream(
            stream, ["note_id", "case_id"], "note_text", tagger, table
        ),
    )
    return table.read()


MASKED_NOTES_BY_CASE_SQL = f"""
SELECT note_id, case_id, masked_text FROM ({NOTES_WITH_MASKED_TEXT_SQL})
"""
