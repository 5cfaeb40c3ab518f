"""Compare each job with its reference SQL on the sample and edge-case tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from dimkeeper.jobs import (
    evolution,
    facts,
    history,
    landing,
    preparation,
    quality,
    storage,
    streams,
    texts,
    type1,
    type2,
)
from tests.helpers import bag, run_sql

SQL_BY_JOB = {
    landing.configured_load: landing.TARGET_ROWS_SQL,
    landing.route_files: landing.FILE_ROUTES_SQL,
    landing.find_malformed_lines: landing.MALFORMED_LINES_SQL,
    landing.scan_delimited: landing.PERSON_RECORDS_SQL,
    storage.scan_table: storage.STORED_POLICIES_SQL,
    storage.scan_table_partition: storage.OPEN_FEMALE_OR_UNKNOWN_SQL,
    storage.scan_source: storage.SITE_EXTRACTS_SQL,
    storage.scan_table_if_exists: storage.STORED_PERSONS_SQL,
    storage.create_managed_table: storage.CLAIMS_SQL,
    storage.create_managed_partitioned: storage.PARTITIONED_SITE_EXTRACTS_SQL,
    storage.create_external_table: storage.SITE_EXTRACTS_SQL,
    storage.create_external_partitioned: storage.POLICIES_BY_STATE_AND_COUNTY_SQL,
    storage.append_table: storage.CLAIMS_SQL,
    storage.append_partitioned: storage.POLICIES_WITH_FEED_APPENDED_SQL,
    storage.overwrite_table: storage.DISTINCT_CLAIMS_SQL,
    storage.overwrite_partitions: storage.POLICIES_WITH_COUNTIES_OVERWRITTEN_SQL,
    preparation.key_hash: preparation.SITE_KEY_HASHES_SQL,
    preparation.record_hash: preparation.PERSON_RECORD_HASHES_SQL,
    preparation.prefix_columns: preparation.PREFIXED_POLICY_FEED_SQL,
    preparation.add_validity_columns: preparation.PERSON_FEED_WITH_VALIDITY_SQL,
    preparation.align_to_target: preparation.ALIGNED_POLICY_FEED_SQL,
    preparation.partition_columns_last: preparation.POLICY_FEED_IN_PARTITION_ORDER_SQL,
    preparation.prepare_source: preparation.PREFIXED_PERSON_VERSIONS_SQL,
    type1.scd1_initial_load: type1.FIRST_BATCH_AS_STORED_SQL,
    type1.scd1_load: type1.POLICIES_AFTER_FIRST_BATCH_SQL,
    type1.scd1_load_unpartitioned: type1.LAST_BATCH_AS_STORED_SQL,
    type1.scd1_catch_up: type1.POLICIES_AFTER_ALL_BATCHES_SQL,
    type1.scd1_upsert: type1.POLICIES_AFTER_UPSERT_SQL,
    type1.scd1_merge: type1.FIRST_BATCH_AS_STORED_SQL,
    type1.scd1_changed_rows: type1.CHANGED_POLICY_ROWS_SQL,
    type1.scd1_unchanged_rows: type1.UNCHANGED_POLICY_ROWS_SQL,
    type1.scd1_load_preview: type1.FIRST_BATCH_PREVIEW_SQL,
    type2.scd2_initial_load: type2.FIRST_BATCH_AS_VERSIONS_SQL,
    type2.scd2_load: type2.HISTORY_AFTER_FIRST_BATCH_SQL,
    type2.scd2_catch_up: type2.HISTORY_AFTER_ALL_BATCHES_SQL,
    type2.scd2_load_from_table: type2.SITE_HISTORY_SQL,
    type2.scd2_load_strict: type2.HOLDINGS_FROM_VALID_EXTRACTS_SQL,
    type2.scd2_close_absent_keys: type2.HOLDINGS_WITH_DELETIONS_SQL,
    type2.scd2_history_backfill: type2.POLICY_HISTORY_SQL,
    type2.scd2_late_rows: type2.RESTATED_VERSIONS_SQL,
    type2.scd_mixed_load: type2.MIXED_PERSON_HISTORY_SQL,
    type2.scd2_load_activity: type2.PERSON_LOAD_ACTIVITY_SQL,
    type2.scd2_delta_rows: type2.FIRST_BATCH_DELTA_SQL,
    type2.scd2_merge: type2.HISTORY_AFTER_FIRST_BATCH_SQL,
    type2.scd2_change_set: type2.CHANGE_SET_SQL,
    type2.scd2_match_current: type2.MATCHED_PAIRS_SQL,
    type2.scd2_classify: type2.CLASSIFIED_PAIRS_SQL,
    type2.scd2_carried_rows: type2.UNCHANGED_ROWS_SQL,
    type2.scd2_inserted_rows: type2.INSERTED_ROWS_SQL,
    type2.scd2_new_versions: type2.NEW_VERSIONS_SQL,
    type2.scd2_expired_versions: type2.EXPIRED_VERSIONS_SQL,
    history.scd2_snapshot_as_of: history.SNAPSHOT_SQL,
    history.scd2_diff_between_dates: history.SNAPSHOT_DIFF_SQL,
    history.scd2_column_change_log: history.COLUMN_CHANGES_SQL,
    history.scd2_daily_population: history.DAILY_POPULATION_SQL,
    history.scd2_compact_history: history.COMPACTED_HISTORY_SQL,
    history.scd2_repair_history: history.REPAIRED_HISTORY_SQL,
    history.scd2_rollback: history.ROLLED_BACK_HISTORY_SQL,
    history.scd2_archive_history: history.ARCHIVED_AND_LIVE_SQL,
    history.scd2_erase_persons: history.HISTORY_AFTER_ERASURE_SQL,
    history.rehash_dimension: history.REHASHED_HISTORY_SQL,
    history.person_identity_clusters: history.IDENTITY_CLUSTERS_SQL,
    evolution.scd2_add_column: evolution.HISTORY_WITH_ADDED_EMAIL_SQL,
    evolution.migrate_table_settings: evolution.POLICIES_BY_STATE_SQL,
    facts.claims_point_in_time_join: facts.CLAIMS_WITH_VERSIONS_SQL,
    facts.claims_star_report: facts.CLAIMS_BY_COUNTY_AND_GENDER_SQL,
    facts.claims_inferred_members: facts.INFERRED_PERSONS_SQL,
    facts.site_holder_history_join: facts.COVER_BY_HOLDER_VERSION_SQL,
    quality.batch_duplicate_keys: quality.DUPLICATE_KEYS_SQL,
    quality.batch_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.candidate_key_check: quality.CANDIDATE_KEYS_SQL,
    quality.digest_collisions: quality.HASH_COLLISIONS_SQL,
    quality.scd1_integrity_audit: quality.POLICY_VIOLATIONS_SQL,
    quality.scd2_integrity_audit: quality.PERSON_VIOLATIONS_SQL,
    quality.policy_control_totals: quality.CONTROL_TOTALS_SQL,
    texts.tokenize_text: texts.DOCUMENT_TOKENS_SQL,
    texts.tag_entities: texts.TAGGED_NOTE_TOKENS_SQL,
    texts.mask_person_names: texts.TEXTS_WITHOUT_PERSONS_SQL,
    texts.mask_entity_tokens: texts.MASKED_ENTITY_TOKENS_SQL,
    texts.anonymize_text: texts.MASKED_NOTES_SQL,
    texts.anonymize_tagged_text: texts.MASKED_TAGGED_TEXTS_SQL,
    texts.anonymize_changed_notes: texts.LATEST_MASKED_NOTES_SQL,
    texts.anonymize_known_persons: texts.NOTES_WITHOUT_OWN_NAMES_SQL,
    texts.anonymization_leak_audit: texts.LEAKED_NAMES_SQL,
    texts.entity_mention_counts: texts.MENTION_COUNTS_SQL,
    texts.gazetteer_from_tags: texts.EXTRACTED_GAZETTEER_SQL,
    texts.gazetteer_quality: texts.GAZETTEER_AGREEMENT_SQL,
    streams.stream_configured_load: landing.TARGET_ROWS_SQL,
    streams.stream_file_ingest: streams.POLICY_RECORDS_SQL,
    streams.stream_scd1_upsert: streams.LATEST_POLICIES_SQL,
    streams.stream_scd2_load: streams.PERSON_HISTORY_SQL,
    streams.stream_feed_monitor: streams.HOURLY_VOLUME_SQL,
    streams.stream_claim_totals: streams.MONTHLY_CLAIM_TOTALS_SQL,
    streams.stream_anonymize_notes: streams.MASKED_NOTES_BY_CASE_SQL,
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def run_case(job, data_dir):
        result_df = job(spark, data_dir)
        expected_types, expected_rows = run_sql(data_dir, SQL_BY_JOB[job])
        return (result_df.dtypes, bag(result_df)), (expected_types, bag(expected_rows))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_case, case["job"], request.getfixturevalue(f"{case['tables']}_dir")
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_schema_and_rows_match_reference_sql(outcomes, job, tables):
    (types, rows), (expected_types, expected_rows) = outcomes.pop(
        (job, tables)
    ).result()
    assert types == expected_types
    assert not rows - expected_rows
    assert not expected_rows - rows
