"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from dimkeeper import Dimension, Feed
from dimkeeper.jobs import facts, history, quality, storage, texts, type1
from dimkeeper.jobs import type2 as type2_jobs
from dimkeeper.operators import type2
from dimkeeper.operators.change_set import ChangeSet
from dimkeeper.operators.keyed import null_safe_join
from dimkeeper.operators.numbering import ROW_NUMBER, PREVIOUS, number_rows
from dimkeeper.operators.salting import salted_join
from dimkeeper.operators.tagging import anonymize, tagged_token_rows
from dimkeeper.operators.temporal_joins import current_version_join, point_in_time_join
from dimkeeper.operators.type1 import changed_rows, unchanged_rows
from tests.helpers import bag, list_data_files, get_query_plan

DAY = date(2024, 1, 1)
DIMENSION = Dimension(["k"], ["a"])


@pytest.fixture
def hot_rows(spark, settings):
    """Return open versions with a third of the rows on one key, and lower AQE thresholds to suit."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS k",
        "'x' AS a",
        "sha2(string(id), 256) AS primarykey",
        "'' AS recordhash",
        "DATE '2020-01-01' AS start_date",
        "DATE '9999-12-31' AS end_date",
        "1 AS activeflag",
    )


def build_updates_per_key(df):
    return df.select("k", lit("y").alias("a")).distinct()


JOINS = {
    "merge": lambda df: type2.merge(
        df, Feed.single(build_updates_per_key(df), DAY), DIMENSION
    ),
    "change set": lambda df: ChangeSet(
        df, build_updates_per_key(df), DIMENSION
    ).classified(),
    "changed rows": lambda df: changed_rows(df, build_updates_per_key(df), DIMENSION),
    "unchanged rows": lambda df: unchanged_rows(df, df, DIMENSION),
    "point in time": lambda df: point_in_time_join(
        df, df, DIMENSION, ["k"], "start_date"
    ),
    "current version": lambda df: current_version_join(df, df, DIMENSION, ["k"]),
}


@pytest.mark.parametrize("name", JOINS)
def test_hot_key_triggers_skew_join(hot_rows, scratch, name):
    result_df = JOINS[name](scratch.keep(hot_rows))
    assert len(result_df.collect()) >= 30_000
    assert "skew=true" in get_query_plan(result_df)


def test_hot_key_in_open_rows_triggers_skew_join_and_gets_one_new_version(
    hot_rows, scratch
):
    target_df = scratch.keep(hot_rows.withColumn("a", col("primarykey")))
    result_df = ChangeSet(
        target_df, build_updates_per_key(target_df), DIMENSION
    ).new_versions(DAY)
    assert [row.k for row in result_df.collect()].count("hot") == 1
    assert "skew=true" in get_query_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_partitions_without_aqe(hot_rows, settings, how):
    settings({"spark.sql.adaptive.enabled": False})
    skewed_df = hot_rows.select(nullif("k", lit("hot")).alias("k"), "primarykey")
    lookup_df = build_updates_per_key(skewed_df).filter("k IS NULL OR k < '5'")
    salted_df = salted_join(skewed_df, lookup_df, ["k"], how, spread_by=["primarykey"])
    assert bag(salted_df) == bag(null_safe_join(skewed_df, lookup_df, ["k"], how))
    assert (
        max(bag(salted_df.select(spark_partition_id())).values())
        < 0.15 * skewed_df.count()
    )


def test_salted_join_matches_keys_of_different_types(frame):
    df = frame("k int, n int", *[(1, n) for n in range(50)])
    assert (
        salted_join(df, frame("k long", (1,)), ["k"], "inner", spread_by=["n"]).count()
        == 50
    )


def test_skewed_partition_is_written_by_multiple_tasks(hot_rows, table):
    table.store(hot_rows.withColumn("is_hot", col("k") == "hot"), ["is_hot"])
    assert sum(name.startswith("is_hot=true") for name in list_data_files(table)) >= 4


def test_row_numbering_distributes_hot_key_across_tasks(spark, hot_rows, scratch):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS k", "id")
    numbered_df = number_rows(skewed_df, ["k"], ["id"], scratch)
    assert len(numbered_df.inputFiles()) >= 8
    expected = [
        (n, n // 3 + 1, n - 3 if n else None) if n % 3 == 0 else (n, 1, None)
        for n in range(30_000)
    ]
    assert bag(
        numbered_df.select("id", ROW_NUMBER, col(f"{PREVIOUS}.id").alias("before"))
    ) == bag(expected)


@pytest.mark.parametrize(
    "job",
    [
        type1.scd1_load_preview,
        type2_jobs.scd2_merge,
        history.scd2_daily_population,
        facts.claims_star_report,
        facts.site_holder_history_join,
        quality.scd2_integrity_audit,
        texts.anonymization_leak_audit,
        texts.gazetteer_quality,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition(
    spark, sample_dir, job
):
    plan = get_query_plan(job(spark, sample_dir))
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
    )


@pytest.mark.parametrize(
    ("job", "joins", "shuffles"),
    [
        (type2_jobs.scd2_merge, 2, 6),
        (type2_jobs.scd2_change_set, 2, 6),
        (type2_jobs.scd2_carried_rows, 1, 3),
        (type2_jobs.scd2_inserted_rows, 1, 4),
        (type2_jobs.scd2_new_versions, 1, 4),
        (type2_jobs.scd2_expired_versions, 1, 3),
    ],
)
def test_type2_plan_scans_batch_once_with_bounded_joins_and_shuffles(
    spark, sample_dir, settings, job, joins, shuffles
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1_000,
        }
    )
    result_df = job(spark, sample_dir)
    result_df.collect()
    plan = get_query_plan(result_df)
    assert plan.count("person_feed.parquet") == 1
    assert plan.count("Join") == joins
    assert plan.count("- Exchange") <= shuffles


def test_notes_are_tagged_in_one_scan_without_shuffle(spark, sample_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    notes_df = spark.read.parquet(f"{sample_dir}/case_notes.parquet")
    tagger = texts.load_gazetteer_tagger(spark, sample_dir)
    for transform in (anonymize, tagged_token_rows):
        plan = get_query_plan(transform(notes_df, ["note_id"], "note_text", tagger))
        assert [
            plan.count(node)
            for node in ("FileScan", "regexp_extract_all", "EvalPython")
        ] == [1, 1, 1]
        assert "Exchange" not in plan


def test_snapshot_pushes_down_date_filter_and_shuffles_once(
    spark, sample_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1_000})
    plan = get_query_plan(history.scd2_snapshot_as_of(spark, sample_dir))
    assert "LessThanOrEqual(start_date,2023-06-30)" in plan
    assert "recordhash" not in plan
    assert plan.count("Exchange") == 1


def test_batch_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(load_date,2024-01-01)" in get_query_plan(
        type1.scd1_merge(spark, sample_dir)
    )


def test_partition_scan_prunes_other_partitions(spark, sample_dir):
    input_files = storage.scan_table_partition(spark, sample_dir).inputFiles()
    assert {tuple(path.split("/")[-3:-1]) for path in input_files} == {
        ("activeflag=1", "gender=Female"),
        ("activeflag=1", "gender=__HIVE_DEFAULT_PARTITION__"),
    }
