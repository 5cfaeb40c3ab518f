from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from dimkeeper import OPEN_END, Dimension
from dimkeeper.jobs import estimates as jobs
from dimkeeper.operators import estimates
from dimkeeper.plans.summaries import summarize_new_batches
from tests.helpers import bag, records


def read_batches(data_dir: str) -> dict:
    batches = defaultdict(list)
    for row in records(data_dir, "person_feed"):
        batches[row["load_date"]].append(row)
    return dict(sorted(batches.items()))


def test_key_growth_approximates_exact_counts(spark, data_dir):
    estimates_by_date = {
        row.load_date: row for row in jobs.approx_key_growth(spark, data_dir).collect()
    }
    seen_keys = set()
    for load_date, rows in read_batches(data_dir).items():
        batch_keys = {row["id"] for row in rows} - {None}
        seen_keys |= batch_keys
        assert estimates_by_date[load_date].row_count == len(rows)
        assert estimates_by_date.pop(load_date)[2:] == pytest.approx(
            (len(batch_keys), len(seen_keys)), rel=0.05
        )
    assert not estimates_by_date


def test_high_cardinality_sketches_ignore_duplicates_and_row_order(spark):
    df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS k", "id div 100000 AS batch"
    )

    def estimate_growth(source_df):
        summaries_df = estimates.build_key_summaries(source_df, "k", "batch")
        return sorted(
            estimates.estimate_key_growth(summaries_df, "batch")
            .drop("row_count")
            .collect()
        )

    baseline = estimate_growth(df)
    assert [row.total_keys for row in baseline] == pytest.approx(
        [100_000, 200_000, 200_000], rel=0.03
    )
    assert estimate_growth(df.union(df).repartition(3)) == baseline


def test_skips_already_summarized_batches(frame, table):
    ddl = "k string, batch int"
    summarize_new_batches(table, frame(ddl, ("a", 1), ("b", 1)), "k", "batch")
    summarize_new_batches(
        table, frame(ddl, ("unread", 1), ("b", 2), ("", 2), (None, 3)), "k", "batch"
    )
    growth_df = estimates.estimate_key_growth(table.read(), "batch")
    assert bag(growth_df) == bag([(1, 2, 2, 2), (2, 2, 2, 3), (3, 1, 0, 3)])


def test_change_volume_approximates_exact_counts(spark, data_dir):
    def normalize_record(row: dict) -> tuple:
        return row["id"], row["first_name"], row["email"], row["gender"] or None

    current_records = {
        normalize_record(row)
        for row in records(data_dir, "person_dim")
        if row["end_date"] == OPEN_END
    }
    estimates_by_date = {
        row.load_date: row
        for row in jobs.approx_change_volume(spark, data_dir).collect()
    }
    for load_date, rows in read_batches(data_dir).items():
        incoming_records = set(map(normalize_record, rows))
        assert estimates_by_date[load_date].row_count == len(rows)
        exact_counts = len(incoming_records), len(incoming_records - current_records)
        assert estimates_by_date.pop(load_date)[2:] == pytest.approx(
            exact_counts, abs=0.05 * len(incoming_records)
        )
    assert not estimates_by_date


def test_change_volume_is_accurate_for_large_and_small_batches(spark, scratch):
    target_df = spark.range(400_000).select(
        "id", lit(0).alias("a"), lit(OPEN_END).alias("end_date")
    )
    large_df = spark.range(300_000).selectExpr(
        "id", "int(id % 4 = 0) AS a", "1 AS batch"
    )
    small_df = spark.range(40).selectExpr("id", "int(id < 10) AS a", "2 AS batch")
    volume_df = estimates.estimate_change_volume(
        large_df.union(small_df), target_df, Dimension(["id"], ["a"]), "batch", scratch
    )
    large_estimate, small_estimate = sorted(volume_df.collect())
    assert large_estimate[2:] == pytest.approx((300_000, 75_000), abs=0.03 * 300_000)
    assert small_estimate == (2, 40, 40, 10)


def test_hot_keys_approximate_exact_frequencies(spark, data_dir):
    counts = Counter(row["id"] for row in records(data_dir, "person_feed"))
    total = counts.total()
    hot_keys = dict(jobs.approx_hot_keys(spark, data_dir).collect())
    assert {
        key for key, row_count in counts.items() if row_count >= 0.005 * total
    } <= hot_keys.keys()
    for key, estimate in hot_keys.items():
        assert counts[key] >= 0.0025 * total
        assert estimate == pytest.approx(counts[key], abs=max(1, 0.001 * total))


def test_finds_hot_keys_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 200 = 1 THEN NULL ELSE string(id) END"
    df = spark.range(600_000).selectExpr(f"if(id % 600 = 2, 'out', {key_expr}) AS k")
    hot_keys = dict(estimates.find_hot_keys(df, "k", 0.005).collect())
    assert hot_keys == pytest.approx({"in": 3_000, None: 3_000}, abs=600)


def test_lifetime_percentiles_are_within_rank_error_bound(spark, data_dir):
    lifetimes = defaultdict(list)
    for row in records(data_dir, "person_dim"):
        if row["end_date"] != OPEN_END:
            days = (row["end_date"] - row["start_date"]).days + 1
            lifetimes[row["start_date"].year].append(max(days, 0))
    for year, version_count, *percentiles in jobs.approx_version_lifetimes(
        spark, data_dir
    ).collect():
        days = sorted(lifetimes.pop(year))
        assert version_count == len(days)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(days, estimate) + 1, bisect_right(days, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * version_count) for rank in ranks)
                <= 0.01 * version_count + 1
            )
    assert not lifetimes
