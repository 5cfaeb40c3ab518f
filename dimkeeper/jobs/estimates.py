"""Approximate statistics for sizing the person loads before they run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.jobs.insurer import PERSON, new_table, read_persons, read
from dimkeeper.operators import estimates
from dimkeeper.operators.projections import blank_to_null
from dimkeeper.plans.summaries import summarize_new_batches
from dimkeeper.sources.scratch import Scratch


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct id counts from a stored sketch of each batch."""
    summary_table = new_table(spark, "person_key_summary")
    summarize_new_batches(
        summary_table, read(spark, data_dir, "person_feed"), "id", "load_date"
    )
    return estimates.estimate_key_growth(summary_table.read(), "load_date")


def approx_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct records per batch and how many are new or changed."""
    feed_df = blank_to_null(read(spark, data_dir, "person_feed"), PERSON.partition_by)
    existing_df = read_persons(spark, data_dir)
    scratch = Scratch.for_session(spark)
    return estimates.estimate_change_volume(
        feed_df, existing_df, PERSON, "load_date", scratch
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_fraction: float = 0.005
) -> DataFrame:
    """Find the ids that account for at least ``min_fraction`` of the feed's rows."""
    return estimates.find_hot_keys(
        read(spark, data_dir, "person_feed"), "id", min_fraction
    )


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days versions last before being superseded, grouped by start year."""
    return estimates.version_lifetimes(read(spark, data_dir, "person_dim"))
