"""Dimension definitions and table helpers for the insurer dataset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.dimension import IS_CURRENT, Dimension
from dimkeeper.feed import Feed
from dimkeeper.operators.projections import (
    blank_to_null,
    strip_derivable_digests,
    unfold_digests,
)
from dimkeeper.sources.tables import Table
from dimkeeper.sources.warehouse import Workspace

SCHEMA = "insurer"

POLICY = Dimension(["policy_id"], ["statecode", "county", "eq_site_limit"], ["county"])
PERSON = Dimension(["id"], ["first_name", "email", "gender"], ["activeflag", "gender"])
SITE = Dimension(
    ["policy_id", "site_code"],
    [
        "holder_id",
        "eq_site_limit",
        "cover_from",
        "cover_to",
        "inspected",
        "perils",
        "address",
    ],
    flag=IS_CURRENT,
)
SITE_HOLDING = Dimension(SITE.keys, ["holder_id", "eq_site_limit"])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_feed(df: DataFrame) -> Feed:
    """Build a feed with one batch per ``load_date``, sequenced by ascending ``row_id``."""
    return Feed.dated(df.drop("arrived_at"), "load_date", sequence="row_id")


def policy_feed(spark: SparkSession, data_dir: str) -> Feed:
    return build_feed(read(spark, data_dir, "policy_feed"))


def person_feed(spark: SparkSession, data_dir: str) -> Feed:
    return build_feed(read(spark, data_dir, "person_feed"))


def read_holding_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Read the site extracts as a feed of each site's holder and limit."""
    extracts = read(spark, data_dir, "site_feed")
    return build_feed(extracts.select(*SITE_HOLDING.columns, "load_date", "row_id"))


def read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the policy dimension with empty counties as null, as if partitioned by county."""
    return blank_to_null(read(spark, data_dir, "policy_dim"), POLICY.partition_by)


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the person history with empty genders as null, as if partitioned by gender."""
    return blank_to_null(read(spark, data_dir, "person_dim"), PERSON.partition_by)


def new_table(spark: SparkSession, name: str) -> Table:
    """Return a handle to a table in a new workspace, without creating the table."""
    return Workspace(spark).table(SCHEMA, name)


def create_policy_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a working copy of the policy dimension, partitioned by county."""
    return new_table(spark, "policy").store(
        read_policies(spark, data_dir), POLICY.partition_by
    )


def create_person_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a working copy of the person history, partitioned by active flag and gender."""
    df = strip_derivable_digests(read_persons(spark, data_dir), PERSON)
    restore_digests = partial(unfold_digests, dimension=PERSON)
    return new_table(spark, "person").store(df, PERSON.partition_by, restore_digests)
