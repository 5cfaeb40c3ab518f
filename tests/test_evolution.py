"""Tests for schema evolution, migrations, surrogate keys and pseudonymization.

All names and secrets are made up for the tests.
"""

from __future__ import annotations

import hmac
from datetime import date

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField

from dimkeeper import (
    OPEN_END,
    Dimension,
    Feed,
    LoadRefused,
    Table,
    load_type1,
    load_type2,
)
from dimkeeper.errors import ColumnMismatchError, SettingsMismatchError
from dimkeeper.functions.digests import hmac_sha256
from dimkeeper.jobs import evolution
from dimkeeper.plans import upkeep
from dimkeeper.plans.migration import add_tracked_column, migrate_type1
from dimkeeper.plans.pseudonyms import PseudonymizedCopy, publish_pseudonymized
from dimkeeper.plans.surrogates import FIRST_KEY, VERSION_KEY, FactTable, VersionKeys
from tests.helpers import (
    bag,
    list_data_files,
    interrupted,
    records,
    run_sql,
    sha256_hex,
)

NARROW_DIM = Dimension(["k"], ["a", "p"], ["activeflag", "p"])
WIDE_DIM = Dimension(["k"], ["a", "b", "p"], ["activeflag", "p"])
ADDED_FIELD = StructField("b", StringType())


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


@pytest.fixture
def load(frame, table):
    """Return a function that loads rows into the Type 2 ``table`` on a given day of January."""

    def load_batch(dimension: Dimension, day_of_month: int, *rows: tuple) -> None:
        ddl = ", ".join(f"{name} string" for name in dimension.columns)
        sequenced_df = frame(
            f"n int, {ddl}", *[(i, *row) for i, row in enumerate(rows)]
        )
        load_type2(
            table, Feed.single(sequenced_df, day(day_of_month), sequence="n"), dimension
        )

    return load_batch


def test_new_column_is_rejected_until_added_then_backfilled_and_tracked(load, table):
    load(
        NARROW_DIM,
        1,
        ("same", "lost", "p"),
        ("same", "x", "p"),
        ("changed", "x", "p"),
        ("later", "x", "p"),
    )
    files_before = list_data_files(table)
    with pytest.raises(ColumnMismatchError, match="extra columns"):
        load(WIDE_DIM, 2, ("same", "x", "1", "p"))
    with interrupted(Table, "add_column", call=2, after=True):
        add_tracked_column(table, WIDE_DIM, ADDED_FIELD)
    with pytest.raises(ColumnMismatchError):
        load(WIDE_DIM, 2, ("same", "x", "1", "p"))
    add_tracked_column(table, WIDE_DIM, ADDED_FIELD)
    assert list_data_files(table) == files_before

    load(
        WIDE_DIM,
        2,
        ("same", "lost", "0", "p"),
        ("same", "x", None, "p"),
        ("changed", "y", "1", "p"),
    )
    add_tracked_column(table, WIDE_DIM, ADDED_FIELD)
    load(WIDE_DIM, 3, ("same", "x", "2", "p"), ("later", "x", "3", "p"))
    assert bag(
        table.read().select("k", "b", "recordhash", "start_date", "end_date")
    ) == bag(
        [
            ("same", None, sha256_hex("x", None, "p"), day(1), day(2)),
            ("same", "2", sha256_hex("x", "2", "p"), day(3), OPEN_END),
            ("changed", None, sha256_hex("x", "p"), day(1), day(1)),
            ("changed", "1", sha256_hex("y", "1", "p"), day(2), OPEN_END),
            ("later", "3", sha256_hex("x", "3", "p"), day(1), OPEN_END),
        ]
    )


@pytest.mark.parametrize(("step", "call"), [("adopt", 1), ("rename", 1), ("rename", 2)])
def test_interrupted_migration_resumes_without_data_loss(frame, table, step, call):
    old_dim = Dimension(["k"], ["a", "p"], ["p"])
    new_dim = Dimension(["a"], ["k", "p"], ["a"])
    feed = Feed.single(
        frame(
            "k string, a string, p string",
            ("1", "x", "p"),
            ("2", "x", "q"),
            ("3", "", "q"),
        )
    )
    load_type1(table, feed, old_dim)
    with interrupted(Table, step, call=call):
        migrate_type1(table, new_dim)
    with pytest.raises(LoadRefused):
        load_type1(table, feed, new_dim)
    migrate_type1(table, new_dim)
    migrated_files = list_data_files(table)
    migrate_type1(table, new_dim)
    assert list_data_files(table) == migrated_files and all(
        name.startswith("a=") for name in migrated_files
    )
    assert bag(table.read().select("a", "k", "primarykey")) == bag(
        [("x", "2", sha256_hex("x")), (None, "3", sha256_hex(None))]
    )
    assert bag(table.beside("displaced").read().select("k")) == bag([("1",)])

    with pytest.raises(SettingsMismatchError):
        load_type1(table, feed, old_dim)
    load_type1(
        table,
        Feed.single(frame("k string, a string, p string", ("4", "x", "r"))),
        new_dim,
    )
    assert bag(table.read().select("k")) == bag([("3",), ("4",)])
    assert table.beside("before_1").read().count() == 3


def test_fact_refresh_updates_version_references_with_stable_surrogate_keys(
    load, frame, table
):
    load(NARROW_DIM, 1, ("1", "x", "p"))
    facts = FactTable(
        table.beside("facts"), VersionKeys(table, NARROW_DIM), ["n"], ["who"], "at"
    )
    facts_df = frame(
        "n int, who string, at date",
        (1, "1", day(2)),
        (2, "1", day(9)),
        (2, "1", day(9)),
        (3, None, None),
    )

    def collect_foreign_keys() -> list[tuple]:
        return sorted(
            map(tuple, facts.table.read().select("n", FIRST_KEY, VERSION_KEY).collect())
        )

    facts.add(facts_df)
    load(NARROW_DIM, 5, ("1", "y", "p"))
    with interrupted(Table, "clear", after=True):
        facts.refresh()
    facts.add(facts_df)
    assert collect_foreign_keys() == [(1, 1, 1), (2, 1, 2), (3, 0, 0)]
    upkeep.roll_back(table, NARROW_DIM, day(4))
    facts.refresh()
    assert collect_foreign_keys() == [(1, 1, 1), (2, 1, 1), (3, 0, 0)]


def test_claim_surrogate_keys_map_one_to_one_to_reference_sql_versions(spark, data_dir):
    facts = evolution.claims_fact_refresh(spark, data_dir).collect()
    expected = {
        row[0]: row[1:]
        for row in run_sql(data_dir, evolution.CLAIM_VERSIONS_BEFORE_AND_AFTER_SQL)[1]
    }
    assert len(facts) == len(expected)
    key_version_pairs = {(0, "[null,null,null,null,null]")}
    for fact in facts:
        before, after, start, email = expected[fact.claim_id]
        assert (fact.restated, fact.version_start, fact.email) == (
            before != after,
            start,
            email,
        )
        key_version_pairs |= {(fact.old_key, before), (fact.person_key, after)}
    assert (
        len(key_version_pairs)
        == len(dict(key_version_pairs))
        == len({version for _, version in key_version_pairs})
    )


@pytest.mark.parametrize("secret", ["é", "s" * 64, "s" * 65])
def test_hmac_sha256_matches_standard_library(frame, secret):
    digests_df = frame("text string", ("Zoë",), (None,)).select(
        hmac_sha256(col("text"), secret)
    )
    assert bag(digests_df) == bag(
        [(hmac.new(secret.encode(), "Zoë".encode(), "sha256").hexdigest(),), (None,)]
    )


def test_pseudonyms_are_consistent_across_tables(spark, data_dir):
    def pseudonymize(kind: str, value: str | None) -> str | None:
        return (
            value
            and hmac.new(b"other", f"{kind}:{value}".encode(), "sha256").hexdigest()
        )

    expected = []
    for source in ("person_dim", "person_feed", "claims"):
        for row in records(data_dir, source):
            row |= (
                {"id": row["person_id"], "row_id": row["claim_id"]}
                if source == "claims"
                else {}
            )
            key, name, email = (
                pseudonymize(kind, row.get(kind))
                for kind in ("id", "first_name", "email")
            )
            payload = name, email, row.get("gender")
            digests = (
                (sha256_hex(key), sha256_hex(*payload))
                if source == "person_dim"
                else (None, None)
            )
            period = row.get("start_date"), row.get("end_date")
            expected.append(
                (source, row.get("row_id"), key, *payload, *digests, *period)
            )
    assert bag(evolution.pseudonymize_tables(spark, data_dir, "other")) == bag(expected)


def test_publish_pseudonymized_rejects_original_digest_columns(frame, table):
    with pytest.raises(ColumnMismatchError, match="digests"):
        publish_pseudonymized(
            [
                PseudonymizedCopy(
                    frame("k string, primarykey string"), {"k": "k"}, table
                )
            ],
            "secret",
        )
    assert not table.exists()
