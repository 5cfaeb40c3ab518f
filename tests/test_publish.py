"""Tests that a publish interrupted at any step is either never applied or completed on recovery."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, raise_error

from dimkeeper import LoadRefused, Table
from dimkeeper.sources import files
from dimkeeper.sources.publish import (
    Change,
    finish_pending,
    overwrite_table,
    publish,
    get_unlogged_batches,
)
from dimkeeper.sources.scratch import shared_folder
from tests.helpers import (
    bag,
    list_data_files,
    interrupted,
    to_local_path,
    get_query_plan,
)

ROW_SCHEMA = "k string, p string"
EXISTING_ROWS = [
    ("1", "rewritten"),
    ("2", "emptied"),
    ("3", "extended"),
    ("4", "untouched"),
]
INCOMING_ROWS = [("5", "rewritten"), ("3", "extended"), ("3", "extended"), ("6", "new")]
EXPECTED_ROWS = EXISTING_ROWS[2:] + INCOMING_ROWS


@pytest.fixture
def change(frame, table) -> Change:
    table.store(frame(ROW_SCHEMA, *EXISTING_ROWS), ["p"])
    return Change(
        table, frame(ROW_SCHEMA, *INCOMING_ROWS), {'["rewritten"]', '["emptied"]'}
    )


def test_publish_deletes_files_only_in_replaced_partitions(change, table):
    retained_files = {
        name
        for name in list_data_files(table)
        if "extended" in name or "untouched" in name
    }
    publish(change, batches=["b1"])
    assert bag(table.read()) == bag(EXPECTED_ROWS)
    assert retained_files < list_data_files(table)
    assert not (to_local_path(table.location) / "p=emptied").exists()
    assert get_unlogged_batches(table, ["b1", "b2"]) == ["b2"]
    assert not finish_pending(table)


def test_staging_failure_leaves_table_unchanged(change, table):
    files_before = list_data_files(table)
    failing_df = table.read().withColumn(
        "k", raise_error(lit("bad row")).cast("string")
    )
    with pytest.raises(Exception, match="bad row"):
        publish(Change(table, failing_df, change.replaced), batches=["b1"])
    assert not finish_pending(table)
    assert list_data_files(table) == files_before
    assert get_unlogged_batches(table, ["b1"]) == ["b1"]


def test_invalid_partition_values_are_rejected_before_modifying_table(
    change, table, frame
):
    for value, error_pattern in (
        ("/" * 85, "too long"),
        ("__HIVE_DEFAULT_PARTITION__", "reserved"),
    ):
        with pytest.raises(LoadRefused, match=error_pattern):
            publish(Change(table, frame(ROW_SCHEMA, ("1", value)), change.replaced))
        with pytest.raises(LoadRefused, match=error_pattern):
            table.append(frame(ROW_SCHEMA, ("1", value)))
    assert not finish_pending(table)
    publish(Change(table, frame(ROW_SCHEMA, ("1", "/" * 84))))
    assert bag(table.read()) == bag([*EXISTING_ROWS, ("1", "/" * 84)])


@pytest.mark.parametrize(
    ("owner", "step", "call", "after"),
    [
        (Table, "clear", 1, False),
        (Table, "clear", 1, True),
        (Table, "adopt", 1, False),
        (files, "move", 2, False),
        (Table, "adopt", 1, True),
        (Table, "adopt", 2, True),
        (Table, "set_note", 2, False),
    ],
)
def test_interrupted_publish_is_completed_exactly_once(
    change, table, owner, step, call, after
):
    with interrupted(owner, step, call=call, after=after):
        publish(change, batches=["b1"])
    assert finish_pending(table)
    assert bag(table.read()) == bag(EXPECTED_ROWS)
    assert table.beside("loads").read().count() == 1
    assert not finish_pending(table)


def test_files_are_staged_next_to_table_and_moved_without_rewrite(
    spark, frame, table, tmp_path
):
    table.create(
        frame(ROW_SCHEMA).schema, ["p"], location=str(tmp_path / "my 5% table")
    )
    with interrupted(Table, "adopt"):
        publish(Change(table, frame(ROW_SCHEMA, *INCOMING_ROWS)))
    assert not tmp_path.is_relative_to(to_local_path(shared_folder(spark)))
    staged_inodes = {
        path.stat().st_ino for path in tmp_path.glob("my 5% table.*/**/*.parquet")
    }
    finish_pending(table)
    assert staged_inodes and staged_inodes == {
        path.stat().st_ino for path in tmp_path.glob("my 5% table/**/*.parquet")
    }
    assert bag(table.read()) == bag(INCOMING_ROWS)


def test_publish_cleans_up_staging_directory(change, table):
    publish(change)
    assert list(to_local_path(table.location).parent.iterdir()) == [
        to_local_path(table.location)
    ]


def test_publish_supports_custom_partition_location(spark, change, table, tmp_path):
    spark.sql(
        f"ALTER TABLE {table.name} ADD PARTITION (p = 'new') LOCATION '{tmp_path}'"
    )
    publish(change)
    assert bag(table.read()) == bag(EXPECTED_ROWS)


def test_typed_and_null_partition_values_are_published_and_listed(frame, table):
    df = frame(
        "k string, n int, b boolean, p string",
        ("1", None, True, "a/b=%"),
        ("2", 5, None, None),
    )
    for _ in range(2):
        overwrite_table(table.create(df.schema, ["n", "b", "p"]), df)
    assert table.partitions() == table.partitions_of(df)
    assert bag(table.read(table.partitions())) == bag(df)


def test_partition_pruning_uses_simple_predicates(change, table, settings):
    settings({"spark.sql.maxMetadataStringLength": 1_000})
    partition_filters = get_query_plan(table.read(change.replaced)).partition(
        "PartitionFilters"
    )[2]
    assert (
        "IN (emptied,rewritten)" in partition_filters
        and "json" not in partition_filters.lower()
    )


def test_overwrite_rejects_non_parquet_table(frame, table):
    table.beside("schema_maker").create(frame(ROW_SCHEMA).schema)
    frame(ROW_SCHEMA, *EXISTING_ROWS).write.format("orc").saveAsTable(table.name)
    with pytest.raises(LoadRefused, match="Parquet"):
        overwrite_table(table, frame(ROW_SCHEMA, *INCOMING_ROWS))
    assert bag(table.read()) == bag(EXISTING_ROWS)


def test_unpartitioned_overwrite_recovers_from_failure_after_truncation(frame, table):
    table.store(frame(ROW_SCHEMA, *EXISTING_ROWS))
    with interrupted(Table, "clear", after=True):
        overwrite_table(table, table.read().filter("k > '1'"))
    assert table.read().isEmpty()
    with pytest.raises(RuntimeError, match="half changed"):
        overwrite_table(table, frame(ROW_SCHEMA))
    finish_pending(table)
    assert bag(table.read()) == bag(EXISTING_ROWS[1:])


def test_overwrite_table_replaces_all_partitions(change, table):
    overwrite_table(table, change.rows)
    assert bag(table.read()) == bag(INCOMING_ROWS)


@pytest.mark.parametrize("partition_by", [[], ["p"]])
def test_publish_interrupted_before_commit_marker_is_not_applied(
    frame, table, partition_by
):
    df = frame(ROW_SCHEMA, *EXISTING_ROWS)
    with interrupted(files, "write_text"):
        publish(Change(table.create(df.schema, partition_by), df), batches=["b1"])
    assert not finish_pending(table)
    assert table.read().isEmpty()
    assert get_unlogged_batches(table, ["b1"]) == ["b1"]
