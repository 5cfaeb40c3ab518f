from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from dimkeeper import (
    OPEN_END,
    Dimension,
    Feed,
    LoadRefused,
    Scratch,
    Table,
    catch_up,
    load_type2,
)
from dimkeeper.operators import audits, history
from dimkeeper.operators.temporal_joins import point_in_time_join
from dimkeeper.plans import upkeep
from dimkeeper.plans.gate import superseded_rows_table
from dimkeeper.plans.loads import pending_batches
from dimkeeper.plans.splicing import SplicedHistory
from tests.helpers import bag, list_data_files, interrupted, to_local_path, sha256_hex

HISTORY_SCHEMA = (
    "k string, name string, primarykey string, recordhash string, "
    "start_date date, end_date date, activeflag int"
)
NAME_DIM = Dimension(["k"], ["name"], ["activeflag"])


def day(number: int) -> date:
    return date(2024, 1, number)


def make_history_row(key, name, start_day: int, end_day: int | None = None) -> tuple:
    period = (
        (day(start_day), day(end_day), 0) if end_day else (day(start_day), OPEN_END, 1)
    )
    return key, name, sha256_hex(key), sha256_hex(name), *period


# The names are synthetic test data.
EXISTING_ROWS = [
    make_history_row("1", "Mika", 1, 4),
    make_history_row("1", "Mika", 1, 4),
    make_history_row("1", "Joss", 5),
]
EXISTING_ROWS += [
    make_history_row(None, "Quill", 2, 9),
    make_history_row(None, "Wren", 10),
]


@pytest.fixture
def stored(frame, table) -> Table:
    return table.store(frame(HISTORY_SCHEMA, *EXISTING_ROWS), NAME_DIM.partition_by)


def test_rollback_clears_emptied_partitions_and_is_idempotent(stored):
    upkeep.roll_back(stored, NAME_DIM, day(4))
    assert bag(stored.read()) == bag(
        [make_history_row("1", "Mika", 1)] * 2 + [make_history_row(None, "Quill", 2)]
    )
    assert not (to_local_path(stored.location) / "activeflag=0").exists()
    files_before = list_data_files(stored)
    upkeep.roll_back(stored, NAME_DIM, day(4))
    assert list_data_files(stored) == files_before


def test_rolled_back_batches_become_pending_again(frame, table):
    feed = make_dated_feed(frame, ("1", "a", day(1), 1), ("1", "b", day(5), 2))
    catch_up(load_type2, table, feed, NAME_DIM)
    upkeep.roll_back(table, NAME_DIM, day(4))
    assert pending_batches(table, feed.batches()) == [day(5)]


@pytest.mark.parametrize("write", [1, 2])
def test_interrupted_archiving_recovers_without_data_loss_or_duplicates(
    stored, workspace, write
):
    archive_table = stored.beside("archive")
    archive_path = workspace.path("archive")
    with interrupted(Table, "adopt", call=write, after=True):
        upkeep.archive_closed_versions(stored, archive_table, day(9), archive_path)
    upkeep.archive_closed_versions(stored, archive_table, day(9), archive_path)
    assert bag(archive_table.read()) == bag([(*row, 2024) for row in EXISTING_ROWS[:2]])
    assert bag(stored.read()) == bag(EXISTING_ROWS[2:])


def test_erased_values_are_absent_from_table_and_scratch_files(
    frame, stored, monkeypatch
):
    data_dirs = [to_local_path(stored.location)]
    monkeypatch.setattr(
        Scratch,
        "remove",
        lambda self: data_dirs.append(to_local_path(self.new_path()).parent),
    )
    upkeep.erase_keys(stored, NAME_DIM, frame("k string", (None,)), ["name"])
    assert bag(stored.read()) == bag(
        [
            *EXISTING_ROWS[:3],
            make_history_row(None, None, 2, 9),
            make_history_row(None, None, 10),
        ]
    )

    parquet_files = [
        path for data_dir in data_dirs for path in data_dir.rglob("*.parquet")
    ]
    contents = str([pq.ParquetFile(path).read().to_pylist() for path in parquet_files])
    assert len(data_dirs) > 1 and "Mika" in contents
    assert not any(
        value in contents
        for value in ("Quill", "Wren", sha256_hex("Quill"), sha256_hex("Wren"))
    )

    files_before = list_data_files(stored)
    upkeep.erase_keys(stored, NAME_DIM, frame("k string", (None,)), ["name"])
    assert list_data_files(stored) == files_before


def test_erasure_propagates_to_quarantine_table(frame, table):
    load_type2(
        table,
        make_dated_feed(frame, ("1", "Mika", day(1), 1), ("1", "Joss", day(1), 2)),
        NAME_DIM,
    )
    upkeep.erase_keys(table, NAME_DIM, frame("k string", ("1",)), ["name"])
    assert bag(superseded_rows_table(table).read().select("k", "name")) == bag(
        [("1", None)]
    )


def test_erasure_propagates_to_archives_repaired_copies_and_deltas(
    frame, stored, workspace
):
    archive_table, repaired_table, changes_table = (
        workspace.table("other", name) for name in ("old", "repaired", "changes")
    )
    upkeep.write_repaired_history(stored, NAME_DIM, repaired_table)
    upkeep.publish_delta(
        changes_table,
        stored,
        Feed.single(frame("k string, name string", ("1", "Ira")), day(20)),
        NAME_DIM,
    )
    upkeep.archive_closed_versions(
        stored, archive_table, day(9), workspace.path("archive")
    )

    def read_parquet_contents() -> str:
        return str(
            [
                pq.ParquetFile(path).read().to_pylist()
                for path in to_local_path(workspace.folder).rglob("*.parquet")
            ]
        )

    pii_values = [
        value for name in ("Mika", "Joss") for value in (name, sha256_hex(name))
    ] + ["Ira"]
    assert all(value in read_parquet_contents() for value in pii_values)
    upkeep.erase_keys(stored, NAME_DIM, frame("k string", ("1",)), ["name"])
    assert "Wren" in read_parquet_contents() and not any(
        value in read_parquet_contents() for value in pii_values
    )


def test_repair_fixes_all_violations_and_saves_original_rows(frame, table):
    overlapping_row = make_history_row("2", "b", 1, 8)
    superseded_row = make_history_row("2", "a", 1, 8)
    latest_row = make_history_row("2", "c", 3, 5)
    corrupt_df = frame(
        HISTORY_SCHEMA,
        *EXISTING_ROWS,
        overlapping_row,
        overlapping_row,
        superseded_row,
        latest_row,
    )
    repaired_df = upkeep.write_repaired_history(corrupt_df, NAME_DIM, table).read()
    assert audits.find_type2_violations(repaired_df, NAME_DIM).isEmpty()
    assert bag(history.repair(repaired_df, NAME_DIM)) == bag(repaired_df)
    assert bag(table.beside("originals").read()) == bag(
        [
            (*EXISTING_ROWS[0], "dropped", 1),
            (*superseded_row, "dropped", 1),
            (*overlapping_row, "dropped", 1),
            (*overlapping_row, "altered", 1),
            (*latest_row, "altered", 1),
        ]
    )


def test_inferred_members_cover_early_arriving_facts_and_are_added_once(
    frame, stored, scratch
):
    facts_df = frame(
        "who string, at date", ("1", date(2023, 5, 1)), ("9", day(3)), ("1", day(6))
    )
    for expected_count in (2, 0):
        inferred_df = upkeep.add_inferred_members(
            stored, NAME_DIM, facts_df, ["who"], "at", scratch
        )
        assert inferred_df.count() == expected_count
    assert stored.read().count() == len(EXISTING_ROWS) + 2
    joined_df = point_in_time_join(facts_df, stored.read(), NAME_DIM, ["who"], "at")
    assert joined_df.filter("version IS NULL").isEmpty()


def test_publish_delta_is_idempotent_per_load_date(frame, table):
    batch = Feed.single(frame("k string, name string", ("1", "Wren")), day(20))
    for _ in range(2):
        upkeep.publish_delta(
            table, frame(HISTORY_SCHEMA, *EXISTING_ROWS), batch, NAME_DIM
        )
    assert bag(table.read().select("change", "name", "load_date")) == bag(
        [("expired", "Joss", day(20)), ("new_version", "Wren", day(20))]
    )


@pytest.mark.parametrize(("partition_by", "files_left"), [([], 1), (["activeflag"], 2)])
def test_compaction_merges_small_files_and_preserves_rows(
    frame, table, partition_by, files_left
):
    table.create(frame(HISTORY_SCHEMA).schema, partition_by)
    for row in EXISTING_ROWS[:4]:
        table.append(frame(HISTORY_SCHEMA, row))
    upkeep.compact_small_files(table, tolerated=2)
    assert len(list_data_files(table)) == files_left
    assert bag(table.read()) == bag(EXISTING_ROWS[:4])


def make_dated_feed(frame, *rows: tuple) -> Feed:
    return Feed.dated(
        frame("k string, name string, on date, n int", *rows), "on", sequence="n"
    )


def test_late_row_splits_version_and_correction_merges_it(frame, table, scratch):
    spliced_history = SplicedHistory(table, NAME_DIM)
    spliced_history.splice(
        make_dated_feed(frame, ("1", "a", day(1), 1), ("1", "a", day(9), 2)), scratch
    )

    late_feed = make_dated_feed(frame, ("1", "b", day(5), 3))
    with interrupted(Table, "adopt", after=True):
        spliced_history.splice(late_feed, scratch)
    assert spliced_history.splice(late_feed, scratch).isEmpty()
    split_versions = [
        make_history_row("1", "a", 1, 4),
        make_history_row("1", "b", 5, 8),
        make_history_row("1", "a", 9),
    ]
    assert bag(table.read()) == bag(split_versions)

    spliced_history.splice(
        make_dated_feed(frame, ("1", "a", day(5), 4), ("1", "c", day(9), 0)), scratch
    )
    assert bag(table.read()) == bag([make_history_row("1", "a", 1)])


def test_splice_does_not_restore_rolled_back_rows(frame, table, scratch):
    spliced_history = SplicedHistory(table, NAME_DIM)
    spliced_history.splice(
        make_dated_feed(frame, ("1", "a", day(1), 1), ("1", "bad", day(9), 2)), scratch
    )
    upkeep.roll_back(table, NAME_DIM, day(4))
    spliced_history.splice(make_dated_feed(frame, ("1", "b", day(5), 3)), scratch)
    assert bag(table.read()) == bag(
        [make_history_row("1", "a", 1, 4), make_history_row("1", "b", 5)]
    )


def test_splice_rejects_history_without_source_observations(frame, stored, scratch):
    with pytest.raises(LoadRefused, match="sightings"):
        SplicedHistory(stored, NAME_DIM).splice(make_dated_feed(frame), scratch)
