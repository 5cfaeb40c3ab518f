from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from dimkeeper import (
    OPEN_END,
    Absent,
    Dimension,
    Feed,
    Table,
    catch_up,
    load_type1,
    load_type2,
)
from dimkeeper.errors import (
    BackdatedLoadError,
    ColumnMismatchError,
    LoadRefused,
    DuplicateKeyError,
    SettingsMismatchError,
)
from dimkeeper.operators import type1, type2
from dimkeeper.operators.audits import find_type2_violations
from dimkeeper.operators.change_set import ChangeSet
from dimkeeper.operators.versions import versions_of
from dimkeeper.plans.gate import (
    reject_batches_with_duplicates,
    rejected_keys_table,
    superseded_rows_table,
)
from tests.helpers import bag, list_data_files, interrupted, sha256_hex

SOURCE_SCHEMA = "k string, a string, p string"
DATED_SOURCE_SCHEMA = f"{SOURCE_SCHEMA}, day date, n long"
HISTORY_SCHEMA = f"{SOURCE_SCHEMA}, primarykey string, recordhash string, start_date date, end_date date, activeflag int"
UNPARTITIONED_DIM = Dimension(["k"], ["a", "p"])
DIM_PARTITIONED_BY_P = replace(UNPARTITIONED_DIM, partition_by=["p"])
DIM_PARTITIONED_BY_FLAG_AND_P = replace(
    UNPARTITIONED_DIM, partition_by=["activeflag", "p"]
)
D1, D2, D3 = (date(2024, 1, day) for day in (1, 8, 15))


def previous_day(day: date) -> date:
    return day - timedelta(days=1)


def values(table: Table):
    return bag(table.read().select("k", "a", "p"))


def versions(table: Table):
    return bag(table.read().select("k", "a", "p", "start_date", "end_date"))


@pytest.fixture
def batch(frame):
    return lambda day, *rows: Feed.single(frame(SOURCE_SCHEMA, *rows), day)


@pytest.mark.parametrize(
    ("absent", "survivors"),
    [
        (Absent.DROP, "1"),
        (Absent.DROP_IN_LOADED_PARTITIONS, "13"),
        (Absent.KEEP, "123"),
    ],
)
def test_type1_applies_absent_key_policy(table, batch, absent, survivors):
    first_load = load_type1(
        table,
        batch(D1, ("1", "a", "x"), ("2", "a", "x"), ("3", "a", "y")),
        DIM_PARTITIONED_BY_P,
    )
    second_load = load_type1(
        table, batch(D2, ("1", "b", "x")), DIM_PARTITIONED_BY_P, absent=absent
    )
    assert (first_load.created, second_load.created) == (True, False)
    assert "".join(sorted(row.k for row in table.read().collect())) == survivors


def test_type1_clears_only_old_partition_of_moved_key(table, batch):
    load_type1(table, batch(D1, ("1", "a", "x"), ("2", "a", "z")), DIM_PARTITIONED_BY_P)
    untouched_files = {
        name for name in list_data_files(table) if name.startswith("p=z")
    }
    for _ in range(2):
        load_type1(table, batch(D2, ("1", "a", "y")), DIM_PARTITIONED_BY_P)
        assert values(table) == bag([("1", "a", "y"), ("2", "a", "z")])
    assert {name[:3] for name in list_data_files(table) - untouched_files} == {"p=y"}


@pytest.mark.parametrize(
    ("load", "dimension", "rows_left"),
    [
        (load_type1, DIM_PARTITIONED_BY_P, 1),
        (load_type1, UNPARTITIONED_DIM, 0),
        (load_type2, UNPARTITIONED_DIM, 1),
    ],
)
def test_empty_batch_truncates_only_unpartitioned_type1_table(
    table, batch, load, dimension, rows_left
):
    load(table, batch(D1, ("1", "a", "x")), dimension)
    load(table, batch(D2), dimension)
    assert table.read().count() == rows_left


def test_type2_does_not_rewrite_closed_history_or_unchanged_partitions(table, batch):
    load_type2(
        table,
        batch(D1, ("1", "a", "x"), ("2", "a", "z")),
        DIM_PARTITIONED_BY_FLAG_AND_P,
    )
    load_type2(table, batch(D2, ("1", "b", "x")), DIM_PARTITIONED_BY_FLAG_AND_P)
    untouched_files = {
        name
        for name in list_data_files(table)
        if not name.startswith("activeflag=1/p=x")
    }
    load_type2(
        table,
        batch(D3, ("1", "b", "y"), ("2", "a", "z")),
        DIM_PARTITIONED_BY_FLAG_AND_P,
    )
    assert versions(table) == bag(
        [
            ("1", "a", "x", D1, previous_day(D2)),
            ("1", "b", "x", D2, previous_day(D3)),
            ("1", "b", "y", D3, OPEN_END),
            ("2", "a", "z", D1, OPEN_END),
        ]
    )
    assert untouched_files < list_data_files(table)
    assert not any(
        name.startswith("activeflag=1/p=x") for name in list_data_files(table)
    )


def test_reloading_edge_case_keys_and_partition_values_is_a_noop(table, batch):
    rows = [(None, "a", "01"), ("null", None, ""), ("", "", None)]
    load_type2(table, batch(D1, *rows), DIM_PARTITIONED_BY_P)
    files_before = list_data_files(table)
    load_type2(table, batch(D2, *rows), DIM_PARTITIONED_BY_P)
    assert list_data_files(table) == files_before
    assert values(table) == bag(
        [(None, "a", "01"), ("null", None, None), ("", "", None)]
    )


def test_changes_are_detected_despite_digest_collisions(frame, table):
    dimension = Dimension(["k1", "k2"], ["a"])
    ddl = "k1 string, k2 string, a string"
    load_type2(table, Feed.single(frame(ddl, ("a_", "b", None)), D1), dimension)
    load_type2(
        table,
        Feed.single(frame(ddl, ("a_", "b", "null"), ("a", "_b", None)), D2),
        dimension,
    )
    assert bag(table.read().select("k1", "a", "activeflag")) == bag(
        [("a_", None, 0), ("a_", "null", 1), ("a", None, 1)]
    )
    assert table.read().select("primarykey", "recordhash").distinct().count() == 1


def test_load_supports_maps_and_special_characters_in_column_names(spark, table):
    def build_source_df(first_entries: str, second_entries: str):
        return spark.sql(
            f"SELECT * FROM VALUES (1, array(map({first_entries})), 'x'), (2, array(map({second_entries})), 'x')"
        ).toDF("the.key", "a `map`", "Home Town")

    dimension = Dimension(["the.key"], ["a `map`", "Home Town"], ["Home Town"])
    load_type2(
        table, Feed.single(build_source_df("'a', 1, 'b', 2", "'a', 1"), D1), dimension
    )
    load_type2(
        table, Feed.single(build_source_df("'b', 2, 'a', 1", "'a', 2"), D2), dimension
    )
    assert bag(table.read().select("`the.key`", "activeflag")) == bag(
        [(1, 1), (2, 0), (2, 1)]
    )


def test_digests_use_column_order_of_initial_load(frame, table):
    initial_df = frame("p string, k string, a string", ("x", "1", "a"))
    reordered_df = frame(SOURCE_SCHEMA, ("1", "b", "x"))
    for df in (initial_df, reordered_df):
        load_type1(table, Feed.single(df), Dimension.of(df.columns, ["k"], ["p"]))
    assert [row.recordhash for row in table.read().collect()] == [sha256_hex("x", "b")]


def test_type2_supports_existing_table_with_string_active_flag(frame, table, batch):
    target_df = frame(
        HISTORY_SCHEMA.replace("flag int", "flag string"),
        ("1", "a", "x", "", "", D1, OPEN_END, "1"),
    )
    table.store(target_df, DIM_PARTITIONED_BY_FLAG_AND_P.partition_by)
    load_type2(table, batch(D2, ("1", "b", "x")), DIM_PARTITIONED_BY_FLAG_AND_P)
    assert bag(table.read().select("a", "activeflag")) == bag([("a", "0"), ("b", "1")])


def test_rejected_loads_leave_table_unchanged(frame, table, batch):
    load_type2(table, batch(D2, ("1", "a", "x")), DIM_PARTITIONED_BY_P)
    files_before = list_data_files(table)
    extra_col_df = frame(f"{SOURCE_SCHEMA}, b string")
    missing_col_df = frame("k string, p string")
    tied_sequence_feed = Feed.dated(
        frame(DATED_SOURCE_SCHEMA, ("1", "b", "x", D3, 1), ("1", "c", "x", D3, 1)),
        "day",
        sequence="n",
    )
    invalid_loads = [
        (ColumnMismatchError, Feed.single(extra_col_df), DIM_PARTITIONED_BY_P),
        (ColumnMismatchError, Feed.single(missing_col_df), DIM_PARTITIONED_BY_P),
        (
            ColumnMismatchError,
            Feed.single(extra_col_df),
            Dimension.of(extra_col_df.columns, ["k"], ["p"]),
        ),
        (SettingsMismatchError, batch(D3), Dimension(["a"], ["k", "p"], ["p"])),
        (SettingsMismatchError, batch(D3), UNPARTITIONED_DIM),
        (
            DuplicateKeyError,
            batch(D3, ("1", "b", "x"), ("1", "b", "x")),
            DIM_PARTITIONED_BY_P,
        ),
        (DuplicateKeyError, tied_sequence_feed, DIM_PARTITIONED_BY_P),
        (BackdatedLoadError, batch(D1, ("1", "b", "x")), DIM_PARTITIONED_BY_P),
    ]
    for error, feed, dimension in invalid_loads:
        with pytest.raises(error):
            load_type2(table, feed, dimension, refuse_backdated=True)
    with pytest.raises(SettingsMismatchError):
        load_type1(table, batch(D3), DIM_PARTITIONED_BY_P)
    assert list_data_files(table) == files_before


@pytest.mark.parametrize("name", ["recordhash", "End_Date", "activeflag", "__mode"])
def test_reserved_source_column_is_rejected_before_table_creation(frame, table, name):
    with pytest.raises(ColumnMismatchError, match="reserved"):
        load_type2(
            table,
            Feed.single(frame(f"k string, {name} string")),
            Dimension(["k"], [name]),
        )
    assert not table.exists()


def test_superseded_rows_are_quarantined_once(frame, table):
    rows = [("1", "a", "x", D1, 1), ("1", "c", "x", D1, 3), ("1", "b", "y", D1, 2)]
    feed = Feed.dated(frame(DATED_SOURCE_SCHEMA, *rows), "day", sequence="n")
    assert [
        load_type1(table, feed, DIM_PARTITIONED_BY_P).superseded for _ in range(2)
    ] == [2, 2]
    assert values(table) == bag([("1", "c", "x")])
    assert bag(superseded_rows_table(table).read()) == bag(
        [("1", "a", "x", D1, "1", str(D1)), ("1", "b", "y", D1, "2", str(D1))]
    )


def test_batch_with_duplicate_key_is_rejected_and_reported(frame, table):
    rows = [(None, "a", "x", D1, 1), (None, "a", "x", D1, 2), ("2", "a", "x", D1, 3)]
    feed = Feed.dated(
        frame(DATED_SOURCE_SCHEMA, *rows, ("2", "b", "x", D2, 4)), "day", sequence="n"
    )
    assert reject_batches_with_duplicates(feed, UNPARTITIONED_DIM, table).batches() == [
        D2
    ]
    assert bag(rejected_keys_table(table).read()) == bag([((None,), 2, str(D1))])


@pytest.mark.parametrize(("step", "call"), [("clear", 1), ("adopt", 1), ("adopt", 2)])
def test_catch_up_recovers_from_interruption_after_any_write(frame, table, step, call):
    rows = [("1", "a", "x", D1, 1), ("1", "b", "x", D2, 2), ("1", "a", "x", D3, 3)]
    feed = Feed.dated(frame(DATED_SOURCE_SCHEMA, *rows), "day", sequence="n")
    assert catch_up(
        load_type2, table, feed, DIM_PARTITIONED_BY_FLAG_AND_P, max_batches=1
    ) == [D1]
    with interrupted(Table, step, call=call, after=True):
        catch_up(load_type2, table, feed, DIM_PARTITIONED_BY_FLAG_AND_P)
    assert catch_up(load_type2, table, feed, DIM_PARTITIONED_BY_FLAG_AND_P) == []
    assert versions(table) == bag(
        [
            ("1", "a", "x", D1, previous_day(D2)),
            ("1", "b", "x", D2, previous_day(D3)),
            ("1", "a", "x", D3, OPEN_END),
        ]
    )


def test_catch_up_rejects_backdated_or_undated_batches(frame, table):
    def build_feed(*days):
        return Feed.dated(
            frame(DATED_SOURCE_SCHEMA, *[("1", "a", "x", day, 1) for day in days]),
            "day",
            sequence="n",
        )

    catch_up(load_type1, table, build_feed(D2), UNPARTITIONED_DIM)
    for days in ([D1, D2, D3], [D1]):
        with pytest.raises(BackdatedLoadError):
            catch_up(load_type1, table, build_feed(*days), UNPARTITIONED_DIM)
    with pytest.raises(LoadRefused, match="no batch"):
        catch_up(load_type1, table, build_feed(D3, None), UNPARTITIONED_DIM)
    with pytest.raises(LoadRefused, match="no batch"):
        load_type1(table, build_feed(D3, None), UNPARTITIONED_DIM)


def generate_random_batches(rng: random.Random, partitions: list) -> dict[date, dict]:
    """Generate five daily batches, each with payloads for 60 of 150 keys in two random partitions."""
    days = [D1 + timedelta(days=offset) for offset in range(5)]
    return {
        day: {
            key: (rng.choice([None, "a"]), rng.choice(batch_partitions))
            for key in rng.sample([None, *map(str, range(149))], 60)
        }
        for day, batch_partitions in ((day, rng.sample(partitions, 2)) for day in days)
    }


def as_feed(frame, batches: dict[date, dict]) -> Feed:
    rows = [
        (key, *payload, day)
        for day, rows in batches.items()
        for key, payload in rows.items()
    ]
    return Feed.dated(frame(f"{SOURCE_SCHEMA}, day date", *rows), "day")


@pytest.mark.parametrize("absent", Absent)
def test_type1_multi_batch_merge_matches_sequential_merges(frame, absent):
    rng = random.Random(1)
    partitions = [None, *"uvwxyz"]
    state = [
        (str(key), "old", rng.choice(partitions), "", "")
        for key in rng.choices(range(200), k=200)
    ]
    target_df = frame(f"{SOURCE_SCHEMA}, primarykey string, recordhash string", *state)
    batches = generate_random_batches(rng, partitions)
    for rows in batches.values():
        overwritten_partitions = {
            Absent.DROP: partitions,
            Absent.DROP_IN_LOADED_PARTITIONS: [
                partition for _, partition in rows.values()
            ],
            Absent.KEEP: [],
        }[absent]
        state = [
            row
            for row in state
            if row[0] not in rows and row[2] not in overwritten_partitions
        ]
        state += [
            (key, *payload, sha256_hex(key), sha256_hex(*payload))
            for key, payload in rows.items()
        ]
    assert bag(
        type1.merge(target_df, as_feed(frame, batches), DIM_PARTITIONED_BY_P, absent)
    ) == bag(state)


def generate_corrupt_history(rng: random.Random) -> list[tuple]:
    """Generate history with any number of open rows per key, duplicates and inconsistent active flags."""
    return [
        (
            key,
            rng.choice([None, "a"]),
            rng.choice([None, "x"]),
            "",
            "",
            D1,
            end_date,
            rng.randint(0, 2),
        )
        for key in rng.choices([None, *map(str, range(149))], k=300)
        for end_date in [rng.choice([OPEN_END, OPEN_END, D1])]
    ]


def reference_type2_merge(
    state: list[tuple], batches: dict[date, dict], close_absent: bool = False
) -> list:
    for day, rows in batches.items():
        open_records = {row[:3] for row in state if row[6] == OPEN_END}
        state = [
            (
                (*row[:6], previous_day(day), 0)
                if row[6] == OPEN_END
                and rows.get(row[0], None if close_absent else row[1:3]) != row[1:3]
                else row
            )
            for row in state
        ]
        state += [
            (key, *payload, sha256_hex(key), sha256_hex(*payload), day, OPEN_END, 1)
            for key, payload in rows.items()
            if (key, *payload) not in open_records
        ]
    return state


@pytest.mark.parametrize("seed", range(3))
def test_type2_multi_batch_merge_matches_sequential_merges(frame, seed):
    rng = random.Random(seed)
    history = generate_corrupt_history(rng)
    batches = generate_random_batches(rng, [None, "x"])
    target_df = frame(HISTORY_SCHEMA, *history)
    feed = as_feed(frame, batches)
    expected = reference_type2_merge(history, batches)
    assert bag(type2.merge(target_df, feed, UNPARTITIONED_DIM)) == bag(expected)
    incoming_df = versions_of(feed, UNPARTITIONED_DIM)
    changes = type2.detect_changes(target_df, incoming_df, UNPARTITIONED_DIM)
    assert bag(
        type2.apply_changes(target_df, incoming_df, changes, UNPARTITIONED_DIM)
    ) == bag(expected)


def test_full_extracts_close_absent_keys(frame, table):
    rng = random.Random(3)
    history = generate_corrupt_history(rng)
    batches = generate_random_batches(rng, [None, "x"])
    table.store(
        frame(HISTORY_SCHEMA, *history), DIM_PARTITIONED_BY_FLAG_AND_P.partition_by
    )
    load = partial(load_type2, close_absent=True)
    for max_batches in (1, None):
        catch_up(
            load,
            table,
            as_feed(frame, batches),
            DIM_PARTITIONED_BY_FLAG_AND_P,
            max_batches=max_batches,
        )
    result_df = table.read().select(frame(HISTORY_SCHEMA).columns)
    assert bag(result_df) == bag(
        reference_type2_merge(history, batches, close_absent=True)
    )


@hypothesis_settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(
            st.none() | st.text(max_size=1), st.none() | st.text("a_", max_size=1)
        )
    )
)
def test_type2_merge_produces_valid_history_and_reload_is_idempotent(
    frame, raw_batches
):
    batches = {
        D1 + timedelta(days=offset): {key: (value, "x") for key, value in rows.items()}
        for offset, rows in enumerate(raw_batches)
    }
    feed = as_feed(frame, batches)
    merged_df = frame(
        HISTORY_SCHEMA,
        *type2.merge(frame(HISTORY_SCHEMA), feed, UNPARTITIONED_DIM).collect(),
    )
    assert find_type2_violations(merged_df, UNPARTITIONED_DIM).isEmpty()
    assert bag(type2.merge(merged_df, feed.latest(), UNPARTITIONED_DIM)) == bag(
        merged_df
    )


def test_union_of_change_set_outputs_matches_merge(frame):
    rng = random.Random(4)
    target_df = frame(HISTORY_SCHEMA, *generate_corrupt_history(rng))
    source_df = frame(
        SOURCE_SCHEMA,
        *[(k, *v) for k, v in generate_random_batches(rng, [None, "x"])[D1].items()],
    )
    changes = ChangeSet(target_df, source_df, UNPARTITIONED_DIM)
    combined_rows = bag(changes.carried_rows()) + bag(changes.inserted_rows(D2))
    combined_rows += bag(changes.new_versions(D2)) + bag(changes.expired_versions(D2))
    assert combined_rows == bag(
        type2.merge(target_df, Feed.single(source_df, D2), UNPARTITIONED_DIM)
    )
