"""The config-driven load on real files. The people and policies in them are made up for the tests."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest
from pyspark.sql.functions import concat_ws, substring

from dimkeeper import OPEN_END, ConfiguredLoad, LoadRefused, Warehouse
from dimkeeper.plans import configured, upkeep
from dimkeeper.plans.settings import read_settings
from tests.helpers import bag, list_data_files, interrupted, sha256_hex

CONFIG = """\
file_id,file_name,scd_type,schema,target_table,primary_key,partition_column
2,policies.csv,1,sales,insurance,policyID,county
3,people.csv,2,crm,personal,id,"activeflag,gender"
4,people.tsv,2,crm,personal, id ,"activeflag, gender"
5,people.csv,1,crm,shadowed,id,
6,brokers.csv,3,crm,broker,id,
"""
POLICY_HEADER = "policyID,statecode,county,eq_site_limit"
PERSON_HEADER = "id,first_name,email,gender"
DAY = date(2020, 8, 10)
EVE = date(2020, 8, 9)
LATER = date(2020, 8, 11)


@pytest.fixture
def write(tmp_path):
    """Return a helper that writes lines to a named file in a new directory and returns its path."""
    dir_counter = count()

    def write_file(name: str, *lines: str) -> str:
        path = tmp_path / str(next(dir_counter)) / name
        path.parent.mkdir()
        path.write_text("\n".join(lines))
        return str(path)

    return write_file


@pytest.fixture
def load(write, workspace):
    return ConfiguredLoad(write("loads.csv", CONFIG), workspace)


def test_type1_load_upserts_rows(load, write):
    # Each tuple holds a CSV line and the first 17 characters of its expected key and record hashes.
    unchanged = "119736,FL,US,498960", "035855529dacf6378", "2c7fe74c31b6fc0c1"
    original = "448094,FL,IN,1322376.3", "54b967f71924ac950", "468308a09a1cc11fc"
    updated = "448094,FP,IN,1322376.3", "54b967f71924ac950", "f3cbcd503478a2654"
    inserted = "1234,FG,IN,123456", "2b0810f5c68622cc3", "371cad2f4af1d5804"
    for rows in (
        [unchanged, original],
        [unchanged, updated],
        [unchanged, updated, inserted],
    ):
        load.load_paths(
            [write("policies.csv", POLICY_HEADER, *[row[0] for row in rows])]
        )
        target_df = load.targets()["sales.insurance"].read()
        hash_prefixes = [
            substring(name, 1, 17) for name in ("primarykey", "recordhash")
        ]
        assert bag(
            target_df.select(concat_ws(",", *POLICY_HEADER.split(",")), *hash_prefixes)
        ) == bag(rows)
    assert (
        ",".join(target_df.columns)
        == "policyID,statecode,eq_site_limit,primarykey,recordhash,county"
    )


def test_type2_load_tracks_history_across_same_day_loads(load, write):
    for lines in (
        ["1,Rivkah,rivkah@one.example,Female", "2,Lyndell,lyndell@two.example,Female"],
        ["1,Rivkah,rivkah@one.example,Female", "2,Lyndell,lyndy@shop-pro.jp,Female"],
        [
            "7,Eran,edivver6@chicagotribune.org,Female",
            "10,Kamilah,kbogaert9@newhorizon.com,Female",
        ],
    ):
        load.load_paths([write("people.csv", PERSON_HEADER, *lines)], DAY)
    target_rows = load.targets()["crm.personal"].read().collect()
    # Compare the first 17 characters of the key and record hashes with their expected values.
    assert bag(
        [
            (r.id, r.primarykey[:17], r.activeflag, r.start_date, r.end_date)
            for r in target_rows
        ]
    ) == bag(
        [
            ("1", "0dec251a3c0e9653e", 1, DAY, OPEN_END),
            ("2", "0ec1bba5852e5ac2f", 0, DAY, EVE),
            ("2", "0ec1bba5852e5ac2f", 1, DAY, OPEN_END),
            ("7", "a44e662751835f2db", 1, DAY, OPEN_END),
            ("10", "88c7574d2749d3125", 1, DAY, OPEN_END),
        ]
    )
    assert {row.recordhash[:17] for row in target_rows} > {
        "0c3bf35ff13dc5c3f",
        "5b6cc4a4a09cd3773",
        "94a802b7c04399eb1",
    }


def test_skipped_files_are_reported_once_with_reasons(load, write):
    paths = [
        write(
            "people.tsv",
            "gender\tid\temail\tfirst_name",
            "F\t1\ta@x\tA",
            'F\t2\t"broken',
        ),
        write("People.csv", PERSON_HEADER),
        write("brokers.csv", PERSON_HEADER),
        write("people.csv"),
        write("people.csv", f"{PERSON_HEADER},branch"),
    ]
    reasons = ["unlisted", "bad_config", "missing_column", "mismatch"]
    statuses = ["first_load", *reasons]
    assert [file.status for file in load.plan_paths(paths)] == statuses
    assert not load.targets() and not load.register.exists()

    assert [file.status for file in load.load_paths(paths)] == statuses
    load.load_paths(paths)
    assert bag(load.skipped_files.read().select("landing_id", "reason")) == bag(
        zip([2, 3, 4, 5], reasons)
    )
    assert bag(load.badly_quoted_lines.read()) == bag([(3, 'F\t2\t"broken', 1)])
    assert list(load.targets()) == ["crm.personal"]


def test_sanitizes_invalid_and_reserved_column_names(load, write):
    columns = ["id", "gender", "", "__url", "start_date", "activeflag", "ID", "source_"]
    values = ["1", "F", "a", "b", "c", "d", "e", "f"]
    load.load_paths([write("people.csv", ",".join(columns), ",".join(values))], DAY)
    [reordered_file] = load.load_paths(
        [write("people.csv", ",".join(columns[::-1]), ",".join(values[::-1]))], LATER
    )
    target_df = (
        load.targets()["crm.personal"]
        .read()
        .select("primarykey", "recordhash", "start_date", "source_start_date")
    )
    assert reordered_file.status == "merge"
    assert bag(target_df) == bag([(sha256_hex("1"), sha256_hex(*values[1:]), DAY, "c")])


def test_reloads_file_after_rollback(load, write):
    first_path, second_path = (
        write("people.csv", PERSON_HEADER, f"1,{name},a@x,F") for name in "AB"
    )
    load.load_paths([first_path], DAY)
    load.load_paths([second_path], LATER)
    table = load.targets()["crm.personal"]
    rows_before_rollback = bag(table.read())
    upkeep.roll_back(table, read_settings(table).dimension, DAY)
    assert table.read().count() == 1
    load.load_paths([first_path, second_path])
    assert bag(table.read()) == rows_before_rollback


def test_large_config_is_read_in_order(write, workspace):
    entries = [f"{n},other{n}.csv,1,crm,other,id," for n in range(120_000)]
    config = write(
        "loads.csv",
        CONFIG.splitlines()[0],
        *entries,
        "1,a.csv,1,crm,first,id,",
        "2,a.csv,1,crm,second,id,",
    )
    [file] = ConfiguredLoad(config, workspace).plan_paths([write("a.csv", "id")])
    assert file.target == "crm.first"


def test_restart_applies_each_file_exactly_once(load, write, monkeypatch):
    monkeypatch.setattr(configured, "FILES_PER_PASS", 2)
    paths = [write("people.csv", PERSON_HEADER, f"1,{name},a@x,F") for name in "ABA"]
    with interrupted(configured, "load_type2", call=2):
        load.load_paths(paths, DAY)
    load.load_paths(paths, LATER)
    table = load.targets()["crm.personal"]
    assert bag(table.read().select("first_name", "start_date", "end_date")) == bag(
        [("A", DAY, EVE), ("B", DAY, EVE), ("A", DAY, OPEN_END)]
    )
    files_before = list_data_files(table)
    load.load_paths(paths, LATER)
    assert list_data_files(table) == files_before


def test_config_supports_custom_delimiter(write, workspace):
    header = CONFIG.splitlines()[0]
    entry = "1,people.dat,1,crm,personal,id,"
    load = ConfiguredLoad(
        write("loads.csv", f"{header},delimiter", f"{entry},|"), workspace
    )
    [file] = load.plan_paths([write("people.dat", "id|name")])
    assert (file.status, file.columns) == ("first_load", ("id", "name"))


def test_invalid_config_is_rejected_before_any_write(spark, write):
    paths = [write(name, "id") for name in ("a.csv", "b.csv")]
    header = CONFIG.splitlines()[0]
    case_conflict_config = write(
        "loads.csv", header, "1,a.csv,1,crm,person,id,", "2,b.csv,2,CRM,person,id,"
    )
    with pytest.raises(LoadRefused, match="letter cases"):
        ConfiguredLoad(case_conflict_config, Warehouse(spark)).plan_paths(paths)
    with pytest.raises(LoadRefused, match="lacks the columns"):
        ConfiguredLoad(write("loads.csv", "file_name"), Warehouse(spark)).plan_paths(
            paths
        )
