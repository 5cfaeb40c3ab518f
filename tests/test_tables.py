from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from dimkeeper import Scratch, Table, Warehouse, read_source
from dimkeeper.sources.scratch import shared_folder
from tests.helpers import bag, list_data_files, to_local_path

ROW_SCHEMA = "k string, p string"
EDGE_CASE_VALUES = [
    None,
    "01",
    "1",
    "a/b=c:5%",
    "D'x",
    "a\\b",
    "${env:HOME}",
    " x ",
    "null",
    "é",
]


def test_create_is_noop_for_existing_table(frame, table):
    assert table.read_if_exists() is None
    table.store(frame(ROW_SCHEMA, ("1", "x")))
    table.create(frame("other int, p string").schema, ["p"])
    assert table.partition_by == []
    assert bag(table.read_if_exists()) == bag([("1", "x")])


@pytest.mark.parametrize("partition_by", [[], ["p"]])
def test_append_matches_columns_by_name_and_preserves_existing_files(
    frame, table, partition_by
):
    files_before = list_data_files(
        table.store(frame(ROW_SCHEMA, ("1", "x")), partition_by)
    )
    table.append(frame("p string, k string", ("x", "1"), ("y", "2")))
    assert files_before < list_data_files(table)
    assert bag(table.read()) == bag([("1", "x"), ("1", "x"), ("2", "y")])


def test_partition_overwrite_preserves_other_partitions_of_preexisting_table(
    spark, frame, table
):
    table.beside("schema_maker").create(frame(ROW_SCHEMA).schema)
    frame(ROW_SCHEMA, ("1", "x"), ("2", "y")).write.partitionBy("p").saveAsTable(
        table.name
    )
    retained_files = {name for name in list_data_files(table) if name.startswith("p=y")}
    table.overwrite_partitions(frame(ROW_SCHEMA, ("3", "x")))
    assert bag(table.read()) == bag([("3", "x"), ("2", "y")])
    assert retained_files < list_data_files(table)
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


@pytest.mark.parametrize("external", [False, True])
def test_edge_case_partitions_can_be_read_selectively_and_cleared(
    frame, table, workspace, external
):
    df = frame(
        ROW_SCHEMA,
        *[(str(i), value) for i, value in enumerate([*EDGE_CASE_VALUES, "stays"])],
    )
    table.create(
        df.schema, ["p"], location=workspace.path("x") if external else None
    ).append(df)
    edge_case_partitions = table.partitions_of(df.filter(~col("p").eqNullSafe("stays")))
    assert bag(table.read(edge_case_partitions).select("p")) == bag(
        [(value,) for value in EDGE_CASE_VALUES]
    )
    assert len(table.read(edge_case_partitions).inputFiles()) == len(EDGE_CASE_VALUES)

    table.clear(edge_case_partitions)
    table.recover_partitions()
    assert [row.p for row in table.read().collect()] == ["stays"]
    assert len(list_data_files(table)) == 1


@pytest.mark.parametrize("external", [False, True])
def test_typed_partitions_can_be_cleared_when_null(frame, table, workspace, external):
    df = frame(
        "k string, n int, d date",
        ("1", None, date(2024, 1, 1)),
        ("2", 5, None),
        ("3", 6, None),
    )
    location = workspace.path("x") if external else None
    table.create(df.schema, ["n", "d"], location=location).append(df)
    table.clear(table.partitions_of(df.filter("k < '3'")))
    table.recover_partitions()
    assert bag(table.read()) == bag([("3", 6, None)])


def test_detach_preserves_external_table_data(frame, table, workspace):
    df = frame(ROW_SCHEMA, ("1", "01"), ("2", "1"))
    location = workspace.path("kept")
    table.create(df.schema, ["p"], location=location).append(df)
    files_before = list_data_files(table)
    table.detach()
    assert not table.exists()
    assert bag(table.create(df.schema, ["p"], location=location).read()) == bag(df)
    assert list_data_files(table) == files_before


def test_detach_rejects_managed_table(frame, table):
    with pytest.raises(ValueError, match="managed"):
        table.create(frame(ROW_SCHEMA).schema).detach()


def test_read_source_supports_only_files_and_tables(spark, frame, table, tmp_path):
    (tmp_path / "rows.csv").write_text("k,p\n1,x\n")
    table.store(frame(ROW_SCHEMA, ("1", "x")))
    file_df = read_source(spark, "file", str(tmp_path / "rows.csv"))
    assert bag(file_df) == bag(read_source(spark, "table", table.name))
    with pytest.raises(ValueError, match="'file' or a 'table'"):
        read_source(spark, "queue", "rows")


def test_table_names_are_validated_or_disambiguated(spark, workspace):
    assert Warehouse(spark).table("Sales", "Policy").name == "sales.policy"
    with pytest.raises(ValueError, match="not a valid table name"):
        Warehouse(spark).table("sales", "policy; DROP")
    assert len({workspace.table("s", name).name for name in ("a b", "a_b", "A_b")}) == 3
    assert not Table(spark, "no_such_schema.policy").exists()


def test_scratch_uses_shared_folder_and_deletes_only_its_own_files(
    spark, frame, scratch
):
    outer_df = scratch.keep(frame(ROW_SCHEMA, ("1", "x")))
    with Scratch(spark) as inner_scratch:
        [inner_file] = inner_scratch.keep(frame(ROW_SCHEMA, ("2", "y"))).inputFiles()
        assert to_local_path(inner_file).is_relative_to(
            to_local_path(shared_folder(spark))
        )
    assert not to_local_path(inner_file).exists()
    assert bag(outer_df) == bag([("1", "x")])
