"""Tests for the shuffle volume of loads when tables are too large to broadcast."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from dimkeeper import OPEN_END, Dimension, Feed, load_type2
from dimkeeper.operators.numbering import ROW_NUMBER, number_rows
from dimkeeper.operators.versions import versions_of
from dimkeeper.plans.splicing import SplicedHistory
from dimkeeper.plans.surrogates import VERSION_KEY, FactTable, VersionKeys
from tests.helpers import bag, sha256_hex

DIM_PARTITIONED_BY_FLAG = Dimension(["k"], ["a"], ["activeflag"])
HISTORY_SCHEMA = "k string, a string, primarykey string, recordhash string, start_date date, end_date date, activeflag int"
D1, D2, D3 = (date(2024, 1, number) for number in (1, 2, 3))
KEYS, WIDTH = 300, 4_000
TOTAL_PAYLOAD_BYTES = KEYS * WIDTH


def get_shuffle_bytes(node) -> int:
    """Return the total uncompressed bytes shuffled by an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return get_shuffle_bytes(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return get_shuffle_bytes(node.plan())
    node_bytes = (
        node.metrics().apply("dataSize").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    children = node.children()
    return node_bytes + sum(
        get_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def shuffled_by(settings):
    """Return a function that runs an operation and totals the bytes shuffled for its Parquet writes."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    original_write = DataFrameWriter.parquet

    def measure_shuffle_bytes(operation) -> int:
        shuffle_sizes = []

        def measure_and_write(writer, path):
            writer._df.collect()
            shuffle_sizes.append(
                get_shuffle_bytes(writer._df._jdf.queryExecution().executedPlan())
            )
            original_write(writer, path)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", measure_and_write)
            operation()
        return sum(shuffle_sizes)

    return measure_shuffle_bytes


@pytest.fixture
def batch(spark):
    def make_batch(
        load_date: date, pad_char: str, width: int = WIDTH, num_keys: int = KEYS
    ) -> Feed:
        exprs = [
            "string(id) AS k",
            f"rpad(string(id), {width}, '{pad_char}') AS a",
            f"DATE '{load_date}' AS day",
        ]
        return Feed.dated(
            spark.range(num_keys).selectExpr(*exprs, "id"), "day", sequence="id"
        )

    return make_batch


def test_versions_of_shuffles_payload_once(batch, scratch, shuffled_by):
    assert (
        0
        < shuffled_by(
            lambda: scratch.keep(versions_of(batch(D1, "x"), DIM_PARTITIONED_BY_FLAG))
        )
        < 1.5 * TOTAL_PAYLOAD_BYTES
    )


def test_fact_surrogate_key_lookup_does_not_shuffle_payload(
    spark, batch, table, shuffled_by
):
    load_type2(table, batch(D1, "x"), DIM_PARTITIONED_BY_FLAG)
    fact_table = FactTable(
        table.beside("facts"),
        VersionKeys(table, DIM_PARTITIONED_BY_FLAG),
        ["id"],
        ["who"],
        "at",
    )
    facts_df = spark.range(KEYS).selectExpr(
        "id", "string(id) AS who", f"DATE '{D2}' AS at"
    )
    assert shuffled_by(lambda: fact_table.add(facts_df)) < 4.5 * TOTAL_PAYLOAD_BYTES
    expected_key_pairs = enumerate(sorted(map(str, range(KEYS))), start=1)
    assert bag(fact_table.table.read().select(VERSION_KEY, "who")) == bag(
        expected_key_pairs
    )


def test_start_date_ties_resolve_by_latest_end_date_then_greatest_value(frame, table):
    version_keys = VersionKeys(table, DIM_PARTITIONED_BY_FLAG)
    for tied_versions in (
        [("1", "z", D2), ("2", "z", D3)],
        [("1", None, D3), ("1", None, D1), ("2", "b", D3)],
    ):
        history_df = frame(
            HISTORY_SCHEMA,
            *[
                (k, a, sha256_hex(k), sha256_hex(a), D1, end, 0)
                for k, a, end in tied_versions
            ],
        )
        table.create(history_df.schema).append(history_df)
        version_keys.assign()
    result_df = version_keys.in_force(
        frame("who string, at date", ("1", D2), ("2", D2), (None, D2)), ["who"], "at"
    )
    assert bag(result_df) == bag([("1", D2, 3), ("2", D2, 2), (None, D2, 0)])


def test_global_row_numbers_are_sequential_across_range_partitions(
    spark, scratch, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered_df = number_rows(
        spark.range(1_000).selectExpr("id * 7 % 1000 AS n"), [], ["n"], scratch
    )
    assert len(numbered_df.inputFiles()) > 1
    assert bag(numbered_df.select("n", ROW_NUMBER)) == bag(
        [(n, n + 1) for n in range(1_000)]
    )


def test_load_does_not_shuffle_hash_columns(batch, table, shuffled_by):
    load_type2(table, batch(D1, "x", width=8), DIM_PARTITIONED_BY_FLAG)
    update_feed = batch(D2, "y", width=8, num_keys=1)
    two_hash_shuffles_bytes = 2 * KEYS * 128
    assert (
        shuffled_by(lambda: load_type2(table, update_feed, DIM_PARTITIONED_BY_FLAG))
        < two_hash_shuffles_bytes
    )
    assert all(
        (row.primarykey, row.recordhash) == (sha256_hex(row.k), sha256_hex(row.a))
        for row in table.read().collect()
    )


def test_load_preserves_corrupt_hashes(frame, table):
    # The corrupt hashes are synthetic test data.
    hashes = [
        None,
        "",
        "!",
        "!x",
        sha256_hex("other"),
        sha256_hex("x").upper(),
        sha256_hex("x"),
        sha256_hex("1"),
    ]
    table.store(
        frame(HISTORY_SCHEMA, *[("1", "x", h, h, D1, OPEN_END, 1) for h in hashes]),
        DIM_PARTITIONED_BY_FLAG.partition_by,
    )
    load_type2(
        table,
        Feed.single(frame("k string, a string", ("1", "y")), D2),
        DIM_PARTITIONED_BY_FLAG,
    )
    closed_rows = [("1", "x", h, h, D1, D1, 0) for h in hashes]
    assert bag(table.read()) == bag(
        [*closed_rows, ("1", "y", sha256_hex("1"), sha256_hex("y"), D2, OPEN_END, 1)]
    )


def test_splice_rebuilds_history_with_one_shuffle_per_input(
    batch, table, scratch, shuffled_by
):
    history = SplicedHistory(table, DIM_PARTITIONED_BY_FLAG)
    initial_bytes = shuffled_by(lambda: history.splice(batch(D1, "x"), scratch))
    incremental_bytes = shuffled_by(lambda: history.splice(batch(D3, "y"), scratch))
    assert (
        initial_bytes < 4.5 * TOTAL_PAYLOAD_BYTES
        and incremental_bytes < 7.5 * TOTAL_PAYLOAD_BYTES
    )
    expected = [
        (k, a, sha256_hex(k), sha256_hex(a), *period)
        for k in map(str, range(KEYS))
        for a, period in [
            (k.ljust(WIDTH, "x"), (D1, D2, 0)),
            (k.ljust(WIDTH, "y"), (D3, OPEN_END, 1)),
        ]
    ]
    assert bag(table.read()) == bag(expected)
