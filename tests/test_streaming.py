"""Streaming tests that crash queries after a micro-batch write to force Spark to replay the batch."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dimkeeper import (
    OPEN_END,
    ConfiguredLoad,
    Dimension,
    Gazetteer,
    Table,
    gazetteer_tagger,
)
from dimkeeper.jobs.streams import stream_drop_resends
from dimkeeper.streaming import landing
from dimkeeper.streaming.facts import running_totals
from dimkeeper.streaming.feeds import (
    append_deduplicated,
    monitor_feed,
    splice_type2,
    upsert_type1,
)
from dimkeeper.streaming.landing import load_landed_files, stage_landed_files
from dimkeeper.streaming.running import run_available_now
from dimkeeper.streaming.texts import anonymize_stream
from tests.helpers import bag, list_data_files, interrupted, records

ROW_SCHEMA = "k string, a string, day date, n long, at timestamp_ntz"
D1, D2 = date(2024, 3, 9), date(2024, 3, 10)
NIGHT = datetime(2024, 3, 10, 2, 30)
LONG_AGO = datetime(2019, 1, 1, 5, 59)
FIRST_BATCH = [("1", "x", D2, 5, NIGHT), (None, "x", D1, 2, NIGHT)]
SECOND_BATCH = [FIRST_BATCH[0], ("1", "y", D1, 1, LONG_AGO), (None, "z", D2, 6, NIGHT)]
DIM_PARTITIONED_BY_A = Dimension(["k"], ["a"], ["a"])


@pytest.fixture
def run_with_a_crash(spark, frame, tmp_path):
    """Stream FIRST_BATCH, then SECOND_BATCH with a crash after the given table write, then resume."""
    input_dir = str(tmp_path / "inbox")
    checkpoint = str(tmp_path / "checkpoint")

    def run(build_writer, crash_after_write: int = 1) -> None:
        frame(ROW_SCHEMA, *FIRST_BATCH).write.parquet(input_dir)
        stream = spark.readStream.schema(ROW_SCHEMA).parquet(input_dir)
        run_available_now(build_writer(stream), checkpoint)
        frame(ROW_SCHEMA, *SECOND_BATCH).write.mode("append").parquet(input_dir)
        with interrupted(
            Table,
            "adopt",
            call=crash_after_write,
            after=True,
            error=StreamingQueryException,
        ):
            run_available_now(build_writer(stream), checkpoint)
        run_available_now(build_writer(stream), checkpoint)

    return run


def test_type1_late_row_does_not_overwrite_newer_row(run_with_a_crash, table):
    run_with_a_crash(
        lambda stream: upsert_type1(stream, table, DIM_PARTITIONED_BY_A, ["day", "n"])
    )
    assert bag(table.read().select("k", "a")) == bag([("1", "x"), (None, "z")])


def test_type2_late_row_is_inserted_in_date_order(run_with_a_crash, table):
    run_with_a_crash(
        lambda stream: splice_type2(stream, table, DIM_PARTITIONED_BY_A, "day", "n")
    )
    assert bag(table.read().select("k", "a", "start_date", "end_date")) == bag(
        [
            ("1", "y", D1, D1),
            ("1", "x", D2, OPEN_END),
            (None, "x", D1, D1),
            (None, "z", D2, OPEN_END),
        ]
    )


@pytest.mark.parametrize("scd_type", [1, 2])
def test_small_batch_rewrites_only_affected_key_buckets(
    spark, frame, table, tmp_path, scd_type
):
    input_dir = str(tmp_path / "inbox")
    checkpoint = str(tmp_path / "checkpoint")
    unpartitioned_dim = Dimension(["k"], ["a"])

    def process_batch(*rows: tuple) -> set[str]:
        frame(ROW_SCHEMA, *rows).write.mode("append").parquet(input_dir)
        stream = spark.readStream.schema(ROW_SCHEMA).parquet(input_dir)
        if scd_type == 1:
            run_available_now(
                upsert_type1(
                    stream, table, unpartitioned_dim, ["day", "n"], key_buckets=16
                ),
                checkpoint,
            )
        else:
            run_available_now(
                splice_type2(
                    stream, table, unpartitioned_dim, "day", "n", key_buckets=16
                ),
                checkpoint,
            )
        return list_data_files(table)

    files_before = process_batch(*[(str(n), "x", D1, n, NIGHT) for n in range(300)])
    files_after = process_batch(
        ("7", "y", D2, 300, NIGHT),
        ("8", "y", D2, 301, NIGHT),
        ("new", "y", D2, 302, NIGHT),
    )
    assert len(files_before) == 16 and 1 <= len(files_before - files_after) <= 2
    assert bag(table.read().select("a")) == {
        ("y",): 3,
        ("x",): 298 if scd_type == 1 else 300,
    }


def test_deduplicates_across_micro_batches(run_with_a_crash, table):
    run_with_a_crash(
        lambda stream: append_deduplicated(stream, table, ["k", "a", "day"], ["day"])
    )
    assert sorted(row.n for row in table.read().collect()) == [1, 2, 5, 6]


def test_hourly_counts_ignore_session_time_zone(run_with_a_crash, table, settings):
    # NIGHT falls in this time zone's daylight saving gap.
    settings({"spark.sql.session.timeZone": "America/St_Johns"})
    run_with_a_crash(lambda stream: monitor_feed(stream, table, "k", "day", "at"))
    dst_gap_hour = NIGHT.replace(minute=0)
    late_event_hour = LONG_AGO.replace(minute=0)
    assert bag(table.read()) == bag(
        [
            (dst_gap_hour, D2, 3, 1, 0),
            (dst_gap_hour, D1, 1, 1, 1),
            (late_event_hour, D1, 1, 0, 0),
        ]
    )


def totals_by_key(stream, table):
    def aggregate_facts(facts_df):
        return facts_df.groupBy("k").agg(
            count("*").alias("facts"), F.sum("n").alias("total")
        )

    return running_totals(stream, table, ["n"], col("day"), aggregate_facts, ["k"])


@pytest.mark.parametrize("write", [1, 2])
def test_totals_count_each_fact_once(run_with_a_crash, table, write):
    run_with_a_crash(lambda stream: totals_by_key(stream, table), write)
    assert bag(table.read()) == bag([("1", 2, 6), (None, 2, 8)])


def test_totals_resume_with_new_checkpoint(spark, frame, table, tmp_path):
    for run_index, rows in enumerate([FIRST_BATCH, SECOND_BATCH]):
        frame(ROW_SCHEMA, *rows).write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = spark.readStream.schema(ROW_SCHEMA).parquet(f"{tmp_path}/inbox")
        run_available_now(
            totals_by_key(stream, table), f"{tmp_path}/checkpoint-{run_index}"
        )
    assert bag(table.read()) == bag([("1", 2, 6), (None, 2, 8)])


def test_texts_are_anonymized_and_written_exactly_once(run_with_a_crash, frame, table):
    tagger = gazetteer_tagger(
        Gazetteer(frame("phrase string, ent_type string", ("x", "PERSON")))
    )
    run_with_a_crash(
        lambda stream: anonymize_stream(
            stream.filter("n <> 5"), ["n"], "a", tagger, table
        )
    )
    assert bag(table.read()) == bag([(2, " <Name> "), (1, "y"), (6, "z")])


def test_deduplicates_person_feed(spark, data_dir):
    columns = ["load_date", "id", "first_name", "email", "gender"]
    source_rows_by_id = {
        row["row_id"]: tuple(map(row.get, columns))
        for row in records(data_dir, "person_feed")
    }
    deduplicated_rows = stream_drop_resends(spark, data_dir).collect()
    assert bag([row[:-1] for row in deduplicated_rows]) == bag(
        set(source_rows_by_id.values())
    )
    assert all(source_rows_by_id[row.row_id] == row[:-1] for row in deduplicated_rows)


def land_file(
    landing_dir,
    file_name: str,
    modified_date: date,
    *lines: str,
    folder: str | None = None,
) -> None:
    """Write a text file under ``landing_dir`` and set its mtime to noon on ``modified_date``."""
    path = landing_dir / (folder or str(modified_date)) / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
    mtime = datetime(
        modified_date.year, modified_date.month, modified_date.day, 12
    ).timestamp()
    os.utime(path, (mtime, mtime))


def test_landed_files_load_oldest_first(workspace, tmp_path):
    landing_dir = tmp_path / "in box"
    checkpoint = str(tmp_path / "checkpoint")
    config_path = tmp_path / "c.csv"
    config_path.write_text(
        "file_name,scd_type,schema,target_table,primary_key,partition_column\n50%.csv,2,s,t,k,\n"
    )
    load = ConfiguredLoad(str(config_path), workspace)
    land_file(landing_dir, "50%.csv", D2, "k,a", "1,y")
    land_file(landing_dir, "50%.csv", D1, "a,k", "x,1")
    run_available_now(load_landed_files(str(landing_dir), load), checkpoint)
    land_file(landing_dir, "stray.csv", date(2019, 1, 1), "k,a")
    run_available_now(load_landed_files(str(landing_dir), load), checkpoint)

    history_df = load.targets()["s.t"].read().select("a", "start_date", "end_date")
    assert bag(history_df) == bag([("x", D1, D1), ("y", D2, OPEN_END)])
    assert bag(load.skipped_files.read().select("file_name", "reason")) == bag(
        [("stray.csv", "unlisted")]
    )


@pytest.fixture
def watch(workspace, tmp_path):
    """Return a function that loads ``tmp_path/inbox`` and returns the history and file skip reasons."""
    config_path = tmp_path / "c.csv"
    config_path.write_text(
        "file_name,scd_type,schema,target_table,primary_key,partition_column\np.csv,2,s,t,k,\n"
    )
    load = ConfiguredLoad(str(config_path), workspace)

    def run():
        run_available_now(
            load_landed_files(f"{tmp_path}/inbox", load), f"{tmp_path}/checkpoint"
        )
        history_df = load.targets()["s.t"].read().select("a", "start_date", "end_date")
        return bag(history_df), [
            row.reason for row in load.skipped_files.read().collect()
        ]

    return run


def test_replacement_file_is_loaded_once(watch, tmp_path):
    for day, line in ((D1, "1,x"), (D2, "1,y")):
        land_file(tmp_path, "p.csv", day, "k,a", line, folder="inbox")
        result = watch()
    assert result == watch() == (bag([("x", D1, D1), ("y", D2, OPEN_END)]), [])


@pytest.mark.parametrize("folders", [("landing_id=2", "landing_id=1"), ("a", "b")])
def test_out_of_order_file_is_skipped_and_reported(watch, tmp_path, folders):
    for folder, day, line in zip(folders, (D2, D1), ("1,y", "1,x")):
        land_file(tmp_path / "inbox", "p.csv", day, "k,a", line, folder=folder)
        result = watch()
    assert result == (bag([("y", D2, OPEN_END)]), ["overtaken"])


def test_backlog_loads_in_landing_id_order_across_chunks(watch, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "DELIVERIES_AT_ONCE", 1)
    land_file(
        tmp_path / "inbox",
        "p.csv",
        D1,
        "k,a",
        "1,y",
        folder=f"landing_id=10/load_date={D2}",
    )
    land_file(
        tmp_path / "inbox",
        "p.csv",
        D2,
        "k,a",
        "1,x",
        folder=f"landing_id=9/load_date={D1}",
    )
    assert watch() == (bag([("x", D1, D1), ("y", D2, OPEN_END)]), [])


def test_each_landed_line_is_staged_once(table, tmp_path):
    landing_dir = tmp_path / "inbox"
    checkpoint = str(tmp_path / "checkpoint")
    # The last line is intentionally malformed.
    land_file(landing_dir, "a.csv", D1, "a,k", "x,1", "x,1", '"y,2')
    land_file(landing_dir, "b.csv", D2, "other", "z")
    with interrupted(Table, "set_note", call=2, error=StreamingQueryException):
        run_available_now(
            stage_landed_files(str(landing_dir), table, ["k", "a"]), checkpoint
        )
    run_available_now(
        stage_landed_files(str(landing_dir), table, ["k", "a"]), checkpoint
    )
    assert bag(table.read()) == bag([(1, "1", "x", D1)] * 2)
    assert bag(table.beside("badly_quoted").read()) == bag([(4, '"y,2', 1)])
