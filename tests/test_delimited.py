from __future__ import annotations

import gzip
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from dimkeeper.functions.delimited import separator_pattern, split_fields
from dimkeeper.plans.staging import stage_matching_files, staged_files_table
from dimkeeper.sources.delimited import (
    LINE_NUMBER,
    Delivery,
    ParsedFiles,
    read_delivery_lines,
    read_delimited,
    read_headers,
)
from dimkeeper.sources.landing import restore_files
from tests.helpers import bag, get_query_plan


def reference_split_line(line: str, separator: str) -> list[str] | None:
    fields, remaining = [], line
    while True:
        if remaining.startswith('"'):
            field, pos = "", 1
            while remaining[pos : pos + 1] not in ('"', ""):
                pos += remaining[pos : pos + 2] in ('\\"', "\\\\")
                field += remaining[pos]
                pos += 1
            trailing, matched_sep, tail = remaining[pos + 1 :].partition(separator)
            if pos == len(remaining) or trailing:
                return None
        else:
            field, matched_sep, tail = remaining.partition(separator)
        fields.append(field)
        if not matched_sep:
            return fields
        remaining = tail


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(
    lines=st.lists(st.text('""\\,,||\t a😀', max_size=9), min_size=100, max_size=150),
    separator=st.sampled_from([",", "|", "\t", "||"]),
)
def test_split_fields_matches_reference_parser(frame, lines, separator):
    df = frame("line string", *[(line,) for line in lines])
    fields_df = df.select(split_fields(col("line"), separator_pattern(lit(separator))))
    assert [row[0] for row in fields_df.collect()] == [
        reference_split_line(line, separator) for line in lines
    ]


def test_reads_long_quoted_field_without_truncation(spark, tmp_path):
    (tmp_path / "f.csv").write_text('a,b\n"' + 'x,\\"' * 200_000 + '",' + "y" * 200_000)
    assert bag(read_delimited(spark, str(tmp_path / "f.csv"))) == bag(
        [('x,"' * 200_000, "y" * 200_000)]
    )


def test_reads_gzip_with_bom_crlf_and_special_characters_in_filename(spark, tmp_path):
    path = tmp_path / "50% of [all].tsv.gz"
    path.write_bytes(
        gzip.compress('\ufeffid\t"a b"\r\n007\t 1.50 \r\n\r\n8\r\n'.encode())
    )
    df = read_delimited(spark, str(path), separator="\t")
    assert df.columns == ["id", "a b"]
    assert bag(df) == bag([("007", " 1.50 "), ("8", None)])


def test_reads_first_line_as_data_when_header_is_disabled(spark, tmp_path):
    (tmp_path / "f.dat").write_text("a|b\nc|d|e\n")
    df = read_delimited(spark, str(tmp_path / "f.dat"), separator="|", header=False)
    assert df.columns == ["_c0", "_c1"]
    assert bag(df) == bag([("a", "b"), ("c", "d")])


def test_malformed_quoting_raises_unless_quarantined(spark, table, tmp_path):
    # The third line intentionally has an unclosed quote.
    (tmp_path / "f.csv").write_text('a,b\n1,2\n3,"4\n')
    with pytest.raises(Exception, match="badly quoted"):
        read_delimited(spark, str(tmp_path / "f.csv")).collect()
    assert bag(read_delimited(spark, str(tmp_path / "f.csv"), quarantine=table)) == bag(
        [("1", "2")]
    )
    assert bag(table.read().select("line_number", "line_text")) == bag([(3, '3,"4')])


def test_preserves_line_numbers_across_input_partitions(
    spark, scratch, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 1_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    for part_name, start_line in (("a", 1), ("b", 1_501)):
        (tmp_path / part_name).write_text(
            "\n".join(["n", *map(str, range(start_line + 1, start_line + 1_500))])
        )
    delivery = Delivery(1, str(tmp_path), date(2024, 1, 1), ",").with_header(spark)
    numbered_df = (
        ParsedFiles([delivery], scratch).records(["n"]).select("n", LINE_NUMBER)
    )
    assert bag(numbered_df) == bag([(str(n), n) for n in range(2, 3_001) if n != 1_501])


def test_raises_on_part_file_header_mismatch(spark, tmp_path):
    (tmp_path / "a").write_text("x,y\n1,2\n")
    (tmp_path / "b").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="does not start with its folder's header"):
        read_delimited(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "text",
    ["id,v\r1,a\r2,b", "\n \t\r\nid,v\n1,a\n2,b\n", "\ufeff\rid,v\r1,a\r\n2,b\n"],
)
def test_handles_mixed_line_endings_and_leading_blank_lines(spark, tmp_path, text):
    (tmp_path / "f.csv").write_bytes(text.encode())
    df = read_delimited(spark, str(tmp_path / "f.csv"))
    assert (df.columns, bag(df)) == (["id", "v"], bag([("1", "a"), ("2", "b")]))


def test_reads_glob_matches_and_numbers_unnamed_columns(spark, tmp_path):
    for name in ("a.csv", "b.csv", "c.txt"):
        (tmp_path / name).write_text(f"id,,\n{name},1,2\n")
    df = read_delimited(spark, f"{tmp_path}/*.csv")
    assert (df.columns, bag(df)) == (
        ["id", "_c1", "_c2"],
        bag([("a.csv", "1", "2"), ("b.csv", "1", "2")]),
    )
    with pytest.raises(FileNotFoundError):
        read_delimited(spark, f"{tmp_path}/*.dat")


def test_many_files_are_read_in_one_scan(spark, scratch, tmp_path):
    for n in range(100):
        (tmp_path / f"é {n}.csv").write_text(f"n\n{n}\n")
    deliveries = read_headers(
        spark,
        [
            Delivery(n, f"{tmp_path}/é {n}.csv", date(2024, 1, 1), ",")
            for n in range(100)
        ],
    )
    assert (
        get_query_plan(read_delivery_lines(spark, deliveries)).count("FileScan text")
        == 1
    )
    records_df = ParsedFiles(deliveries, scratch).records(["n"])
    assert bag(records_df) == bag(
        [(str(n), n, date(2024, 1, 1), 2) for n in range(100)]
    )


def test_sparse_line_ids_do_not_create_extra_part_files(frame, tmp_path):
    files_schema = "landing_id long, file_path string, load_date date, field_sep string, header_line string"
    files_df = frame(
        files_schema,
        (1, "a", date(2024, 1, 1), ",", "n"),
        (2, "b", date(2024, 1, 1), ",", "empty"),
    )
    lines_df = frame(
        "landing_id long, line_id long, line_text string",
        *[(1, -n * 10**12, str(n)) for n in range(50)],
    )
    restore_files(files_df, lines_df, f"{tmp_path}/files")
    restored = [path.read_text().split() for path in sorted(tmp_path.rglob("*.txt"))]
    assert restored == [["n", *map(str, range(49, -1, -1))], ["empty"]]


def test_staging_files_with_unknown_schema_is_idempotent(table, tmp_path):
    # The last line of the first file intentionally has an unclosed quote.
    contents = {
        "a.txt": b'k||k\r1|2\n3|4|5|6\r\n"7',
        "b.txt": b"\nx,y\tz\n",
        "other.csv": b"k\n1\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    for _ in range(2):
        stage_matching_files(f"{tmp_path}/*.txt", table)
    columns = ["k", "_c1", "k"]
    assert bag(table.read()) == bag(
        [(1, columns, ["1", "2", None]), (1, columns, ["3", "4", "5"])]
    )
    assert bag(staged_files_table(table).read().drop("path")) == bag(
        [(1, "|", columns), (2, ",", ["x", "y\tz"])]
    )
    assert bag(table.beside("badly_quoted").read()) == bag([(4, '"7', 1)])
