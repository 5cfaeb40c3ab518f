from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from dimkeeper import IS_CURRENT, OPEN_END, Dimension
from dimkeeper.errors import ColumnMismatchError
from dimkeeper.operators import projections
from tests.helpers import bag, sha256_hex

DAY = date(2024, 1, 1)


def test_digest_uses_given_column_order_and_null_placeholder(frame):
    df = frame("a string, `b.c` string", ("é", None), ("", " x"))
    hashed_df = projections.add_key_digest(df, ["b.c", "a"])
    assert bag(hashed_df) == bag(
        [("é", None, sha256_hex(None, "é")), ("", " x", sha256_hex(" x", ""))]
    )


def test_typed_values_are_hashed_as_strings(frame):
    df = frame(
        "n int, d date, m decimal(6,2), b boolean, l array<string>, s struct<x:string>",
        (7, DAY, Decimal("1.50"), True, ["a", None], (None,)),
    )
    [row] = projections.add_record_digest(df, df.columns).collect()
    assert row.recordhash == sha256_hex(
        7, "2024-01-01", "1.50", "true", '["a",null]', '{"x":null}'
    )


def test_map_digest_is_independent_of_entry_order(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (map('a', 1, 'b', 2)), (map('b', 2, 'a', 1)) AS t(m)"
    )
    assert (
        projections.add_record_digest(df, ["m"]).select("recordhash").distinct().count()
        == 1
    )


def test_validity_columns_can_use_a_boolean_flag(frame):
    result_df = projections.add_validity_columns(
        frame("k string", ("1",)), DAY, IS_CURRENT
    )
    assert result_df.columns == ["k", "start_date", "end_date", "is_current"]
    assert bag(result_df) == bag([("1", DAY, OPEN_END, True)])


@pytest.mark.parametrize(
    "name", ["primarykey", "RecordHash", "start_date", "activeflag"]
)
def test_prepare_source_rejects_reserved_column_names(frame, name):
    with pytest.raises(ColumnMismatchError, match="reserved"):
        projections.prepare_source(
            frame(f"k string, {name} string"), Dimension(["k"], [name]), DAY
        )


def test_only_one_leading_prefix_is_stripped(frame):
    df = frame("src_a string, b_src_c string, src_src_d string")
    assert projections.strip_column_prefix(df).columns == ["a", "b_src_c", "src_d"]
    assert (
        projections.strip_column_prefix(projections.prefix_columns(df)).columns
        == df.columns
    )
    with pytest.raises(ColumnMismatchError):
        projections.strip_column_prefix(frame("src_a string, A string"))


def test_align_to_target_matches_by_name_and_rejects_column_mismatch(frame):
    target_schema = StructType.fromDDL("a string, b long")
    aligned_df = projections.align_to_target(
        frame("b int, a int", (1, 2)), target_schema
    )
    assert aligned_df.schema == target_schema
    assert bag(aligned_df) == bag([("2", 1)])
    for ddl in ("a string", "a string, b long, c long"):
        with pytest.raises(ColumnMismatchError):
            projections.align_to_target(frame(ddl), target_schema)


@pytest.mark.parametrize(
    ("keys", "payload", "error"),
    [([], ["a"], ValueError), (["a"], ["a"], ValueError), ("id", ["a"], TypeError)],
)
def test_dimension_requires_non_empty_key_list_disjoint_from_payload(
    keys, payload, error
):
    with pytest.raises(error):
        Dimension(keys, payload)
