from __future__ import annotations

import hashlib
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from dimkeeper import Table


class Interrupted(Exception):
    """Raised to simulate a killed job."""


def bag(rows) -> Counter:
    """Convert a DataFrame or a list of rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow().to_pylist()
    return Counter(map(_to_hashable, rows))


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def sha256_hex(*values) -> str:
    text = "".join(f"{'null' if value is None else value}_" for value in values)
    return hashlib.sha256(text.encode()).hexdigest()


def records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB and return its schema, in Spark ``dtypes`` format, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        schema = from_arrow_schema(
            pa.table(result.limit(0)).schema, prefer_timestamp_ntz=True
        )
        return [
            (field.name, field.dataType.simpleString()) for field in schema
        ], result.fetchall()


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def list_data_files(table: Table) -> set[str]:
    """List the Parquet files under a table's location, including those not registered in the catalog."""
    root = to_local_path(table.location)
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def interrupted(
    owner, method: str, *, call: int = 1, after: bool = False, error=Interrupted
):
    """Inject a failure just before or after the given call of a method, and expect the block to raise ``error``."""
    original, calls = getattr(owner, method), []

    def inject_failure(*args, **kwargs):
        calls.append(None)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Interrupted(f"Interrupted at {method}")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="Interrupted at"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
