"""Conversions between partition ids, directory paths, SQL partition specs and filter predicates.

A partition id is a JSON array of the partition values as strings, such as ``["1",null]``. An
unpartitioned table is treated as a single partition with no values.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructField

from dimkeeper.errors import LoadRefused
from dimkeeper.functions.columns import quoted_col, quote_identifier

WHOLE_TABLE = "[]"

# Partition directory names: Spark's null placeholder, the typical length limit, and characters escaped as %XX.
_NULL_FOLDER_NAME = "__HIVE_DEFAULT_PARTITION__"
_MAX_FOLDER_NAME_BYTES = 255
_FOLDER_ESCAPE_PATTERN = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

_INVALID_PARTITION_MESSAGE = "no partition folder can hold a value of "


def sql_literal(value: str | None) -> str:
    """Format ``value`` as a SQL literal. ``$`` is also escaped to prevent ``${...}`` substitution by Spark."""
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def partition_id_from_folder(relative_path: str) -> str:
    """Return the partition id for a table-relative path such as ``flag=1/county=a%2Fb``."""
    encoded_values = [
        segment.partition("=")[2] for segment in relative_path.split("/") if segment
    ]
    decoded_values = [
        None if value == _NULL_FOLDER_NAME else unquote(value)
        for value in encoded_values
    ]
    return json.dumps(decoded_values, separators=(",", ":"), ensure_ascii=False)


def partition_spec_sql(partition_cols: Sequence[str], partition_id: str) -> str:
    col_values = zip(partition_cols, json.loads(partition_id), strict=True)
    return f"PARTITION ({', '.join(f'{quote_identifier(name)} = {sql_literal(value)}' for name, value in col_values)})"


def is_among(fields: Sequence[StructField], partition_ids: Collection[str]) -> Column:
    """Build a filter for the given partitions from simple comparisons that can be pushed to the metastore."""
    if not fields or not partition_ids:
        return lit(bool(partition_ids))
    values_by_prefix = defaultdict(list)
    for *prefix, last_value in map(json.loads, sorted(partition_ids)):
        values_by_prefix[tuple(prefix)].append(last_value)
    predicates = [
        " AND ".join(
            map(
                _value_predicate_sql,
                fields,
                [*([value] for value in prefix), last_values],
            )
        )
        for prefix, last_values in values_by_prefix.items()
    ]
    return expr(" OR ".join(predicates))


def validate_partition_value(col_name: str) -> Column:
    """Return the string column, failing the job on values too long for a directory name or reserved for null."""
    value = quoted_col(col_name)
    max_bytes = (
        _MAX_FOLDER_NAME_BYTES
        - len(re.sub(_FOLDER_ESCAPE_PATTERN, "%00", col_name).encode())
        - 1
    )
    escaped = regexp_replace(value, _FOLDER_ESCAPE_PATTERN, "%00")
    is_too_long = (octet_length(value) > max_bytes // 3) & (
        octet_length(escaped) > max_bytes
    )
    return (
        when(
            is_too_long,
            raise_error(f"{_INVALID_PARTITION_MESSAGE}{col_name}: it is too long."),
        )
        .when(
            value == _NULL_FOLDER_NAME,
            raise_error(
                f"{_INVALID_PARTITION_MESSAGE}{col_name}: it is reserved for null."
            ),
        )
        .otherwise(value)
    )


@contextmanager
def refusing_unfit_values() -> Iterator[None]:
    """Re-raise job failures caused by :func:`validate_partition_value` as ``LoadRefused``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(
            rf"{_INVALID_PARTITION_MESSAGE}.*?: it is [a-z ]+", str(error)
        ):
            raise LoadRefused(match[0]) from error
        raise


def _value_predicate_sql(field: StructField, values: Sequence[str | None]) -> str:
    name = quote_identifier(field.name)
    data_type = field.dataType.simpleString()
    predicates = [f"{name} IS NULL"] if None in values else []
    if literals := [
        f"CAST({sql_literal(value)} AS {data_type})"
        for value in values
        if value is not None
    ]:
        predicates.append(f"{name} IS NOT NULL AND {name} IN ({', '.join(literals)})")
    return f"({' OR '.join(predicates)})"
