"""Helpers for quoting and comparing columns with arbitrary names and types."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as an SQL identifier so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    return col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[str]:
    """Quote column names for use in ``select``, ``groupBy`` and ``struct``."""
    return [quote_identifier(name) for name in names]


def with_temp_columns(
    df: DataFrame, names: Iterable[str], prefix: str
) -> tuple[DataFrame, list[str]]:
    """Copy columns to temporary names that cannot collide with operator output.

    Return the extended DataFrame and the temporary names.
    """
    temp_cols = {
        f"__{prefix}_{index}": quoted_col(name) for index, name in enumerate(names)
    }
    return df.withColumns(temp_cols), list(temp_cols)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return when(
        text.rlike("[A-Z]"), translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(text)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to arrays of entries sorted by key so Spark can compare them."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return sort_array(map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    fields = [
        to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type.fields
    ]
    return when(value.isNotNull(), struct(*fields))


def comparable_struct(df: DataFrame, names: Iterable[str]) -> Column:
    """Pack the named columns into a non-null struct for comparison.

    These structs compare field by field, with null-safe equality at every nesting level.
    Unlike a digest, this distinguishes ``("a_", "b")`` from ``("a", "_b")`` and null from "null".
    """
    fields = [
        to_comparable(quoted_col(name), df.schema[name].dataType).alias(name)
        for name in names
    ]
    return struct(*fields or [lit(True).alias("empty")])


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type.fields)
    return isinstance(data_type, MapType)
