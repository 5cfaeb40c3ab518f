"""Narrow transformations that convert source rows to dimension rows without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, nullif, substr, when
from pyspark.sql.types import StringType, StructType

from dimkeeper.dimension import (
    ACTIVE_FLAG,
    END_DATE_COL,
    KEY_HASH_COL,
    OPEN_END,
    RECORD_HASH_COL,
    START_DATE_COL,
    Dimension,
    Flag,
)
from dimkeeper.errors import ColumnMismatchError
from dimkeeper.functions.columns import quoted_col, columns, quote_identifier
from dimkeeper.functions.digests import digest

# Distinguishes source columns from target columns in the same DataFrame.
SOURCE_PREFIX = "src_"


def add_key_digest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``primarykey``, the digest of the key columns in the order given."""
    return _add_columns(rows, {KEY_HASH_COL: digest(rows, keys)})


def add_record_digest(rows: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Add ``recordhash``, the digest of the payload columns in the order given."""
    return _add_columns(rows, {RECORD_HASH_COL: digest(rows, payload)})


def add_digests(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the key and record digests. Raises ``ColumnMismatchError`` if either column exists."""
    return add_record_digest(add_key_digest(rows, dimension.keys), dimension.payload)


def strip_derivable_digests(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Blank out digests that can be recomputed from the row. :func:`unfold_digests` restores them.

    Digests do not compress and would dominate the shuffle size of stored rows. A digest that does
    not match its row is preserved with a ``!`` prefix, and nulls stay null.
    """
    return rows.withColumns(
        {
            name: when(col(name).eqNullSafe(expected), "").otherwise(
                concat(lit("!"), name)
            )
            for name, expected in _expected_digests(rows, dimension).items()
        }
    )


def unfold_digests(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Undo :func:`strip_derivable_digests`. The key and payload must not have changed in between."""
    return rows.withColumns(
        {
            name: when(col(name) == "", expected).otherwise(substr(name, lit(2)))
            for name, expected in _expected_digests(rows, dimension).items()
        }
    )


def add_validity_columns(
    rows: DataFrame, load_date: date | Column, flag: Flag = ACTIVE_FLAG
) -> DataFrame:
    """Add the columns that mark each row as a current version effective from ``load_date``."""
    validity_cols = {
        START_DATE_COL: lit(load_date),
        END_DATE_COL: lit(OPEN_END),
        flag.name: lit(flag.open),
    }
    return _add_columns(rows, validity_cols)


def prepare_source(
    rows: DataFrame, dimension: Dimension, load_date: date | Column
) -> DataFrame:
    """Stage source rows as candidate current versions, prefixed to avoid target column collisions."""
    hashed_df = add_digests(blank_to_null(rows, dimension.partition_by), dimension)
    return prefix_columns(add_validity_columns(hashed_df, load_date, dimension.flag))


def prefix_columns(rows: DataFrame, prefix: str = SOURCE_PREFIX) -> DataFrame:
    """Prepend ``prefix`` to every column name."""
    return rows.toDF(*[prefix + name for name in rows.columns])


def strip_column_prefix(rows: DataFrame, prefix: str = SOURCE_PREFIX) -> DataFrame:
    """Remove one leading ``prefix`` from each column name that has it."""
    col_names = [name.removeprefix(prefix) for name in rows.columns]
    if len({name.lower() for name in col_names}) < len(col_names):
        raise ColumnMismatchError(
            f"removing {prefix!r} would give two columns one name: {col_names}"
        )
    return rows.toDF(*col_names)


def partition_columns_last(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Move the ``partition_by`` columns to the end, matching a partitioned table's column order."""
    data_cols = [name for name in rows.columns if name not in partition_by]
    return rows.select(*columns(data_cols), *columns(partition_by))


def align_to_target(rows: DataFrame, target_schema: StructType) -> DataFrame:
    """Reorder and cast columns to the target schema, matching them by name.

    Extra or missing columns raise ``ColumnMismatchError``, since either would silently lose data.
    """
    extra_cols = [name for name in rows.columns if name not in target_schema.names]
    missing_cols = [name for name in target_schema.names if name not in rows.columns]
    if extra_cols or missing_cols:
        raise ColumnMismatchError(
            f"extra columns {extra_cols}; missing columns {missing_cols}"
        )
    return cast_like(rows, target_schema).select(*columns(target_schema.names))


def cast_like(rows: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast columns that also appear in ``target_schema`` to their target types."""
    target_types = {field.name: field.dataType for field in target_schema.toNullable()}
    casts = {
        field.name: quoted_col(field.name).cast(target_types[field.name])
        for field in rows.schema.toNullable()
        if target_types.get(field.name, field.dataType) != field.dataType
    }
    return rows.withColumns(casts) if casts else rows


def blank_to_null(rows: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Replace empty strings with null in the named columns, ignoring any missing from ``rows``.

    Partition directories do not distinguish the two. Without this step, a row with an empty partition
    value would differ from its stored version and be detected as changed on every load.
    """
    string_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    }
    replacements = {
        name: nullif(quote_identifier(name), lit(""))
        for name in col_names
        if name in string_cols
    }
    return rows.withColumns(replacements) if replacements else rows


def _expected_digests(rows: DataFrame, dimension: Dimension) -> dict[str, Column]:
    return {
        name: digest(rows, input_cols)
        for name, input_cols in (
            (KEY_HASH_COL, dimension.keys),
            (RECORD_HASH_COL, dimension.payload),
        )
        if name not in dimension.partition_by
        and rows.schema[name].dataType == StringType()
    }


def _add_columns(rows: DataFrame, new_cols: dict[str, Column]) -> DataFrame:
    existing_names = {name.lower() for name in rows.columns}
    if collisions := [name for name in new_cols if name.lower() in existing_names]:
        raise ColumnMismatchError(f"reserved columns {collisions}")
    return rows.withColumns(new_cols)
