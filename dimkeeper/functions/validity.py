"""Validity periods of SCD Type 2 versions, in whole days with inclusive start and end dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_sub, lit, struct, when

from dimkeeper.dimension import END_DATE_COL, OPEN_END, START_DATE_COL, Dimension, Flag
from dimkeeper.functions.columns import quoted_col, columns


def is_open() -> Column:
    """Return whether a version is current. The end date is authoritative; the flag is derived from it."""
    return col(END_DATE_COL) == lit(OPEN_END)


def is_valid_on(as_of_date: date) -> Column:
    """Return whether a version was in effect on ``as_of_date``."""
    return lit(as_of_date).between(col(START_DATE_COL), col(END_DATE_COL))


def has_nonempty_period() -> Column:
    """Return false for a version superseded on its start date, which ends the day before it starts."""
    return col(START_DATE_COL) <= col(END_DATE_COL)


def end_date_before(next_start: Column) -> Column:
    """Return the day before ``next_start``, or ``OPEN_END`` if it is null (no next version)."""
    return coalesce(date_sub(next_start, 1), lit(OPEN_END))


def active_flag_value(flag: Flag) -> Column:
    """Derive the flag value from a version's end date."""
    return when(is_open(), flag.open).otherwise(flag.closed)


def version_precedence(dimension: Dimension) -> Column:
    """Return a sort key for resolving overlapping versions; the highest takes precedence."""
    return struct(START_DATE_COL, END_DATE_COL, *columns(dimension.payload))


def is_late_arriving(arrival_col: str, load_date_col: str) -> Column:
    """Return whether a row's arrival date is after its effective date."""
    return quoted_col(arrival_col).cast("date") > quoted_col(load_date_col)
