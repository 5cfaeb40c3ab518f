"""Query and transform a stored Type 2 history.

A history may be inconsistent, and one key may have any number of rows. Rows are therefore aggregated
to one per key and date before windowing, which bounds each window partition by the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
)

from dimkeeper.dimension import (
    END_DATE_COL,
    KEY_HASH_COL,
    OPEN_END,
    RECORD_HASH_COL,
    START_DATE_COL,
    Dimension,
)
from dimkeeper.functions.columns import quoted_col, columns, quote_identifier
from dimkeeper.functions.digests import digest
from dimkeeper.functions.validity import (
    is_valid_on,
    has_nonempty_period,
    end_date_before,
    active_flag_value,
    version_precedence,
)
from dimkeeper.operators.keyed import null_safe_join, get_latest_rows, lookup
from dimkeeper.operators.numbering import ROW_NUMBER, PREVIOUS, number_rows
from dimkeeper.sources.scratch import Scratch


def snapshot(history: DataFrame, dimension: Dimension, as_of_date: date) -> DataFrame:
    """Return the version of each key valid on ``as_of_date``, taking the latest if several overlap."""
    valid_rows = history.filter(is_valid_on(as_of_date)).select(
        *columns(dimension.columns), START_DATE_COL, END_DATE_COL
    )
    return get_latest_rows(
        valid_rows, dimension.keys, [START_DATE_COL, END_DATE_COL, *dimension.payload]
    )


def diff(
    history: DataFrame, dimension: Dimension, old_date: date, new_date: date
) -> DataFrame:
    """Return keys 'added', 'removed' or 'changed' between two dates, with their old and new payloads."""
    states = (
        history.filter(is_valid_on(old_date) | is_valid_on(new_date))
        .groupBy(*columns(dimension.keys))
        .agg(
            F.max(when(is_valid_on(old_date), version_precedence(dimension))).alias(
                "__old"
            ),
            F.max(when(is_valid_on(new_date), version_precedence(dimension))).alias(
                "__new"
            ),
        )
    )
    old_payload, new_payload = (
        [col(f"__{side}")[name].alias(f"{side}_{name}") for name in dimension.payload]
        for side in ("old", "new")
    )
    change_type = (
        when(col("__old").isNull(), "added")
        .when(col("__new").isNull(), "removed")
        .when(struct(*old_payload) != struct(*new_payload), "changed")
    )
    changes = states.select(
        *columns(dimension.keys),
        change_type.alias("change"),
        *old_payload,
        *new_payload,
    )
    return changes.filter(col("change").isNotNull())


def column_change_log(
    history: DataFrame, dimension: Dimension, scratch: Scratch
) -> DataFrame:
    """Return one row per distinct version and column that differs from the key's previous version."""
    versions = history.select(
        *columns(dimension.columns), START_DATE_COL, END_DATE_COL
    ).distinct()
    numbered = number_rows(
        versions,
        dimension.keys,
        [START_DATE_COL, END_DATE_COL, *dimension.payload],
        scratch,
    )
    column_diffs = [
        struct(
            lit(name).alias("column_name"),
            col(PREVIOUS)[name].cast("string").alias("old_value"),
            quoted_col(name).cast("string").alias("new_value"),
            col(PREVIOUS)[name].eqNullSafe(quoted_col(name)).alias("__same"),
        )
        for name in dimension.payload
    ]
    return (
        numbered.filter(col(ROW_NUMBER) > 1)
        .select(
            *columns(dimension.keys),
            col(ROW_NUMBER).cast("int").alias("version_no"),
            col(START_DATE_COL).alias("changed_on"),
            inline(array(*column_diffs)),
        )
        .filter(~col("__same"))
        .drop("__same")
    )


def merge_periods(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent periods per group, counting their input rows in ``merged_rows``."""
    by_start = (
        df.filter(has_nonempty_period())
        .groupBy(*columns(group_cols), START_DATE_COL)
        .agg(F.max(END_DATE_COL).alias(END_DATE_COL), count("*").alias("merged_rows"))
    )
    group_window = Window.partitionBy(*columns(group_cols)).orderBy(START_DATE_COL)
    max_previous_end = F.max(END_DATE_COL).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_start.withColumn(
            "__after_gap", datediff(START_DATE_COL, max_previous_end) > 1
        )
        .withColumn("__stretch", count_if("__after_gap").over(group_window))
        .groupBy(*columns(group_cols), "__stretch")
        .agg(
            F.min(START_DATE_COL).alias(START_DATE_COL),
            F.max(END_DATE_COL).alias(END_DATE_COL),
            F.sum("merged_rows").alias("merged_rows"),
        )
        .drop("__stretch")
    )


def compact(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge adjacent or overlapping versions with equal values, preserving what is valid on each date."""
    flag = active_flag_value(dimension.flag).alias(dimension.flag.name)
    merged = merge_periods(history, dimension.columns)
    return merged.select(
        *columns(dimension.columns), START_DATE_COL, END_DATE_COL, flag, "merged_rows"
    )


def daily_population(
    history: DataFrame,
    dimension: Dimension,
    group_cols: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count the distinct keys (``members``) valid on each date (``as_of``), per group.

    Versions are never exploded to daily rows. Each merged period emits +1 on its start date and -1
    the day after its end date, and only the running totals of those events are exploded by date.
    """
    clipped = history.withColumns(
        {
            START_DATE_COL: greatest(START_DATE_COL, lit(start_date)),
            END_DATE_COL: least(END_DATE_COL, lit(end_date)),
        }
    )
    daily_deltas = (
        merge_periods(clipped, list(dict.fromkeys([*dimension.keys, *group_cols])))
        .select(*columns(group_cols), inline(coverage_events()))
        .groupBy(*columns(group_cols), "__day")
        .agg(F.sum("__step").alias("__step"))
    )
    group_window = Window.partitionBy(*columns(group_cols)).orderBy("__day")
    running_totals = daily_deltas.withColumns(
        {
            "members": F.sum("__step").over(group_window),
            "__until": lead("__day").over(group_window),
        }
    )
    dates = sequence("__day", date_sub("__until", 1))
    return running_totals.filter(col("members") > 0).select(
        explode(dates).alias("as_of"), *columns(group_cols), "members"
    )


def coverage_events() -> Column:
    """Encode a period as two ``(__day, __step)`` events whose running sum is 1 on the days it covers."""
    return array(
        struct(col(START_DATE_COL).alias("__day"), lit(1).alias("__step")),
        struct(date_add(END_DATE_COL, 1).alias("__day"), lit(-1).alias("__step")),
    )


def repair(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Rebuild a contiguous history per key: one row per start date, ending the day before the next.

    The last version is open even if it was stored closed, since loads never close a key permanently.
    """
    key_window = Window.partitionBy(*columns(dimension.keys)).orderBy(START_DATE_COL)
    deduplicated = get_latest_rows(
        history, [*dimension.keys, START_DATE_COL], _repair_order(history, dimension)
    )
    return deduplicated.withColumn(
        END_DATE_COL, end_date_before(lead(START_DATE_COL).over(key_window))
    ).withColumn(dimension.flag.name, active_flag_value(dimension.flag))


def find_rows_changed_by_repair(
    history: DataFrame, dimension: Dimension, scratch: Scratch
) -> DataFrame:
    """Return the rows that :func:`repair` would drop or alter.

    ``fate`` is 'dropped' or 'altered', and ``copies`` is the number of identical rows affected.
    Invalid versions are detected from keys, dates and flags alone, so only their rows have to be
    shuffled with all columns.
    """
    version_keys = [*dimension.keys, START_DATE_COL]
    flag = dimension.flag
    key_window = Window.partitionBy(*columns(dimension.keys)).orderBy(START_DATE_COL)
    expected_flag = (
        active_flag_value(flag)
        .cast(history.schema[flag.name].dataType)
        .alias(flag.name)
    )
    invalid_versions = scratch.keep(
        history.groupBy(*columns(version_keys))
        .agg(
            count("*").alias("__rows"),
            F.max(END_DATE_COL).alias("__end"),
            F.max(quote_identifier(flag.name)).alias("__flag"),
        )
        .withColumn(
            END_DATE_COL, end_date_before(lead(START_DATE_COL).over(key_window))
        )
        .withColumn("__repaired", struct(END_DATE_COL, expected_flag))
        .filter((col("__rows") > 1) | (struct("__end", "__flag") != col("__repaired")))
        .select(*columns(version_keys), "__repaired")
    )
    precedence = struct(*columns(_repair_order(history, dimension)))
    original_rows = scratch.keep(
        null_safe_join(history, invalid_versions, version_keys, "inner")
        .groupBy(*columns(history.columns), "__repaired")
        .agg(count("*").alias("__copies"))
    )
    retained_versions = original_rows.groupBy(*columns(version_keys)).agg(
        F.max(precedence).alias("__kept")
    )
    is_retained = precedence == col("__kept")
    is_altered = is_retained & (
        struct(END_DATE_COL, quote_identifier(flag.name)) != col("__repaired")
    )
    outcome_counts = map_from_arrays(
        lit(["dropped", "altered"]),
        array(col("__copies") - is_retained.cast("long"), is_altered.cast("long")),
    )
    return (
        lookup(original_rows, retained_versions, version_keys)
        .select(
            *columns(history.columns), explode(outcome_counts).alias("fate", "copies")
        )
        .filter(col("copies") > 0)
    )


def roll_back(history: DataFrame, dimension: Dimension, as_of_date: date) -> DataFrame:
    """Roll back to the end of ``as_of_date``, dropping later rows and reopening rows closed since."""
    flag = dimension.flag
    should_reopen = col(END_DATE_COL) >= lit(as_of_date)
    open_flag = lit(flag.open).cast(history.schema[flag.name].dataType)
    return history.filter(col(START_DATE_COL) <= lit(as_of_date)).withColumns(
        {
            END_DATE_COL: when(should_reopen, lit(OPEN_END)).otherwise(
                col(END_DATE_COL)
            ),
            flag.name: when(should_reopen, open_flag).otherwise(quoted_col(flag.name)),
        }
    )


def rehash(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Recompute the digests, flagging those that changed in ``key_stale`` and ``record_stale``."""
    key_hash = digest(df, dimension.keys)
    record_hash = digest(df, dimension.payload)
    return df.withColumns(
        {
            KEY_HASH_COL: key_hash,
            RECORD_HASH_COL: record_hash,
            "key_stale": ~key_hash.eqNullSafe(col(KEY_HASH_COL)),
            "record_stale": ~record_hash.eqNullSafe(col(RECORD_HASH_COL)),
        }
    )


def erase(
    df: DataFrame, dimension: Dimension, column_names: Sequence[str], condition: Column
) -> DataFrame:
    """Null the given columns on matching rows and recompute the digest, which could leak their values."""
    is_unaffected = ~condition.eqNullSafe(True)
    erased = df.withColumns(
        {name: when(is_unaffected, quoted_col(name)) for name in column_names}
    )
    if RECORD_HASH_COL not in df.columns:
        return erased
    record_hash = when(is_unaffected, col(RECORD_HASH_COL)).otherwise(
        digest(df, dimension.payload)
    )
    return erased.withColumn(RECORD_HASH_COL, record_hash)


def _repair_order(history: DataFrame, dimension: Dimension) -> list[str]:
    """Return the sort columns for rows sharing a key and start date: end date, payload, then tiebreakers."""
    order_cols = [END_DATE_COL, *dimension.payload]
    return order_cols + [
        n
        for n in history.columns
        if n not in (*order_cols, *dimension.keys, START_DATE_COL)
    ]
