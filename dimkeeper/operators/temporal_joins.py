"""Temporal joins of facts and periods to the Type 2 versions effective at the time.

A key join with a date range predicate would compare every fact of a key with every version of it.
These joins scale with the size of their input and output instead. Null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    greatest,
    last,
    lead,
    least,
    lit,
    posexplode,
    reverse,
    row_number,
    sequence,
    when,
)

from dimkeeper.dimension import END_DATE_COL, OPEN_END, START_DATE_COL, Dimension
from dimkeeper.functions.columns import quoted_col, columns, quote_identifier
from dimkeeper.functions.validity import (
    has_nonempty_period,
    end_date_before,
    active_flag_value,
    is_open,
    version_precedence,
)
from dimkeeper.operators.keyed import null_safe_join, lookup, semi_join
from dimkeeper.sources.scratch import Scratch

STARTS_PER_BIN = 16


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    join_keys: Sequence[str],
    date_col: str,
) -> DataFrame:
    """Add a ``version`` struct to each fact, holding the version of its key effective on ``date_col``.

    ``join_keys`` names the key columns of ``facts``. If versions overlap, the one with the latest
    start date is used; if none matches, the struct is null. Facts are never dropped or duplicated.
    """
    return lookup(
        facts,
        find_effective_versions(facts, history, dimension, join_keys, date_col),
        [*join_keys, date_col],
    )


def find_effective_versions(
    facts: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    join_keys: Sequence[str],
    date_col: str,
) -> DataFrame:
    """Return the effective ``version`` for each distinct key and date in ``facts``.

    The fact dates are unioned into each key's timeline, which then has at most two rows per date.
    """
    fact_dates = facts.select(
        *columns(join_keys), quote_identifier(date_col)
    ).distinct()
    candidates = _candidate_versions_by_start(
        _with_join_keys(history, dimension, join_keys), join_keys
    )
    events = candidates.withColumnRenamed("__start", date_col).unionByName(
        fact_dates, allowMissingColumns=True
    )
    key_window = Window.partitionBy(*columns(join_keys)).orderBy(
        quote_identifier(date_col)
    )
    effective_versions = F.filter(
        "__in_reach", lambda version: version[END_DATE_COL] >= quoted_col(date_col)
    )
    return (
        events.withColumn(
            "__in_reach", last("__candidates", ignorenulls=True).over(key_window)
        )
        .filter(col("__candidates").isNull())
        .select(
            *columns(join_keys),
            quote_identifier(date_col),
            get(effective_versions, 0).alias("version"),
        )
    )


def current_version_join(
    facts: DataFrame, history: DataFrame, dimension: Dimension, join_keys: Sequence[str]
) -> DataFrame:
    """Add a ``current`` struct to each fact, holding the latest open version of its key."""
    open_versions_by_key = _with_join_keys(
        history.filter(is_open()), dimension, join_keys
    ).groupBy(*columns(join_keys))
    return lookup(
        facts, open_versions_by_key.agg(F.max("__version").alias("current")), join_keys
    )


def period_join(
    periods: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    join_keys: Sequence[str],
    start_col: str,
    end_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Return one row for each period and each distinct ``version`` of its key that overlaps it.

    ``valid_from`` and ``valid_to`` are the inclusive bounds of the overlap. A null in ``end_col``
    means the period is open-ended.

    For keys with many periods, the timeline is split into bins of ``STARTS_PER_BIN`` start dates and
    joined per bin. This spreads hot keys across tasks and avoids comparing periods and versions
    that are far apart. Each pair is emitted only in the bin where its overlap starts.
    """
    versions = _with_join_keys(
        history.filter(has_nonempty_period()), dimension, join_keys
    ).distinct()
    period_bounds = {
        "__from": quoted_col(start_col),
        "__to": coalesce(quoted_col(end_col), lit(OPEN_END)),
    }
    valid_periods = scratch.keep(
        periods.dropna(subset=columns(join_keys))
        .withColumns(period_bounds)
        .filter(col("__from") <= col("__to"))
    )
    hot_keys = valid_periods.groupBy(*columns(join_keys)).agg(
        count("*").alias("__periods")
    )
    hot_keys = hot_keys.filter(col("__periods") > STARTS_PER_BIN)
    boundaries = scratch.keep(
        _compute_bin_boundaries(semi_join(versions, hot_keys, join_keys), join_keys)
    )

    version_start = f"__version.{START_DATE_COL}"
    version_end = f"__version.{END_DATE_COL}"
    pairs = null_safe_join(
        _explode_into_bins(
            valid_periods, boundaries, join_keys, "__from", "__to", "__period_opens"
        ),
        _explode_into_bins(
            versions,
            boundaries,
            join_keys,
            version_start,
            version_end,
            "__version_opens",
        ),
        [*join_keys, "__bin"],
        "inner",
    )
    return (
        pairs.filter(col("__period_opens") | col("__version_opens"))
        .select(
            *columns(periods.columns),
            col("__version").alias("version"),
            greatest("__from", version_start).alias("valid_from"),
            least("__to", version_end).alias("valid_to"),
        )
        .filter(col("valid_from") <= col("valid_to"))
    )


def inferred_members(
    facts: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    join_keys: Sequence[str],
    date_col: str,
) -> DataFrame:
    """Return a placeholder period for each key with early-arriving facts.

    A fact is early if it predates its key's first version, or the key has no version. The period
    runs from the earliest such fact up to that version. The ``facts`` column counts these facts.
    """
    renamed_keys = [
        quoted_col(name).alias(key)
        for name, key in zip(join_keys, dimension.keys, strict=True)
    ]
    keys = columns(dimension.keys)
    daily_counts = (
        facts.select(*renamed_keys, quoted_col(date_col).alias("__day"))
        .dropna()
        .groupBy(*keys, "__day")
        .agg(count("*").alias("facts"))
    )
    first_start_dates = history.groupBy(*keys).agg(
        F.min(START_DATE_COL).alias("__first")
    )
    placeholders = (
        lookup(daily_counts, first_start_dates, dimension.keys)
        .filter(col("__first").isNull() | (col("__day") < col("__first")))
        .groupBy(*keys, end_date_before(col("__first")).alias(END_DATE_COL))
        .agg(F.min("__day").alias(START_DATE_COL), F.sum("facts").alias("facts"))
    )
    flag = active_flag_value(dimension.flag).alias(dimension.flag.name)
    return placeholders.select(*keys, START_DATE_COL, END_DATE_COL, flag, "facts")


def _with_join_keys(
    history: DataFrame, dimension: Dimension, join_keys: Sequence[str]
) -> DataFrame:
    """Return each version as a ``__version`` struct, with the dimension keys renamed to ``join_keys``."""
    keys = [
        quoted_col(key).alias(name)
        for key, name in zip(dimension.keys, join_keys, strict=True)
    ]
    return history.select(
        *keys, version_precedence(dimension).alias("__version")
    ).dropna()


def _candidate_versions_by_start(
    versions: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """List, per key and start date, the versions that can be effective until the next start date.

    Candidates are in precedence order: the version starting on that date, then each earlier version
    that ends after all higher-precedence ones. A valid history has no such earlier versions, and a
    corrupt one has at most one per date.
    """

    def append_if_ends_later(acc: Column, version: Column) -> Column:
        ends_later = version[END_DATE_COL] > element_at(acc, -1)[END_DATE_COL]
        return when(ends_later, array_append(acc, version)).otherwise(acc)

    end_date = col(f"__version.{END_DATE_COL}")
    key_window = Window.partitionBy(*columns(join_keys)).orderBy("__start")
    enclosing = collect_list(when(end_date > col("__next_end"), col("__version")))
    candidates = aggregate(
        reverse("__enclosing"), array("__version"), append_if_ends_later
    )
    return (
        versions.filter(col(f"__version.{START_DATE_COL}") <= end_date)
        .groupBy(
            *columns(join_keys), col(f"__version.{START_DATE_COL}").alias("__start")
        )
        .agg(F.max("__version").alias("__version"))
        .withColumn("__next_end", lead(end_date).over(key_window))
        .withColumn("__enclosing", enclosing.over(key_window))
        .select(*columns(join_keys), "__start", candidates.alias("__candidates"))
    )


def _compute_bin_boundaries(versions: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    start_dates = versions.select(
        *columns(join_keys), col(f"__version.{START_DATE_COL}").alias("__start")
    ).distinct()
    rank = row_number().over(Window.partitionBy(*columns(join_keys)).orderBy("__start"))
    return (
        start_dates.withColumn("__is_border", rank % STARTS_PER_BIN == 0)
        .filter("__is_border")
        .groupBy(*columns(join_keys))
        .agg(collect_list("__start").alias("__borders"))
    )


def _explode_into_bins(
    rows: DataFrame,
    boundaries: DataFrame,
    join_keys: Sequence[str],
    start_col: str,
    end_col: str,
    is_first_bin_col: str,
) -> DataFrame:
    """Replicate each row for every bin its date range overlaps; ``is_first_bin_col`` flags the first."""

    def get_bin_index(date_col: str) -> Column:
        preceding_boundaries = F.filter(
            "__borders", lambda boundary: boundary <= col(date_col)
        )
        return coalesce(array_size(preceding_boundaries), lit(0))

    bins = posexplode(sequence(get_bin_index(start_col), get_bin_index(end_col))).alias(
        "__copy", "__bin"
    )
    binned = lookup(rows, boundaries, join_keys).select(*columns(rows.columns), bins)
    return binned.withColumn(is_first_bin_col, col("__copy") == 0).drop("__copy")
