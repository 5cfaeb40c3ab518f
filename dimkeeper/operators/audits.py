"""Data quality checks for stored dimensions. Each aggregates in stages to avoid skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    grouping_id,
    inline,
    lit,
    max_by,
    trim,
    when,
)

from dimkeeper.dimension import Dimension
from dimkeeper.functions.columns import (
    quoted_col,
    columns,
    quote_identifier,
    comparable_struct,
)
from dimkeeper.functions.digests import digest, is_hash_input_ambiguous
from dimkeeper.functions.validity import has_nonempty_period, active_flag_value, is_open
from dimkeeper.operators.history import coverage_events

# A valid amount has an optional minus sign, up to 12 digits and up to 2 decimal places.
VALID_AMOUNT_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]{1,2})?\z"


def find_type1_violations(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return duplicate keys, with ``fault`` set to 'several_partitions', 'conflict' or 'copies'."""
    keys = columns(dimension.keys)
    partition_values = comparable_struct(df, dimension.partition_by).alias("__home")
    key_counts = (
        df.groupBy(*keys, partition_values, comparable_struct(df, dimension.payload))
        .agg(count("*").alias("row_count"))
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("__home").alias("partitions"),
            count("*").alias("payloads"),
        )
    )
    violation_type = (
        when(col("partitions") > 1, "several_partitions")
        .when(col("payloads") > 1, "conflict")
        .otherwise("copies")
    )
    return key_counts.filter(col("row_count") > 1).withColumn("fault", violation_type)


def find_type2_violations(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return keys without exactly one open version, or with incorrect flags, overlaps or gaps.

    Each validity period becomes a +1 and a -1 event. Their running sum per key gives the number of
    valid rows between consecutive event dates. Each row is counted once, on its start event.
    """
    keys = columns(dimension.keys)
    flag = dimension.flag
    expected_flag = active_flag_value(flag).cast(history.schema[flag.name].dataType)
    events = history.select(
        *keys,
        is_open().alias("__open"),
        (~quoted_col(flag.name).eqNullSafe(expected_flag)).alias("__wrong_flag"),
        has_nonempty_period().alias("__covers"),
        inline(coverage_events()),
    )
    is_start_event = col("__step") == 1
    daily_totals = events.groupBy(*keys, "__day").agg(
        F.sum(when(col("__covers"), col("__step"))).alias("__step"),
        count_if(is_start_event).alias("versions"),
        count_if(is_start_event & col("__open")).alias("open_versions"),
        count_if(is_start_event & col("__wrong_flag")).alias("flag_errors"),
    )

    key_window = Window.partitionBy(*keys).orderBy("__day")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    event_date = when(col("__step").isNotNull(), col("__day"))
    intervals = daily_totals.withColumns(
        {
            "__length": datediff(event_date, F.max(event_date).over(preceding_window)),
            "__depth": F.sum("__step").over(preceding_window),
        }
    )

    def count_days_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("__length"))), lit(0))

    audit = intervals.groupBy(*keys).agg(
        *[
            F.sum(name).alias(name)
            for name in ("versions", "open_versions", "flag_errors")
        ],
        count_days_where(col("__depth") > 1).alias("overlap_days"),
        count_days_where(col("__depth") == 0).alias("gap_days"),
    )
    max_error_count = greatest("flag_errors", "overlap_days", "gap_days")
    return audit.filter((col("open_versions") != 1) | (max_error_count > 0))


def find_digest_collisions(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each ``digest`` shared by multiple distinct value combinations, with their count.

    Collisions come from the hash input format, so only the few rows with ambiguous input are shuffled.
    """
    combinations = (
        df.filter(is_hash_input_ambiguous(df, column_names))
        .select(*columns(column_names))
        .distinct()
    )
    by_digest = combinations.groupBy(digest(df, column_names).alias("digest"))
    return by_digest.agg(count("*").alias("variants")).filter(col("variants") > 1)


def control_totals(
    df: DataFrame, group_cols: Sequence[str], key_col: str, amount_col: str
) -> DataFrame:
    """Roll up the row count, distinct key count and sum of a string amount over ``group_cols``.

    ``depth`` is the number of columns that a row is grouped by. The grand total, at depth 0, is
    returned even for an empty table. Amounts that are not plain numbers count as ``unusable``.
    """
    amount_text = trim(quote_identifier(amount_col))
    parsed_amount = when(
        amount_text.rlike(VALID_AMOUNT_PATTERN), amount_text.try_cast("decimal(14,2)")
    )
    measures = {
        "row_count": count("*"),
        "distinct_keys": count_distinct(quote_identifier(key_col)),
        "unusable": count_if(col("__amount").isNull()),
        "total": coalesce(F.sum("__amount"), lit(0)),
    }
    totals = (
        df.withColumn("__amount", parsed_amount)
        .rollup(*columns(group_cols))
        .agg(
            (len(group_cols) - bit_count(grouping_id())).alias("depth"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
    )
    zero_totals = df.sparkSession.range(1).select(
        *[lit(0).alias(n) for n in ("depth", *measures)]
    )
    return (
        totals.withColumn("__real", lit(True))
        .unionByName(
            zero_totals.withColumn("__real", lit(False)), allowMissingColumns=True
        )
        .groupBy("depth", *columns(group_cols))
        .agg(*[max_by(name, "__real").alias(name) for name in measures])
    )
