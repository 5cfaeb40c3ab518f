"""Exact data quality checks on source batches before they are loaded.

Rows are first counted per distinct value, which Spark pre-aggregates before the shuffle. Per-batch
metrics are then derived from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    grouping,
    length,
    when,
)

from dimkeeper.dimension import Dimension
from dimkeeper.functions.columns import (
    quoted_col,
    columns,
    quote_identifier,
    comparable_struct,
)


def find_duplicate_keys(
    df: DataFrame, dimension: Dimension, batch_col: str, sequence_col: str
) -> DataFrame:
    """Find keys with multiple rows in a batch. One distinct payload indicates exact duplicates.

    ``kept_<sequence_col>`` identifies the row that a load would keep after deduplication.
    """
    group_cols = columns([batch_col, *dimension.keys])
    return (
        df.groupBy(*group_cols, comparable_struct(df, dimension.payload))
        .agg(
            count("*").alias("__rows"),
            F.max(quote_identifier(sequence_col)).alias("__last"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("__rows").alias("row_count"),
            count("*").alias("payloads"),
            F.max("__last").alias(f"kept_{sequence_col}"),
        )
        .filter(col("row_count") > 1)
    )


def profile_columns(
    df: DataFrame, col_names: Sequence[str], batch_col: str
) -> DataFrame:
    """Profile each column per batch.

    Reports null, empty, space-padded and distinct value counts, the maximum length, and the count of
    the most frequent non-null value.
    """
    unpivoted_df = df.unpivot(
        quote_identifier(batch_col),
        [quoted_col(n).cast("string").alias(n) for n in col_names],
        "column_name",
        "__value",
    )
    counts_df = unpivoted_df.groupBy(
        quote_identifier(batch_col), "column_name", "__value"
    ).agg(count("*").alias("__rows"))
    value = col("__value")
    return counts_df.groupBy(quote_identifier(batch_col), "column_name").agg(
        F.sum("__rows").alias("row_count"),
        F.sum(_row_count_if(value.isNull())).alias("nulls"),
        F.sum(_row_count_if(value == "")).alias("empties"),
        F.sum(_row_count_if(value.startswith(" ") | value.endswith(" "))).alias(
            "padded"
        ),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        F.max(_row_count_if(value.isNotNull())).alias("top_count"),
    )


def check_candidate_keys(
    df: DataFrame, col_names: Sequence[str], batch_col: str
) -> DataFrame:
    """Check whether each non-empty subset of ``col_names`` is a unique key within each batch."""
    subsets = [
        s
        for size in range(1, len(col_names) + 1)
        for s in combinations(col_names, size)
    ]
    grouping_flags = {name: grouping(quoted_col(name)) == 0 for name in col_names}
    key_label = concat_ws(
        ",", *[when(is_grouped, name) for name, is_grouped in grouping_flags.items()]
    )
    null_flags = array(
        *[
            is_grouped & quoted_col(name).isNull()
            for name, is_grouped in grouping_flags.items()
        ]
    )
    counts_df = df.groupingSets(
        [columns([batch_col, *subset]) for subset in subsets],
        *columns([batch_col, *col_names]),
    ).agg(
        key_label.alias("key_columns"),
        array_contains(null_flags, True).alias("__has_null"),
        count("*").alias("__rows"),
    )
    return (
        counts_df.groupBy(quote_identifier(batch_col), "key_columns")
        .agg(
            F.sum("__rows").alias("row_count"),
            count("*").alias("distinct_keys"),
            F.sum(_row_count_if(col("__has_null"))).alias("null_rows"),
        )
        .withColumn("is_unique", col("distinct_keys") == col("row_count"))
    )


def _row_count_if(condition: Column) -> Column:
    return when(condition, col("__rows")).otherwise(0)
