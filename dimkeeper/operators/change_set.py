"""Row-level comparison of a batch with a stored Type 2 history, for previewing a load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, date_sub, first, lit, struct, when

from dimkeeper.dimension import END_DATE_COL, Dimension
from dimkeeper.functions.columns import columns, comparable_struct
from dimkeeper.functions.validity import is_open
from dimkeeper.operators.keyed import lookup, anti_join
from dimkeeper.operators.projections import (
    SOURCE_PREFIX,
    add_digests,
    add_validity_columns,
    align_to_target,
    cast_like,
    prefix_columns,
    strip_column_prefix,
)

# The action a load applies to each row of the change set.
ACTION = "action"
INSERT = "INSERT"
UPSERT = "UPSERT"
NOACTION = "NOACTION"

_MATCHED = "__met"
_CHANGED = "__changed"


class ChangeSet:
    """Every target row joined to its matching batch row, plus the unmatched batch rows.

    ``batch`` has one row per key and is matched against open rows only. Its columns get the source
    prefix. The carried, inserted, new and expired rows together form the history after the load,
    and each requires one join.

    The full outer join is implemented as a left join and an anti join, since only those support
    splitting skewed partitions.
    """

    def __init__(
        self, target: DataFrame, batch: DataFrame, dimension: Dimension
    ) -> None:
        self._stored = target
        self._dimension = dimension
        self._columns = columns([*target.columns, *prefix_columns(batch).columns])
        open_rows = target.filter(is_open())
        self._closed = target.filter(~is_open().eqNullSafe(True))
        self._paired = _join_open_rows(open_rows, batch, dimension)
        self._unpaired = anti_join(batch, open_rows, dimension.keys)

    def matched(self) -> DataFrame:
        """Return the joined target and source rows, with nulls for an unmatched side."""
        return self._all_rows().select(*self._columns)

    def classified(self) -> DataFrame:
        """Return the joined target and source rows with their ``action``."""
        return self._all_rows().select(*self._columns, col("__action").alias(ACTION))

    def carried_rows(self) -> DataFrame:
        """Return unchanged target rows: identical in the batch, absent from it, or already closed."""
        return self._stored_side(~col(_CHANGED)).union(self._closed)

    def inserted_rows(self, load_date: date | Column) -> DataFrame:
        """Return the new versions for keys without an open row."""
        return self._opened(self._unpaired, load_date)

    def new_versions(self, load_date: date | Column) -> DataFrame:
        """Return one replacement version per matched key, unless any of its open rows is unchanged."""
        source = struct(
            *columns(SOURCE_PREFIX + name for name in self._dimension.columns)
        )
        per_key = (
            self._paired.filter(_MATCHED)
            .groupBy(*columns(self._dimension.keys))
            .agg(
                bool_and(_CHANGED).alias(_CHANGED),
                first(when(col(_CHANGED), source), ignorenulls=True).alias("__source"),
            )
        )
        return self._opened(
            strip_column_prefix(per_key.filter(_CHANGED).select("__source.*")),
            load_date,
        )

    def expired_versions(self, load_date: date | Column) -> DataFrame:
        """Return the superseded rows, closed on the day before ``load_date``."""
        flag = self._dimension.flag
        expiry_values = {
            END_DATE_COL: date_sub(lit(load_date), 1),
            flag.name: lit(flag.closed),
        }
        return cast_like(
            self._stored_side(col(_CHANGED)).withColumns(expiry_values),
            self._stored.schema,
        )

    def _all_rows(self) -> DataFrame:
        open_rows = self._paired.withColumn(
            "__action", when(col(_CHANGED), UPSERT).otherwise(NOACTION)
        )
        closed_rows = self._closed.withColumn("__action", lit(NOACTION))
        inserts = prefix_columns(self._unpaired).withColumn("__action", lit(INSERT))
        target_rows = open_rows.unionByName(closed_rows, allowMissingColumns=True)
        return target_rows.unionByName(inserts, allowMissingColumns=True)

    def _stored_side(self, condition: Column) -> DataFrame:
        return self._paired.filter(condition).select(*columns(self._stored.columns))

    def _opened(self, batch_rows: DataFrame, load_date: date | Column) -> DataFrame:
        hashed = add_digests(
            batch_rows.select(*columns(self._dimension.columns)), self._dimension
        )
        open_versions = add_validity_columns(hashed, load_date, self._dimension.flag)
        return align_to_target(open_versions, self._stored.schema)


def _join_open_rows(
    open_rows: DataFrame, batch: DataFrame, dimension: Dimension
) -> DataFrame:
    """Left join open rows to the batch, comparing payloads after the join so each is shuffled once."""
    source = prefix_columns(batch)
    source_keys = columns(SOURCE_PREFIX + name for name in dimension.keys)
    keyed_source = source.select(*source_keys, lit(True), "*").toDF(
        *dimension.keys, _MATCHED, *source.columns
    )
    source_payload = comparable_struct(
        source, [SOURCE_PREFIX + name for name in dimension.payload]
    )
    is_changed = col(_MATCHED).isNotNull() & (
        comparable_struct(open_rows, dimension.payload) != source_payload
    )
    return lookup(open_rows, keyed_source, dimension.keys).withColumn(
        _CHANGED, is_changed
    )
