"""Hash-partition a table by key, so that a few keys can be updated without a full rewrite.

Parquet can only be overwritten a partition at a time. With ``key_bucket`` as the innermost partition
column, updating ``n`` keys reads at most ``n`` buckets and rewrites only the partitions that
contain those keys, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from dimkeeper.functions.columns import quoted_col
from dimkeeper.sources.tables import Table

KEY_BUCKET = "key_bucket"
ROWS_PER_BUCKET = 5_000_000
# Each bucket adds a catalog partition for every combination of the other partition columns.
MAX_BUCKETS = 4096

_BUCKET_COUNT_PROPERTY = "key_buckets"


def choose_bucket_count(row_count: int) -> int:
    """Return a suitable bucket count for a table of roughly ``row_count`` rows."""
    return min(row_count // ROWS_PER_BUCKET + 1, MAX_BUCKETS)


@dataclass(frozen=True)
class KeyBuckets:
    """Hash partitioning of ``keys`` into ``count`` buckets. Without a count, no bucket column is added."""

    keys: Sequence[str]
    count: int | None

    @classmethod
    def of(cls, table: Table, keys: Sequence[str]) -> KeyBuckets:
        """Return the bucketing that an existing table was created with."""
        return cls(
            keys,
            (
                table.note(_BUCKET_COUNT_PROPERTY)
                if KEY_BUCKET in table.partition_by
                else None
            ),
        )

    def create(
        self,
        table: Table,
        template_df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, object] | None = None,
    ) -> Table:
        """Create the table from the schema of ``template_df`` with this bucketing, if it does not exist."""
        partition_cols = [*partition_by, KEY_BUCKET] if self.count else partition_by
        return table.create(
            self.assign(template_df).schema,
            partition_cols,
            notes={**(notes or {}), _BUCKET_COUNT_PROPERTY: self.count},
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the bucket column to ``df``. Keys are hashed as strings, so their exact type does not matter."""
        if not self.count:
            return df
        key_hash = F.hash(*[quoted_col(name).cast("string") for name in self.keys])
        return df.withColumn(KEY_BUCKET, pmod(key_hash, lit(self.count)))

    def read(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the table, pruned to the buckets that can contain the keys in ``keys_df``."""
        if self.count in (None, 1):
            return table.read()
        bucket_ids = [
            row[0]
            for row in self.assign(keys_df).select(KEY_BUCKET).distinct().collect()
        ]
        return table.read().filter(col(KEY_BUCKET).isin(bucket_ids))
