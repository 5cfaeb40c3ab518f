"""Source rows for a dimension load, grouped into ordered batches."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dimkeeper.dimension import Dimension
from dimkeeper.errors import LoadRefused
from dimkeeper.functions.columns import quoted_col, columns
from dimkeeper.operators.keyed import get_latest_rows
from dimkeeper.operators.projections import blank_to_null

BATCH_COL = "__batch"
LOAD_DATE_COL = "__load_date"
SEQUENCE_COL = "__sequence"

BatchId = date | int | str


@dataclass(frozen=True)
class Feed:
    """One or more batches of source rows.

    ``rows`` contains the source columns plus ``BATCH_COL`` (batches are applied in ascending order),
    ``LOAD_DATE_COL`` (the batch's effective date) and, optionally,
    ``SEQUENCE_COL`` (the highest value marks the latest row for a key within a batch).
    ``known_batches`` avoids a scan when the caller knows the batch ids, and may include empty batches.
    """

    rows: DataFrame
    known_batches: tuple[BatchId, ...] | None = None

    @classmethod
    def single(
        cls,
        df: DataFrame,
        load_date: date | None = None,
        *,
        sequence: str | None = None,
    ) -> Feed:
        """Create a single-batch feed effective on ``load_date``, which defaults to today."""
        effective_date = load_date or date.today()
        feed = cls.dated(
            df.withColumn(LOAD_DATE_COL, lit(effective_date)),
            LOAD_DATE_COL,
            sequence=sequence,
        )
        return replace(feed, known_batches=(effective_date,))

    @classmethod
    def dated(
        cls,
        df: DataFrame,
        load_date: str,
        *,
        sequence: str | None = None,
        batch: str | None = None,
    ) -> Feed:
        """Create a feed batched by the ``batch`` column, which defaults to ``load_date``."""
        metadata_mapping = {BATCH_COL: batch or load_date, LOAD_DATE_COL: load_date}
        if sequence:
            metadata_mapping[SEQUENCE_COL] = sequence
        source_cols = [
            name for name in df.columns if name not in metadata_mapping.values()
        ]
        metadata_cols = [
            quoted_col(name).alias(alias) for alias, name in metadata_mapping.items()
        ]
        return cls(df.select(*columns(source_cols), *metadata_cols))

    @property
    def source_columns(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name not in (BATCH_COL, LOAD_DATE_COL, SEQUENCE_COL)
        ]

    @property
    def is_sequenced(self) -> bool:
        return SEQUENCE_COL in self.rows.columns

    @property
    def is_single(self) -> bool:
        """Whether the feed is known to contain at most one batch."""
        return self.known_batches is not None and len(self.known_batches) <= 1

    def batches(self) -> list[BatchId]:
        """Return the batch ids, oldest first. There is one per load, regardless of row count."""
        if self.known_batches is not None:
            return sorted(self.known_batches)
        batch_ids = [row[0] for row in self.rows.select(BATCH_COL).distinct().collect()]
        if None in batch_ids:
            raise LoadRefused("some rows belong to no batch")
        return sorted(batch_ids)

    def load_dates(self) -> dict[BatchId, date | None]:
        """Map each batch id, oldest first, to its effective date, or None if the batch is empty."""
        dates_by_batch = dict(
            self.rows.groupBy(BATCH_COL).agg(F.max(LOAD_DATE_COL)).collect()
        )
        if None in dates_by_batch:
            raise LoadRefused("some rows belong to no batch")
        return {
            batch: dates_by_batch.get(batch)
            for batch in sorted({*dates_by_batch, *(self.known_batches or ())})
        }

    def only(self, batches: Iterable[BatchId]) -> Feed:
        """Filter the feed to the given batches. The predicate is pushed down to the source scan."""
        batch_ids = tuple(batches)
        return Feed(self.rows.filter(col(BATCH_COL).isin(list(batch_ids))), batch_ids)

    def earliest(self) -> Feed:
        return self.only(self.batches()[:1])

    def latest(self) -> Feed:
        return self.only(self.batches()[-1:])

    def with_rows(self, df: DataFrame) -> Feed:
        return replace(self, rows=df)

    def counted(self, dimension: Dimension) -> Feed:
        """Convert blank partition values to null and keep the latest row per key and batch.

        A feed without a sequence column is assumed to have unique keys; the loads validate this.
        """
        df = blank_to_null(self.rows, dimension.partition_by)
        if self.is_sequenced:
            df = get_latest_rows(df, [*dimension.keys, BATCH_COL], [SEQUENCE_COL])
        return self.with_rows(df)
