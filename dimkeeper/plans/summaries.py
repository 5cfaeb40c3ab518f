"""Maintain a table of compact per-batch key summaries used to estimate feed growth."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeeper.functions.columns import quoted_col, quote_identifier
from dimkeeper.operators.estimates import build_key_summaries
from dimkeeper.sources.publish import Change, finish_pending, publish
from dimkeeper.sources.tables import Table


def summarize_new_batches(
    summary_table: Table, df: DataFrame, key_col: str, batch_col: str
) -> None:
    """Append a summary for each new batch. Batches already summarized are filtered out of the scan of ``df``."""
    finish_pending(
        summary_table.create(build_key_summaries(df, key_col, batch_col).schema)
    )
    summarized_batches = [
        row[0]
        for row in summary_table.read().select(quote_identifier(batch_col)).collect()
    ]
    publish(
        Change(
            summary_table,
            build_key_summaries(
                df.filter(~quoted_col(batch_col).isin(summarized_batches)),
                key_col,
                batch_col,
            ),
        )
    )
