"""Common entry point for reading a source batch from a file or a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.sources.delimited import read_delimited
from dimkeeper.sources.tables import Table


def read_source(
    spark: SparkSession, source_type: str, name: str, **file_options: object
) -> DataFrame:
    """Read ``name`` as a delimited 'file' or a catalog 'table', depending on ``source_type``."""
    if source_type == "file":
        return read_delimited(spark, name, **file_options)
    if source_type == "table":
        return Table(spark, name).read()
    raise ValueError(f"a source is a 'file' or a 'table', not {source_type!r}")
