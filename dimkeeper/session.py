"""Spark session setup for command-line jobs, and temporary configuration overrides."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins and partitioned writes rely on adaptive query execution to split skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default codegen cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Without these, Hive-format tables only accept static partition inserts.
    "spark.hadoop.hive.exec.dynamic.partition": "true",
    "spark.hadoop.hive.exec.dynamic.partition.mode": "nonstrict",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

_setting_locks = defaultdict(threading.Lock)


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. The library itself works with any session."""
    builder = SparkSession.builder.appName("dimkeeper")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Override a session setting within a ``with`` block. A per-key lock serializes concurrent overrides."""
    with _setting_locks[key]:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)
