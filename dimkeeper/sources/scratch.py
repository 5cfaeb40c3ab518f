"""Intermediate results, materialised on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from copy import copy
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.sources import files


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dimkeeper-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


class Scratch:
    """A temporary directory under the checkpoint directory, deleted on exit when used as a context manager.

    Pass ``beside`` to place it next to that path, on the same file system, so files can be moved by rename.
    """

    def __init__(self, spark: SparkSession, beside: str | None = None) -> None:
        self.spark = spark
        prefix = (
            f"{beside.rstrip('/')}.staged"
            if beside
            else f"{shared_folder(spark)}/scratch"
        )
        self._folder = f"{prefix}-{uuid4().hex}"
        self._max_files: int | None = None

    @classmethod
    def for_session(cls, spark: SparkSession) -> Scratch:
        """Create a directory that is deleted when the application exits, for results that are read lazily."""
        scratch = cls(spark)
        fs, path = files.resolve_hadoop_path(spark, scratch._folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return scratch

    def sized_for(self, total_size: int, size_per_file: int) -> Scratch:
        """Return a handle to this directory that caps the file count by ``total_size`` to avoid small files.

        The cap still allows one file per core, and large results keep all their shuffle partitions.
        """
        scratch = copy(self)
        scratch._max_files = max(
            total_size // size_per_file, self.spark.sparkContext.defaultParallelism
        )
        return scratch

    def new_path(self) -> str:
        return f"{self._folder}/{uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet, truncating its lineage and giving Spark accurate size statistics."""
        path = self.new_path()
        (df.coalesce(self._max_files) if self._max_files else df).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        fs, path = files.resolve_hadoop_path(self.spark, self._folder)
        fs.delete(path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
