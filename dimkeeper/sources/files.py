"""File utilities for any Hadoop-compatible file system (HDFS, object store, local disk)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

_READ_BYTES = 4096


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    path_class, hadoop_conf, _ = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories matching a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_readable_files(spark: SparkSession, path: str) -> list[str]:
    """List the URIs of files at or under ``path``, excluding empty and hidden files, which Spark skips."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)

    def walk(status) -> Iterator[str]:
        entry_path = status.getPath()
        if status.isDirectory():
            for child in fs.listStatus(entry_path):
                if not _is_hidden(child.getPath().getName()):
                    yield from walk(child)
        elif status.getLen() and not _is_hidden(entry_path.getName()):
            yield entry_path.toUri().toString()

    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return sorted(walk(fs.getFileStatus(hadoop_path)))


def get_file_version(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return a file's full path and modification time, which together distinguish it from a later delivery."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    status = fs.getFileStatus(hadoop_path)
    return status.getPath().toString(), status.getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, target_path = resolve_hadoop_path(spark, destination)
    if fs.exists(target_path):
        raise FileExistsError(destination)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {destination}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_chunks(spark: SparkSession, path: str) -> Iterator[bytes]:
    """Yield a file's contents in chunks that double in size, decompressing if needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    codec = _get_hadoop_handles(spark.sparkContext)[2].getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as raw_stream:
        stream, chunk_size = (
            codec.createInputStream(raw_stream) if codec else raw_stream
        ), _READ_BYTES
        while chunk := stream.readNBytes(chunk_size):
            yield bytes(chunk)
            chunk_size *= 2


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or name.startswith("_") and "=" not in name


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return the ``Path`` class, configuration and codec factory, cached because per-file lookups are slow."""
    hadoop = context._jvm.org.apache.hadoop
    hadoop_conf = context._jsc.hadoopConfiguration()
    return (
        hadoop.fs.Path,
        hadoop_conf,
        hadoop.io.compress.CompressionCodecFactory(hadoop_conf),
    )
