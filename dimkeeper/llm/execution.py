"""Utilities for running NumPy functions in Spark tasks on size-bounded slices of each partition."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dimkeeper.functions.columns import quoted_col
from dimkeeper.llm.arrays import counts_to_offsets, run_offsets
from dimkeeper.sources import files
from dimkeeper.sources.scratch import Scratch

# Intermediate arrays are tens of times larger than the input text; this size keeps them in CPU cache.
SLICE_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 64 << 20
# Each task holds several off-heap copies of an Arrow batch, and Spark allows 64 MB batches by default.
BATCH_BYTES = 8 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

type Columns = Mapping[str, np.ndarray | pa.Array | list]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def valid_utf8_col(name: str) -> Column:
    """Cast the named column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(quoted_col(name).cast("string"))


def with_arrow_columns(
    rows: DataFrame,
    func: Callable[..., Columns],
    input_cols: Sequence[Column | str],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``rows`` by applying ``func`` to Arrow arrays of ``input_cols``.

    ``func`` is broadcast, so any model bound to it is sent to each worker once and must be bounded
    in size. All other columns stay in the JVM.
    """
    spark = rows.sparkSession
    _configure_session(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_arrays(
                batch if isinstance(batch, tuple) else [batch], slice_bytes
            ):
                outputs = broadcast_func.value(*chunk)
                output_arrays = [
                    _to_arrow_array(outputs[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(output_arrays, fields=fields)
            _release_memory()

    # Mark the UDF nondeterministic so that filtering on an output column does not evaluate it again.
    result = arrow_udf(compute, result_type).asNondeterministic()(*input_cols)
    temp_col = _unique_column_name(rows)
    output_cols = {name: col(temp_col)[name] for name in result_type.names}
    return rows.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)


def aggregate_to_array(
    rows: DataFrame, accumulate: Callable[..., None], shape: tuple[int, int]
) -> np.ndarray:
    """Aggregate ``rows`` into an integer array of fixed ``shape``.

    Each task calls ``accumulate(acc, *columns)`` on a local array. Spark sums the partial arrays by
    row index, so the driver collects only one array regardless of the number of tasks.
    """
    sum_cols = [f"sum_{i}" for i in range(shape[1])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, np.int64)
        for batch in batches:
            for chunk in slice_arrays(batch.columns):
                accumulate(acc, *chunk)
        row_indices = np.flatnonzero(acc.any(axis=1))
        yield pa.record_batch([row_indices, *acc[row_indices].T], ["line", *sum_cols])

    partial_df = map_batches(
        rows,
        aggregate_partition,
        ", ".join(f"{name} long" for name in ["line", *sum_cols]),
    )
    row_indices, *sums = partial_df.groupBy("line").sum(*sum_cols).toArrow().columns
    total = np.zeros(shape, np.int64)
    total[row_indices.to_numpy()] = np.column_stack(
        [values.to_numpy() for values in sums]
    )
    _release_memory()
    return total


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    _configure_session(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches of complete, sorted groups, many groups at a time.

    The keys must be numeric and non-null. The caller is responsible for bounding the group size.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*[batch[key].to_numpy() for key in keys])

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            combined = pa.concat_batches([*pending, batch])
            complete_offsets = get_group_offsets(combined)[:-1]
            pending = [combined.slice(complete_offsets[-1])]
            if complete_offsets[-1]:
                yield from func(
                    combined.slice(0, complete_offsets[-1]), complete_offsets
                )
        for batch in pending:
            yield from func(batch, get_group_offsets(batch))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_groups,
        schema,
    )


def slice_arrays(
    arrays: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split equal-length arrays at row boundaries into evenly sized slices of about ``slice_bytes``."""
    offsets = counts_to_offsets(sum(map(_estimate_row_bytes, arrays)))
    target_bytes = offsets[-1] / max(round(offsets[-1] / slice_bytes), 1)
    boundaries = run_offsets(offsets[:-1] // target_bytes).tolist()
    for start, end in zip(boundaries, boundaries[1:]):
        yield [array.slice(start, end - start) for array in arrays]


def broadcast_if_small(rows: DataFrame, row_bytes: int = 32) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough. Assumes fixed-width rows that are cheap to count."""
    return broadcast(rows) if rows.count() * row_bytes <= MAX_BROADCAST_BYTES else rows


def _unique_column_name(rows: DataFrame, name: str = "working") -> str:
    """Return a column name that is not already in ``rows``, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _release_memory() -> None:
    """Release unused Arrow memory, which a reused Python worker would otherwise hold through later stages."""
    pa.default_memory_pool().release_unused()


def _estimate_row_bytes(array: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(array.type):
        return np.full(len(array), 8)
    is_list = pa.types.is_list(array.type)
    lengths = array.value_lengths() if is_list else pc.binary_length(array)
    # Add a fixed overhead because even an empty row needs memory for its output.
    return (
        lengths.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1) + 256
    )


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless already configured, and distribute this package."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package via shared storage, once per SparkContext, in case executors do not have it."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{Scratch.for_session(spark).new_path()}.zip"
        files.write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(files.get_file_version(spark, path)[0])
    _contexts_with_package.add(spark.sparkContext)
