"""Store a corpus as one stream of token ids in patched frame-of-reference (PFOR) segments.

The output directory holds two datasets. Each record in ``segments`` contains the packed token ids of
a few hundred consecutive documents, along with those documents' ids and lengths. Records are stored
in order in uncompressed Parquet files, so that Spark can commit them on any file system, a retried
task leaves no partial output, and a reader needs only Arrow and ``pfor.unpack``. ``shards`` is written
last and records each write task's start offset in the stream, so no task needs it while writing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from tokenizers import Tokenizer

from dimkeeper.functions.columns import quoted_col
from dimkeeper.llm import pfor
from dimkeeper.llm.arrays import (
    from_binaries,
    from_lists,
    counts_to_offsets,
    to_binaries,
    to_lists,
)
from dimkeeper.llm.execution import (
    broadcast_if_small,
    map_batches,
    slice_arrays,
    valid_utf8_col,
)
from dimkeeper.llm.fragments import FragmentEncoder, Vocabulary

SEGMENT_BYTES = 1 << 20

# Records are large, so check the row group size after each one and skip statistics for the packed bytes.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#packed": False,
}
_FRAGMENTS_PER_CALL = 1024
_SLICE_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    percentile: float = 90,
    id_column: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize ``docs`` with ``tokenizers`` and write them to a new directory in ascending id order.

    Every document ends with ``end_id``, which is the only token of a null or empty text. Long texts are
    never truncated. Null ids sort last, ties on id are broken by a hash of the text, and duplicate
    rows are preserved. Empty input produces an empty stream, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        quoted_col(id_column).alias("id"),
        coalesce(valid_utf8_col(text), lit("")).alias("text"),
    )
    sort_keys = col("id").asc_nulls_last(), col("tie")
    partitioned = texts.withColumn("tie", xxhash64("text")).repartitionByRange(
        *sort_keys
    )
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_segments(
            batches, _build_encoder(broadcast_vocabulary.value), end_id, percentile
        )

    id_type = texts.schema["id"].dataType.simpleString()
    document_fields = f"ids array<{id_type}>, lengths array<long>"
    schema = f"shard long, offset long, n_tokens long, {document_fields}, packed binary"
    segments = map_batches(
        partitioned.sortWithinPartitions(*sort_keys).drop("tie"),
        encode_partition,
        schema,
    )
    segments.write.options(**_WRITER_OPTIONS).parquet(f"{path}/segments")

    # There is only one row per write task, so an unpartitioned window is cheap.
    written_segments = spark.read.schema(schema).parquet(f"{path}/segments")
    shards = written_segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shards.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(
    spark: SparkSession, path: str, *, id_column: str = "doc_id"
) -> DataFrame:
    """Read each stored document's id, ``start`` offset in the stream, ``n_tokens`` and ``token_bytes``.

    ``token_bytes`` holds the token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    shards = broadcast_if_small(spark.read.parquet(f"{path}/shards"))
    segments = spark.read.parquet(f"{path}/segments").join(shards, "shard")
    segments_with_start = segments.select(
        (col("shard_start") + col("offset")).alias("start"), "ids", "lengths", "packed"
    )
    id_type = segments_with_start.schema["ids"].dataType.elementType.simpleString()
    documents = map_batches(
        segments_with_start,
        _unpack_documents,
        f"id {id_type}, start long, n_tokens long, token_bytes binary",
    )
    return documents.withColumnRenamed("id", id_column)


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    encode: FragmentEncoder,
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    chunks = (
        chunk
        for batch in batches
        for chunk in slice_arrays(batch.columns, _SLICE_BYTES)
    )
    for chunk_doc_ids, texts in chunks:
        for doc_ids, encoded in slice_arrays(
            [chunk_doc_ids, encode(texts)], SEGMENT_BYTES
        ):
            tokens, offsets = from_lists(encoded)
            tokens = np.insert(tokens.astype(np.uint32), offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "shard": [TaskContext.get().partitionId()],
                    "offset": [tokens_written],
                    "n_tokens": [len(tokens)],
                    "ids": to_lists(doc_ids, np.array([0, len(doc_ids)])),
                    "lengths": [np.diff(offsets) + 1],
                    "packed": [pfor.pack(tokens, percentile)],
                }
            )
            tokens_written += len(tokens)


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, packed in zip(*batch.columns):
            tokens = pfor.unpack(packed.as_py()).astype("<u4")
            offsets = counts_to_offsets(lengths.values.to_numpy())
            yield pa.record_batch(
                {
                    "id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "token_bytes": to_binaries(tokens, offsets).cast(pa.binary()),
                }
            )


@lru_cache(maxsize=1)
def _build_encoder(vocabulary: Vocabulary) -> FragmentEncoder:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_lengths = np.diff(from_binaries(vocabulary.token_bytes())[1])
    return FragmentEncoder(
        partial(_encode_fragments, tokenizer, token_lengths), _SLICE_BYTES
    )


def _encode_fragments(
    tokenizer: Tokenizer, token_lengths: np.ndarray, fragments: list[str]
) -> pa.ListArray:
    """Encode fragments in batches, then split the token ids per fragment using byte offsets."""
    token_ids = []
    for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
        batch = fragments[start : start + _FRAGMENTS_PER_CALL]
        token_ids += tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )[0].ids
    token_ids = np.array(token_ids, np.int32)
    _, fragment_starts = from_binaries(pa.array(fragments, pa.large_string()))
    return to_lists(
        token_ids,
        np.searchsorted(counts_to_offsets(token_lengths[token_ids]), fragment_starts),
    )
