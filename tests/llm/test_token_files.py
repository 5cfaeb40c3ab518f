from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dimkeeper.llm import pfor, queries
from dimkeeper.llm.fragments import Vocabulary
from dimkeeper.llm.token_files import read_token_files, write_token_files
from tests.helpers import bag, records
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS


def token_bytes(texts: list[str | None], eos_id: int) -> list[bytes]:
    tokenizer = Tokenizer.from_str(Vocabulary.read().definition)
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in sequences]


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 9), st.integers(0, 2**32 - 1), st.just(2**32 - 1))
    ),
    st.integers(1, 120),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 900),
    st.integers(0, 900),
)
def test_pfor_round_trips_values_and_slices(pattern, repeats, percentile, start, stop):
    values = pattern * repeats
    segment = pfor.pack(np.array(values, np.uint32), percentile)
    assert pfor.unpack(segment).tolist() == values
    assert pfor.unpack(segment, start, stop).tolist() == values[start:stop]


def test_sparse_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.random.default_rng(0).integers(16, size=25_600)
    values[::100] += 2**30
    assert 8 * len(pfor.pack(values)) < 5 * len(values) and 8 * len(
        pfor.pack(values, 100)
    ) > 30 * len(values)


def test_unpack_rejects_corrupt_segments():
    segment = pfor.pack(np.arange(1_000))
    for corrupt_segment in (segment[:-1], b"JUNK" + segment[4:]):
        with pytest.raises(ValueError):
            pfor.unpack(corrupt_segment)


def test_edge_case_rows_are_stored_in_id_order_and_readable_without_spark(
    spark, frame, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        *EDGE_CASE_ROWS,
        (-5, "a long text " * 300_000),
        (9, "one<|endoftext|> more 　 "),
    ][::-1]
    docs = frame(DOCS_SCHEMA, *rows).withColumns(
        dict.fromkeys(["id", "tie", "start"], lit(0))
    )
    path = f"{tmp_path}/tokens"
    write_token_files(docs, path, Vocabulary.read(), 70_000)
    stored = read_token_files(spark, path).orderBy("start").toArrow().to_pydict()
    ids, texts = zip(*rows)
    assert stored["doc_id"] == sorted(
        ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert bag(zip(stored["doc_id"], stored["token_bytes"])) == bag(
        zip(ids, token_bytes(texts, 70_000))
    )
    assert stored["start"] == [0, *accumulate(stored["n_tokens"])][:-1]

    files = sorted(tmp_path.glob("tokens/segments/*.parquet"))
    stream = [
        pfor.unpack(packed).tobytes()
        for packed in pq.read_table(files)["packed"].to_pylist()
    ]
    assert len(files) > 1 and b"".join(stream) == b"".join(stored["token_bytes"])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, path, Vocabulary.read(), 2)


def test_empty_input_produces_empty_token_stream(spark, frame, tmp_path):
    write_token_files(frame(DOCS_SCHEMA), str(tmp_path), Vocabulary.read(), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_job_output_matches_reference_tokenizer(spark, sample_dir):
    ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in records(sample_dir, "documents")
        )
    )
    encoded_docs = token_bytes(texts, 2)
    token_counts = [len(encoded) // 4 for encoded in encoded_docs]
    expected = zip(
        ids, [0, *accumulate(token_counts)], token_counts, map(zlib.crc32, encoded_docs)
    )
    assert bag(queries.packed_token_files(spark, sample_dir)) == bag(expected)
