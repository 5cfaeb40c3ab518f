from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import sqrt

from dimkeeper.llm import execution
from dimkeeper.llm.execution import broadcast_if_small, map_groups, slice_arrays
from dimkeeper.llm.texts import Spans, TextBuffer
from tests.helpers import bag, get_query_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

TEXT_LISTS = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_TEXTS), st.text(), st.text("ab \n\0É"))
)


def extract_span_texts(texts: TextBuffer, spans: Spans) -> list[list[str]]:
    parts = [
        texts.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    return [parts[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])]


@hypothesis_settings(deadline=None, database=None)
@given(TEXT_LISTS)
def test_splitting_matches_regex_reference(strings):
    texts = TextBuffer(pa.array(["cut off", *strings], pa.string())[1:])
    token_pattern = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+")
    assert extract_span_texts(texts, texts.words()) == [
        split_words(text) for text in strings
    ]
    assert extract_span_texts(texts, texts.tokens()) == [
        token_pattern.findall(text or "") for text in strings
    ]
    assert extract_span_texts(texts, texts.lines()) == [
        (text or "").split("\n") for text in strings
    ]
    assert len(texts.lowered()) == len(texts.data)


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["aaaaaaaa", "bbbbbbbb", "a", "\0"]), min_size=1).map(
            "".join
        )
    )
)
def test_hashes_are_equal_iff_words_are_equal(words):
    texts = TextBuffer(pa.array(words, pa.string()))
    hashes = texts.words().hashes(texts.data).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_slice_arrays_limits_slice_size_and_preserves_rows():
    strings = pa.array(["x" * 1000] * 100 + ["y" * 50_000, None])
    chunks = [chunk for [chunk] in slice_arrays([strings], 10_000)]
    assert pa.concat_arrays(chunks) == strings and max(map(len, chunks)) <= 10


def test_map_groups_preserves_groups_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})

    def compute_group_sizes(batch, offsets):
        yield pa.record_batch(
            {"group": batch["group"].take(offsets[:-1]), "size": np.diff(offsets)}
        )

    df = spark.range(400).withColumn("group", sqrt("id").cast("long"))
    sizes_df = map_groups(
        df, ["group"], [], compute_group_sizes, "group long, size long"
    )
    assert bag(sizes_df) == bag(df.groupBy("group").count())


def test_broadcast_if_small_respects_size_limit(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 5 * 32)
    plans = [
        get_query_plan(spark.range(99).join(broadcast_if_small(spark.range(n)), "id"))
        for n in (5, 6)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]
