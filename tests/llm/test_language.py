from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimkeeper.llm import queries
from dimkeeper.llm.arrays import counts_to_offsets
from dimkeeper.llm.language import (
    WINDOW_SIZE,
    LanguageModel,
    fit_languages,
    identify_languages,
    is_accepted_language,
)
from tests.helpers import bag, records
from tests.llm.corpus import DOCS_SCHEMA, generate_words

SYLLABLES = {"aa": "ta ri mo su", "bb": "rat imo us ot", "cc": "при вет ми р"}


def reference_phrase_count(text: str, exemplar: str) -> int:
    count = start = 0
    for end in range(1, len(text) + 1):
        if (
            text[start:end] not in exemplar
            or end % WINDOW_SIZE == 0
            or end == len(text)
        ):
            count, start = count + 1, end
    return count


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1), st.lists(st.text("abc")), st.integers(1, 200))
def test_automaton_finds_longest_matches(exemplar, texts, repeats):
    texts = [text * repeats for text in texts]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = counts_to_offsets(list(map(len, texts)))
    counts = LanguageModel({"x": exemplar.encode()}).phrase_counts(data, offsets)
    assert counts[:, 0].tolist() == [
        reference_phrase_count(text, exemplar) for text in texts
    ]


def test_classifies_full_text_and_rejects_unknown_languages(frame):
    rng = random.Random(0)

    def make_text(lang: str, num_words: int) -> str:
        return " ".join(generate_words(rng, num_words, SYLLABLES[lang]))

    examples = [
        (lang, make_text(lang, 60))
        for lang, count in (("aa", 400), ("bb", 10), ("cc", 10))
        for _ in range(count)
    ]
    train_df = frame(
        "lang string, text string", *examples, (None, "zzz"), ("dd", None), ("ee", "12")
    )
    model = fit_languages(train_df)
    assert model.exemplars == fit_languages(train_df.repartition(3)).exemplars
    assert list(model.exemplars) == list(SYLLABLES)
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(train_df, max_languages=2)

    texts = [
        make_text("aa", 20),
        make_text("cc", 20).upper(),
        f"{make_text('aa', 5_000)} {make_text('bb', 20_000)}",
        None,
        "1 + 2",
        "ξένη " * 30,
    ]
    result_df = identify_languages(frame(DOCS_SCHEMA, *enumerate(texts)), model)
    assert bag(
        result_df.filter(is_accepted_language()).select("doc_id", "lang_pred")
    ) == bag(enumerate(["aa", "cc", "bb"]))
    assert bag(result_df.filter(is_accepted_language(["bb"])).select("doc_id")) == bag(
        [(2,)]
    )
    assert bag(result_df.filter("lang_pred = 'und'").select("doc_id", "score")) == bag(
        [(3, 0.0), (4, 0.0)]
    )


def test_ties_resolve_to_first_language():
    predictions = LanguageModel({"aa": b" same words ", "bb": b" same words "}).predict(
        pa.array(["same words " * 20])
    )
    assert (predictions["lang_pred"][0].as_py(), predictions["score"][0]) == (
        "aa",
        pytest.approx(0.5),
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    ground_truth = {
        row["doc_id"]: row["lang"] for row in records(sample_dir, "documents")
    }
    result = queries.language_id(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in result
    )
    correct = [
        row.lang_pred == ground_truth[row.doc_id] for row in result if row.held_out
    ]
    assert len(result) == len(ground_truth) and sum(correct) >= 0.99 * len(correct)
