from __future__ import annotations

import hashlib
import os
import random
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimkeeper.llm import bpe, fragments, queries
from dimkeeper.llm.arrays import counts_to_offsets
from dimkeeper.llm.fragments import Vocabulary
from dimkeeper.llm.merge_tree import MergeRules
from tests.helpers import bag, records
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS

# Includes wide spaces, a special token, and letters added in Unicode 16 and 17.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x85\xa0   　\x1c'’a1!à",
    "'s",
    "'ll",
    "<|endoftext|>",
    "Ᲊ",
    "࢏",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(Vocabulary.read().definition)


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(Vocabulary.read())


def encode_with_reference(tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("lists", [3, 300])
def test_merges_leftmost_lowest_rank_pair_first(lists):
    rules = [
        (0, 0, 2),
        (2, 1, 3),
        (1, 0, 4),
        (2, 2, 5),
        (4, 1, 6),
        (0, 1, 7),
        (5, 3, 8),
    ]
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(rules)}

    def reference_merge(ids: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            ids = [*ids[:pos], rules[rank][2], *ids[pos + 2 :]]
        return ids

    rng = random.Random(lists)
    inputs = [rng.choices([0, 0, 1], k=rng.randrange(70)) for _ in range(lists)]
    ids, offsets = MergeRules(rules).apply(
        np.array(sum(inputs, [])), counts_to_offsets([len(ids) for ids in inputs])
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(reference_merge, inputs)
    )


@settings(deadline=None, database=None, max_examples=150)
@given(
    texts=st.lists(
        st.one_of(
            st.none(),
            st.text(),
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        )
    )
)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_reference(library, texts)
    assert codec.decode(ids) == [text or "" for text in texts]


def test_very_long_words_are_merged_without_chunking(codec, library):
    texts = [
        "a" * 100_001,
        "".join(random.Random(0).choices("etaoin", k=100_000)),
        " " * 50_000,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_fragment_cache_eviction_preserves_token_ids(codec, library, monkeypatch):
    monkeypatch.setattr(fragments, "MEMORY_PER_SLICE", 0.0002)
    for start in range(0, 200, 20):
        texts = [" ".join(f"word{n}" for n in range(start, start + 50))]
        assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
            library, texts
        )


def test_columns_round_trip_and_invalid_ids_decode_like_reference(frame, library):
    vocabulary = Vocabulary.read()
    decoded_df = bpe.decode(
        bpe.encode(frame(DOCS_SCHEMA, *enumerate(EDGE_CASE_TEXTS)), vocabulary),
        vocabulary,
    )
    assert bag(decoded_df.select("token_ids", "decoded")) == bag(
        zip(
            encode_with_reference(library, EDGE_CASE_TEXTS),
            [text or "" for text in EDGE_CASE_TEXTS],
        )
    )
    # Synthetic ids: random bytes that are not valid UTF-8, a special token and an out-of-vocabulary id.
    invalid_ids = [*random.Random(0).choices(range(256), k=200), 50_256, 99_999]
    tokens_df = frame(
        "token_ids array<int>", (invalid_ids,), ([None, *invalid_ids],), (None,)
    )
    expected = library.decode(invalid_ids, skip_special_tokens=False)
    assert bag(bpe.decode(tokens_df, vocabulary).select("decoded")) == bag(
        [(expected,), (expected,), ("",)]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_job_digests_match_reference(spark, sample_dir, library):
    def compute_digests(row: dict) -> tuple:
        [ids] = encode_with_reference(library, [row["text"]])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    assert bag(queries.bpe_round_trip(spark, sample_dir)) == bag(
        map(compute_digests, records(sample_dir, "documents"))
    )
