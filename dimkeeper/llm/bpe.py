"""Byte-level BPE encoding and decoding of a text column, matching the ``tokenizers`` library's output.

The vocabulary is loaded from a ``tokenizers`` file, and merges are applied using the segment trees in
``merge_tree``. Every operator is a single narrow transformation with no shuffle.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from dimkeeper.functions.columns import quoted_col
from dimkeeper.llm.arrays import (
    from_binaries,
    from_lists,
    counts_to_offsets,
    reduce_lists,
    to_binaries,
    to_lists,
)
from dimkeeper.llm.execution import Columns, valid_utf8_col, with_arrow_columns
from dimkeeper.llm.fragments import FragmentEncoder, Vocabulary
from dimkeeper.llm.merge_tree import MergeRules

# Splits text into pre-tokens. BPE merges never cross pre-token boundaries.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 2 << 20


def encode(df: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Tokenize the ``text`` column, adding ``token_ids`` and ``n_tokens``.

    Special tokens are not inserted, but any that appear in the text are encoded as their ids. Null
    or empty text produces no ids, and long text is never truncated. Duplicate rows get identical
    results, empty input returns no rows, and existing columns with these names are overwritten.
    """
    schema = "token_ids array<int>, n_tokens long"
    return with_arrow_columns(
        df, partial(_encode, vocabulary), [valid_utf8_col(text)], schema, _SLICE_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode the ``ids`` column, including special tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD. An existing ``decoded`` column is overwritten.
    """
    return with_arrow_columns(
        df, partial(_decode, vocabulary), [quoted_col(ids)], "decoded string"
    )


def round_trip(
    df: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass, with the same edge-case handling.

    Adds ``n_tokens``, ``token_bytes`` (the ids as little-endian unsigned 32-bit integers, ready for
    ``numpy.frombuffer``) and ``decoded``.
    """
    schema = "n_tokens long, token_bytes binary, decoded string"
    return with_arrow_columns(
        df,
        partial(_round_trip, vocabulary),
        [valid_utf8_col(text)],
        schema,
        _SLICE_BYTES,
    )


class BpeCodec:
    """Worker-side BPE encoder and decoder holding the lookup tables for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._token_bytes = vocabulary.token_bytes()
        config = json.loads(vocabulary.definition)
        vocab = config["model"]["vocab"]
        merge_pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        self._merges = MergeRules(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        )
        id_to_bytes = self._token_bytes.to_pylist()
        byte_to_id = {
            id_to_bytes[i][0]: i for i in vocab.values() if len(id_to_bytes[i]) == 1
        }
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = Split(Regex(PRETOKENIZE_PATTERN.pattern), "isolated")
        self.encode = FragmentEncoder(self._encode_fragments, _SLICE_BYTES)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids, offsets = from_lists(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._token_bytes))
        if not in_vocab.all():
            ids, offsets = ids[in_vocab].astype(np.int64), counts_to_offsets(
                reduce_lists(in_vocab, offsets)
            )
        data, byte_offsets = from_binaries(self._token_bytes.take(ids))
        return [
            raw.decode(errors="replace")
            for raw in to_binaries(data, byte_offsets[offsets]).to_pylist()
        ]

    def _encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        joined = " ".join(fragments)
        needs_slow_path = self._added_pattern.search(joined) or "Cn" in map(
            unicodedata.category, set(joined)
        )
        pretokenize = (
            self._split_with_care if needs_slow_path else PRETOKENIZE_PATTERN.findall
        )
        pretoken_lists = pa.array(
            map(pretokenize, fragments),
            pa.list_(pa.large_string()),
            size=len(fragments),
        )
        pretokens = pretoken_lists.values.dictionary_encode()
        id_lists = self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
        return to_lists(
            id_lists.values,
            id_lists.offsets.to_numpy()[pretoken_lists.offsets.to_numpy()],
        )

    def _split_with_care(self, fragment: str) -> list[str]:
        """Pre-tokenize with special tokens intact, using the ``tokenizers`` Unicode tables for newer characters."""
        pretokens = []
        for part in self._added_pattern.split(fragment):
            if part in self._added:
                pretokens.append(part)
            else:
                pretokens += [
                    pretoken for pretoken, _ in self._splitter.pre_tokenize_str(part)
                ]
        return pretokens

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = from_binaries(pretokens)
        merged = to_lists(*self._merges.apply(self._byte_ids[data], offsets))
        for token, token_id in self._added.items():
            if (index := pretokens.index(token).as_py()) >= 0:
                merged = pa.concat_arrays(
                    [
                        merged[:index],
                        pa.array([[token_id]], merged.type),
                        merged[index + 1 :],
                    ]
                )
        return merged


_get_codec = lru_cache(maxsize=1)(BpeCodec)


def _encode(vocabulary: Vocabulary, strings: pa.Array) -> Columns:
    ids = _get_codec(vocabulary).encode(strings)
    return {"token_ids": ids, "n_tokens": ids.value_lengths()}


def _decode(vocabulary: Vocabulary, ids: pa.ListArray) -> Columns:
    return {"decoded": _get_codec(vocabulary).decode(ids)}


def _round_trip(vocabulary: Vocabulary, strings: pa.Array) -> Columns:
    encoded = _encode(vocabulary, strings)
    ids, offsets = from_lists(encoded["token_ids"])
    packed = to_binaries(ids.astype("<u4"), offsets)
    return {
        **encoded,
        "token_bytes": packed,
        **_decode(vocabulary, encoded["token_ids"]),
    }
