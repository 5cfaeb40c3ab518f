"""Cached tokenisation that avoids re-encoding repeated words.

Byte-level BPE never merges across a boundary where whitespace follows non-whitespace. Splitting a text
at these boundaries yields fragments, usually a space and a word, whose concatenated token ids equal
those of the full text. Most fragments are already cached, and only cache misses are encoded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from dimkeeper.llm.arrays import from_binaries, to_binaries, to_lists
from dimkeeper.llm.texts import is_whitespace

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Every slice scans the whole fragment cache, so limit the cache to a small multiple of the slice size.
MEMORY_PER_SLICE = 6

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = sorted(
    {chr(code).encode()[-2] for code in range(0x80, 0x3001) if chr(code).isspace()}
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    definition: str

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a local tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

        The file is only needed on the driver. Truncation and padding are ignored. Raises ``ValueError``
        if normalisation, pre-tokenisation or merging differs from plain byte-level BPE.
        """
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_text(encoding="utf-8")
        if not _is_plain_byte_level(json.loads(definition)):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        return cls(definition)

    def token_bytes(self) -> pa.LargeBinaryArray:
        """Return the raw bytes of each token, indexed by token id."""
        settings = json.loads(self.definition)
        # Printable Latin-1 bytes map to themselves; space and all other bytes map to U+0100 onwards.
        remapped_bytes = [
            value
            for value in range(256)
            if value == 0x20 or not chr(value).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=0x100))
        tokens = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in settings["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        return pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary()
        )


class FragmentEncoder:
    """Encodes texts with ``encode_new``, using a fragment cache sized in proportion to ``slice_bytes``."""

    def __init__(
        self, encode_new: Callable[[list[str]], pa.ListArray], slice_bytes: int
    ) -> None:
        self._encode_new = encode_new
        self._slice_bytes = slice_bytes
        self._known = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null."""
        data, offsets = from_binaries(strings)
        boundaries = _find_fragment_boundaries(data, offsets)
        # Dictionary indices follow first appearance, so cached fragments keep their indices.
        encoded = pa.concat_arrays(
            [self._known, to_binaries(data, boundaries)]
        ).dictionary_encode()
        uncached = (
            encoded.dictionary[len(self._known) :]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        ids = pa.concat_arrays([self._ids, self._encode_new(uncached.tolist())])
        fragment_tokens = ids.take(encoded.indices[len(self._known) :])

        self._known, self._ids = encoded.dictionary, ids
        while (
            self._known.nbytes + self._ids.nbytes > MEMORY_PER_SLICE * self._slice_bytes
        ):
            # Frequent fragments tend to appear early, so evict the newer half of the cache.
            half = len(self._known) // 2
            self._known, self._ids = self._known[:half], self._ids[:half]
        return to_lists(
            fragment_tokens.values,
            fragment_tokens.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )


def _find_fragment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus the offsets where ASCII whitespace follows definite non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace(data[1:]) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(settings: dict) -> bool:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added_tokens = settings["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and not any(
            char.isspace() for token in added_tokens for char in token["content"]
        )
    )
