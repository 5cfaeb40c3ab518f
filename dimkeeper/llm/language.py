"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has an exemplar text and a suffix automaton that accepts its substrings. A text is parsed
greedily into phrases: the longest match in the exemplar plus the first mismatching byte. Each phrase
costs an exemplar offset and one literal byte, so the cost per byte estimates the cross entropy and is
comparable across exemplars of different lengths. The lowest-cost language is the prediction.

Texts are normalised first: letters are lowercased, and each run of non-letters becomes one space.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from dimkeeper.functions.columns import quoted_col
from dimkeeper.llm.arrays import (
    counts_to_offsets,
    list_parent_indices,
    list_element_positions,
)
from dimkeeper.llm.execution import Columns, valid_utf8_col, with_arrow_columns
from dimkeeper.llm.texts import LETTER, MARK, TextBuffer, translate_bytes

UNDETERMINED = "und"
# Parsing is vectorised across windows of this many bytes, so one long text is as fast as many short
# ones. A window boundary also ends a phrase, which affects all languages equally.
WINDOW_SIZE = 512

_BITS_PER_BYTE = 8
# Roughly the cost of one phrase, so one fewer phrase makes a language e times as likely.
_BITS_PER_LOGIT = 24
_SLOTS_PER_PASSAGE = 16
_SLICE_BYTES = 4 << 20


class SuffixAutomaton:
    """A transition table that matches substrings of ``exemplar`` and resets to the start state on a mismatch."""

    def __init__(self, exemplar: bytes) -> None:
        alphabet = bytes(sorted(set(exemplar)))
        # Bytes that do not occur in the exemplar map to symbol 0.
        self._symbols = bytes(alphabet.find(value) + 1 for value in range(256))
        num_symbols = len(alphabet) + 1
        self._moves = (
            _moves(exemplar.translate(self._symbols), num_symbols).ravel() * num_symbols
        )
        self.bits_per_phrase = np.log2(len(exemplar)) + _BITS_PER_BYTE

    def phrase_ends(self, windows: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that end a phrase, given one window per column."""
        state = np.zeros(windows.shape[1], np.int32)
        end_mask = np.empty(windows.shape, bool)
        for symbols, is_end in zip(translate_bytes(windows, self._symbols), end_mask):
            state = self._moves.take(state + symbols)
            np.equal(state, 0, out=is_end)
        return end_mask


@dataclass(frozen=True)
class LanguageModel:
    """One exemplar text per language. Each worker builds the automata, using about 250 bytes per exemplar byte."""

    exemplars: Mapping[str, bytes]

    @cached_property
    def _automata(self) -> list[SuffixAutomaton]:
        return [SuffixAutomaton(exemplar) for exemplar in self.exemplars.values()]

    def phrase_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the phrase count for each text (row) and language (column)."""
        window_counts = -(-np.diff(offsets) // WINDOW_SIZE)
        text_indices = list_parent_indices(window_counts)
        starts = offsets[text_indices] + WINDOW_SIZE * list_element_positions(
            window_counts
        )
        lengths = np.minimum(offsets[text_indices + 1] - starts, WINDOW_SIZE)
        windows = sliding_window_view(np.pad(data, (0, WINDOW_SIZE)), WINDOW_SIZE)[
            starts
        ].T.copy()
        before_last_byte = np.arange(WINDOW_SIZE)[:, None] < lengths - 1
        counts = np.zeros((len(window_counts), len(self.exemplars)))
        for lang_idx, automaton in enumerate(self._automata):
            end_counts = (automaton.phrase_ends(windows) & before_last_byte).sum(
                axis=0, dtype=np.uint16
            )
            counts[:, lang_idx] = np.bincount(
                text_indices, end_counts + 1, len(window_counts)
            )
        return counts

    def predict(self, strings: pa.Array) -> Columns:
        texts = TextBuffer(strings)
        if not self.exemplars:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        data, offsets = _extract_letter_runs(texts)
        costs = self.phrase_counts(data, offsets) * [
            automaton.bits_per_phrase for automaton in self._automata
        ]
        # Include the uncompressed size as a baseline so that text unlike any known language scores low.
        all_costs = np.column_stack([costs, _BITS_PER_BYTE * np.diff(offsets)])
        odds = np.exp(
            (all_costs.min(axis=1, keepdims=True) - all_costs) / _BITS_PER_LOGIT
        )
        has_letter = texts.count(texts.having(LETTER)) > 0
        labels = pa.array([*self.exemplars, UNDETERMINED])
        return {
            "lang_pred": labels.take(
                np.where(has_letter, costs.argmin(axis=1), len(self.exemplars))
            ),
            "score": has_letter * odds[:, :-1].max(axis=1) / odds.sum(axis=1),
        }


def fit_languages(
    labelled_df: DataFrame,
    *,
    passages_per_language: int = 256,
    passage_chars: int = 256,
    max_languages: int = 500,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Build each language's exemplar from a bounded sample of its labelled texts.

    Samples up to ``passages_per_language`` distinct texts by lowest hash and takes one passage from each
    at a hash-derived offset. Duplicates count once, and rows with no label or no letters are ignored. Empty
    input yields a model that always predicts ``UNDETERMINED``. Exceeding ``max_languages`` raises ``ValueError``.
    """
    texts_df = labelled_df.select(
        quoted_col(lang).cast("string").alias("lang"),
        valid_utf8_col(text).alias("text"),
    )
    text_hash = xxhash64("text")
    start = (
        pmod(text_hash, greatest(length("text") - passage_chars, lit(0)) + 1).cast(
            "int"
        )
        + 1
    )
    passages_df = texts_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        text_hash.alias("draw"),
        substring("text", start, lit(passage_chars)).alias("passage"),
    )
    # Partial aggregation keeps only the minimum hash per bucket in each task, so neither language skew
    # nor heavily duplicated texts inflate the shuffle.
    bucket = pmod("draw", lit(_SLOTS_PER_PASSAGE * passages_per_language))
    candidates_df = passages_df.groupBy("lang", bucket).agg(
        F.min(struct("draw", "passage")).alias("least")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("least"))
    sampled_df = candidates_df.select(
        "lang", "least.passage", rank.alias("rank")
    ).filter(f"rank <= {passages_per_language:d}")
    exemplars_df = sampled_df.groupBy("lang").agg(
        array_join(sort_array(collect_list("passage")), " ")
    )
    labels, samples = (
        exemplars_df.orderBy("lang").limit(max_languages + 1).toArrow().columns
    )
    if len(labels) > max_languages:
        raise ValueError(f"column {lang} has more than {max_languages} languages")
    data, offsets = _extract_letter_runs(TextBuffer(samples.combine_chunks()))
    exemplars = [b" " + part.tobytes() for part in np.split(data, offsets[1:-1])]
    return LanguageModel(dict(zip(labels.to_pylist(), exemplars)))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its confidence ``score`` (0 to 1) to ``docs``.

    Null texts and texts without letters are ``UNDETERMINED`` with score 0. Ties are broken by
    language name. Texts are never truncated, duplicate rows get identical results, and empty input
    yields empty output. Existing columns with these names are overwritten.
    """
    return with_arrow_columns(
        docs,
        model.predict,
        [valid_utf8_col(text)],
        "lang_pred string, score double",
        _SLICE_BYTES,
    )


def is_accepted_language(
    languages: Collection[str] | None = None, min_score: float = 0.5
) -> Column:
    """Return a predicate for texts identified as one of ``languages`` (default: any) with at least ``min_score``."""
    predicted = col("lang_pred")
    is_allowed = (
        predicted != UNDETERMINED
        if languages is None
        else predicted.isin(list(languages))
    )
    return is_allowed & (col("score") >= min_score)


def _extract_letter_runs(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letter runs, each followed by a space, and the offsets of each text."""
    is_letter = texts.having(LETTER | MARK)
    keep_mask = is_letter | np.roll(is_letter, 1)
    return np.maximum(texts.lowered() * is_letter, ord(" "))[
        keep_mask
    ], counts_to_offsets(texts.count(keep_mask))


def _moves(symbols: bytes, num_symbols: int) -> np.ndarray:
    """Build the suffix automaton's transition table one symbol at a time (Blumer et al., 1985)."""
    table = np.zeros((2 * len(symbols) + 1, num_symbols), np.int32)
    transitions = memoryview(table)
    max_len, suffix_link, last = [0], [-1], 0
    for symbol in symbols:
        state, last = last, len(max_len)
        max_len.append(max_len[state] + 1)
        suffix_link.append(0)
        while state >= 0 and not transitions[state, symbol]:
            transitions[state, symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = transitions[state, symbol]
        if max_len[next_state] == max_len[state] + 1:
            suffix_link[last] = next_state
            continue
        clone = len(max_len)
        max_len.append(max_len[state] + 1)
        suffix_link.append(suffix_link[next_state])
        table[clone] = table[next_state]
        suffix_link[next_state] = suffix_link[last] = clone
        while state >= 0 and transitions[state, symbol] == next_state:
            transitions[state, symbol] = clone
            state = suffix_link[state]
    return table[: len(max_len)]
