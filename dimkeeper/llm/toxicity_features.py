"""Dense feature extraction for the toxicity classifier."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa

from dimkeeper.llm.arrays import (
    HashIndex,
    deduplicate_lists,
    mix64,
    reduce_lists,
    to_lists,
)
from dimkeeper.llm.execution import Columns
from dimkeeper.llm.texts import (
    ALPHANUMERIC,
    CAPITAL,
    LETTER,
    MARK,
    SIGN,
    Spans,
    TextBuffer,
    translate_bytes,
)

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur "
    "du dich dir dein deine euch euer "
    "tu toi ton tes vous votre vos "
    "tú ti tus usted ustedes vosotros contigo"
).split()
PROXIMITY_WINDOW = 5
STEM_BYTES = (4, 6)
# Lexicon hits are counted separately for each of these minimum term weights.
WEIGHT_TIERS = (0.0, 0.25, 0.5, 0.75)

# Digits and symbols used as substitutes for letters. Symbols count only inside a word.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_IS_OBFUSCATION_CHAR = bytes(value in b"@$!*" for value in range(256))

_TERM_KINDS = ["word", *[f"stem_{length}" for length in STEM_BYTES]]
FEATURES = [
    *[f"{kind}_hits_{tier}" for kind in _TERM_KINDS for tier in WEIGHT_TIERS],
    *[f"{kind}_density_{tier}" for kind in _TERM_KINDS for tier in WEIGHT_TIERS],
    *[f"{kind}_top_weight" for kind in _TERM_KINDS],
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguised_word_rate",
    "disguised_hits",
    "stretched_letter_rate",
]


class NormalizedWords:
    """The words in a batch of texts, lowercased and with leetspeak characters mapped back to letters."""

    def __init__(self, texts: TextBuffer) -> None:
        self.in_word = texts.having(ALPHANUMERIC)
        is_symbol = translate_bytes(texts.data, _IS_OBFUSCATION_CHAR).view(bool)
        symbol_runs = texts.runs(is_symbol)
        is_interior = (
            self.in_word[symbol_runs.starts - 1] & self.in_word[symbol_runs.ends]
        )
        self.in_word[is_symbol] = is_interior.repeat(
            symbol_runs.ends - symbol_runs.starts
        )
        self.spans = texts.runs(self.in_word)
        self.data = translate_bytes(texts.lowered(), _LEETSPEAK_TABLE)

    def terms(self) -> list[np.ndarray]:
        """Return the whole-word hashes, followed by the stem hashes for each stem length."""
        starts = self.spans.starts
        ends = self.spans.ends
        offsets = self.spans.offsets
        stems = [
            mix64(
                Spans(starts, np.minimum(ends, starts + length), offsets).hashes(
                    self.data
                )
                + length
            )
            for length in STEM_BYTES
        ]
        return [self.spans.hashes(self.data), *stems]


class Lexicon:
    """Hashed words and stems, each with a weight in (0, 1]. Duplicate terms use their highest weight."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray) -> None:
        self._index = HashIndex(terms)
        self._weights = weights

    def hits(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and weights of the ``terms`` found in the lexicon."""
        positions, entries = self._index.matches(terms)
        unique_positions, first_indices = np.unique(positions, return_index=True)
        return unique_positions, np.maximum.reduceat(
            self._weights[entries], first_indices
        )


def word_hashes(words: Iterable[str]) -> np.ndarray:
    return NormalizedWords(TextBuffer(pa.array([" ".join(words)]))).terms()[0]


def distinct_terms(strings: pa.Array) -> Columns:
    words = NormalizedWords(TextBuffer(strings))
    terms, offsets = deduplicate_lists(
        np.column_stack(words.terms()).ravel(), words.spans.offsets * len(_TERM_KINDS)
    )
    return {"terms": to_lists(terms.view(np.int64), offsets)}


def features(strings: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. An empty text yields all zeros."""
    texts = TextBuffer(strings)
    words = NormalizedWords(texts)
    spans = words.spans
    word_count = np.maximum(words.spans.counts, 1)

    def aggregate_per_text(
        positions: np.ndarray,
        values: np.ndarray | None = None,
        operation: np.ufunc = np.add,
    ) -> np.ndarray:
        offsets = np.searchsorted(positions, spans.offsets)
        return (
            np.diff(offsets)
            if values is None
            else reduce_lists(values, offsets, operation)
        )

    columns = {}
    terms = words.terms()
    hits = [lexicon.hits(term_hashes) for term_hashes in terms]
    for kind, (positions, weights) in zip(_TERM_KINDS, hits):
        columns[f"{kind}_top_weight"] = aggregate_per_text(
            positions, weights, np.maximum
        )
        for tier in WEIGHT_TIERS:
            columns[f"{kind}_hits_{tier}"] = hit_count = aggregate_per_text(
                positions[weights >= tier]
            )
            columns[f"{kind}_density_{tier}"] = hit_count / word_count

    positions, weights = hits[0]
    pronoun_positions, _ = _second_person_index().matches(terms[0])
    columns["second_person_density"] = (
        aggregate_per_text(pronoun_positions) / word_count
    )
    columns["second_person_proximity"] = aggregate_per_text(
        positions,
        weights * _proximity_scores(positions, pronoun_positions, spans.owners),
    )

    is_letter = texts.having(LETTER | MARK)
    is_capital = texts.having(CAPITAL)
    is_caps_word = (
        is_capital[spans.starts]
        & is_capital[spans.ends - 1]
        & (spans.ends - spans.starts > 2)
    )
    substitutions = np.flatnonzero(words.in_word & ~is_letter)
    substitutions = substitutions[
        is_letter[substitutions - 1] | is_letter[substitutions + 1]
    ]
    obfuscated_words = np.unique(
        np.searchsorted(spans.starts, substitutions, side="right") - 1
    )
    is_elongated = (
        is_letter
        & (words.data == np.roll(words.data, 1))
        & (words.data == np.roll(words.data, 2))
    )
    letter_count = np.maximum(texts.count(is_letter), 1)
    columns |= {
        "capital_rate": texts.count(is_capital) / letter_count,
        "shouted_word_rate": aggregate_per_text(np.flatnonzero(is_caps_word))
        / word_count,
        "punctuation_rate": texts.count(texts.having(SIGN)) / np.diff(texts.offsets),
        "exclamation_rate": texts.count(texts.data == ord("!")) / word_count,
        "disguised_word_rate": aggregate_per_text(obfuscated_words) / word_count,
        "disguised_hits": aggregate_per_text(
            positions[np.isin(positions, obfuscated_words)]
        ),
        "stretched_letter_rate": texts.count(is_elongated) / letter_count,
    }
    return np.column_stack([columns[name] for name in FEATURES]).astype(np.float32)


@cache
def _second_person_index() -> HashIndex:
    return HashIndex(np.unique(word_hashes(SECOND_PERSON)))


def _proximity_scores(
    positions: np.ndarray, pronoun_positions: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the inverse distance from each position to the nearest pronoun in the same text.

    The score is 0 if there is no pronoun within ``PROXIMITY_WINDOW`` words.
    """
    scores = np.zeros(len(positions))
    for distance in range(PROXIMITY_WINDOW, 0, -1):
        for neighbours in (positions - distance, positions + distance):
            same_text = (
                text_indices.take(neighbours, mode="clip") == text_indices[positions]
            )
            scores[same_text & np.isin(neighbours, pronoun_positions)] = 1 / distance
    return scores
