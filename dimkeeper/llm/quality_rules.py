"""Quality rules based on repetition counts and a trusted-versus-corpus likelihood ratio.

Unigrams and bigrams are hashed into a fixed number of buckets. The first pass counts them over the
whole corpus and over its trusted subset, giving two multinomial distributions (Xie et al., "Data
selection for language models via importance resampling", 2023). The second pass computes each text's
log-likelihood ratio per n-gram and compares it with a threshold. No random sampling is involved.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from dimkeeper.functions.columns import quoted_col
from dimkeeper.llm.arrays import mix64, reduce_lists, top_bits
from dimkeeper.llm.execution import (
    Columns,
    broadcast_if_small,
    aggregate_to_array,
    valid_utf8_col,
    with_arrow_columns,
)
from dimkeeper.llm.texts import Spans, TextBuffer, is_whitespace, translate_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_IS_SYMBOL = bytes(value in SYMBOLS for value in range(256))
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratio of each hash bucket's probability in trusted text to its probability in the corpus."""

    log_ratios: np.ndarray

    def per_ngram(self, texts: TextBuffer) -> np.ndarray:
        bucket_ids, text_idx = _ngram_buckets(texts, len(self.log_ratios))
        totals = np.bincount(text_idx, self.log_ratios[bucket_ids], len(texts))
        return totals / np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)


def fit_likelihood_ratio(
    docs: DataFrame,
    trusted: DataFrame | Column,
    *,
    bucket_bits: int = 16,
    smoothing: float = 50.0,
    id_column: str = "doc_id",
    text: str = "text",
) -> LikelihoodRatio:
    """Fit likelihood ratios from the n-gram counts of all ``docs`` and of the trusted subset.

    ``trusted`` is either a DataFrame of trusted ids or a predicate on ``docs``, which avoids a join.
    Both distributions get the same uniform smoothing, equivalent to ``smoothing`` trusted n-grams per
    bucket. This downweights rare n-grams, so a text is not penalised for appearing only in the corpus.
    With no trusted text, every log ratio is zero. Null ids are never trusted, duplicate trusted ids
    count once, and duplicate documents count once per occurrence.
    """
    if isinstance(trusted, DataFrame):
        trusted_ids = trusted.select(
            quoted_col(id_column).alias("id"), lit(True).alias("listed")
        ).distinct()
        docs = docs.select(
            quoted_col(id_column).alias("id"), quoted_col(text).alias("text")
        )
        docs = docs.join(broadcast_if_small(trusted_ids), "id", "left")
        text = "text"
        trusted = col("listed")
    flagged_df = docs.select(
        valid_utf8_col(text).alias("text"),
        trusted.eqNullSafe(True).cast("int").alias("trusted"),
    )
    counts = aggregate_to_array(
        flagged_df, _accumulate_ngram_counts, (1 << bucket_bits, 2)
    )
    corpus_counts = counts.sum(axis=1)
    trusted_counts = counts[:, 1]
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return LikelihoodRatio(
        np.log((trusted_counts + smoothing) / (expected_counts + smoothing))
    )


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    *,
    min_log_ratio: float = -0.1,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    text: str = "text",
) -> DataFrame:
    """Add the following quality metrics and flags to ``docs``, splitting words on ASCII whitespace:

    - ``n_words``: number of words;
    - ``word_chars``: number of code points in those words;
    - ``n_symbols``: number of those code points that are in ``SYMBOLS``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words in any ``REPEAT_WINDOW``-word window that repeats in the text;
    - ``log_ratio``: trusted-versus-corpus log-likelihood ratio, in nats per n-gram;
    - ``base_failed``: too few words or too many repeated words; values exactly at a threshold pass;
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``. The default is
      slightly below zero because scores of short, good-quality texts fluctuate around zero.

    Null or empty texts get zero for every metric and fail. Texts are never truncated, duplicate rows
    get identical results, and empty input gives empty output. Existing columns with these names are
    overwritten.
    """
    metrics_df = with_arrow_columns(
        docs,
        partial(_compute_text_metrics, model),
        [valid_utf8_col(text)],
        _METRICS_SCHEMA,
    )
    word_count = col("n_words")
    failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )


def _ngram_buckets(
    texts: TextBuffer, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    tokens = texts.tokens()
    unigrams = tokens.hashes(texts.data)
    bigrams, bigram_starts = tokens.ngrams(unigrams, 2)
    text_idx = np.concatenate([tokens.owners, tokens.owners[bigram_starts]])
    return (
        top_bits(np.concatenate([unigrams, bigrams]), num_buckets.bit_length() - 1),
        text_idx,
    )


def _accumulate_ngram_counts(
    counts: np.ndarray, strings: pa.Array, trusted: pa.Array
) -> None:
    bucket_ids, text_idx = _ngram_buckets(TextBuffer(strings), len(counts))
    counts += np.bincount(
        2 * bucket_ids + trusted.to_numpy()[text_idx], minlength=counts.size
    ).reshape(-1, 2)


def _compute_text_metrics(model: LikelihoodRatio, strings: pa.Array) -> Columns:
    texts = TextBuffer(strings)
    words = texts.words()
    return {
        "n_words": words.counts,
        "word_chars": texts.count(
            texts.starts_character() & ~is_whitespace(texts.data)
        ),
        "n_symbols": texts.count(translate_bytes(texts.data, _IS_SYMBOL)),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(texts, words),
        "log_ratio": model.per_ngram(texts),
    }


def _count_duplicate_lines(texts: TextBuffer, words: Spans) -> np.ndarray:
    lines = texts.lines()
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_idx = lines.owners[has_words]
    _, duplicate_idx = _find_duplicate_hash_pairs(
        lines.hashes(texts.data)[has_words], text_idx
    )
    return np.bincount(text_idx[duplicate_idx], minlength=len(texts))


def _count_repeated_words(texts: TextBuffer, words: Spans) -> np.ndarray:
    window_hashes, starts = words.ngrams(words.hashes(texts.data), REPEAT_WINDOW)
    repeated_starts = starts[
        np.concatenate(_find_duplicate_hash_pairs(window_hashes, words.owners[starts]))
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return reduce_lists(is_repeated, words.offsets)


def _find_duplicate_hash_pairs(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that chain together all duplicate hashes within each text."""
    keys = hashes ^ mix64(text_idx)
    order = np.argsort(keys)
    match_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[match_idx], order[match_idx + 1]
