"""A quality classifier that feeds random-indexing word vectors, pooled per text, into a two-layer network.

Every token has a fixed, sparse, random index vector. A single pass over the corpus sums the index
vectors of each token's neighbours (Sahlgren, "An introduction to random indexing", 2005), so tokens
used in similar contexts get similar vectors. Tokens are hashed into a fixed-size table, which bounds
the data that is aggregated, collected and broadcast regardless of vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimkeeper.llm.arrays import mix64, top_bits
from dimkeeper.llm.execution import (
    Columns,
    aggregate_to_array,
    valid_utf8_col,
    with_arrow_columns,
)
from dimkeeper.llm.network import MLPClassifier
from dimkeeper.llm.texts import Spans, TextBuffer
from dimkeeper.llm.training import TrainingExamples, feature_lists, labelled_sample

# Number of non-zero entries in each index vector.
INDEX_VECTOR_NONZEROS = 2
# Pooling includes the mean cosine similarity of tokens at these distances, to detect repetition and templated text.
CONTEXT_DISTANCES = (1, 2)

TOKENS_AT_ONCE = 4096


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per token hash bucket."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        return self.table.shape[1] + len(CONTEXT_DISTANCES) + 1

    def pooled(self, strings: pa.Array) -> np.ndarray:
        """Return the pooled features of each text.

        These are the mean vector, the mean cosine similarity at each of ``CONTEXT_DISTANCES``, and
        the inverse square root of the token count, which indicates how noisy the means are.
        """
        tokens, bucket_ids = _tokenize_to_buckets(strings, len(self.table))
        vector_sums = np.zeros((len(strings), self.table.shape[1]))
        cosine_sums = np.zeros((len(strings), len(CONTEXT_DISTANCES)))
        ones = np.ones(TOKENS_AT_ONCE, np.float32)
        for text_idx, text_buckets in enumerate(
            np.split(bucket_ids, tokens.offsets[1:-1])
        ):
            for start in range(0, len(text_buckets), TOKENS_AT_ONCE):
                vectors = self.table.take(
                    text_buckets[
                        start : start + TOKENS_AT_ONCE + max(CONTEXT_DISTANCES)
                    ],
                    axis=0,
                )
                vector_sums[text_idx] += ones[: len(vectors)] @ vectors[:TOKENS_AT_ONCE]
                for distance_idx, distance in enumerate(CONTEXT_DISTANCES):
                    shifted = vectors[distance : distance + TOKENS_AT_ONCE]
                    cosine_sums[text_idx, distance_idx] += np.vdot(
                        vectors[: len(shifted)], shifted
                    )
        counts = np.maximum(tokens.counts, 1)[:, None]
        return np.hstack(
            [vector_sums / counts, cosine_sums / counts, counts**-0.5]
        ).astype(np.float32)

    def describe(self, strings: pa.Array) -> Columns:
        return {"features": feature_lists(self.pooled(strings))}


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: MLPClassifier

    def predict(self, strings: pa.Array) -> Columns:
        # Round because the low-order bits of a matrix product depend on the other rows in the batch.
        return {"score": self.network.chances(self.vectors.pooled(strings)).round(9)}


def learn_word_vectors(
    docs: DataFrame, *, bucket_bits: int = 15, dimensions: int = 64, text: str = "text"
) -> WordVectors:
    """Learn word vectors by random indexing over all ``docs``. An empty corpus gives purely random vectors."""
    texts = docs.select(valid_utf8_col(text).alias("text"))
    contexts = aggregate_to_array(
        texts, _accumulate_context_vectors, (1 << bucket_bits, dimensions)
    )
    # Project out the direction shared by all contexts, which only reflects token frequency.
    common_direction = _l2_normalize(contexts.sum(axis=0))
    contexts = _l2_normalize(
        contexts - np.outer(contexts @ common_direction, common_direction)
    )
    # Add noise to distinguish tokens with similar contexts, so that repetition of one token is detectable.
    noise = _l2_normalize(np.random.default_rng(0).standard_normal(contexts.shape))
    return WordVectors(_l2_normalize(contexts + noise).astype(np.float32))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    vectors: WordVectors | None = None,
    max_examples: int = 20_000,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit on at most ``max_examples`` labelled documents; see ``labelled_sample`` for edge cases.

    One fold is held out to calibrate the temperature. Word vectors are learned from all ``docs``
    unless provided. With no examples, every text scores 0.5; with only one class, scores are close
    to that label.
    """
    vectors = vectors or learn_word_vectors(docs, text=text)
    sample_df = labelled_sample(docs, labels, label, max_examples, id_column, text)
    features_df = with_arrow_columns(
        sample_df, vectors.describe, ["text"], "features array<float>"
    )
    examples = TrainingExamples.collect(features_df, vectors.pooled_width, max_examples)
    is_holdout = examples.folds == 0
    network = MLPClassifier.fit(
        examples.features[~is_holdout], examples.labels[~is_holdout]
    )
    return QualityModel(
        vectors,
        network.calibrated(examples.features[is_holdout], examples.labels[is_holdout]),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column to ``docs`` with the probability that the text is high quality.

    Null texts are scored as empty texts, whose pooled vector is zero. Texts are never truncated,
    duplicate rows get identical scores, and empty input gives empty output. An existing ``score``
    column is overwritten.
    """
    return with_arrow_columns(
        docs, model.predict, [valid_utf8_col(text)], "score double"
    )


def _tokenize_to_buckets(strings: pa.Array, buckets: int) -> tuple[Spans, np.ndarray]:
    texts = TextBuffer(strings)
    tokens = texts.tokens()
    return tokens, top_bits(tokens.hashes(texts.data), buckets.bit_length() - 1)


def _accumulate_context_vectors(contexts: np.ndarray, strings: pa.Array) -> None:
    """Add the neighbours' index vectors to each token's context, using separate vectors for left and right."""
    tokens, bucket_ids = _tokenize_to_buckets(strings, len(contexts))
    bigram_starts = np.flatnonzero(tokens.owners[:-1] == tokens.owners[1:])
    left = bucket_ids[bigram_starts]
    right = bucket_ids[bigram_starts + 1]
    dimensions = contexts.shape[1]
    hashes = (
        mix64(np.arange(2 * INDEX_VECTOR_NONZEROS * len(contexts)))
        .view(np.int64)
        .reshape(2, INDEX_VECTOR_NONZEROS, -1)
    )
    for token, neighbour, side_hashes in (
        (left, right, hashes[0]),
        (right, left, hashes[1]),
    ):
        for entry_hashes in side_hashes:
            positions = entry_hashes % dimensions
            signs = np.where(entry_hashes < 0, -1, 1)
            np.add.at(
                contexts.ravel(),
                token * dimensions + positions[neighbour],
                signs[neighbour],
            )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)
