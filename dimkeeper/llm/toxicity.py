"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon used for the density features is learned, so it covers every language in the labelled data:
Spark counts the toxic and non-toxic examples that contain each word and stem. To avoid target leakage
and overfitting, each example's features are computed with a lexicon that excludes its own fold, and
the calibration is fitted on out-of-fold scores.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sqrt,
)

from dimkeeper.llm.boosting import BoostedTrees, IsotonicCalibrator
from dimkeeper.llm.execution import Columns, valid_utf8_col, with_arrow_columns
from dimkeeper.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    distinct_terms,
    features,
    word_hashes,
)
from dimkeeper.llm.training import (
    FOLDS,
    TrainingExamples,
    feature_lists,
    labelled_sample,
)
from dimkeeper.sources.scratch import Scratch

# Number of standard errors by which a term's toxic rate is discounted for sampling noise.
_WILSON_Z_SCORE = 3.0
_MIN_WEIGHT = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def predict(self, strings: pa.Array) -> Columns:
        return {
            "score": self.calibration(
                self.trees.margins(features(strings, self.lexicon))
            )
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    known_insults: Collection[str] = (),
    max_examples: int = 20_000,
    max_terms: int = 50_000,
    label: str = "toxic",
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents; see ``labelled_sample`` for edge cases.

    The lexicon contains the ``known_insults`` at full weight, plus up to ``max_terms`` learned terms.
    With no examples, every text scores 0. If all examples share one label, every text scores that label.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.keep(
            labelled_sample(docs, labels, label, max_examples, id_column, text)
        )
        *fold_lexicons, lexicon = _fit_lexicons(
            sample, word_hashes(known_insults), max_terms
        )
        featurized = with_arrow_columns(
            sample,
            partial(_extract_fold_features, fold_lexicons),
            ["text", "fold"],
            "features array<float>",
        )
        examples = TrainingExamples.collect(featurized, len(FEATURES), max_examples)

    out_of_fold_margins = np.zeros(len(examples.labels))
    for fold in range(FOLDS):
        held_out = examples.folds == fold
        trees = BoostedTrees.fit(
            examples.features[~held_out], examples.labels[~held_out]
        )
        out_of_fold_margins[held_out] = trees.margins(examples.features[held_out])
    trees = BoostedTrees.fit(examples.features, examples.labels)
    return ToxicityModel(
        lexicon, trees, IsotonicCalibrator.fit(out_of_fold_margins, examples.labels)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column to ``docs`` with the probability that the text is toxic.

    A null text is scored as an empty one, whose features are all zero. Texts are never truncated,
    duplicate rows get equal scores, empty input produces empty output, and an existing ``score``
    column is replaced.
    """
    return with_arrow_columns(
        docs, model.predict, [valid_utf8_col(text)], "score double"
    )


def _fit_lexicons(
    sample: DataFrame, known_terms: np.ndarray, max_terms: int
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on the full sample."""
    base_rate = sample.agg(
        (count_if(col("label") == 1) + 0.5) / (count("*") + 1)
    ).first()[0]
    occurrences = with_arrow_columns(
        sample, distinct_terms, ["text"], "terms array<long>"
    )
    occurrences = occurrences.select(explode("terms").alias("term"), "label", "fold")
    train_filters = [col("fold") != fold for fold in range(FOLDS + 1)]
    weights = [
        _term_weight(
            count_if(is_train & (col("label") == 1)), count_if(is_train), base_rate
        )
        for is_train in train_filters
    ]
    term_weights = occurrences.groupBy("term").agg(array(*weights).alias("weights"))
    max_weight = array_max("weights")
    top_terms = (
        term_weights.filter(max_weight >= _MIN_WEIGHT)
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )

    terms = np.concatenate([top_terms["term"].to_numpy().view(np.uint64), known_terms])
    learned_weights = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(train_filters))
    )
    weights_by_split = np.vstack(
        [learned_weights, np.ones((len(known_terms), len(train_filters)))]
    ).T
    return [
        Lexicon(terms[weight >= _MIN_WEIGHT], weight[weight >= _MIN_WEIGHT])
        for weight in weights_by_split
    ]


def _term_weight(n_toxic: Column, n_examples: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound of a term's toxic rate, rescaled from [base_rate, 1] to [0, 1]."""
    std_dev = sqrt(
        n_toxic * (n_examples - n_toxic) / greatest(n_examples, lit(1))
        + _WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (n_toxic + _WILSON_Z_SCORE**2 / 2 - _WILSON_Z_SCORE * std_dev) / (
        n_examples + _WILSON_Z_SCORE**2
    )
    return (lower_bound - base_rate) / (1 - base_rate)


def _extract_fold_features(
    lexicons: Sequence[Lexicon], strings: pa.Array, folds: pa.Array
) -> Columns:
    feature_matrix = np.zeros((len(strings), len(FEATURES)), np.float32)
    for fold in folds.unique().to_pylist():
        rows = np.flatnonzero(folds.to_numpy() == fold)
        feature_matrix[rows] = features(strings.take(rows), lexicons[fold])
    return {"features": feature_lists(feature_matrix)}
