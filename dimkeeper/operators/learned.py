"""An entity tagger trained on labelled text with Spark ML, for names missing from the gazetteer.

Each token is classified independently by multinomial logistic regression over hashed features of the
token and its neighbours. Feature hashing keeps the model size fixed regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    every,
    get,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    right,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from dimkeeper.functions.columns import quoted_col, columns
from dimkeeper.functions.masking import PERSON, PLACEHOLDERS
from dimkeeper.functions.tokens import tokenize, strip_trailing_space
from dimkeeper.operators.keyed import null_safe_join
from dimkeeper.operators.tagging import TAGGED
from dimkeeper.sources.scratch import Scratch

OUTSIDE = "O"
LABELS = (OUTSIDE, *(f"{iob}-{name}" for name in PLACEHOLDERS for iob in "BI"))

# The first matching pattern determines a word's shape. Unmatched words, mostly lowercase, have none.
_SHAPES = {
    r"\A\p{Lu}\p{Lu}": "<upper>",
    r"\A[\p{Lu}\p{Lt}\p{Lo}]": "<capital>",
    r"\A\p{N}": "<number>",
}
# Offsets relative to the token. Single neighbours give word features; groups give shape features.
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
_NEIGHBOUR_GROUPS = ((-1, 1), (-2, -1), (1, 2), (-3, -2, -1), (1, 2, 3), (-2, -1, 1, 2))
_SUFFIX_LENGTHS = (2, 3)
_FEATURES_PER_TOKEN = (
    2 + len(_SUFFIX_LENGTHS) + len(_NEIGHBOUR_OFFSETS) + len(_NEIGHBOUR_GROUPS)
)


class LearnedTagger:
    """A trained model, callable as a tagger with a DataFrame, its ID columns and a text column."""

    def __init__(self, model: LogisticRegressionModel) -> None:
        self._model = model

    @classmethod
    def train(
        cls,
        training_df: DataFrame,
        tagged_col: str,
        *,
        features: int = 2**14,
        iterations: int = 20,
    ) -> LearnedTagger:
        """Train on the tokens in ``tagged_col``. Unmasked entity types are labelled ``OUTSIDE``.

        Duplicate examples are aggregated into one weighted row. One featureless example is added so
        that a token with no known features defaults to ``OUTSIDE``.
        """
        tokens = quoted_col(tagged_col)
        labelled_df = training_df.select(
            tokens["token_text"].alias("__texts"),
            transform(tokens, label_of).alias("__labels"),
        )
        label_index = array_position(lit(list(LABELS)), col("__labels")[col("pos")]) - 1
        prior_df = training_df.sparkSession.range(1).select(
            array().cast("array<int>"), "id"
        )
        examples_df = (
            _extract_token_features(labelled_df, ["__labels"], col("__texts"))
            .select("__terms", label_index.alias("label"))
            .union(prior_df)
            .groupBy("__terms", "label")
            .agg(count("*").alias("weight"))
        )
        estimator = LogisticRegression(
            family="multinomial",
            featuresCol="__features",
            predictionCol="__label",
            weightCol="weight",
            maxIter=iterations,
            regParam=1e-5,
            standardization=False,
        )
        with Scratch(training_df.sparkSession) as scratch:
            return cls(
                estimator.fit(_vectorize_features(scratch.keep(examples_df), features))
            )

    @classmethod
    def load(cls, path: str) -> LearnedTagger:
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self._model.save(path)

    def predict(self, rows: DataFrame, ids: Sequence[str], tokens: Column) -> DataFrame:
        """Return ``ids, pos, ent_type, ent_iob`` for each element of the string array ``tokens``."""
        labelled_df = self._labelled(rows, ids, tokens).select(
            *columns(ids), posexplode_outer("__labels")
        )
        return labelled_df.filter(col("pos").isNotNull()).select(
            *columns(ids), "pos", *_decode_label(col("col"))
        )

    def __call__(self, rows: DataFrame, ids: Sequence[str], text: str) -> DataFrame:
        tokenized_df = rows.withColumn("__tokens", tokenize(quoted_col(text)))
        tagged_tokens = zip_with(
            "__tokens",
            "__labels",
            lambda token, label: struct(
                token.alias("token_text"), *_decode_label(label)
            ),
        )
        return self._labelled(
            tokenized_df, tokenized_df.columns, col("__tokens")
        ).select(*columns(rows.columns), tagged_tokens.alias(TAGGED))

    def _labelled(
        self, rows: DataFrame, passthrough_cols: Sequence[str], tokens: Column
    ) -> DataFrame:
        """Add ``__labels``, each token's predicted index into ``LABELS``, without exploding rows."""
        intercepts = self._model.interceptVector.toArray()
        coefficients = self._model.coefficientMatrix.toArray()
        weights = rows.sparkSession.sparkContext.broadcast(
            np.ascontiguousarray(coefficients.T)
        )

        # Nested so that it is serialized with the task and executors don't need this package installed.
        def classify(batch: pa.Array) -> pa.Array:
            features = np.sort(
                batch.flatten().flatten().to_numpy().reshape(-1, _FEATURES_PER_TOKEN)
            )
            # Count a feature once when a token's terms collide on the same index, as in training.
            is_first_occurrence = np.diff(features, prepend=-1) > 0
            scores = np.tile(intercepts, (len(features), 1))
            for feature_indices, mask in zip(features.T, is_first_occurrence.T):
                scores += weights.value[feature_indices] * mask[:, None]
            end_offsets = batch.value_lengths().fill_null(0).to_numpy().cumsum()
            return pa.ListArray.from_arrays(
                [0, *end_offsets], scores.argmax(axis=1).astype(np.int32)
            )

        def get_feature_indices(_word: Column, position: Column) -> Column:
            """Compute a token's feature indices with ``hash``, the same function ``HashingTF`` uses."""
            return array(
                *[
                    pmod(F.hash(term), lit(coefficients.shape[1]))
                    for term in _token_feature_hashes(position)
                ]
            )

        labels = arrow_udf(classify, "array<int>")(
            transform("__words", get_feature_indices)
        )
        return _with_words(rows, passthrough_cols, tokens).select(
            *columns(passthrough_cols), labels.alias("__labels")
        )


def label_of(token: Column) -> Column:
    """Map a tagged token to its label in ``LABELS``."""
    iob = when(token["ent_iob"] == "B", "B-").otherwise("I-")
    is_entity = token["ent_type"].isin(list(PLACEHOLDERS))
    return when(is_entity, concat(iob, token["ent_type"])).otherwise(OUTSIDE)


def accuracy_by_type(
    predictions_df: DataFrame,
    ground_truth_df: DataFrame,
    ids: Sequence[str],
    tagged_col: str,
) -> DataFrame:
    """Compute precision and recall per entity type against the ground-truth tags."""
    token_key = [*columns(ids), "pos"]
    true_labels = posexplode(transform(quoted_col(tagged_col), label_of)).alias(
        "pos", "__label"
    )
    true_labels_df = ground_truth_df.select(*columns(ids), true_labels).withColumn(
        "__is_true", lit(True)
    )
    predicted_labels_df = predictions_df.select(
        *token_key, label_of(struct("ent_type", "ent_iob")), lit(False)
    )
    return (
        true_labels_df.union(predicted_labels_df)
        .filter(col("__label") != OUTSIDE)
        .groupBy(*token_key, "__label")
        .agg(
            bool_or("__is_true").alias("__true"),
            bool_or(~col("__is_true")).alias("__said"),
        )
        .groupBy(substring_index("__label", "-", -1).alias("ent_type"))
        .agg(
            count_if("__true").alias("true_labels"),
            count_if("__said").alias("predicted"),
            count_if(col("__true") & col("__said")).alias("correct"),
        )
        .withColumn("precision", try_divide("correct", "predicted"))
        .withColumn("recall", try_divide("correct", "true_labels"))
    )


def check_tag_plausibility(
    predictions_df: DataFrame, training_df: DataFrame, gazetteer_df: DataFrame
) -> DataFrame:
    """Run two sanity checks on tags without ground truth. Token rows have ``token_text, label``.

    'listed_persons_masked' is the fraction tagged as entities among words that the gazetteer lists
    only as persons. 'plain_words_kept' is the fraction tagged as non-entities among words that
    appear in the training data but never in an entity.
    """

    def count_by_word(tokens_df: DataFrame) -> DataFrame:
        return tokens_df.groupBy(
            strip_trailing_space(col("token_text")).alias("word")
        ).agg(
            count("*").alias("tokens"),
            count_if(col("label") != OUTSIDE).alias("entities"),
        )

    person_words_df = (
        gazetteer_df.filter(col("ent_type") != "")
        .groupBy(col("phrase").alias("word"))
        .agg(every(col("ent_type") == PERSON).alias("expect_entity"))
        .filter("expect_entity")
    )
    non_entity_words_df = (
        count_by_word(training_df)
        .filter(col("entities") == 0)
        .select("word", lit(False))
    )
    expect_entity = col("expect_entity")
    measure = when(expect_entity, "listed_persons_masked").otherwise("plain_words_kept")
    correct_count = when(expect_entity, col("entities")).otherwise(
        col("tokens") - col("entities")
    )
    return (
        null_safe_join(
            count_by_word(predictions_df),
            person_words_df.union(non_entity_words_df),
            ["word"],
            "inner",
        )
        .groupBy(measure.alias("measure"))
        .agg(
            F.sum("tokens").alias("tokens"),
            (F.sum(correct_count) / F.sum("tokens")).alias("share"),
        )
    )


def _decode_label(label_index: Column) -> list[Column]:
    """Convert an index into ``LABELS`` to ``ent_type`` and ``ent_iob`` columns."""
    types = lit([name[2:] for name in LABELS])
    tags = lit([name[0] for name in LABELS])
    return [types[label_index].alias("ent_type"), tags[label_index].alias("ent_iob")]


def _with_words(
    rows: DataFrame, passthrough_cols: Sequence[str], tokens: Column
) -> DataFrame:
    """Add ``__words`` and ``__forms``. A form is the word's shape, or the word itself if it has none."""

    def get_word_form(token: Column) -> Column:
        shapes = [
            when(token.rlike(pattern), shape) for pattern, shape in _SHAPES.items()
        ]
        starts_lowercase = F.ascii(token).between(ord("a"), ord("z"))
        return when(starts_lowercase, token).otherwise(coalesce(*shapes, token))

    words = transform(
        tokens, lambda token: strip_trailing_space(coalesce(token, lit("")))
    )
    words_df = rows.select(*columns(passthrough_cols), words.alias("__words"))
    return words_df.withColumn("__forms", transform("__words", get_word_form))


def _token_feature_hashes(position: Column) -> list[Column]:
    """Return the ``_FEATURES_PER_TOKEN`` feature hashes for the token at ``position`` in ``__words``."""

    @cache
    def get_at_offset(col_name: str, offset: int) -> Column:
        return coalesce(get(col_name, position + offset), lit("<edge>"))

    word = get_at_offset("__words", 0)
    feature_inputs = [
        [],
        [word],
        *[[right(word, lit(length))] for length in _SUFFIX_LENGTHS],
        *[[get_at_offset("__words", offset)] for offset in _NEIGHBOUR_OFFSETS],
        *[
            [get_at_offset("__forms", offset) for offset in group]
            for group in _NEIGHBOUR_GROUPS
        ],
    ]
    shape = when(get_at_offset("__forms", 0) != word, get_at_offset("__forms", 0))
    return [
        F.hash(lit(feature_id), shape, *inputs)
        for feature_id, inputs in enumerate(feature_inputs)
    ]


def _extract_token_features(
    rows: DataFrame, passthrough_cols: Sequence[str], tokens: Column
) -> DataFrame:
    """Return one row per token, with its ``pos`` and its feature hashes in ``__terms``."""
    exploded_df = _with_words(rows, passthrough_cols, tokens).select(
        "*", posexplode_outer("__words").alias("pos", "__word")
    )
    terms = array(*_token_feature_hashes(col("pos"))).alias("__terms")
    return exploded_df.filter(col("pos").isNotNull()).select(
        *columns(passthrough_cols), "pos", terms
    )


def _vectorize_features(terms_df: DataFrame, num_features: int) -> DataFrame:
    hasher = HashingTF(
        numFeatures=num_features,
        binary=True,
        inputCol="__terms",
        outputCol="__features",
    )
    return hasher.transform(terms_df)
