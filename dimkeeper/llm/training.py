"""Bounded samples of labelled texts, for classifiers trained on a single machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, pmod, xxhash64

from dimkeeper.functions.columns import quoted_col
from dimkeeper.llm.arrays import to_lists
from dimkeeper.llm.execution import valid_utf8_col

FOLDS = 5


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return ``text``, ``label`` (0 or 1), ``draw`` and ``fold`` for up to ``max_examples`` labelled ids.

    The ids with the smallest hashes are selected, so the sample does not depend on partitioning. Rows
    with a null id or label are skipped. Identical texts are deduplicated into one example, labelled 1
    if any of them is.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"),
        coalesce(valid_utf8_col(text), lit("")).alias("text"),
    )
    binary_labels = labels.select(
        quoted_col(id_column).alias("id"),
        quoted_col(label).cast("boolean").cast("int").alias("label"),
    )
    matched_labels = (
        binary_labels.dropna().distinct().join(texts.select("id"), "id", "left_semi")
    )
    sampled_labels = matched_labels.orderBy(xxhash64("id"), "id", "label").limit(
        max_examples
    )
    return (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("text"))
        .withColumn("fold", pmod("draw", lit(FOLDS)))
    )


@dataclass(frozen=True)
class TrainingExamples:
    features: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    @classmethod
    def collect(
        cls, sample: DataFrame, n_features: int, max_examples: int
    ) -> TrainingExamples:
        """Collect a labelled sample's features, labels and folds to the driver in a deterministic order."""
        ordered = sample.select("draw", "features", "label", "fold").orderBy("draw")
        table = ordered.limit(max_examples).toArrow()
        features = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features)
        )
        return cls(features, table["label"].to_numpy(), table["fold"].to_numpy())


def feature_lists(features: np.ndarray) -> pa.ListArray:
    return to_lists(features.ravel(), np.arange(len(features) + 1) * features.shape[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def prior_margin(labels: np.ndarray) -> float:
    """Return the smoothed log odds of the positive class, or zero if there are no labels."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
