"""Build a tokenised training mix from raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the input table directory.
Stages fit any models they need on those documents, and all but the last preserve the input columns,
even those whose names collide with an operator's output. Each result is written to Parquet and read
back, so losing an executor recomputes at most part of one stage. Long texts are not truncated, and
empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from dimkeeper.functions.columns import columns
from dimkeeper.llm import bpe
from dimkeeper.llm.fragments import Vocabulary
from dimkeeper.llm.language import (
    fit_languages,
    identify_languages,
    is_accepted_language,
)
from dimkeeper.llm.mixing import DataMixture, cyclic_weights
from dimkeeper.llm.near_duplicates import drop_near_duplicates
from dimkeeper.llm.quality_classifier import fit_quality_model, score_quality
from dimkeeper.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, read, token_digests
from dimkeeper.operators.keyed import repartition_small_input
from dimkeeper.session import get_session
from dimkeeper.sources.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a language found in ``lang``.

    Documents with a null ``lang`` are classified like any other. If every ``lang`` is null, there are
    no known languages and the result is empty. Duplicate rows are kept or dropped together.
    """
    model = fit_languages(docs)
    return _filter_documents(
        repartition_small_input(docs),
        lambda df: identify_languages(df, model),
        is_accepted_language(),
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the ``labels`` table and drop texts scoring below ``MIN_QUALITY``.

    Null text is scored as empty. Without labels, all rows are kept. Duplicate rows are kept or dropped together.
    """
    docs = repartition_small_input(docs)
    model = fit_quality_model(docs, read(spark, sf_dir, "labels"))
    return _filter_documents(
        docs, lambda df: score_quality(df, model), col("score") >= MIN_QUALITY
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Texts without words are not grouped."""
    return drop_near_duplicates(repartition_small_input(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that word counts per source follow ``SOURCE_WEIGHTS``.

    A null source sorts last, and texts without words are dropped.
    """
    return DataMixture(
        repartition_small_input(docs), cyclic_weights(docs, SOURCE_WEIGHTS)
    ).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids as bytes, their digests, and whether they decode to the original text.

    Duplicate rows are preserved, and null text is treated as empty.
    """
    encoded_df = bpe.round_trip(repartition_small_input(docs), Vocabulary.read())
    is_intact = col("decoded") == coalesce("text", lit(""))
    return encoded_df.select(
        "doc_id",
        *token_digests(),
        "lang",
        "source",
        "token_bytes",
        is_intact.alias("intact"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("source_mix", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table and return the final result.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage. The default
    location is scratch space scoped to the session.
    """
    output_dir = output_dir or Scratch.for_session(spark).new_path()
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def _filter_documents(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Classify each text and filter on ``condition``, packing rows into a struct to avoid column collisions."""
    packed_df = docs.select("text", struct(*columns(docs.columns)).alias("row"))
    return classify(packed_df).filter(condition).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder in which each stage makes a folder of its own"
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir, arguments.output_dir)
