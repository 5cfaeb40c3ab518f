"""Predefined jobs over a directory containing the ``documents``, ``labels`` and ``embeddings`` tables.

Each job takes a session and that directory, applies one operator to a whole table, and returns one
row per document or vector. Jobs that train a model hold out a fixed fraction of the ids, so that
their results can be evaluated on rows that were not used for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from dimkeeper.llm import bpe
from dimkeeper.llm.embedding_duplicates import find_similar_vectors
from dimkeeper.llm.fragments import Vocabulary
from dimkeeper.llm.language import fit_languages, identify_languages
from dimkeeper.llm.licenses import scan_licenses
from dimkeeper.llm.mixing import DataMixture, cyclic_weights
from dimkeeper.llm.near_duplicates import find_near_duplicates
from dimkeeper.llm.quality_classifier import fit_quality_model, score_quality
from dimkeeper.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from dimkeeper.llm.similarity import Similarity
from dimkeeper.llm.token_files import read_token_files, write_token_files
from dimkeeper.llm.toxicity import fit_toxicity, score_toxicity
from dimkeeper.operators.keyed import repartition_small_input
from dimkeeper.sources.scratch import Scratch

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT = 2


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and filter result, using documents labelled good as the reference."""
    docs = documents(spark, data_dir)
    model = fit_likelihood_ratio(
        docs, read(spark, data_dir, "labels").filter("quality = 1")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(docs, model).select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(documents(spark, data_dir), Vocabulary.read()).select(
        "doc_id", *token_digests()
    )


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 columns that fingerprint the output of ``bpe.round_trip``."""
    digests = sha2("token_bytes", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return [col("n_tokens"), *digests]


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    held_out = _is_held_out(folds=4, fold=2)
    model = fit_languages(read(spark, data_dir, "documents").filter(~held_out))
    predictions = identify_languages(documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles."""
    return find_near_duplicates(documents(spark, data_dir), Similarity(words=4))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and near-duplicate cluster among vectors with the same label."""
    return find_similar_vectors(read(spark, data_dir, "embeddings"), within="label")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices found in each document, with their coverage and spans."""
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id", "licenses", "coverage", "matches"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = documents(spark, data_dir)
    held_out = _is_held_out(folds=5, fold=0)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, MIN_TOXICITY)


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in the shared scratch directory and list the documents read back."""
    path = Scratch.for_session(spark).new_path()
    write_token_files(
        read(spark, data_dir, "documents"), path, Vocabulary.read(), END_OF_DOCUMENT
    )
    checksum = crc32("token_bytes").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = documents(spark, data_dir)
    held_out = _is_held_out(folds=5, fold=0)
    model = fit_quality_model(docs, read(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out, MIN_QUALITY)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, cycling ``SOURCE_WEIGHTS`` over the sources."""
    docs = documents(spark, data_dir)
    return DataMixture(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).plan()


def _is_held_out(folds: int, fold: int) -> Column:
    """Check whether a row's id hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), listed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own)
            AS shingle
    FROM listed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY row_number() OVER own <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

SIMILAR_VECTOR_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""
