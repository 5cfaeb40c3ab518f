from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import bag, records
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_words

CORPUS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ["score", "lang_pred", "row", "kept", "key", "n_tokens"]


@pytest.fixture
def unlabelled_dir(frame, tmp_path) -> str:
    frame("doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    tokens = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.schema == documents.schema for output in outputs)
    all_docs, lang_filtered, quality_filtered, deduplicated, mixed = map(
        bag, [documents, *outputs]
    )
    assert (
        set(mixed)
        < set(deduplicated)
        < set(quality_filtered)
        < set(lang_filtered)
        <= set(all_docs)
    )

    labels = {row["doc_id"]: row["quality"] for row in records(sample_dir, "labels")}
    retained_ids = {row[0] for row in quality_filtered}
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)
    assert (
        len({row[1] for row in deduplicated})
        == len(deduplicated)
        > 0.85 * len(quality_filtered)
    )
    assert 1 < max(mixed.values()) <= 3
    assert bag(tokens.select("doc_id", "intact")) == bag(
        [(row[0], True) for row in mixed.elements()]
    )


def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(
    spark, frame, unlabelled_dir
):
    rng = random.Random(0)
    valid_rows = [
        (
            n,
            " ".join(generate_words(rng, 200_000 if n == 100 else 50)),
            "xx",
            "web",
            None,
        )
        for n in range(100, 120)
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        *[(*row, None, None, None) for row in EDGE_CASE_ROWS],
    ]
    docs = frame(CORPUS_SCHEMA, *rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    *results, tokens = (
        stage(spark, docs, unlabelled_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.dtypes == docs.dtypes for result in results)
    lang_filtered, quality_filtered, deduplicated, mixed = map(bag, results)
    assert (
        bag(docs.filter("lang = 'xx'"))
        <= lang_filtered
        < bag(docs.filter("text RLIKE '[a-z]'"))
    )
    assert (
        quality_filtered == bag(docs)
        and deduplicated == bag(docs.distinct())
        and set() < set(mixed) < set(quality_filtered)
    )
    assert bag(tokens.select("doc_id", "intact")) == bag(
        [(row[0], True) for row in rows]
    )


def test_empty_corpus_produces_no_tokens(spark, frame, unlabelled_dir):
    frame(CORPUS_SCHEMA).write.parquet(f"{unlabelled_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled_dir).collect() == []
