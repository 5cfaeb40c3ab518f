"""Tests for column-adding operators on edge-case rows, long texts, empty input and column name collisions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from dimkeeper.llm import bpe
from dimkeeper.llm.fragments import Vocabulary
from dimkeeper.llm.language import fit_languages, identify_languages
from dimkeeper.llm.licenses import scan_licenses
from dimkeeper.llm.quality_classifier import fit_quality_model, score_quality
from dimkeeper.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from dimkeeper.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import bag, get_query_plan
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS

# Maps each name to (operator, added columns). Models are fitted on the same rows they are applied to.
OPERATORS = {
    "rules": (
        lambda df: apply_quality_rules(df, fit_likelihood_ratio(df, df)),
        ["n_words", "kept"],
    ),
    "bpe": (lambda df: bpe.round_trip(df, Vocabulary.read()), ["n_tokens", "decoded"]),
    "language": (
        lambda df: identify_languages(df, fit_languages(df)),
        ["lang_pred", "score"],
    ),
    "licenses": (scan_licenses, ["matches", "coverage"]),
    "toxicity": (
        lambda df: score_toxicity(df, fit_toxicity(df, df, label="label")),
        ["score"],
    ),
    "quality": (
        lambda df: score_quality(df, fit_quality_model(df, df, label="label")),
        ["score"],
    ),
}
LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string, label int"
INTERNAL_COLUMN_NAMES = ["id", "Working", "working_", "fold", "draw", "a.b"]


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_result_determined_only_by_text(frame, name):
    operator, added_columns = OPERATORS[name]
    docs = [*EDGE_CASE_ROWS, (60, "a long text. " * 200_000)]
    rows = [
        (*row, ["xx", None][i % 2], [0, 1, None][i % 3]) for i, row in enumerate(docs)
    ]
    docs_df = frame(LABELLED_SCHEMA, *rows).withColumns(
        {column: lit("mine") for column in (*added_columns, *INTERNAL_COLUMN_NAMES)}
    )
    result_df = operator(docs_df)
    assert "Exchange" not in get_query_plan(result_df)

    result_rows = result_df.toArrow().to_pylist()
    assert bag([(row["doc_id"], row["text"]) for row in result_rows]) == bag(docs)
    assert all(
        row[column] == "mine" for row in result_rows for column in INTERNAL_COLUMN_NAMES
    )
    assert all(
        row[column] not in (None, "mine")
        for row in result_rows
        for column in added_columns
    )
    outputs = bag(
        [(row["text"] or "", *map(row.get, added_columns)) for row in result_rows]
    )
    assert len(outputs) == len({text or "" for _, text in docs})


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(frame, name):
    operator, added_columns = OPERATORS[name]
    assert operator(frame(LABELLED_SCHEMA)).select(*added_columns).collect() == []


def test_invalid_utf8_bytes_are_replaced(spark):
    docs_df = spark.sql("SELECT cast(x'61ff62' AS string) AS text")
    assert (
        bpe.round_trip(docs_df, Vocabulary.read()).select("decoded").first()[0] == "a�b"
    )
