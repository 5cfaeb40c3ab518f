"""Toxicity and quality. The insults and the junk are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dimkeeper.llm import quality_classifier, queries
from dimkeeper.llm.boosting import BoostedTrees, IsotonicCalibrator
from dimkeeper.llm.network import MLPClassifier
from dimkeeper.llm.quality_classifier import (
    WordVectors,
    fit_quality_model,
    learn_word_vectors,
    score_quality,
)
from dimkeeper.llm.toxicity import fit_toxicity, score_toxicity
from dimkeeper.llm.toxicity_features import FEATURES, Lexicon, features, word_hashes
from dimkeeper.llm.training import labelled_sample, sigmoid
from tests.helpers import bag, records
from tests.llm.corpus import DOCS_SCHEMA, generate_words

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, label int"


@pytest.mark.parametrize("learner", [BoostedTrees, MLPClassifier])
def test_learns_nonlinear_decision_boundary(learner):
    points = np.random.default_rng(0).standard_normal((3_000, 3))
    labels = (np.hypot(points[:, 0], points[:, 1]) < 1).astype(int)
    margins = learner.fit(points[:2_000], labels[:2_000]).margins(points[2_000:])
    assert ((margins > 0) == labels[2_000:]).mean() > 0.95


def test_isotonic_calibration_pools_violators_and_ties():
    calibrator = IsotonicCalibrator.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibrator(np.array([0, 1.5, 2, 4, 9])).tolist() == [0, 0.25, 0.5, 0.5, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((20_000, 1))
    model = MLPClassifier.fit(points, (points[:, 0] > 0).astype(int))
    noisy_labels = (
        rng.random(len(points)) < sigmoid(model.margins(points) / 5)
    ).astype(int)
    assert model.calibrated(points, noisy_labels).temperature == pytest.approx(
        5, rel=0.1
    )


def test_features_detect_obfuscation_and_respect_document_boundaries():
    texts = pa.array(["YOU utter n1tw!t!!", "you", "nitwit is sooo", None])
    rows = [
        dict(zip(FEATURES, row))
        for row in features(texts, Lexicon(word_hashes(["Nitwit"]), np.ones(1)))
    ]
    for name in ("word_density_0.75", "shouted_word_rate", "disguised_word_rate"):
        assert rows[0][name] == pytest.approx(1 / 3)
    assert [row["second_person_proximity"] for row in rows] == [0.5, 0, 0, 0]
    assert [row["disguised_hits"] for row in rows] == [1, 0, 0, 0]
    assert rows[2]["stretched_letter_rate"] > 0 and not any(rows[3].values())


def test_learns_insults_from_labels_and_detects_them_anywhere_in_text(frame):
    rng = random.Random(0)

    def make_text(num_words: int, num_insults: int) -> str:
        return " ".join(
            generate_words(rng, num_words)
            + rng.choices(["grobnik", "zwoddle", "plonx"], k=num_insults)
        )

    train_df = frame(
        LABELLED_SCHEMA,
        *[
            (n, make_text(rng.randint(5, 400), 3 * (n % 6 == 0)), int(n % 6 == 0))
            for n in range(400)
        ],
    )
    unseen_texts = [
        make_text(50, 3),
        make_text(3_000, 40),
        f"{make_text(30, 0)} GR0BNIK pl0nx zw0ddl3",
        make_text(50, 0),
        make_text(30_000, 0),
        None,
    ]
    scored_df = score_toxicity(
        frame(DOCS_SCHEMA, *enumerate(unseen_texts)),
        fit_toxicity(train_df, train_df, label="label"),
    )
    assert bag(scored_df.filter("score >= 0.5").select("doc_id")) == bag(
        [(0,), (1,), (2,)]
    )


def test_no_labels_gives_zero_toxicity_and_neutral_quality(frame):
    docs_df = frame(LABELLED_SCHEMA, (1, "some text", None))
    assert (
        score_toxicity(docs_df, fit_toxicity(docs_df, docs_df, label="label"))
        .first()
        .score
        == 0
    )
    assert (
        score_quality(docs_df, fit_quality_model(docs_df, docs_df, label="label"))
        .first()
        .score
        == 0.5
    )


def test_word_vectors_capture_similarity_regardless_of_partitioning(frame):
    docs_df = frame(
        DOCS_SCHEMA,
        *enumerate(
            ["the cat sleeps", "the dog sleeps", "buy gold now", "one two three four"]
            * 20
        ),
    )
    vectors = learn_word_vectors(docs_df)
    assert (vectors.table == learn_word_vectors(docs_df.repartition(3)).table).all()
    cat, dog, gold = vectors.pooled(pa.array(["cat", "dog", "gold"]))[:, :64]
    assert cat @ dog > cat @ gold + 0.25


def test_chunked_pooling_matches_unchunked(monkeypatch):
    vectors = WordVectors(
        np.random.default_rng(0).standard_normal((256, 8)).astype(np.float32)
    )
    texts = pa.array([" ".join(generate_words(random.Random(0), 1_000))])
    unchunked = vectors.pooled(texts)
    monkeypatch.setattr(quality_classifier, "TOKENS_AT_ONCE", 37)
    assert vectors.pooled(texts) == pytest.approx(unchunked, abs=1e-5)


def test_sample_is_bounded_and_excludes_null_and_unmatched_labels(frame):
    docs_df = frame(DOCS_SCHEMA, *[(n, f"text {n}") for n in range(100)])
    labels_df = frame(
        "doc_id long, label int", *[(n, [0, 1, None][n % 3]) for n in range(1_000)]
    )
    sample, repartitioned_sample = (
        bag(labelled_sample(df, labels_df, "label", 20, "doc_id", "text"))
        for df in (docs_df, docs_df.repartition(3))
    )
    assert (
        sample == repartitioned_sample
        and len(sample) == 20
        and {row[1] for row in sample} == {0, 1}
    )


@pytest.mark.parametrize(
    ("job", "label", "accuracy"),
    [(queries.toxicity, "toxic", 0.94), (queries.quality_classifier, "quality", 0.97)],
)
def test_jobs_meet_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, job, label, accuracy
):
    labels = records(sample_dir, "labels")
    ground_truth = {
        row["doc_id"]: row[label]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    result = job(spark, sample_dir).collect()
    correct = [
        row.held_out and row.predicted == ground_truth[row.doc_id]
        for row in result
        if row.doc_id in ground_truth
    ]
    assert sum(correct) >= accuracy * len(ground_truth) and all(
        0 <= row.score <= 1 for row in result
    )

    flipped_labels = [
        row | {label: 1 - row[label]} if row["doc_id"] in ground_truth else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert bag(job(spark, str(tmp_path))) == bag(result)
