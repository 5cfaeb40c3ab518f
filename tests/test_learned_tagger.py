from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from dimkeeper import anonymize
from dimkeeper.functions.masking import PLACEHOLDERS
from dimkeeper.functions.tokens import TAGGED_TOKENS_SCHEMA
from dimkeeper.jobs import learning
from dimkeeper.jobs.insurer import SCHEMA
from dimkeeper.operators.learned import LABELS, LearnedTagger
from dimkeeper.sources.warehouse import Workspace
from tests.helpers import bag, get_query_plan, records


def get_true_label(token: dict | None) -> tuple[str, str]:
    if token is None or token["ent_type"] not in PLACEHOLDERS:
        return "", "O"
    return token["ent_type"], "B" if token["ent_iob"] == "B" else "I"


@pytest.fixture(scope="module")
def training_run(spark, sample_dir):
    workspace = Workspace(spark)
    return (
        workspace,
        learning.train_entity_tagger(spark, sample_dir, workspace).collect(),
    )


def test_held_out_f1_meets_threshold_and_reported_metrics_match(
    training_run, sample_dir
):
    workspace, rows = training_run
    predicted = {(row.text_id, row.pos): (row.ent_type, row.ent_iob) for row in rows}
    ground_truth = {
        (text["text_id"], pos): get_true_label(token)
        for text in records(sample_dir, "tagged_texts")
        if text["text_id"] % 5 == 0
        for pos, token in enumerate(text["tokens"] or [])
    }
    assert len(rows) == len(ground_truth) and predicted.keys() == ground_truth.keys()

    true_ents, pred_ents = (
        {item for item in tags.items() if item[1][0]}
        for tags in (ground_truth, predicted)
    )
    assert 2 * len(true_ents & pred_ents) / (len(true_ents) + len(pred_ents)) >= 0.88

    for row in (
        workspace.table(SCHEMA, "held_out_tag").beside("quality").read().collect()
    ):
        counts = [
            sum(label[0] == row.ent_type for _, label in ents)
            for ents in (true_ents, pred_ents, true_ents & pred_ents)
        ]
        assert (row.precision, row.recall) == (
            counts[2] / counts[1],
            counts[2] / counts[0],
        )


def test_held_out_labels_do_not_leak_into_training(
    spark, training_run, sample_dir, tmp_path
):
    texts = records(sample_dir, "tagged_texts")
    for text in texts:
        for token in filter(None, text["tokens"] or []):
            if text["text_id"] % 5 == 0:
                token.update(ent_type="ORG", ent_iob="B")
    schema = pq.read_schema(f"{sample_dir}/tagged_texts.parquet")
    pq.write_table(
        pa.Table.from_pylist(texts, schema), tmp_path / "tagged_texts.parquet"
    )
    assert bag(learning.train_entity_tagger(spark, str(tmp_path))) == bag(
        training_run[1]
    )


def test_saved_model_masks_unseen_name(frame, training_run):
    tagger = LearnedTagger.load(training_run[0].path("entity_tagger"))
    # The note and the name in it are made up for the test.
    note_df = frame(
        "pos int, text string",
        (1, "Spoke with Zyxwa Quuxel, who wants the wall cleared."),
    )
    masked_df = anonymize(note_df, ["pos"], "text", tagger)
    [row] = masked_df.collect()
    assert "Exchange" not in get_query_plan(masked_df)
    assert row.masked_text == "Spoke with  <Name> , who wants the wall cleared."


def test_model_trained_on_empty_data_finds_no_entities(frame):
    tagger = LearnedTagger.train(
        frame(f"tokens {TAGGED_TOKENS_SCHEMA}", (None,), ([],)), "tokens"
    )
    df = frame("id int, text string", (1, "Some Text"), (2, None))
    assert bag(anonymize(df, ["id"], "text", tagger)) == bag(df)


def test_masked_notes_match_tags_and_meet_quality_thresholds(
    spark, sample_dir, workspace
):
    masked_rows = learning.anonymize_with_learned_tagger(
        spark, sample_dir, workspace
    ).collect()
    results = {row.note_id: row for row in masked_rows}
    types_by_phrase = defaultdict(set)
    iob_tags_by_word = defaultdict(set)
    for entry in records(sample_dir, "gazetteer"):
        types_by_phrase[entry["phrase"]] |= {entry["ent_type"]} - {None, ""}
    for text in records(sample_dir, "tagged_texts"):
        for token in filter(None, text["tokens"] or []):
            iob_tags_by_word[
                regex.sub(r"(?s)(?<=.) \Z", "", token["token_text"] or "")
            ].add(get_true_label(token)[1])

    persons_masked, non_entities_unmasked = [], []
    for note in records(sample_dir, "case_notes"):
        result = results.pop(note["note_id"])
        if note["note_text"] is None:
            assert (result.tags, result.masked_text) == (None, None)
            continue
        expected_parts = []
        tokens = regex.findall(r"(?s)(([\p{L}\p{N}_]+|.) ?)", note["note_text"])
        for (token, word), tag in zip(tokens, result.tags, strict=True):
            assert tag in LABELS
            if tag != "I-PERSON":
                expected_parts.append(
                    token if tag == "O" else f" {PLACEHOLDERS[tag[2:]]} "
                )
            if types_by_phrase[word] == {"PERSON"}:
                persons_masked.append(tag != "O")
            if iob_tags_by_word[word] == {"O"}:
                non_entities_unmasked.append(tag == "O")
        assert result.masked_text == "".join(expected_parts)
    assert not results

    metrics = {
        "listed_persons_masked": sum(persons_masked) / len(persons_masked),
        "plain_words_kept": sum(non_entities_unmasked) / len(non_entities_unmasked),
    }
    # About 7% of the gazetteer name matches are part of a storm name and are correctly left unmasked.
    assert (
        metrics["listed_persons_masked"] >= 0.90 and metrics["plain_words_kept"] >= 0.99
    )
    report_df = workspace.table(SCHEMA, "masked_note").beside("quality").read()
    assert dict(report_df.select("measure", "share").collect()) == pytest.approx(
        metrics
    )
