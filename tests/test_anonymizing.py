"""Tokenising, matching and masking. All names and texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
import sys
from collections import defaultdict
from itertools import count
from types import SimpleNamespace

import pytest
import regex
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat

from dimkeeper import Gazetteer, Masking, anonymize, anonymize_table, gazetteer_tagger
from dimkeeper.functions.tokens import tokenize
from dimkeeper.jobs import texts as jobs
from dimkeeper.operators.gazetteers import expand_person_names
from dimkeeper.operators.pretrained import model_tagger, spacy_model
from dimkeeper.operators.tagging import owner_name_tagger
from dimkeeper.plans.anonymizing import anonymize_latest
from tests.helpers import bag, get_query_plan, records

SECRET = "made up for the tests"
TEXTS_SCHEMA = "id int, text string"
GAZETTEER_SCHEMA = "phrase string, ent_type string"
PHRASES_BY_ENTITY_TYPE = {
    "PERSON": ["Mika Quill", "Mika", "Joss"],
    "ORG": ["Harbor Mills", "New York Tram"],
    "GPE": ["New York"],
    "NORP": ["Canadian"],
    "LANGUAGE": ["French"],
    "DATE": ["Monday", "Joss Day"],
}
EXPECTED_MASKED_TEXTS = {
    "Mika Quill joined Harbor Mills.": " <Name> joined  <Orginazation>  <Orginazation> .",
    "A Canadian speaks French in New York.": (
        "A  <Nationalities> speaks  <LANGUAGE> in  <Location>  <Location> ."
    ),
    "New York Tram opens Monday.": " <Orginazation>  <Orginazation>  <Orginazation> opens Monday.",
    "Mika Joss met Mikado.": " <Name>  <Name> met Mikado.",
    "Write to a@example.com.": "Write to a@example.com.",
    "On Joss Day, mika\tMika\nQuill  ": "On Joss Day, mika\t <Name> \nQuill  ",
    "": "",
    None: None,
}


@pytest.fixture(scope="module")
def entries(frame):
    return frame(
        GAZETTEER_SCHEMA,
        *[
            (phrase, ent_type)
            for ent_type, phrases in PHRASES_BY_ENTITY_TYPE.items()
            for phrase in phrases
        ],
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def tagger(request, entries, settings):
    if request.param == "broadcast":
        return gazetteer_tagger(Gazetteer(entries))
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    return gazetteer_tagger(Gazetteer(entries, broadcast_bytes=100))


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(max_size=30), min_size=30))
def test_tokenization_is_lossless(frame, texts):
    tokens_df = frame(TEXTS_SCHEMA, *enumerate(texts)).select(tokenize(col("text")))
    assert ["".join(row[0]) for row in tokens_df.collect()] == texts


def test_masks_example_texts(frame, tagger):
    masked_df = anonymize(
        frame(TEXTS_SCHEMA, *enumerate(EXPECTED_MASKED_TEXTS)), ["id"], "text", tagger
    )
    assert bag(masked_df) == bag(enumerate(EXPECTED_MASKED_TEXTS.values()))


def test_masks_rows_with_duplicate_or_null_ids_independently(frame, tagger):
    rows = [
        (text_id, text) for text_id in (1, 1, None) for text in EXPECTED_MASKED_TEXTS
    ]
    masked_df = anonymize(frame(TEXTS_SCHEMA, *rows), ["id"], "text", tagger)
    assert bag(masked_df) == bag(
        [(text_id, EXPECTED_MASKED_TEXTS[text]) for text_id, text in rows]
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_owner_name_tagger_handles_many_names_per_owner(frame, broadcast_bytes):
    names_df = frame(
        "who int, phrase string",
        (1, "Joss"),
        (1, "Joss Day"),
        *[(2, f"Mika{n}") for n in range(100)],
    )
    df = frame(
        f"{TEXTS_SCHEMA}, who int",
        *[(None, "Joss Day, Mika7", owner_id) for owner_id in (1, 2, 3, None)],
    )
    masked_df = anonymize(
        df, ["id"], "text", owner_name_tagger(names_df, ["who"], broadcast_bytes)
    ).drop("id")
    unchanged = [(owner_id, "Joss Day, Mika7") for owner_id in (3, None)]
    assert bag(masked_df) == bag(
        [(1, " <Name> , Mika7"), (2, "Joss Day,  <Name> "), *unchanged]
    )


def test_stored_digest_is_hmac_keyed_by_secret(frame, entries, table):
    df = frame(f"{TEXTS_SCHEMA}, saved int", (1, "Call Joss", 1))
    tagger = gazetteer_tagger(Gazetteer(entries))
    [row] = (
        anonymize_latest(df, ["id"], ["saved"], "text", tagger, table, secret=SECRET)
        .read()
        .collect()
    )
    assert (
        row.text_digest == hmac.new(SECRET.encode(), b"Call Joss", "sha256").hexdigest()
    )
    assert hashlib.sha256(b"Call Joss").hexdigest() not in row


def test_masks_large_text_without_truncation(spark, tagger):
    sentence = "Mika Quill joined Harbor Mills."
    df = spark.range(1).select(
        "id", repeat(lit(sentence), col("id").cast("int") + 60_000)
    )
    [row] = anonymize(df.toDF("id", "text"), ["id"], "text", tagger).collect()
    assert row.masked_text == EXPECTED_MASKED_TEXTS[sentence] * 60_000


def test_oversized_gazetteer_skips_broadcast_and_returns_same_matches(
    spark, awkward_dir, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    notes_df, entries_df = (
        spark.read.parquet(f"{awkward_dir}/{name}.parquet")
        for name in ("case_notes", "gazetteer")
    )
    broadcast_df, shuffled_df = (
        gazetteer.matches(notes_df, ["note_id"], tokenize(col("note_text")))
        for gazetteer in (
            Gazetteer(entries_df),
            Gazetteer(entries_df, broadcast_bytes=100),
        )
    )
    assert "Broadcast" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)
    assert bag(shuffled_df) == bag(broadcast_df) != bag([])


def test_handles_conflicting_and_dotted_column_names(frame, entries):
    df = frame(
        "start int, phrase string, `the.text` string, length int", (1, None, "Joss!", 5)
    )
    names_df = frame("length int, phrase string", (5, "Joss"))
    for tagger in (
        gazetteer_tagger(Gazetteer(entries)),
        owner_name_tagger(names_df, ["length"]),
    ):
        masked_df = anonymize(df, ["start", "phrase"], "the.text", tagger)
        assert bag(masked_df) == bag([(1, None, 5, " <Name> !")])


def test_supports_custom_placeholders(frame, entries):
    masking = Masking({"ORG": "[firm]", "DATE": "[day]"}, collapsed=["ORG"])
    df = frame(TEXTS_SCHEMA, (1, "Joss: New York Tram, Monday"))
    tagger = gazetteer_tagger(Gazetteer(entries))
    assert bag(anonymize(df, ["id"], "text", tagger, masking)) == bag(
        [(1, "Joss:  [firm] ,  [day] ")]
    )


def test_anonymize_table_is_idempotent_and_writes_only_ids_and_masked_text(
    frame, entries, table
):
    df = frame(f"{TEXTS_SCHEMA}, remark string", (1, "Joss", "about Joss"))
    for _ in range(2):
        anonymize_table(df, ["id"], "text", gazetteer_tagger(Gazetteer(entries)), table)
    assert bag(table.read()) == bag([(1, " <Name> ")])


def test_incremental_load_masks_only_new_and_changed_texts(frame, entries, table):
    def load_revisions(placeholder: str, *revisions: tuple) -> None:
        df = frame(f"{TEXTS_SCHEMA}, saved int", *revisions)
        tagger = gazetteer_tagger(Gazetteer(entries))
        anonymize_latest(
            df,
            ["id"],
            ["saved"],
            "text",
            tagger,
            table,
            Masking({"PERSON": placeholder}),
            secret=SECRET,
        )

    load_revisions(
        "first",
        (1, "Joss", 1),
        (2, "Joss", 1),
        (3, "Joss", 5),
        (4, "Joss", 1),
        (5, None, 1),
    )
    load_revisions(
        "second",
        (1, "Joss", 2),
        (2, "Mika", 2),
        (3, "Mika", 2),
        (4, None, 2),
        (5, "null", 2),
    )
    assert bag(table.read().select("id", "saved", "masked_text")) == bag(
        [
            (1, 2, " first "),
            (2, 2, " second "),
            (3, 5, " first "),
            (4, 2, None),
            (5, 2, "null"),
        ]
    )


def test_custom_model_uses_its_own_tokenization(frame):
    def load_model():
        def tag(text):
            words = text.replace(" ", " \0").split("\0")
            return [
                (word, *(("GPE", "B") if word.istitle() else ("", "O")))
                for word in words
            ]

        return lambda texts: map(tag, texts)

    df = frame(
        TEXTS_SCHEMA, (1, "to St.Ives now"), (2, None), (3, ""), (4, "to St.Ives now")
    )
    assert bag(anonymize(df, ["id"], "text", model_tagger(load_model))) == bag(
        [(1, "to  <Location> now"), (2, None), (3, ""), (4, "to  <Location> now")]
    )


def test_raises_when_model_truncates_text(frame):
    tagger = model_tagger(
        lambda: lambda texts: [[(text[:3], "", "O")] for text in texts]
    )
    with pytest.raises(Exception, match="do not restore their text"):
        anonymize(
            frame(TEXTS_SCHEMA, (1, "a long text")), ["id"], "text", tagger
        ).collect()


def test_spacy_model_returns_text_with_whitespace_entity_type_and_iob_tag(monkeypatch):
    # Stub spaCy so the tests can run without it installed.
    token = SimpleNamespace(text_with_ws="Joss ", ent_type_="PERSON", ent_iob_="B")
    nlp = SimpleNamespace(max_length=2, pipe=lambda texts: [[token] for _ in texts])
    monkeypatch.setitem(sys.modules, "spacy", SimpleNamespace(load=lambda name: nlp))
    assert list(spacy_model()()(["Joss "])) == [[("Joss ", "PERSON", "B")]]
    assert nlp.max_length == len("Joss ")


def reference_gazetteer_expansion(
    texts: list[str | None], entries: list[tuple]
) -> dict[str, int]:
    words_by_context = defaultdict(set)
    for text in texts:
        words = regex.findall(r"(?s)([\p{L}\p{N}_]+|.) ?", text or "")
        for prev_word, word, next_word in zip(words, words[1:], words[2:]):
            if regex.match(r"\p{Lu}\p{Ll}", word):
                words_by_context[prev_word, next_word].add(word)
    seed_phrases = {phrase for phrase, _ in entries}
    added_names = {}
    for iteration in count(1):
        known_names = {
            phrase for phrase, ent_type in entries if ent_type == "PERSON"
        } | added_names.keys()
        candidate_sets = [
            w
            for w in words_by_context.values()
            if 5 * len(w & known_names) >= max(25, 3 * len(w))
        ]
        if not (new_names := set().union(*candidate_sets) - known_names - seed_phrases):
            return added_names
        added_names |= dict.fromkeys(new_names, iteration)


def test_sample_gazetteer_expansion_matches_reference(spark, sample_dir):
    texts = [row["note_text"] for row in records(sample_dir, "case_notes")]
    expected = reference_gazetteer_expansion(
        texts, [tuple(r.values()) for r in records(sample_dir, "gazetteer")]
    )
    assert (
        bag(jobs.gazetteer_expansion(spark, sample_dir))
        == bag(expected.items())
        != bag([])
    )


def test_expansion_propagates_transitively_across_contexts(frame, scratch):
    names = [f"Na{letter}" for letter in "abcdefghi"]
    texts = [
        f"{step} {name}."
        for step in range(4)
        for name in [*names[step : step + 6], "Town"]
    ]
    entries = [*[(name, "PERSON") for name in names[:5]], ("Town", None)]
    new_names_df = expand_person_names(
        frame(TEXTS_SCHEMA, *enumerate(texts)),
        "text",
        frame(GAZETTEER_SCHEMA, *entries),
        scratch,
    )
    assert dict(new_names_df.collect()) == reference_gazetteer_expansion(texts, entries)
    assert dict(new_names_df.collect()) == {"Naf": 1, "Nag": 2, "Nah": 3, "Nai": 4}
