"""Jobs that tokenize, tag and anonymize case notes and maintain the gazetteer."""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dimkeeper.functions.masking import DEFAULT_MASKING, PERSON, PLACEHOLDERS
from dimkeeper.jobs.insurer import new_table, read
from dimkeeper.operators import gazetteers
from dimkeeper.operators.keyed import repartition_small_input
from dimkeeper.operators.phrases import Gazetteer
from dimkeeper.operators.tagging import (
    PIECES,
    Tagger,
    gazetteer_tagger,
    get_historical_names,
    owner_name_tagger,
    tagged_token_rows,
    explode_tokens,
)
from dimkeeper.plans.anonymizing import anonymize_latest, anonymize_table
from dimkeeper.sources.buckets import choose_bucket_count
from dimkeeper.sources.scratch import Scratch

_MASKED_TYPES = str(tuple(PLACEHOLDERS))
_PERSON_MASK_CLAUSE = f"WHEN t.ent_type = 'PERSON' THEN if(t.ent_iob = 'B', ' {PLACEHOLDERS[PERSON]} ', '')"
_ENTITY_MASK_CLAUSES = " ".join(
    f"WHEN t.ent_type = '{ent_type}' THEN ' {placeholder} '"
    for ent_type, placeholder in PLACEHOLDERS.items()
    if ent_type != PERSON
)
_MASK_TOKEN_SQL = (
    f"CASE {_PERSON_MASK_CLAUSE} {_ENTITY_MASK_CLAUSES} ELSE t.token_text END"
)


def _tokens_sql(text_col: str) -> str:
    return (
        rf"regexp_extract_all({text_col}, '[\p{{L}}\p{{N}}_]+ ?|[^\p{{L}}\p{{N}}_] ?')"
    )


def _strip_trailing_space_sql(token_col: str) -> str:
    return f"regexp_replace({token_col}, '(?s)(.) $', '\\1')"


def _phrase_match_ctes_sql(prefix: str, texts_sql: str, phrases_sql: str) -> str:
    """Build the CTEs ``<prefix>_found`` (all matches) and ``<prefix>_tags`` (one row per token).

    ``texts_sql`` must return ``id, owner, tokens`` and ``phrases_sql`` must return
    ``owner, phrase, ent_type``. Each candidate match is extended one token at a time while its
    text is a prefix of a phrase with the same owner.
    """
    return f"""
    {prefix}_tokens AS MATERIALIZED (
        SELECT id, owner, unnest(tokens) AS token_text, generate_subscripts(tokens, 1) - 1 AS pos
        FROM ({texts_sql})
    ), {prefix}_phrases AS MATERIALIZED ({phrases_sql}), {prefix}_stems AS MATERIALIZED (
        SELECT DISTINCT owner, left(phrase, unnest(range(1, length(phrase)))) AS stem
        FROM {prefix}_phrases
    ), {prefix}_grown AS (
        SELECT id, owner, pos AS first, pos AS last, '' AS before, token_text FROM {prefix}_tokens
        UNION ALL
        SELECT g.id, g.owner, g.first, t.pos, s.stem, t.token_text
        FROM {prefix}_grown g
        JOIN {prefix}_stems s ON s.owner = g.owner AND s.stem = g.before || g.token_text
        JOIN {prefix}_tokens t ON t.id = g.id AND t.pos = g.last + 1
    ), {prefix}_found AS MATERIALIZED (
        SELECT id, first, last, phrase, ent_type FROM {prefix}_grown g JOIN {prefix}_phrases p
          ON p.owner = g.owner AND p.phrase = g.before || {_strip_trailing_space_sql("g.token_text")}
    ), {prefix}_taken AS (
        SELECT id, unnest(list_reduce(
            list([{{'first': first, 'last': last, 'phrase': phrase, 'ent_type': ent_type}}]
                 ORDER BY first, last DESC),
            lambda taken, next: if(next[1].first > taken[-1].last, taken || next, taken)),
            recursive := true)
        FROM {prefix}_found GROUP BY id
    ), {prefix}_tags AS (
        SELECT id, pos::INT AS pos, token_text, coalesce(ent_type, '') AS ent_type,
               CASE WHEN pos = first THEN 'B' WHEN pos > first THEN 'I' ELSE 'O' END AS ent_iob
        FROM {prefix}_tokens
        LEFT JOIN (SELECT *, unnest(range(first, last + 1)) AS pos FROM {prefix}_taken) USING (id, pos)
    )"""


_GAZETTEER_PHRASES_SQL = """
    SELECT '' AS owner, phrase, max(ent_type) AS ent_type FROM gazetteer
    WHERE phrase <> '' AND ent_type <> '' GROUP BY phrase"""
_NOTE_GAZETTEER_CTES = _phrase_match_ctes_sql(
    "listed",
    f"SELECT note_id AS id, '' AS owner, {_tokens_sql('note_text')} AS tokens FROM case_notes",
    _GAZETTEER_PHRASES_SQL,
)
_NOTE_OWN_NAME_CTES = _phrase_match_ctes_sql(
    "own",
    f"SELECT note_id AS id, person_id AS owner, {_tokens_sql('note_text')} AS tokens FROM case_notes",
    """SELECT DISTINCT id AS owner, trim(first_name, ' ') AS phrase, 'PERSON' AS ent_type
       FROM person_dim WHERE phrase <> ''""",
)


def _masked_notes_sql(tags_cte: str) -> str:
    return f"""(
    SELECT n.*, coalesce(masked, note_text) AS masked_text, coalesce(begun, 0)::INT AS names
    FROM case_notes n LEFT JOIN (
        SELECT id, string_agg({_MASK_TOKEN_SQL}, '' ORDER BY pos) AS masked,
               count(*) FILTER (ent_iob = 'B') AS begun
        FROM {tags_cte} t GROUP BY id
    ) ON id = note_id)"""


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document token. Concatenating the tokens in order restores the text."""
    documents = repartition_small_input(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return explode_tokens(documents, ["doc_id"], "text")


DOCUMENT_TOKENS_SQL = f"""
SELECT doc_id, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token_text
FROM (SELECT doc_id, {_tokens_sql("text")} AS tokens FROM documents)
"""


def tag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per note token, with its entity type and IOB tag from the gazetteer."""
    tagger = load_gazetteer_tagger(spark, data_dir)
    return tagged_token_rows(
        read_notes(spark, data_dir), ["note_id"], "note_text", tagger
    )


TAGGED_NOTE_TOKENS_SQL = f"""
WITH RECURSIVE {_NOTE_GAZETTEER_CTES}
SELECT id AS note_id, pos, token_text, ent_type, ent_iob FROM listed_tags
"""


def anonymize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask gazetteer entities in the notes and write the result to a table.

    Covers people, organizations, nationalities, locations and languages.
    """
    tagger = load_gazetteer_tagger(spark, data_dir)
    target = new_table(spark, "masked_note")
    return anonymize_table(
        read_notes(spark, data_dir), ["note_id"], "note_text", tagger, target
    ).read()


NOTES_WITH_MASKED_TEXT_SQL = (
    f"WITH RECURSIVE {_NOTE_GAZETTEER_CTES} FROM {_masked_notes_sql('listed_tags')}"
)
MASKED_NOTES_SQL = f"SELECT note_id, masked_text FROM ({NOTES_WITH_MASKED_TEXT_SQL})"


def anonymize_changed_notes(
    spark: SparkSession, data_dir: str, cut: date = date(2024, 2, 1)
) -> DataFrame:
    """Mask and upsert each case's latest note, loading notes saved before ``cut``, then the rest."""
    revisions = read(spark, data_dir, "case_notes").drop("person_id")
    tagger = load_gazetteer_tagger(spark, data_dir)
    target = new_table(spark, "latest_masked_note")
    is_before_cutoff = col("saved_at") < lit(cut)
    options = {
        "secret": secrets.token_hex(),
        "key_buckets": choose_bucket_count(revisions.count()),
    }
    for batch in (
        revisions.filter(is_before_cutoff),
        revisions.filter(~is_before_cutoff),
    ):
        anonymize_latest(
            batch,
            ["case_id"],
            ["saved_at", "note_id"],
            "note_text",
            tagger,
            target,
            **options,
        )
    return target.read().select("case_id", "note_id", "masked_text")


LATEST_MASKED_NOTES_SQL = f"""
SELECT case_id, note_id, masked_text FROM ({NOTES_WITH_MASKED_TEXT_SQL})
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY saved_at DESC, note_id DESC) = 1
"""


def anonymize_known_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask and count mentions of the current and historical first names of each note's subject."""
    tagger = owner_name_tagger(_read_person_names(spark, data_dir), ["person_id"])
    return tagger(read_notes(spark, data_dir), ["note_id"], "note_text").select(
        "note_id",
        DEFAULT_MASKING.text(col(PIECES)).alias("masked_text"),
        DEFAULT_MASKING.count(col(PIECES)).alias("names"),
    )


NOTES_WITHOUT_OWN_NAMES_SQL = f"""
WITH RECURSIVE {_NOTE_OWN_NAME_CTES}
SELECT note_id, masked_text, names FROM {_masked_notes_sql("own_tags")}
"""


def anonymization_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes where gazetteer masking would leave the subject's name exposed."""
    person_names = _read_person_names(spark, data_dir)
    gazetteer = Gazetteer(read(spark, data_dir, "gazetteer"))
    leaks = gazetteers.find_name_leaks(
        read_notes(spark, data_dir),
        ["note_id"],
        "note_text",
        ["person_id"],
        person_names,
        gazetteer,
    )
    return leaks.withColumnRenamed("phrase", "first_name")


LEAKED_NAMES_SQL = f"""
WITH RECURSIVE {_NOTE_OWN_NAME_CTES}, {_NOTE_GAZETTEER_CTES}
SELECT id AS note_id, phrase AS first_name, count(*) AS mentions, count(*) FILTER (shows) AS leaks
FROM (
    SELECT *, EXISTS (SELECT 1 FROM listed_tags t
                      WHERE t.id = m.id AND t.pos BETWEEN m.first AND m.last
                        AND t.ent_type NOT IN {_MASKED_TYPES}) AS shows
    FROM own_found m
)
GROUP BY id, phrase HAVING leaks > 0
"""


def entity_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions, distinct notes and distinct cases for each gazetteer entity in the notes."""
    gazetteer = Gazetteer(read(spark, data_dir, "gazetteer"))
    counts = gazetteers.mention_counts(
        read_notes(spark, data_dir), "note_id", "case_id", "note_text", gazetteer
    )
    return counts.withColumnsRenamed({"texts": "notes", "groups": "cases"})


MENTION_COUNTS_SQL = f"""
WITH RECURSIVE {_NOTE_GAZETTEER_CTES}
SELECT phrase, ent_type, count(*) AS mentions, count(DISTINCT note_id) AS notes,
       count(DISTINCT case_id) AS cases, ent_type IN {_MASKED_TYPES} AS masked
FROM listed_taken JOIN case_notes ON id = note_id GROUP BY phrase, ent_type
"""


def anonymize_tagged_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask texts tokenized and tagged by an external tagger and write them to a table."""
    masked_text = DEFAULT_MASKING.text(col("tokens")).alias("masked_text")
    masked_df = read(spark, data_dir, "tagged_texts").select("text_id", masked_text)
    return new_table(spark, "masked_text").store(masked_df).read()


def _concat_tokens_sql(token_expr: str) -> str:
    array_expr = f"list_transform(tokens, lambda t: {token_expr})"
    return f"if(tokens IS NULL, NULL, coalesce(array_to_string({array_expr}, ''), ''))"


def _count_tokens_sql(condition: str) -> str:
    return f"coalesce(len(list_filter(tokens, lambda t: {condition})), 0)::INT"


MASKED_TAGGED_TEXTS_SQL = f"""
SELECT text_id, {_concat_tokens_sql(_MASK_TOKEN_SQL)} AS masked_text FROM tagged_texts
"""


def mask_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each person name in the tagged texts with one placeholder, leaving the rest intact."""
    masking = DEFAULT_MASKING.only(PERSON)
    tokens = col("tokens")
    return read(spark, data_dir, "tagged_texts").select(
        "text_id",
        masking.text(tokens).alias("masked_text"),
        masking.count(tokens).alias("names"),
    )


TEXTS_WITHOUT_PERSONS_SQL = f"""
SELECT text_id, {_concat_tokens_sql(f"CASE {_PERSON_MASK_CLAUSE} ELSE t.token_text END")} AS masked_text,
       {_count_tokens_sql("t.ent_type = 'PERSON' AND t.ent_iob = 'B'")} AS names
FROM tagged_texts
"""


def mask_entity_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged text's tokens, with placeholders for all masked types except PERSON."""
    masking = DEFAULT_MASKING.without(PERSON)
    tokens = col("tokens")
    return read(spark, data_dir, "tagged_texts").select(
        "text_id",
        masking.tokens(tokens).alias("masked_tokens"),
        masking.count(tokens).alias("replaced"),
    )


MASKED_ENTITY_TOKENS_SQL = f"""
SELECT text_id,
       list_transform(tokens, lambda t: CASE {_ENTITY_MASK_CLAUSES} ELSE t.token_text END) AS masked_tokens,
       {_count_tokens_sql(f"t.ent_type IN {_MASKED_TYPES} AND t.ent_type <> 'PERSON'")} AS replaced
FROM tagged_texts
"""


def gazetteer_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gazetteer table of externally tagged phrases, each with its most frequent type."""
    texts, entries = (
        read(spark, data_dir, name) for name in ("tagged_texts", "gazetteer")
    )
    return (
        new_table(spark, "gazetteer")
        .store(gazetteers.extract_gazetteer_entries(texts, "tokens", entries))
        .read()
    )


EXTRACTED_GAZETTEER_SQL = """
WITH marked AS (
    SELECT *, ent_iob IS NOT DISTINCT FROM 'B' OR ent_type IS DISTINCT FROM
              lag(ent_type) OVER (PARTITION BY text_id ORDER BY pos) AS begins
    FROM (SELECT text_id, unnest(tokens, recursive := true), generate_subscripts(tokens, 1) AS pos
          FROM tagged_texts)
), entities AS (
    SELECT rtrim(string_agg(token_text, '' ORDER BY pos), ' ') AS phrase, ent_type
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY text_id ORDER BY pos) AS entity FROM marked)
    WHERE ent_type <> '' GROUP BY text_id, entity, ent_type
)
SELECT phrase, ent_type, (sum(count(*)) OVER (PARTITION BY phrase))::BIGINT AS mentions,
       count(*) AS type_mentions, coalesce(phrase IN (SELECT phrase FROM gazetteer), false) AS listed
FROM entities WHERE phrase <> '' GROUP BY phrase, ent_type
QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY count(*) DESC, ent_type DESC) = 1
"""


def gazetteer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gazetteer precision and recall against the external tagger for each masked type."""
    texts = repartition_small_input(read(spark, data_dir, "tagged_texts"))
    return gazetteers.measure_tagger_agreement(
        texts, ["text_id"], "tokens", read(spark, data_dir, "gazetteer")
    )


_TAGGED_TEXT_GAZETTEER_CTES = _phrase_match_ctes_sql(
    "listed",
    "SELECT id, '' AS owner, list_transform(kept, lambda t: t.token_text) AS tokens FROM spoken",
    _GAZETTEER_PHRASES_SQL,
)

GAZETTEER_AGREEMENT_SQL = f"""
WITH RECURSIVE spoken AS (
    SELECT text_id AS id, list_filter(tokens, lambda t: t.token_text <> '') AS kept FROM tagged_texts
), {_TAGGED_TEXT_GAZETTEER_CTES}, verdicts AS (
    SELECT given.ent_type AS by_tagger, listed_tags.ent_type AS by_match
    FROM (SELECT id, unnest(kept) AS given, generate_subscripts(kept, 1) - 1 AS pos FROM spoken)
    JOIN listed_tags USING (id, pos)
)
SELECT *, agreed / nullif(matched, 0) AS match_precision, agreed / nullif(tagged, 0) AS match_recall
FROM (
    SELECT ent_type,
           (SELECT count(*) FROM verdicts WHERE by_tagger = ent_type) AS tagged,
           (SELECT count(*) FROM verdicts WHERE by_match = ent_type) AS matched,
           (SELECT count(*) FROM verdicts WHERE by_match = ent_type AND by_tagger = ent_type) AS agreed
    FROM (SELECT unnest({list(PLACEHOLDERS)}) AS ent_type)
)
"""


def gazetteer_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person names missing from the gazetteer by bootstrapping from known names' contexts."""
    entries = read(spark, data_dir, "gazetteer")
    scratch = Scratch.for_session(spark)
    new_names = gazetteers.expand_person_names(
        read_notes(spark, data_dir), "note_text", entries, scratch
    )
    return new_names.withColumnRenamed("step", "round_no")


def read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read(spark, data_dir, "case_notes"))


def load_gazetteer_tagger(spark: SparkSession, data_dir: str) -> Tagger:
    return gazetteer_tagger(Gazetteer(read(spark, data_dir, "gazetteer")))


def _read_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_historical_names(
        read(spark, data_dir, "person_dim"), ["id"], "first_name", ["person_id"]
    )
