"""Build a gazetteer and evaluate its masking coverage."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode_outer,
    rtrim,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from dimkeeper.functions.columns import quoted_col, columns, quote_identifier
from dimkeeper.functions.masking import DEFAULT_MASKING, PERSON, Masking
from dimkeeper.functions.tokens import tokenize, strip_trailing_space
from dimkeeper.operators.keyed import null_safe_join, lookup, semi_join, anti_join
from dimkeeper.operators.phrases import Gazetteer, find_owner_mentions
from dimkeeper.sources.literals import literal_frame
from dimkeeper.sources.scratch import Scratch

CAPITALISED = r"\A\p{Lu}\p{Ll}"


def extract_gazetteer_entries(
    df: DataFrame, tagged_col: str, entries: DataFrame
) -> DataFrame:
    """Extract tagged phrases, each with its most frequent entity type and whether it is ``listed``.

    An entity starts at an IOB "B" tag or a change of type, and spans the following non-B tokens of
    that type.
    """
    tokens = quoted_col(tagged_col)

    def is_continuation(pos: Column) -> Column:
        token = get(tokens, pos)
        same_type = token["ent_type"].eqNullSafe(get(tokens, pos - 1)["ent_type"])
        return same_type & ~token["ent_iob"].eqNullSafe("B")

    def build_entity(start: Column, end: Column) -> Column:
        token_texts = transform(
            sequence(start, end), lambda pos: tokens[pos]["token_text"]
        )
        phrase = rtrim(array_join(token_texts, ""))
        return struct(
            phrase.alias("phrase"), tokens[start]["ent_type"].alias("ent_type")
        )

    entity_positions = transform(
        tokens, lambda token, pos: when(token["ent_type"] != "", pos)
    )
    start_positions = F.filter("__typed", lambda pos: ~is_continuation(pos))
    end_positions = F.filter("__typed", lambda pos: ~is_continuation(pos + 1))
    phrases = (
        df.withColumn("__typed", array_compact(entity_positions))
        .select(inline(zip_with(start_positions, end_positions, build_entity)))
        .filter(col("phrase") != "")
        .groupBy("phrase", "ent_type")
        .agg(F.count("*").alias("type_mentions"))
        .groupBy("phrase")
        .agg(
            F.max(struct("type_mentions", "ent_type"))["ent_type"].alias("ent_type"),
            F.sum("type_mentions").alias("mentions"),
            F.max("type_mentions").alias("type_mentions"),
        )
    )
    known_phrases = entries.select("phrase").distinct().withColumn("listed", lit(True))
    return lookup(phrases, known_phrases, ["phrase"]).fillna({"listed": False})


def expand_person_names(
    df: DataFrame,
    text_col: str,
    entries: DataFrame,
    scratch: Scratch,
    *,
    min_known: int = 5,
    min_percent: int = 60,
) -> DataFrame:
    """Bootstrap new person names from capitalised words that share a context with known names.

    A word's context is the pair of tokens around it. A context is trusted once at least ``min_known``
    and ``min_percent`` of its distinct words are known names. Its unlisted words then become known
    too, until an iteration adds none; ``step`` is the iteration that added each name. The texts are
    read once. Each iteration processes only the remaining candidates, where ``needs`` is the number
    of additional known names a candidate's context requires.
    """
    required_count = greatest(lit(min_known), ceil(F.count("*") * min_percent / 100))
    is_person = col("ent_type").eqNullSafe(PERSON)
    known_phrases = entries.groupBy("phrase").agg(bool_or(is_person).alias("is_person"))
    word_contexts = scratch.keep(
        lookup(_capitalised_in_context(df, text_col), known_phrases, ["phrase"])
    )
    eligible_contexts = (
        word_contexts.groupBy("context")
        .agg(
            (required_count - count_if("is_person")).alias("needs"),
            count_if(col("is_person").isNull()).alias("unlisted"),
        )
        .filter(col("needs") < col("unlisted"))
    )
    candidates = null_safe_join(
        word_contexts.filter(col("is_person").isNull()),
        eligible_contexts,
        ["context"],
        "inner",
    )
    candidates = candidates.select("context", "phrase", "needs")

    output_path = scratch.new_path()
    for step in count(1):
        candidates = scratch.keep(candidates)
        new_names = (
            candidates.filter(col("needs") <= 0)
            .select("phrase", lit(step).alias("step"))
            .distinct()
        )
        new_names.write.mode("append").parquet(output_path)
        if new_names.isEmpty():
            return df.sparkSession.read.schema(new_names.schema).parquet(output_path)
        new_name_counts = (
            semi_join(candidates, new_names, ["phrase"]).groupBy("context").count()
        )
        candidates = lookup(
            anti_join(candidates, new_names, ["phrase"]), new_name_counts, ["context"]
        ).select(
            "context",
            "phrase",
            (col("needs") - coalesce("count", lit(0))).alias("needs"),
        )


def mention_counts(
    df: DataFrame,
    text_id_col: str,
    group_col: str,
    text_col: str,
    gazetteer: Gazetteer,
    masking: Masking = DEFAULT_MASKING,
) -> DataFrame:
    """Count ``mentions``, ``texts`` and ``groups`` per matched phrase, and flag whether it is ``masked``."""
    matches = gazetteer.matches(
        df, [text_id_col, group_col], tokenize(quoted_col(text_col))
    )
    return (
        matches.groupBy(
            "phrase",
            "ent_type",
            quote_identifier(group_col),
            quote_identifier(text_id_col),
        )
        .agg(F.count("*").alias("mentions"))
        .groupBy("phrase", "ent_type")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.count("*").alias("texts"),
            count_distinct(quote_identifier(group_col)).alias("groups"),
        )
        .withColumn("masked", col("ent_type").isin(masking.types))
    )


def measure_tagger_agreement(
    df: DataFrame,
    id_cols: Sequence[str],
    tagged_col: str,
    entries: DataFrame,
    masking: Masking = DEFAULT_MASKING,
) -> DataFrame:
    """Compute the gazetteer's token-level precision and recall against a tagger, per masked type."""
    nonempty_tokens = F.filter(
        quoted_col(tagged_col), lambda token: token["token_text"] != ""
    )
    tokens_df = df.select(*columns(id_cols), nonempty_tokens.alias("__kept"))
    matches = Gazetteer(entries, foreign_tokens=True).matches(
        tokens_df, id_cols, col("__kept.token_text")
    )

    tagger_labels = tokens_df.select(
        *columns(id_cols), posexplode_outer("__kept.ent_type").alias("pos", "ent_type")
    )
    gazetteer_labels = matches.select(
        *columns(id_cols),
        _explode_match_positions().alias("pos"),
        "ent_type",
        lit(True),
    )
    counts = (
        tagger_labels.withColumn("__by_match", lit(False))
        .union(gazetteer_labels)
        .filter(col("ent_type").isin(masking.types))
        .groupBy(*columns(id_cols), "pos", "ent_type")
        .agg(
            bool_or(~col("__by_match")).alias("tagged"),
            bool_or("__by_match").alias("matched"),
        )
        .groupBy("ent_type")
        .agg(
            count_if("tagged").alias("tagged"),
            count_if("matched").alias("matched"),
            count_if(col("tagged") & col("matched")).alias("agreed"),
        )
    )
    masked_types = literal_frame(
        df.sparkSession, [(name,) for name in masking.types], "ent_type string"
    )
    return (
        lookup(masked_types, counts, ["ent_type"])
        .fillna(0)
        .withColumn("match_precision", try_divide("agreed", "matched"))
        .withColumn("match_recall", try_divide("agreed", "tagged"))
    )


def find_name_leaks(
    df: DataFrame,
    id_cols: Sequence[str],
    text_col: str,
    owner_cols: Sequence[str],
    owner_names: DataFrame,
    gazetteer: Gazetteer,
    masking: Masking = DEFAULT_MASKING,
) -> DataFrame:
    """Return one row per text and name (``phrase``) of its owner that would not be fully masked.

    ``mentions`` counts all occurrences of the name; ``leaks`` counts those with an unmasked token.
    """
    tokens = tokenize(quoted_col(text_col))
    masked_positions = (
        gazetteer.matches(df, id_cols, tokens)
        .filter(col("ent_type").isin(masking.types))
        .select(*columns(id_cols), _explode_match_positions().alias("pos"), "ent_type")
    )
    mention_positions = find_owner_mentions(
        df, id_cols, tokens, owner_cols, owner_names
    ).withColumn("pos", _explode_match_positions())
    return (
        lookup(mention_positions, masked_positions, [*id_cols, "pos"])
        .groupBy(*columns(id_cols), "phrase", "start")
        .agg(bool_or(col("ent_type").isNull()).alias("__leaks"))
        .groupBy(*columns(id_cols), "phrase")
        .agg(F.count("*").alias("mentions"), count_if("__leaks").alias("leaks"))
        .filter(col("leaks") > 0)
    )


def _explode_match_positions() -> Column:
    """Explode a match into one row per token position."""
    return explode(sequence("start", col("start") + col("length") - 1))


def _capitalised_in_context(df: DataFrame, text_col: str) -> DataFrame:
    pos = col("pos")
    context = array(
        strip_trailing_space(get("tokens", pos - 1)),
        strip_trailing_space(get("tokens", pos + 1)),
    )
    return (
        df.select(tokenize(quoted_col(text_col)).alias("tokens"))
        .select("tokens", posexplode_outer("tokens").alias("pos", "token"))
        .filter(pos.between(1, size("tokens") - 2) & col("token").rlike(CAPITALISED))
        .select(
            context.alias("context"), strip_trailing_space(col("token")).alias("phrase")
        )
        .distinct()
    )
