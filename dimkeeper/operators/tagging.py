"""Text tokenisation and entity tagging.

A *tagger* takes a DataFrame, its ID columns, and the name of a text column, and returns the rows
with a ``tagged_tokens`` column. It may also add ``tagged_pieces``, the same array with the tokens
between entities concatenated; Spark computes only the column that is read. Masking is independent
of the tagger, and a row's result never depends on another row, even one with the same IDs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    posexplode_outer,
    sha2,
    to_json,
    trim,
)

from dimkeeper.functions.columns import (
    quoted_col,
    columns,
    quote_identifier,
    with_temp_columns,
)
from dimkeeper.functions.masking import DEFAULT_MASKING, PERSON, Masking
from dimkeeper.functions.spans import apply_spans
from dimkeeper.functions.tokens import tokenize
from dimkeeper.operators.keyed import null_safe_join, lookup
from dimkeeper.operators.matching import Matcher, build_phrase_entry
from dimkeeper.operators.phrases import (
    BROADCAST_BYTES,
    SPANS,
    Gazetteer,
    resolve_overlapping_mentions,
    estimate_size_bytes,
    find_owner_mentions,
)
from dimkeeper.operators.salting import salted_join

TAGGED = "tagged_tokens"
PIECES = "tagged_pieces"
# Maximum number of a person's names to replicate onto each of their text rows.
NAMES_PER_ROW = 32

Tagger = Callable[[DataFrame, Sequence[str], str], DataFrame]


def explode_tokens(rows: DataFrame, ids: Sequence[str], text: str) -> DataFrame:
    """Return one row per token, with ``ids``, a zero-based ``pos`` and ``token_text``."""
    tokens = posexplode(tokenize(quoted_col(text))).alias("pos", "token_text")
    return rows.select(*columns(ids), tokens)


def tagged_token_rows(
    rows: DataFrame, ids: Sequence[str], text: str, tagger: Tagger
) -> DataFrame:
    """Return one row per token like :func:`explode_tokens`, adding ``ent_type`` and ``ent_iob``."""
    tokens = posexplode_outer(TAGGED).alias("pos", "__token")
    exploded = tagger(rows, ids, text).select(*columns(ids), tokens)
    return exploded.filter(col("pos").isNotNull()).select(
        *columns(ids), "pos", "__token.*"
    )


def anonymize(
    rows: DataFrame,
    ids: Sequence[str],
    text: str,
    tagger: Tagger,
    masking: Masking = DEFAULT_MASKING,
) -> DataFrame:
    """Replace the text column of ``rows`` with ``masked_text``. Null text stays null."""
    other_cols = columns(name for name in rows.columns if name != text)
    tagged = tagger(rows, ids, text)
    pieces = col(PIECES if PIECES in tagged.columns else TAGGED)
    return tagged.select(*other_cols, masking.text(pieces).alias("masked_text"))


def gazetteer_tagger(gazetteer: Gazetteer) -> Tagger:
    """Build a tagger for the phrases in a gazetteer. Unlisted names are not detected.

    Matching runs map-side, unless the gazetteer is too large to broadcast.
    """
    matcher = gazetteer.matcher()

    def tag(rows: DataFrame, ids: Sequence[str], text: str) -> DataFrame:
        if matcher is None:
            return _tag_by_join(rows, ids, text, gazetteer.mentions)
        return _tag_tokens(
            rows, rows.columns, text, matcher.spans(col("__tokens"), lit(""))
        )

    return tag


def owner_name_tagger(
    names: DataFrame, owner_keys: Sequence[str], broadcast_bytes: int = BROADCAST_BYTES
) -> Tagger:
    """Build a tagger that tags only the names of each row's owner, as person entities.

    The owner is the person the row is about; see :func:`get_historical_names` for ``names``.
    Each row is joined once to its owner's name list and matched locally. Lists longer than
    ``NAMES_PER_ROW`` are broadcast instead. If those exceed ``broadcast_bytes``, all names are
    matched with joins.
    """
    phrases = names.select(
        *columns(owner_keys), "phrase", lit(PERSON).alias("ent_type")
    ).distinct()
    name_counts = phrases.groupBy(*columns(owner_keys)).agg(count("*").alias("__names"))
    owners_over_limit = name_counts.filter(f"__names > {NAMES_PER_ROW}")
    long_lists, short_lists = (
        null_safe_join(phrases, owners_over_limit, owner_keys, how)
        for how in ("left_semi", "left_anti")
    )

    def find_mentions(rows: DataFrame, ids: Sequence[str], tokens: Column) -> DataFrame:
        return find_owner_mentions(rows, ids, tokens, owner_keys, names).withColumn(
            "ent_type", lit(PERSON)
        )

    if estimate_size_bytes(long_lists) > broadcast_bytes:
        return lambda rows, ids, text: _tag_by_join(
            rows, [*ids, *owner_keys], text, find_mentions
        )

    entry = build_phrase_entry(col("phrase"), col("ent_type"))
    list_key = to_json(array(*[quoted_col(name).cast("string") for name in owner_keys]))
    matcher = Matcher(long_lists.select(list_key.alias("list"), entry.alias("entry")))
    entries_by_owner = short_lists.groupBy(*columns(owner_keys)).agg(
        collect_list(entry).alias("__entries")
    )

    def tag(rows: DataFrame, ids: Sequence[str], text: str) -> DataFrame:
        with_names = salted_join(
            rows, entries_by_owner, owner_keys, "left", spread_by=ids
        )
        spans = matcher.spans(col("__tokens"), list_key, col("__entries"))
        return _tag_tokens(with_names, rows.columns, text, spans)

    return tag


def get_historical_names(
    history: DataFrame, keys: Sequence[str], name_col: str, owner_keys: Sequence[str]
) -> DataFrame:
    """Return every name each key has had, trimmed, as ``phrase``, with ``keys`` renamed to ``owner_keys``."""
    names = history.select(*columns(keys), trim(quote_identifier(name_col))).toDF(
        *owner_keys, "phrase"
    )
    return names.dropna().filter(col("phrase") != "")


def _tag_by_join(
    rows: DataFrame,
    ids: Sequence[str],
    text: str,
    find_mentions: Callable[[DataFrame, Sequence[str], Column], DataFrame],
) -> DataFrame:
    """Tag rows using ``find_mentions(rows, ids, tokens)``, which returns ``ids, start, length, ent_type``.

    The join key includes a digest of the text, so rows with duplicate IDs keep their own spans.
    """
    hashed = rows.withColumn("__text_digest", sha2(quoted_col(text), 256))
    keyed_rows, join_keys = with_temp_columns(hashed, [*ids, "__text_digest"], "id")
    mentions = find_mentions(
        keyed_rows, join_keys, tokenize(quoted_col(text))
    ).withColumn("ent_iob", lit("B"))
    spans = resolve_overlapping_mentions(
        mentions.select(*join_keys, "start", "length", "ent_type", "ent_iob"), join_keys
    )
    return _tag_tokens(
        lookup(keyed_rows, spans, join_keys), rows.columns, text, col(SPANS)
    )


def _tag_tokens(
    rows: DataFrame, passthrough_cols: Sequence[str], text: str, spans: Column
) -> DataFrame:
    """Select ``passthrough_cols`` and the tagged tokens. ``spans`` may reference the ``__tokens`` column."""
    matched = rows.withColumn("__tokens", tokenize(quoted_col(text))).withColumn(
        SPANS, spans
    )
    return matched.select(
        *columns(passthrough_cols),
        apply_spans(col("__tokens"), col(SPANS)).alias(TAGGED),
        apply_spans(col("__tokens"), col(SPANS), join_gaps=True).alias(PIECES),
    )
