"""Join-based phrase matching on tokenized text, for phrase lists of any size.

A phrase matches consecutive tokens whose text, excluding the trailing space, equals it exactly.
Matching takes two joins. The first, on each word's hash, finds candidate start positions and token
counts; the second looks up the exact text of only those candidate spans. Each position therefore
costs one lookup per candidate length, regardless of how many phrases share a word.

In this module, ``ids`` are the columns that identify a row and ``start`` is a 0-based token index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    left,
    length,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    rtrim,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from dimkeeper.functions.columns import columns, with_temp_columns
from dimkeeper.functions.spans import select_leftmost_longest
from dimkeeper.functions.tokens import phrase_at, tokenize
from dimkeeper.operators.keyed import null_safe_join
from dimkeeper.operators.matching import Matcher, build_phrase_entry
from dimkeeper.operators.salting import salted_join

BROADCAST_BYTES = 128 * 2**20
SPANS = "__spans"

_BYTES_PER_ROW = 64
_BITMAP_SLOTS = 1024


class Gazetteer:
    """Known entity phrases, built from rows of ``phrase`` and ``ent_type``.

    Rows with a null or empty field are ignored. If a phrase has several types, the alphabetically
    last is used. Set ``foreign_tokens`` for text that was split by a different tokenizer.

    The gazetteer's size is estimated once. Up to ``broadcast_bytes`` it is broadcast, so the text is
    searched without a shuffle; larger gazetteers use a shuffle join on the words.
    """

    def __init__(
        self,
        entries_df: DataFrame,
        *,
        foreign_tokens: bool = False,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        valid_df = entries_df.filter((col("phrase") != "") & (col("ent_type") != ""))
        self._phrases = valid_df.groupBy("phrase").agg(
            F.max("ent_type").alias("ent_type")
        )
        if foreign_tokens:
            self._index = _build_prefix_index(valid_df)
            index_rows = length("phrase")
            self._lengths = sequence(lit(1), "__lengths")
        else:
            self._index, index_rows = _index(valid_df), 1
            self._lengths = col("__lengths")

        self._is_small = estimate_size_bytes(valid_df, index_rows) <= broadcast_bytes

    def matcher(self) -> Matcher | None:
        """Return a matcher with the phrases under list name '', or None if too large to broadcast."""
        entry = build_phrase_entry(col("phrase"), col("ent_type")).alias("entry")
        return (
            Matcher(self._phrases.select(lit("").alias("list"), entry))
            if self._is_small
            else None
        )

    def mentions(self, df: DataFrame, ids: Sequence[str], tokens: Column) -> DataFrame:
        """Return all matches, including overlaps, as ``ids, start, length, phrase, ent_type``."""
        if self._is_small:
            starts_df = _explode_tokens(df, ids, tokens).join(
                broadcast(self._index), "__key"
            )
            phrases_df = broadcast(self._phrases)
        else:
            starts_df = self._starts_by_shuffle(df, ids, tokens)
            phrases_df = self._phrases
        candidates_df = _with_phrase(
            starts_df.withColumn("length", explode(self._lengths)), ids
        )
        return null_safe_join(candidates_df, phrases_df, ["phrase"], "inner")

    def matches(self, df: DataFrame, ids: Sequence[str], tokens: Column) -> DataFrame:
        """Return the non-overlapping, leftmost-longest subset of :meth:`mentions`."""
        resolved_df = resolve_overlapping_mentions(self.mentions(df, ids, tokens), ids)
        spans_df = resolved_df.select(*columns(ids), inline_outer(SPANS))
        return spans_df.select(*columns(ids), "start", "length", "phrase", "ent_type")

    def _starts_by_shuffle(
        self, df: DataFrame, ids: Sequence[str], tokens: Column
    ) -> DataFrame:
        """Find candidate start positions with a shuffle join.

        Words are shuffled without their token array, then hits are grouped per text and joined back.
        """
        hits_df = (
            null_safe_join(
                _explode_tokens(df, ids, tokens).drop("__tokens"),
                self._index,
                ["__key"],
                "inner",
            )
            .groupBy(*columns(ids))
            .agg(collect_list(struct("start", "__lengths")).alias("__hits"))
        )
        return (
            null_safe_join(df, hits_df, ids, "inner")
            .withColumn("__tokens", tokens)
            .select(*columns(ids), "__tokens", inline("__hits"))
        )


def estimate_size_bytes(entries_df: DataFrame, index_rows: Column | int = 1) -> int:
    """Estimate the memory used by ``phrase, ent_type`` entries, each with ``index_rows`` index rows."""
    entry_bytes = octet_length(concat("phrase", "ent_type")) + _BYTES_PER_ROW * (
        1 + index_rows
    )
    return entries_df.agg(F.sum(entry_bytes)).collect()[0][0] or 0


def find_owner_mentions(
    df: DataFrame,
    ids: Sequence[str],
    tokens: Column,
    owner_cols: Sequence[str],
    phrases_df: DataFrame,
) -> DataFrame:
    """Find all mentions, including overlaps, of each ``phrase`` listed for the row's owner.

    The phrase list grows with the data and cannot be broadcast. Instead, each text is joined to a
    small bitmap of its owner's first words, which filters out most tokens before the exact join.
    """
    phrases_df, _ = with_temp_columns(phrases_df, owner_cols, "owner")
    df, owner_cols = with_temp_columns(df, owner_cols, "owner")
    distinct_phrases_df = phrases_df.select(*owner_cols, "phrase").distinct()
    passthrough_cols = [*ids, *owner_cols]
    with_bitmap_df = salted_join(
        df,
        _first_word_bitmaps(phrases_df, owner_cols),
        owner_cols,
        "inner",
        spread_by=ids,
    )
    words_df = _explode_tokens(
        with_bitmap_df, [*passthrough_cols, "__lengths", "__bitmap"], tokens
    )
    bits = get("__bitmap", _bitmap_slot(col("__key")) % size("__bitmap"))
    starts_df = words_df.filter(bits.bitwiseAND(_bitmap_mask(col("__key"))) != 0)
    candidates_df = _with_phrase(
        starts_df.withColumn("length", explode("__lengths")), passthrough_cols
    )
    return null_safe_join(
        candidates_df, distinct_phrases_df, [*owner_cols, "phrase"], "left_semi"
    ).drop(*owner_cols)


def resolve_overlapping_mentions(
    mentions_df: DataFrame, ids: Sequence[str]
) -> DataFrame:
    """Collect the leftmost-longest mentions into a ``SPANS`` array for each text that has any."""
    detail_cols = [name for name in mentions_df.columns if name not in (*ids, "start")]
    hit = struct("start", (-col("length")).alias("__longest_first"), *detail_cols)
    hits_df = mentions_df.groupBy(*columns(ids)).agg(
        sort_array(collect_list(hit)).alias("__hits")
    )
    return hits_df.select(
        *columns(ids), select_leftmost_longest(col("__hits")).alias(SPANS)
    )


def _index(entries_df: DataFrame) -> DataFrame:
    """Map each first-word hash to the token counts of the phrases that start with that word."""
    tokens = tokenize(col("phrase"))
    by_first_word = entries_df.groupBy(_token_hash(get(tokens, 0)).alias("__key"))
    return by_first_word.agg(collect_set(size(tokens)).alias("__lengths"))


def _build_prefix_index(entries_df: DataFrame) -> DataFrame:
    """Map each phrase prefix hash to its maximum token count, as a token may end at any character."""
    phrase_length = length("phrase")
    return (
        entries_df.withColumn("__cut", explode(sequence(lit(1), phrase_length)))
        .groupBy(_token_hash(left("phrase", "__cut")).alias("__key"))
        .agg(F.max(phrase_length - col("__cut") + 1).alias("__lengths"))
    )


def _first_word_bitmaps(phrases_df: DataFrame, owner_cols: Sequence[str]) -> DataFrame:
    """Return each owner's phrase lengths and a bitmap of about 64 bits per first word, up to 8 KB."""

    def merge_slot_bits(index: Column) -> Column:
        matching_slots = F.filter(
            "__slots", lambda slot: slot["__slot"] % size("__slots") == index
        )
        return aggregate(
            matching_slots["__bits"],
            lit(0).cast("long"),
            lambda acc, bits: acc.bitwiseOR(bits),
        )

    tokens = tokenize(col("phrase"))
    return (
        phrases_df.withColumns(
            {"__length": size(tokens), "__key": _token_hash(get(tokens, 0))}
        )
        .groupBy(*owner_cols, _bitmap_slot(col("__key")).alias("__slot"))
        .agg(
            bit_or(_bitmap_mask(col("__key"))).alias("__bits"),
            collect_set("__length").alias("__lengths"),
        )
        .groupBy(*owner_cols)
        .agg(
            collect_list(struct("__slot", "__bits")).alias("__slots"),
            array_distinct(flatten(collect_list("__lengths"))).alias("__lengths"),
        )
        .withColumn(
            "__bitmap", transform("__slots", lambda _, index: merge_slot_bits(index))
        )
        .drop("__slots")
    )


def _token_hash(token: Column) -> Column:
    return xxhash64(rtrim(token))


def _bitmap_slot(key: Column) -> Column:
    return pmod(shiftright(key, 6), _BITMAP_SLOTS).cast("int")


def _bitmap_mask(key: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )


def _explode_tokens(
    df: DataFrame, passthrough_cols: Sequence[str], tokens: Column
) -> DataFrame:
    """Return one row per token, with its ``start`` position and the index join key ``__key``.

    Within a stage, a text's rows share one ``__tokens`` array, which must be dropped before any
    shuffle. An outer explode is used because Spark adds a filter before a regular explode that would
    tokenize every text two more times.
    """
    base_cols = [*columns(passthrough_cols), "__tokens"]
    return (
        df.withColumn("__tokens", tokens)
        .select(*base_cols, posexplode_outer("__tokens").alias("start", "__token"))
        .select(*base_cols, "start", _token_hash(col("__token")).alias("__key"))
    )


def _with_phrase(spans_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Add each span's text as ``phrase``, dropping spans that extend past the last token."""
    text = phrase_at(col("__tokens"), col("start"), col("length"))
    in_bounds_df = spans_df.filter(col("start") + col("length") <= size("__tokens"))
    return in_bounds_df.select(
        *columns(passthrough_cols), "start", "length", text.alias("phrase")
    )
