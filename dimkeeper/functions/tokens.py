"""Lossless tokenisation: concatenating the tokens reproduces the original text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    left,
    lit,
    regexp_extract_all,
    when,
)

# A run of letters, numbers and underscores, or any other code point, plus an optional trailing space.
TOKEN_PATTERN = r"(?s)[\p{L}\p{N}_]+ ?|. ?"

# Output schema of an entity tagger. ``ent_iob`` is B (beginning), I (inside) or O (outside).
TAGGED_TOKENS_SCHEMA = "array<struct<token_text:string,ent_type:string,ent_iob:string>>"


def tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def strip_trailing_space(token: Column) -> Column:
    """Remove one trailing space, unless the token is itself a single space."""
    has_trailing_space = token.endswith(" ") & (token != " ")
    return when(has_trailing_space, left(token, F.length(token) - 1)).otherwise(token)


def phrase_at(tokens: Column, start: Column, length: Column) -> Column:
    """Concatenate ``length`` tokens from zero-based index ``start``, dropping the trailing space."""
    prefix = concat_ws("", F.slice(tokens, start + 1, length - 1))
    return concat(prefix, strip_trailing_space(get(tokens, start + length - 1)))
