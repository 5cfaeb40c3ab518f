"""Key and record hashes stored with every dimension row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, sha2, to_json, unhex
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from dimkeeper.functions.columns import quoted_col, to_comparable

# Digest format: SHA-256 over the values, each followed by the terminator, with a placeholder for null.
HASH_BITS = 256
VALUE_TERMINATOR = "_"
NULL_PLACEHOLDER = "null"

# HMAC-SHA-256 (RFC 2104) block size and inner/outer padding bytes (ipad, opad).
_HMAC_BLOCK_SIZE = 64
_HMAC_PADS = (0x36, 0x5C)


def digest(df: DataFrame, names: Iterable[str]) -> Column:
    """Return the lowercase hex digest of the named columns, in the order given.

    The terminator is not escaped, so different rows can collide. Digests are stored for
    downstream consumers but are never used to determine row equality.
    """
    hash_inputs = [
        _to_hash_input(quoted_col(name), df.schema[name].dataType) for name in names
    ]
    return sha2(concat_ws(VALUE_TERMINATOR, *hash_inputs, lit("")), HASH_BITS)


def hmac_sha256(text: Column, secret: str) -> Column:
    """Return the lowercase hex HMAC-SHA-256 of ``text``, keyed with ``secret`` to prevent dictionary attacks.

    The key is embedded in the query plan, so Spark's event log is as sensitive as the secret.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_SIZE else key).ljust(
        _HMAC_BLOCK_SIZE, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in _HMAC_PADS
    )
    inner_hash = sha2(concat(inner_key, text.cast("binary")), HASH_BITS)
    return sha2(concat(outer_key, unhex(inner_hash)), HASH_BITS)


def is_hash_input_ambiguous(df: DataFrame, names: Iterable[str]) -> Column:
    """Flag possible collisions: a serialised value equals the null placeholder or contains the terminator."""
    hash_inputs = [
        _to_hash_input(quoted_col(name), df.schema[name].dataType) for name in names
    ]
    return reduce(
        or_,
        [
            (text == NULL_PLACEHOLDER) | text.contains(VALUE_TERMINATOR)
            for text in hash_inputs
        ],
    )


def _to_hash_input(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        text = to_json(to_comparable(value, data_type), {"ignoreNullFields": "false"})
    else:
        text = value.cast("string")
    return coalesce(text, lit(NULL_PLACEHOLDER))
