"""Jobs that write anonymised text. The original text is never written, even to a temporary file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from dimkeeper.functions.columns import quoted_col, columns
from dimkeeper.functions.digests import hmac_sha256
from dimkeeper.functions.masking import DEFAULT_MASKING, Masking
from dimkeeper.operators.tagging import Tagger, anonymize
from dimkeeper.operators.type1 import newer_rows
from dimkeeper.plans.loads import upsert_rows
from dimkeeper.sources.buckets import KeyBuckets
from dimkeeper.sources.publish import finish_pending, overwrite_table
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table

TEXT_DIGEST = "text_digest"


def anonymize_table(
    source: DataFrame,
    ids: Sequence[str],
    text: str,
    tagger: Tagger,
    target: Table,
    masking: Masking = DEFAULT_MASKING,
) -> Table:
    """Create or overwrite ``target`` with the ``ids`` and ``masked_text`` of every source row."""
    masked = anonymize(source, ids, text, tagger, masking).select(
        *columns(ids), "masked_text"
    )
    if not target.exists():
        return target.store(masked)
    finish_pending(target)
    overwrite_table(target, masked)
    return target


def anonymize_latest(
    revisions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    text: str,
    tagger: Tagger,
    target: Table,
    masking: Masking = DEFAULT_MASKING,
    *,
    secret: str,
    key_buckets: int | None = None,
) -> Table:
    """Mask each key's latest text, ordered by ``order_by``, and upsert it into ``target``.

    The table stores a digest of each original text. A revision with the same digest reuses the
    stored masked text, so only new and changed texts are tagged. The digest is an HMAC keyed with
    ``secret``. Store the secret separately from the table, or a reader could recover names with a
    dictionary attack. For ``key_buckets``, see :mod:`dimkeeper.sources.buckets`.
    """
    hashed = revisions.withColumn(TEXT_DIGEST, hmac_sha256(quoted_col(text), secret))
    passthrough_cols = columns([*keys, *order_by, TEXT_DIGEST])
    KeyBuckets(keys, key_buckets).create(
        target, hashed.select(*passthrough_cols, lit("").alias("masked_text"))
    )
    finish_pending(target)

    stored = KeyBuckets.of(target, keys).read(target, revisions)
    updates = newer_rows(
        hashed, stored, keys, order_by, carry=[TEXT_DIGEST, "masked_text"]
    )
    is_unchanged = col(TEXT_DIGEST).eqNullSafe(col(f"__stored.{TEXT_DIGEST}"))
    masked = anonymize(
        updates.withColumn(text, when(~is_unchanged, quoted_col(text))),
        keys,
        text,
        tagger,
        masking,
    )
    masked_text = when(is_unchanged, col("__stored.masked_text")).otherwise(
        col("masked_text")
    )
    with Scratch(target.spark) as scratch:
        upsert_rows(
            target,
            scratch.keep(
                masked.select(*passthrough_cols, masked_text.alias("masked_text"))
            ),
            keys,
        )
    return target
