"""Expressions for arrays of token spans. Each span has a zero-based ``start`` and a ``length``.

Arguments are evaluated many times, so pass plain column references. No expression slices or
extends a full array once per element, which keeps them efficient on multi-megabyte texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

_MIN_CHUNK_SIZE = 64


def select_leftmost_longest(matches: Column) -> Column:
    """Greedily select non-overlapping spans from ``matches``, left to right.

    ``matches`` must be non-empty and sorted by start, then longest first. Appending copies the array,
    so long inputs are processed in chunks of about sqrt(n) spans, each with its own accumulator.
    """
    match_count = size(matches)
    chunk_size = greatest(lit(_MIN_CHUNK_SIZE), sqrt(match_count).cast("int"))

    def append_if_disjoint(acc: Column, index: Column) -> Column:
        is_disjoint = matches[index]["start"] >= _span_end(element_at(acc, -1))
        return when(is_disjoint, array_append(acc, matches[index])).otherwise(acc)

    def process_chunk(acc: Column, start: Column) -> Column:
        indices = sequence(start, least(start + chunk_size, match_count) - 1)
        chunk_spans = aggregate(indices, array(element_at(acc, -1)), append_if_disjoint)
        return concat(acc, F.slice(chunk_spans, 2, chunk_size))

    return aggregate(
        sequence(lit(0), match_count - 1, chunk_size), array(matches[0]), process_chunk
    )


def apply_spans(tokens: Column, spans: Column, *, join_gaps: bool = False) -> Column:
    """Tag tokens with the entity types and IOB tags defined by ``spans``.

    ``spans`` must be null, or sorted and non-overlapping. Each span has an ``ent_type`` and the
    ``ent_iob`` of its first token. Other tokens get type '' and tag O; with ``join_gaps``, consecutive
    O tokens are concatenated into one, which is sufficient for masking and much cheaper to compute.
    """
    spans = coalesce(spans, array())

    def tag_gap(start: Column, end: Column) -> Column:
        if join_gaps:
            return array(
                _make_tagged_token(
                    concat_ws(
                        "", _transform_range(start, end, lambda index: tokens[index])
                    )
                )
            )
        return _transform_range(
            start, end, lambda index: _make_tagged_token(tokens[index])
        )

    def tag_entity(span: Column) -> Column:
        def tag_token(index: Column) -> Column:
            iob = when(index == span["start"], span["ent_iob"]).otherwise("I")
            return _make_tagged_token(tokens[index], span["ent_type"], iob)

        return _transform_range(span["start"], _span_end(span), tag_token)

    def tag_segment(start: Column, span: Column) -> Column:
        """Tag a span and the gap before it. A trailing null span marks the end of the text."""
        return concat(
            tag_gap(start, coalesce(span["start"], size(tokens))), tag_entity(span)
        )

    segments = zip_with(
        array_prepend(transform(spans, _span_end), 0), spans, tag_segment
    )
    return when(tokens.isNotNull(), flatten(segments))


def _span_end(span: Column) -> Column:
    return span["start"] + span["length"]


def _transform_range(
    start: Column, end: Column, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each index from ``start`` (inclusive) to ``end`` (exclusive)."""
    return when(start < end, transform(sequence(start, end - 1), func)).otherwise(
        array()
    )


def _make_tagged_token(
    text: Column, ent_type: Column | str = "", ent_iob: Column | str = "O"
) -> Column:
    return struct(
        text.alias("token_text"),
        lit(ent_type).alias("ent_type"),
        lit(ent_iob).alias("ent_iob"),
    )
