"""Per-row phrase matching for phrase lists that fit in a task's memory. Text is never shuffled."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, get, lit, rtrim, size, struct

from dimkeeper.functions.tokens import tokenize

_SPANS_TYPE = "array<struct<start:int,length:int,ent_type:string,ent_iob:string>>"


def build_phrase_entry(phrase: Column, ent_type: Column) -> Column:
    """Build a matcher entry: a struct of the phrase, entity type, first word and token count."""
    tokens = tokenize(phrase)
    fields = {
        "phrase": phrase,
        "ent_type": ent_type,
        "first": rtrim(get(tokens, 0)),
        "length": size(tokens),
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


class Matcher:
    """Matches tokens against broadcast phrase lists.

    Each row of ``phrase_lists_df`` has a ``list`` name and an ``entry``. The caller must check that
    the data is small enough to broadcast.
    """

    def __init__(self, phrase_lists_df: DataFrame) -> None:
        # These functions are nested so that they are serialized with the task and executors don't
        # need this package installed.
        def build_index(entries: list[tuple]) -> tuple[dict, dict]:
            lengths_by_word = defaultdict(set)
            for _, _, first_word, length in entries:
                lengths_by_word[first_word].add(length)
            type_by_phrase = {phrase: ent_type for phrase, ent_type, _, _ in entries}
            return type_by_phrase, {
                word: sorted(lengths, reverse=True)
                for word, lengths in lengths_by_word.items()
            }

        def find_spans(
            tokens: list[str], type_by_phrase: dict, lengths_by_word: dict
        ) -> list[tuple]:
            spans, end = [], 0
            for start in [
                i
                for i, token in enumerate(tokens)
                if token.rstrip(" ") in lengths_by_word
            ]:
                for length in (
                    lengths_by_word[tokens[start].rstrip(" ")] if start >= end else ()
                ):
                    span_tokens = tokens[start : start + length]
                    text = "".join(span_tokens)
                    phrase = text if span_tokens[-1] == " " else text.removesuffix(" ")
                    if phrase in type_by_phrase:
                        spans.append(
                            (start, len(span_tokens), type_by_phrase[phrase], "B")
                        )
                        end = start + len(span_tokens)
                        break
            return spans

        def to_python_lists(array: pa.ListArray) -> list[list]:
            """Like ``to_pylist``, but several times faster. Structs become tuples and null lists empty."""
            values = array.flatten()
            end_offsets = (
                array.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
            )
            if pa.types.is_struct(values.type):
                items = list(
                    zip(
                        *[
                            field.to_numpy(zero_copy_only=False).tolist()
                            for field in values.flatten()
                        ]
                    )
                )
            else:
                items = values.to_numpy(zero_copy_only=False).tolist()
            return [
                items[start:end] for start, end in zip([0, *end_offsets], end_offsets)
            ]

        def match(
            tokens: pa.Array, list_names: pa.Array, fallback_entries: pa.Array
        ) -> pa.Array:
            spans = [
                find_spans(
                    row, *(broadcast_indexes.value.get(name) or build_index(entries))
                )
                for row, name, entries in zip(
                    to_python_lists(tokens),
                    list_names.to_pylist(),
                    to_python_lists(fallback_entries),
                )
            ]
            fields = {
                "start": pa.int32(),
                "length": pa.int32(),
                "ent_type": pa.string(),
                "ent_iob": pa.string(),
            }
            return pa.array(spans, pa.list_(pa.struct(fields)))

        entries_by_list = defaultdict(list)
        for name, *entry in zip(
            *phrase_lists_df.select("list", "entry.*").toArrow().to_pydict().values()
        ):
            entries_by_list[name].append(entry)
        broadcast_indexes = phrase_lists_df.sparkSession.sparkContext.broadcast(
            {
                list_name: build_index(entries)
                for list_name, entries in entries_by_list.items()
            }
        )
        self._match = arrow_udf(match, _SPANS_TYPE)
        self._no_entries = lit(None).cast(
            f"array<{phrase_lists_df.schema['entry'].dataType.simpleString()}>"
        )

    def spans(
        self, tokens: Column, list_name: Column, fallback_entries: Column | None = None
    ) -> Column:
        """Return leftmost-longest matches from the named list, or ``fallback_entries`` if it is missing."""
        return self._match(
            tokens,
            list_name,
            self._no_entries if fallback_entries is None else fallback_entries,
        )
