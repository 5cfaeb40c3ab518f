r"""Column expressions for parsing lines of a delimited file.

A field that starts with ``"`` is quoted: separators before the closing quote are literal, and ``\"``
and ``\\`` are escapes for ``"`` and ``\``. Quotes elsewhere are literal. Whitespace is preserved.
Spark's CSV reader parses unclosed quotes leniently; these expressions flag the line as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers match fields of any length without backtracking.
_SEPARATOR = "<separator>"
_FIELD_PATTERN = rf'(?:"(?:[^"\\]++|\\.)*+"|(?!")(?:(?!{_SEPARATOR}).)*+)'
_VALID_LINE_PATTERN = rf"(?s)\A{_FIELD_PATTERN}(?:{_SEPARATOR}{_FIELD_PATTERN})*+\z"
_NEXT_FIELD_PATTERN = rf"(?s)\G(?:\A.|{_SEPARATOR})({_FIELD_PATTERN})"


def separator_pattern(separator: Column) -> Column:
    """Escape ``separator`` for use as a literal in a regular expression."""
    return regexp_replace(separator, r"[^A-Za-z0-9]", r"\\$0")


def is_blank(line: Column) -> Column:
    """Return whether a line has only spaces and tabs. A cheap comparison short-circuits most lines."""
    return (line < "!") & (btrim(line, lit(" \t")) == "")


def split_fields(line: Column, pattern: Column) -> Column:
    """Split a line into unquoted fields, or return null if a quoted field is malformed.

    ``pattern`` comes from :func:`separator_pattern`. Lines without quotes use a plain split.
    """

    def build_regex(template: str) -> Column:
        return replace(lit(template), lit(_SEPARATOR), pattern)

    # Prepend a space as a dummy separator so that an empty first field also matches.
    raw_fields = regexp_extract_all(
        concat(lit(" "), line), build_regex(_NEXT_FIELD_PATTERN), 1
    )
    return when(~line.contains('"'), split(line, pattern)).when(
        regexp_like(line, build_regex(_VALID_LINE_PATTERN)),
        transform(raw_fields, _unquote),
    )


def parse_header(header_line: Column, separator: Column) -> Column:
    """Parse column names from a header line. Names may be quoted like any other field."""
    pattern = separator_pattern(separator)
    return coalesce(split_fields(header_line, pattern), split(header_line, pattern))


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    return nullif(get(fields, index), lit(""))


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), regexp_replace(content, r'\\(["\\])', "$1")
    ).otherwise(field)
