"""Text search and sorting helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import greatest, left, length, lit, lower, rtrim, translate

_PATTERN_SYMBOL = re.compile(r"\\.|.", re.DOTALL)


def format_as_text(value: Column) -> Column:
    """Format a value for display: plain decimals, and no trailing zeros in fractional seconds."""
    return value.cast("string")


def normalize_for_search(value: Column) -> Column:
    """Convert a value to lowercase text for case-insensitive search."""
    return lower(format_as_text(value))


def matches_search(normalized: Column, query: str) -> Column:
    """Check whether ``query`` occurs in a ``normalize_for_search`` result, ignoring case. Null never matches.

    ``%`` matches any sequence of characters, ``_`` matches one, and a backslash escapes the next
    character. Spark's ``ilike`` rejects a backslash before an ordinary character, and can be
    very slow on patterns with many ``%`` wildcards.
    """
    if not query:
        return normalized.isNotNull()
    if not any(char in query for char in "%_\\"):
        return normalized.contains(query.lower())
    return normalized.rlike(_search_regex(query.lower()))


def _search_regex(query: str) -> str:
    segments = [""]
    for token in _PATTERN_SYMBOL.findall(query + "%"):
        if token == "%":
            segments.append("")
        else:
            segments[-1] += "." if token == "_" else rf"\x{{{ord(token[-1]):x}}}"
    # A segment's leftmost match is always sufficient, so atomic groups can prevent backtracking. A
    # trailing backslash escapes the appended %, which anchors the last segment to the end of the value.
    *unanchored, suffix = segments
    regex = "".join(f"(?>.*?{segment})" for segment in unanchored if segment)
    return rf"(?s)\A{regex}" + (rf".*{suffix}\z" if suffix else "")


def russian_sort_key(text: Column) -> Column:
    """Return a case-insensitive sort key for Russian dictionary order, treating ё as е."""
    return translate(lower(text), "ё", "е")


def trim_excess_padding(text: Column, max_length: int | Column) -> Column:
    """Trim trailing spaces beyond ``max_length``. Other characters are never truncated."""
    return left(text, greatest(length(rtrim(text)), lit(max_length)))
