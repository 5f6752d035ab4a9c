"""Boilerplate removal based on per-host line frequency.

A menu on every page of a small site is rare in the corpus, and a phrase that is common in the corpus
may be rare on every site. Line frequency is therefore computed per host, relative to its page count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_remove,
    btrim,
    call_function,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from switchyard.llm.rows import packed_field, null_to_empty, pack_rows, unpack_rows
from switchyard.operators.skew import lookup_join
from switchyard.sources.scratch import materialize

_WHITESPACE = " \t\v\f\r"

# Non-rendered HTML elements, elements that start a new line, and common HTML entities.
_HIDDEN_TAGS = "script|style|title|noscript|template"
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li"
    "|main|nav|ol|p|pre|section|table|td|th|tr|ul"
)
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def find_boilerplate_lines(
    pages_df: DataFrame,
    ratio: float = 0.1,
    min_pages: int = 3,
    host_column: str = "host",
    text_column: str = "text",
    copies_count_once: bool = False,
) -> DataFrame:
    """Return the ``host`` and ``line_hash`` of lines on more than ``ratio`` of a host's pages.

    ``pages`` counts the pages containing the line, and ``host_pages`` is the host's total. A line must
    appear on at least ``min_pages`` pages, or every line of a tiny site would qualify. Text is split on
    line feeds, and lines are trimmed and compared by 64-bit hash; blank lines are ignored.

    With ``copies_count_once``, a host's pages with the same set of lines are deduplicated for both
    counts, so a repeatedly crawled article is not mistaken for the site's template.
    """
    if not 0 < ratio <= 1:
        raise ValueError("the ratio must be above 0 and at most 1")
    hashes = array_except(
        transform(_lines(text_column), _hash_line), array(_hash_line(lit("")))
    )
    page_hashes_df = pages_df.select(
        col(host_column).alias("host"), hashes.alias("hashes")
    ).where("host IS NOT NULL")
    if copies_count_once:
        page_hashes_df = materialize(
            page_hashes_df.withColumn("hashes", sort_array("hashes")).distinct()
        )
    host_totals_df = materialize(
        page_hashes_df.groupBy("host").agg(count("*").alias("host_pages"))
    )
    # Grouping by line with partial aggregation before the shuffle avoids skew from large hosts. For an
    # inner explode, Catalyst would infer a filter that splits and hashes every text a second time.
    line_counts_df = (
        page_hashes_df.select("host", explode_outer("hashes").alias("line_hash"))
        .where("line_hash IS NOT NULL")
        .groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    frequencies_df = lookup_join(
        line_counts_df, host_totals_df, "host", "inner", keys_from=page_hashes_df
    )
    return frequencies_df.where(col("pages") / col("host_pages") > ratio)


def drop_boilerplate(
    pages_df: DataFrame,
    ratio: float = 0.1,
    min_pages: int = 3,
    host_column: str = "host",
    text_column: str = "text",
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove the lines flagged by ``find_boilerplate_lines`` and add ``n_lines`` and ``n_dropped``.

    Every occurrence is removed, but no page is dropped: an all-boilerplate page gets empty text. Null
    text stays null, has zero lines and counts as a page. Each duplicate row also counts unless
    ``copies_count_once`` is set. Pages without a host are unchanged, and lines on exactly ``ratio``
    of the pages are kept.
    """
    boilerplate_df = find_boilerplate_lines(
        pages_df, ratio, min_pages, host_column, text_column, copies_count_once
    )
    # Array size is bounded by (the host's mean lines per page) / ratio, regardless of its page count.
    host_hashes_df = materialize(
        boilerplate_df.groupBy("host").agg(
            sort_array(collect_list("line_hash")).alias("common")
        )
    )
    joined_df = lookup_join(
        pack_rows(pages_df, host=col(host_column)), host_hashes_df, "host"
    )

    array_exprs = {
        "lines": _lines(packed_field(text_column)),
        "is_common": transform(
            transform("lines", _hash_line),
            lambda line: _sorted_array_contains(line, col("common")),
        ),
        "rest": F.filter("lines", lambda _, index: ~col("is_common")[index]),
    }
    # Use explode so each array is evaluated once. A projection could be inlined into the next lambda.
    for name, array_expr in array_exprs.items():
        joined_df = joined_df.withColumn(name, explode(array(array_expr)))
    has_text = packed_field(text_column) != ""
    return unpack_rows(
        joined_df,
        **{
            text_column: when(has_text, array_join("rest", "\n")).otherwise(
                packed_field(text_column)
            )
        },
        n_lines=when(has_text, size("lines")).otherwise(0),
        n_dropped=size("lines") - size("rest"),
    )


def host_of(url: Column | str) -> Column:
    """Extract the lowercase hostname without user info or port, or null if the URL has no host."""
    host = regexp_extract(
        url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return nullif(lower(host), lit(""))


def visible_text(html: Column | str) -> Column:
    """Extract the visible text from HTML, one line per block element."""
    hidden_pattern = rf"(?is)<(?:!--.*?(?:-->|\z)|({_HIDDEN_TAGS})\b.*?(?:</\1\s*>|\z))"
    text = regexp_replace(html, hidden_pattern, "")
    text = regexp_replace(text, rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*>", "\n")
    text = regexp_replace(text, r"<[/!A-Za-z][^<>]*>", "")
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return array_join(array_remove(split(text, "\n"), ""), "\n")


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, since long pages can contain very many boilerplate lines."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    bits = sequence(log2(size(sorted_array)).cast("int"), lit(0))
    return get(sorted_array, aggregate(bits, lit(0), search_step)).eqNullSafe(value)


def _lines(text: Column | str) -> Column:
    return split(null_to_empty(text), "\n")


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_WHITESPACE)))
