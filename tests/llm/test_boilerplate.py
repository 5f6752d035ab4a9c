"""Tests for boilerplate removal by per-host line frequency, against a pure Python reference."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from switchyard.llm.boilerplate import drop_boilerplate, host_of, visible_text
from switchyard.llm.jobs import page_content
from switchyard.llm.rows import read_pages
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    with_conflicting_columns,
)


def reference_strip_boilerplate(pages, ratio=0.1, min_pages=3):
    def strip_line(line):
        return line.strip(" \t\v\f\r")

    page_counts = Counter(host for _, host, _ in pages)
    line_counts = Counter(
        (host, line)
        for _, host, text in pages
        for line in set(map(strip_line, (text or "").split("\n")))
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if all(key) and count >= min_pages and count / page_counts[key[0]] > ratio
    }
    for page_id, host, text in pages:
        lines = text.split("\n") if text else []
        content_lines = [
            line for line in lines if (host, strip_line(line)) not in boilerplate
        ]
        yield page_id, host, text and "\n".join(content_lines), len(lines), len(
            lines
        ) - len(content_lines)


def test_page_content_matches_reference(spark, medium_export):
    pages = read_pages(spark, medium_export).select(
        "page_id", host_of("url"), visible_text("html")
    )
    expected = list(reference_strip_boilerplate(pages.collect()))
    assert_same_rows(page_content(spark, medium_export), expected)
    assert any(dropped for *_, dropped in expected)


def test_line_frequency_is_computed_per_host(spark, as_if_large):
    large_host_texts = [
        f"page {n}" + "\nmenu" * (n < 10) + "\n footer\t\n\nfooter" * (n < 11)
        for n in range(100)
    ]
    small_host_texts = ["menu\nnews", "menu", "menu\nfooter", None]
    texts = large_host_texts + small_host_texts + small_host_texts
    hosts = ["large"] * 100 + ["small"] * 4 + [None] * 4
    result = drop_boilerplate(
        documents(spark, texts, sources=hosts), host_column="source"
    )
    by_id = {row.doc_id: (row.text, row.n_dropped) for row in result.collect()}
    assert by_id[0] == ("page 0\nmenu\n", 2)
    assert [by_id[n] for n in range(100, 104)] == [
        ("news", 1),
        ("", 1),
        ("footer", 1),
        (None, 0),
    ]
    assert [by_id[n] for n in range(104, 108)] == [
        (text, 0) for text in small_host_texts
    ]


def test_counts_duplicate_pages_once_when_enabled(spark, as_if_large):
    duplicate_texts = [
        "article\nin two lines\nfooter",
        "footer\n\n article\nin two lines",
    ] * 100
    unique_texts = [f"page {n}" + "\nfooter" * (n < 3) for n in range(20)]
    df = documents(
        spark, [*duplicate_texts, *unique_texts, None], sources=["site"] * 221
    )
    result = drop_boilerplate(
        with_conflicting_columns(df), host_column="source", copies_count_once=True
    )
    assert Counter(row.text for row in result.collect()) == {
        "article\nin two lines": 100,
        "\n article\nin two lines": 100,
        **{f"page {n}": 1 for n in range(20)},
        None: 1,
    }


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *(
            "".join(f"line {n}\nsame\n" for n in range(end))
            for end in range(99_998, 100_001)
        ),
    ]
    df = documents(spark, texts, ids=[None] * len(texts)).select(
        "doc_id", "source", "text"
    )
    expected = reference_strip_boilerplate(df.collect(), ratio=0.05)
    assert_same_rows(drop_boilerplate(df, ratio=0.05, host_column="source"), expected)


def test_handles_conflicting_columns_and_empty_input(spark):
    result = drop_boilerplate(
        with_conflicting_columns(documents(spark, ["a"] * 3)), host_column="source"
    )
    assert_preserves_columns(result, {"n_lines", "n_dropped"})
    assert drop_boilerplate(documents(spark, []), host_column="source").isEmpty()


@pytest.mark.parametrize(
    ("function", "given", "expected"),
    [
        (host_of, "HTTP://someone@WWW.Example.org:8080/a b?c=//d", "www.example.org"),
        (host_of, "no url", None),
        (
            visible_text,
            '<script>a="</p>"</script><p>1 &amp;lt; <b>2</b><br><!-- <p> -->3 < 4',
            "1 &lt; 2\n3 < 4",
        ),
        (visible_text, "<li>cut off<style>p{", "cut off"),
    ],
)
def test_extracts_host_and_visible_text(spark, function, given, expected):
    assert spark.range(1).select(function(lit(given))).first()[0] == expected
