"""Tests for column expressions, covering edge cases and parity with Python reference implementations."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from switchyard.functions.draws import round_to_integer, word_at
from switchyard.functions.fields import parse_field
from switchyard.functions.text import (
    trim_excess_padding,
    matches_search,
    russian_sort_key,
    normalize_for_search,
    format_as_text,
)
from switchyard.functions.times import add_hours, moment, month_label, seconds_between
from switchyard.operators.frames import create_literal_df
from tests.compare import collect_tuples


def evaluate_columns(spark, *columns):
    aliased_columns = [column.alias(f"c{i}") for i, column in enumerate(columns)]
    return list(collect_tuples(spark.range(1).select(*aliased_columns))[0])


def reference_like(value: str, search: str) -> bool:
    tokens = re.findall(r"\\.|.", f"%{search.lower()}%", re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token) or re.escape(token[-1]) for token in tokens
    )
    return re.fullmatch(regex, value.lower(), re.DOTALL) is not None


texts = st.text("аАёЕ%_\\.\n🚉(", max_size=5)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(texts, min_size=20, max_size=30), st.lists(texts, min_size=20, max_size=30)
)
def test_search_follows_sql_like_semantics(spark, values, searches):
    df = create_literal_df(
        spark, [{"value": value} for value in values], "value string"
    )
    matches = array(
        *(
            matches_search(normalize_for_search(col("value")), search)
            for search in searches
        )
    )
    expected = [
        ([reference_like(value, search) for search in searches],) for value in values
    ]
    assert collect_tuples(df.select(matches)) == expected


def test_search_corner_cases(spark):
    cases = [
        ("abc", "a_c", True),
        ("ab", "a\\b", True),
        ("ЁЛКА", "ёлк", True),
        ("елка", "ёлк", False),
        ("100%", "100\\", True),
        ("100% sure", "100\\", False),
        (None, "%", None),
        ("а" * 20_000, "а%" * 12 + "б", False),
    ]
    matches = [
        matches_search(normalize_for_search(lit(value)), search)
        for value, search, _ in cases
    ]
    assert evaluate_columns(spark, *matches) == [expected for _, _, expected in cases]


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            "int",
            {" 12 ": 12, "+12": 12, "0012": 12, "-0": 0, "-2147483648": -(2**31)},
            [
                "12.0",
                "1e3",
                "None",
                " ",
                "１２",
                "2147483648",
                "\t1",
                "1\n",
                "1 2",
                "+",
                "",
            ],
        ),
        (
            "bigint",
            {"3000000000": 3 * 10**9, "0" * 30 + "7": 7},
            ["9223372036854775808"],
        ),
        (
            "timestamp_ntz",
            {
                "2024-02-29": datetime(2024, 2, 29),
                " 2025-03-09T02:30 ": datetime(2025, 3, 9, 2, 30),
                "0001-01-01 23:59:59.12": datetime(1, 1, 1, 23, 59, 59, 120_000),
                "1582-10-10": datetime(1582, 10, 10),
            },
            [
                "2025",
                "2025-03",
                "10:30",
                "2025-02-29",
                "0000-01-01",
                "2025-01-01 24:00",
                "2025-01-01 10:00Z",
                "2025-01-01 10:00:00.1234567",
                "2025-1-1",
                "now",
            ],
        ),
    ],
)
def test_parse_field_parses_valid_input_and_returns_null_otherwise(
    spark, kind, readable, unreadable
):
    actual = evaluate_columns(
        spark, *(parse_field(lit(text), kind) for text in [*readable, *unreadable])
    )
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_trims_only_spaces_beyond_max_length(spark):
    trimmed = [
        trim_excess_padding(lit(text), 3)
        for text in ("a ", "a    ", "abcd  ", "abc\t ")
    ]
    assert evaluate_columns(spark, *trimmed) == ["a ", "a  ", "abcd", "abc\t"]


def test_russian_sort_key_ignores_case_and_yo_diacritic(spark):
    names = ["Ежов", "ёлкин", "Ермаков", "жуков", "Яшин"]
    keys = evaluate_columns(spark, *(russian_sort_key(lit(name)) for name in names))
    assert keys == sorted(keys) and names != sorted(names)


def test_time_functions_ignore_session_time_zone_dst(spark):
    dst_transition_df = spark.range(1).select(
        moment("2025-03-09 01:00").alias("a"),
        moment("2025-03-09 03:00:00.000001").alias("b"),
    )
    actual = dst_transition_df.select(
        seconds_between("a", "b"), add_hours(col("a"), 1.5), month_label(col("a"))
    )
    assert collect_tuples(actual) == [
        (7200.000001, datetime(2025, 3, 9, 2, 30), "2025-03")
    ]


def test_rejects_timestamp_with_time_zone():
    with pytest.raises(ValueError, match="no time zone"):
        moment("2025-01-01T00:00+03:00")


def test_format_as_text_drops_trailing_zeros(spark):
    times = [
        format_as_text(moment(text))
        for text in ("2024-01-01 10:00:00.120", "2024-01-01 10:00")
    ]
    assert evaluate_columns(spark, *times) == [
        "2024-01-01 10:00:00.12",
        "2024-01-01 10:00:00",
    ]


def test_rounding_and_word_lookup(spark):
    assert evaluate_columns(
        spark, *(round_to_integer(lit(x)) for x in (2.5, 2.7, 3.5))
    ) == [2, 3, 4]
    words = [word_at(["a", "b"], lit(position)) for position in (-1, 0, 1, 2, 3, 2**40)]
    assert evaluate_columns(spark, *words) == [None, None, "a", "b", None, None]
