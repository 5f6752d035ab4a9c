"""Parsing of user input from form fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, when

from switchyard.schema import TEXT, TIME

# A plain cast is too lenient: it accepts a bare year as a timestamp and ignores tabs around a number.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)? *\z"
)


def parse_field(text: Column, column_type: str) -> Column:
    """Parse input text as ``column_type``, returning null if it is empty or invalid.

    Integers are ASCII digits with an optional sign and must fit the type. Timestamps are a complete,
    valid ISO date with an optional time of day. Both allow leading and trailing spaces.
    """
    if column_type == TEXT:
        return nullif(text, lit(""))
    pattern = TIMESTAMP_PATTERN if column_type == TIME else INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(column_type))
