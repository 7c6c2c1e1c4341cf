"""Strict readers for field values that arrive as JSON text.

A field value reaches these readers as text: strings unquoted, numbers and
nested values as they stand in the document. Absent, null and empty values
read as null; a present value that does not fit its type reads as null and
is flagged by ``is_unreadable``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps come as day/month/year hour:minute:second, zero padded.
TIMESTAMP_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
# Integers come as JSON integers or as optionally signed digit strings.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

DURATION_PATTERN = r"^[0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"


def blank_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def read_timestamp(text: Column) -> Column:
    """TIMESTAMP_NTZ from ``dd/MM/yyyy HH:mm:ss``; null if not a real time."""

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    made = F.call_function(
        "try_make_timestamp_ntz",
        part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), part(18, 2),
    )
    # The pattern fixes every position, so the parts are plain substrings.
    return F.when(text.rlike(TIMESTAMP_PATTERN) & (part(7, 4) >= 1), made)


def read_int(text: Column) -> Column:
    """32-bit INT from a JSON integer or digit string; null if out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def read_duration(text: Column) -> Column:
    """Seconds of a duration ``HH:MM:SS``; null for any other text."""

    def part(pos: int) -> Column:
        return F.substring(text, pos, 2).try_cast("bigint")

    return F.when(text.rlike(DURATION_PATTERN), 3600 * part(1) + 60 * part(4) + part(7))


def read_value(text: Column, data_type: T.DataType) -> Column:
    """Read a text value as ``data_type``; empty text reads as null."""
    text = blank_to_null(text)
    if isinstance(data_type, T.TimestampNTZType):
        return read_timestamp(text)
    if isinstance(data_type, T.IntegerType):
        return read_int(text)
    return text


def is_unreadable(text: Column, data_type: T.DataType) -> Column:
    """True when a present, non-empty value does not read as ``data_type``."""
    if isinstance(data_type, T.StringType):
        return F.lit(False)
    present = text.isNotNull() & (text != "")
    return present & read_value(text, data_type).isNull()
