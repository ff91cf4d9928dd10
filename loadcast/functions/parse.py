"""Strict text parsing and small column helpers shared by every feed.

Landed feeds carry numbers and dates as text, with junk, blanks and odd forms.
Each helper accepts exactly one written form and turns everything else into
null, so ANSI mode never raises on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms; \z also refuses a line end after the last character.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"      # yyyy-M-d
SIGNED_INT_TEXT = r"^[+-]?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"           # sign, digits, optional fraction
UTC_MINUTE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z\z"
UTC_SECOND_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0; a null predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def strict_date(c: str | Column) -> Column:
    """A real calendar date written yyyy-M-d with a four-digit year, else null."""
    c = as_col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def _padded(pattern: str) -> str:
    """The pattern with optional surrounding white space."""
    return r"^\s*" + pattern[1:-2] + r"\s*\z"


def strict_int(c: str | Column, trim: bool = True, signed: bool = True) -> Column:
    """The integer the text spells, else null (out-of-range values are null).

    One anchored regular expression validates the text (with surrounding
    white space when ``trim``); the cast itself ignores that white space.
    """
    c = as_col(c)
    pattern = SIGNED_INT_TEXT if signed else DIGITS_TEXT
    return F.when(c.rlike(_padded(pattern) if trim else pattern), c.try_cast("int"))


def strict_double(c: str | Column, trim: bool = True) -> Column:
    """A plain decimal number as double; blank, junk and 'NaN' give null."""
    c = as_col(c)
    return F.when(c.rlike(_padded(DECIMAL_TEXT) if trim else DECIMAL_TEXT), c.try_cast("double"))


def utc_minute_instant(c: str | Column) -> Column:
    """Text yyyy-MM-ddTHH:mmZ as a UTC instant (TimestampType), else null."""
    c = as_col(c)
    return F.when(c.rlike(UTC_MINUTE_TEXT),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mmX")))


def utc_second_wall_clock(c: str | Column) -> Column:
    """Text yyyy-MM-ddTHH:mm:ssZ as that wall-clock time, without zone shift; null if there is no such time."""
    c = as_col(c)
    return F.when(c.rlike(UTC_SECOND_TEXT), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def utc_wall_clock(c: str | Column) -> Column:
    """An instant as its UTC wall-clock time (timestamp_ntz), whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_col(c)), F.expr(EPOCH_NTZ))


def floor_half_hour(c: str | Column) -> Column:
    """A naive timestamp floored to the half hour (time-zone free)."""
    c = as_col(c)
    minutes = F.hour(c) * 60 + F.floor(F.minute(c) / 30) * 30
    return F.timestamp_add("MINUTE", minutes, F.to_date(c).cast("timestamp_ntz"))
