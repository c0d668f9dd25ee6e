"""Parsing of raw numbers and dates into typed values; bad text becomes null.

The input is free text from delivered files. Only plain decimal numbers and
ISO dates are accepted: Spark's own casts would also take '7d' or '  inf',
and a direct string-to-int cast rejects '2.9', so each parse first checks
the shape of the stripped text with a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import _col, stripped_or_null

# Optional sign, digits with an optional fraction (or '.' and digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# yyyy-mm-dd, alone or followed by ' ' or 'T' and a time of day that exists (seconds,
# fraction and a zone optional). Group 1 is the calendar date.
ISO_DATE_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2})?)?$"
)


def parse_number(c: Column | str, stripped: bool = False) -> Column:
    """The value of a plain decimal number as a double, else null.

    With ``stripped`` the input is already stripped, missing values null.
    """
    s = _col(c) if stripped else stripped_or_null(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def coerce_int(c: Column | str, default: int = 0, stripped: bool = False) -> Column:
    """A decimal number truncated toward zero to an int; missing, invalid or
    out-of-range text gives ``default``."""
    return F.coalesce(parse_number(c, stripped).try_cast("int"), F.lit(default))


def parse_iso_date(c: Column | str, stripped: bool = False) -> Column:
    """The calendar date of a valid leading ISO date; the time of day never
    shifts it. Impossible days (2021-02-30) and other forms give null."""
    s = _col(c) if stripped else stripped_or_null(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.substring(s, 1, 10).try_cast("date"))


def date_key(d: Column | str) -> Column:
    """The integer key yyyymmdd of a date, or null."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def utc_date(ts: Column | str, is_local_time: bool = True) -> Column:
    """UTC calendar day of a timestamp.

    A ``timestamp_ntz`` column already holds UTC wall time, so its date is
    taken directly; a zoned ``timestamp`` is converted from epoch micros so
    that the session time zone does not move the day.
    """
    ts = _col(ts)
    if is_local_time:
        return F.to_date(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
