"""Parsing raw trip text into typed values with built-in Spark expressions.

Everything here returns a ``Column``; nothing runs in Python.  The rules:

* a position field is a decimal number once surrounding white space is removed:
  optional sign, digits, optional fraction, optional exponent.  Anything else
  (null, empty, ``N/A``, ``-73.98.1``, ``4O.75``, ``73,98``) is bad.  The value is
  the nearest double.
* a time field must read exactly ``yyyy-MM-dd HH:mm:ss``: two-digit fields, a real
  calendar date, hour below 24, no fraction and no ``T``.  Impossible dates such
  as 2015-02-30 or 2015-01-32 come back null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted decimal text: optional sign, digits, optional fraction, optional exponent,
# with white space allowed around it.
DECIMAL_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
# Accepted time text, checked before the calendar check of the pattern parser.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Reasons a trip row is rejected, in the order the checks run.
BAD_TIME = "bad_pickup_time"
BAD_LONGITUDE = "bad_pickup_longitude"
BAD_LATITUDE = "bad_pickup_latitude"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed around a position value: space, tab, line feed, carriage return,
# vertical tab and form feed.
BLANKS = " \t\n\r\x0b\x0c"


def strip_blank(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(BLANKS))


def parse_decimal(c: str | Column) -> Column:
    """The nearest double of decimal text, or null when the text is not a decimal.

    The pattern admits only white space around the number, and the cast to
    double removes it, so no separate trimming pass is needed.
    """
    s = _col(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_timestamp(c: str | Column) -> Column:
    """A ``timestamp_ntz`` for exact ``yyyy-MM-dd HH:mm:ss`` text, else null.

    The shape is checked with a pattern, then the fields go through
    ``try_make_timestamp_ntz``, which returns null for impossible calendar dates
    and hours.  No time zone is involved, so the wall-clock value is kept as is.
    """
    s = _col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).cast("int")

    year, sec = part(1, 4), part(18, 2)
    made = F.try_make_timestamp_ntz(year, part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec)
    return F.when(s.rlike(TIMESTAMP_SHAPE) & (year >= 1) & (sec < 60), made)


def reject_reason(ts: str | Column, lon: str | Column, lat: str | Column) -> Column:
    """The first failing check of a raw (time, longitude, latitude) triple, or null."""
    return (
        F.when(parse_timestamp(ts).isNull(), F.lit(BAD_TIME))
        .when(parse_decimal(lon).isNull(), F.lit(BAD_LONGITUDE))
        .when(parse_decimal(lat).isNull(), F.lit(BAD_LATITUDE))
    )


def fail_on_null(value: Column, message: str | Column) -> Column:
    """Pass ``value`` through, raising a query error on the first null (strict mode)."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(value.isNull(), F.raise_error(msg)).otherwise(value)
