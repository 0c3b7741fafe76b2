"""Column expressions that read delivered text leniently, the same way everywhere.

All readers return NULL for text they cannot read instead of failing the job,
so one bad value never stops a run over billions of rows; the scan operators
count and set such rows aside separately.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal: optional sign, digits, optional fraction ("3", "-3.7", "007", "3.").
SIGNED_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# A finite number in decimal or scientific notation ("0.05", "5e-05", ".5", "-1E3").
FINITE_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A 64-bit integer with optional sign; leading zeros allowed.
INTEGER = r"^[+-]?[0-9]+\z"
# Exposure times: "YYYY-MM-DD HH:MM:SS" or "YYYY-MM-DDTHH:MM:SSZ", both UTC.
SPACE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

PIPE = r"\|"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(c: str | Column) -> Column:
    """Integer part of a signed decimal after trimming spaces, else NULL.

    "3" -> 3, " 3 " -> 3, "3.7" -> 3, "-3.7" -> -3, "007" -> 7;
    "U", "", "1e2" and values outside the 32-bit range -> NULL.
    """
    t = F.trim(col(c))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(SIGNED_DECIMAL), whole.try_cast("int"))


def long_from_text(c: str | Column) -> Column:
    """A 64-bit integer after trimming spaces (leading zeros allowed), else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(INTEGER), t.try_cast("bigint"))


def finite_double(c: str | Column) -> Column:
    """A finite number written in decimal or scientific notation, else NULL.

    "NaN", "Infinity", "null", empty text and overflowing values give NULL.
    """
    x = col(c)
    d = x.try_cast("double")
    return F.when(x.rlike(FINITE_NUMBER) & (F.abs(d) < F.lit(float("inf"))), d)


def utc_timestamp(c: str | Column) -> Column:
    """Read "YYYY-MM-DD HH:MM:SS" or "YYYY-MM-DDTHH:MM:SSZ" as a UTC instant.

    The offset is parsed explicitly, so the result does not depend on the
    session time zone. Impossible dates and any other text give NULL.
    """
    x = col(c)
    return (F.when(x.rlike(SPACE_TIME),
                   F.try_to_timestamp(F.concat(x, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
            .when(x.rlike(ISO_TIME),
                  F.try_to_timestamp(x, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))))


def fields(line: str | Column) -> Column:
    """Split a line on '|' keeping trailing empty fields; no quoting."""
    return F.split(col(line), PIPE, -1)


def field_count(line: str | Column) -> Column:
    """Number of '|'-separated fields; an empty line counts as one field."""
    return F.size(fields(line))


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line; empty text becomes NULL."""
    v = F.get(parts, i)
    return F.when(v != F.lit(""), v)


def plain_level(c: str | Column) -> Column:
    """Level text: integers as plain decimal text, text as is."""
    return col(c).cast("string")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def week_start_monday(day: str | Column) -> Column:
    """The Monday on or before a date."""
    d = col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in hours as a decimal."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(3_600_000_000.0)


def days_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in days as a decimal."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(86_400_000_000.0)


def in_closed_range(c: str | Column, lo: float, hi: float) -> Column:
    """lo <= c <= hi; NULL and NaN give false."""
    x = col(c)
    return F.coalesce(x.between(F.lit(lo), F.lit(hi)) & ~F.isnan(x), F.lit(False))
