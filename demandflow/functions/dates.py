"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar day as a date, else NULL.

    Nothing is trimmed: a trailing blank or another layout gives NULL. The
    text must equal its own parsed date printed back as ``yyyy-MM-dd``; that
    round trip of a cast is exact and much cheaper than a pattern parser.
    """
    parsed = text.try_cast("date")
    return F.when(parsed.cast("string") == text, parsed)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def hours_since_midnight_utc(ts: Column, day: Column) -> Column:
    """Hours from 00:00 UTC of ``day`` to ``ts``, as a double."""
    return (F.unix_micros(ts) - F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)) / F.lit(float(MICROS_PER_HOUR))


def month_label(day: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(day, "yyyy-MM")


def iso_year(day: Column) -> Column:
    """ISO 8601 week-numbering year: the year of the Thursday of the date's week."""
    return F.year(F.date_add(day, 3 - F.weekday(day)))
