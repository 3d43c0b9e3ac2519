"""Strict parsing of the feed's dates and timestamps, and arithmetic that ignores the session time zone.

Spark's casts accept padding, partial dates and zone offsets, so the format is validated first and the
cast only checks that the date and time exist.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP = r"\A\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

# Strings that sort below this start with a sign, padding or year 0.
_FIRST_YEAR = "0001"


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` string as a date; return null for anything else.

    Once the separators and both ends are validated, the cast accepts only digits between them. Checking
    just those characters is several times faster than a regular expression.
    """
    has_separators = (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-")
    ends_are_digits = (text >= _FIRST_YEAR) & text.substr(10, 1).between("0", "9")
    return F.when(
        (F.octet_length(text) == 10) & has_separators & ends_are_digits, text
    ).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ss[.ffffff]` string as `timestamp_ntz`; return null for anything else."""
    return F.when((text >= _FIRST_YEAR) & text.rlike(_ISO_TIMESTAMP), text).try_cast(
        "timestamp_ntz"
    )


def _parse_date_format(text: Column, pattern: str, iso_replacement: str) -> Column:
    return F.when(
        text.rlike(pattern),
        parse_date(F.regexp_replace(text, pattern, iso_replacement)),
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a `dd/MM/yyyy` string as a date; return null for anything else."""
    return _parse_date_format(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")


def parse_compact_date(text: Column) -> Column:
    """Parse a `yyyyMMdd` string as a date; return null for anything else."""
    return _parse_date_format(text, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")


def calendar_day(day: date | None) -> Column:
    """Return a date literal. `lit` fails for years before 1000, which mistyped dates can have."""
    return F.lit(day and day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal. `lit` would interpret the value in the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two `timestamp_ntz` values, ignoring daylight saving time."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_starts(start: date, end: date) -> Column:
    """Return an array of month start dates, from the month of `start` to the month of `end` inclusive."""
    return F.sequence(
        F.lit(start.replace(day=1)), F.lit(end), F.expr("INTERVAL 1 MONTH")
    )
