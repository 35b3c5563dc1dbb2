"""Date and time helpers for comments and reports. All values are timezone-naive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    date_format,
    lit,
    lower,
    lpad,
    octet_length,
    position,
    substr,
    substring,
    when,
)

# Example: 05-Mar-2015.
DATE_FORMAT = "dd-MMM-yyyy"
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_DATE_PATTERN = r"\A[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z"
_PARSEABLE_DATE_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"
_MONTH_NAMES = "|".join(MONTHS).title()


def date_text(date: Column) -> Column:
    """Format a date as ``05-Mar-2015``."""
    return date_format(date, DATE_FORMAT)


def format_timestamp(timestamp: datetime) -> str:
    """Format a run's start or end time as ``05-Mar-2015 01:04:05 PM``, regardless of locale."""
    month = MONTHS[timestamp.month - 1].title()
    am_pm = "AM" if timestamp.hour < 12 else "PM"
    return f"{timestamp:%d}-{month}-{timestamp:%Y %I:%M:%S} {am_pm}"


def matches_date_pattern(text: Column) -> Column:
    """Check whether the entire string matches the date pattern, without validating the date."""
    return text.rlike(_DATE_PATTERN)


def parse_date(text: Column) -> Column:
    """Parse a string such as ``5-MAR-2015``, returning null if it is not a valid date."""
    padded = lpad(text, len(DATE_FORMAT), "0")
    month = array_position(lit(list(MONTHS)), lower(substring(padded, 4, 3)))
    iso_date = concat_ws("-", substring(padded, 8, 4), month, substring(padded, 1, 2))
    return when(text.rlike(_PARSEABLE_DATE_PATTERN), iso_date.try_cast("date"))


def local_timestamp_literal(timestamp: datetime) -> Column:
    """Build a literal that preserves its wall-clock time regardless of the session time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def date_text_code(text: Column) -> Column:
    """Encode a string in the exact :func:`date_text` format as an integer; otherwise return null.

    A formatted date's code is unique to that string, so code equality implies string equality.
    """
    year = substr(text, lit(8)).cast("bigint")
    month = position(substring(text, 4, 3), lit(_MONTH_NAMES))
    day = substring(text, 1, 2).cast("int")
    is_well_formed = text.rlike(
        rf"\A[0-9]{{2}}-({_MONTH_NAMES})-([0-9]{{4}}|[+-][0-9]{{4,7}})\z"
    )
    return when(
        is_well_formed, ((year * 100 + month) * 100 + day) * 100 + octet_length(text)
    )
