"""Parse bank posting dates and truncate timestamps independently of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
)

# Matches dd-mm-yyyy. Unlike $, \z rejects a trailing newline.
DATE_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"

# Days 1 to 28, and up to 30 outside February, are valid in every year.
_ALWAYS_VALID_DATE_PATTERN = (
    r"\A(?:0[1-9]|1[0-9]|2[0-8]|(?:29|30)(?!-02))-(?:0[1-9]|1[0-2])-[1-9][0-9]{3}\z"
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def matches_date_pattern(text: Column) -> Column:
    return coalesce(text.rlike(DATE_PATTERN), lit(False))


def parse_calendar_date(text: Column) -> Column:
    """Parse a dd-mm-yyyy string as a date, returning null if it is invalid."""
    return when(matches_date_pattern(text), _try_cast_date(text))


def is_impossible_date(text: Column) -> Column:
    """Check whether the text matches dd-mm-yyyy but is not a valid date, such as 31-02-2025."""
    return when(text.rlike(_ALWAYS_VALID_DATE_PATTERN), False).otherwise(
        matches_date_pattern(text) & parse_calendar_date(text).isNull()
    )


def posting_date(text: Column, run_date: date) -> Column:
    """Parse a dd-mm-yyyy date, defaulting to `run_date` for null or other formats. Nonexistent dates return null."""
    return when(matches_date_pattern(text), _try_cast_date(text)).otherwise(
        lit(run_date)
    )


def utc_day(instant: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(instant), "month")


def _try_cast_date(text: Column) -> Column:
    year = text.substr(7, 4)
    iso_date = concat_ws("-", year, text.substr(4, 2), text.substr(1, 2))
    return when(year != "0000", iso_date.try_cast("date"))
