"""Timestamp parsing and calendar fields, in UTC regardless of the session time zone.

Malformed strings and invalid dates return null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    quarter,
    substring,
    timestamp_seconds,
    trim,
    try_to_timestamp,
    unix_seconds,
    weekday,
    weekofyear,
    when,
    year,
)

_ISO_8601 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-]\d\d:\d\d)?+\z"
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, trimming spaces and assuming UTC if it has no offset."""
    text = trim(text)
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    # In a UTC session this condition is constant-folded, which avoids parsing a time zone per row.
    is_unambiguous = current_timezone().isin("UTC", "Etc/UTC") | has_offset
    zoned_text = when(is_unambiguous, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(_ISO_8601), zoned_text.try_cast("timestamp"))


def parse_utc_time(text: Column, pattern: str) -> Column:
    """Parse a timestamp without a time zone as UTC, using a Spark datetime pattern."""
    return try_to_timestamp(concat(text, lit("Z")), lit(pattern + "X"))


def parse_us_date(text: Column) -> Column:
    """Parse a month/day/year date such as 3/7/2024 or 03/07/2024."""
    is_well_formed = text.rlike(r"\A\d\d?/\d\d?/\d{4}\z")
    return when(is_well_formed, utc_date(parse_utc_time(text, "M/d/yyyy")))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(_SECONDS_PER_DAY)))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    second_of_day = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    return floor(second_of_day / _SECONDS_PER_HOUR).cast("int")


def calendar_fields(date: Column) -> dict[str, Column]:
    """Return a date's calendar attributes by name. Weeks follow ISO 8601, so Monday is day 1."""
    return {
        "year": year(date),
        "quarter": quarter(date),
        "month": month(date),
        "month_name": date_format(date, "MMMM"),
        "day": dayofmonth(date),
        "day_of_week": weekday(date) + 1,
        "day_name": date_format(date, "EEEE"),
        "week_of_year": weekofyear(date),
        "is_weekend": (weekday(date) >= 5).cast("int"),
    }
