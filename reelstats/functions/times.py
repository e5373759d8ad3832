"""Date and time helpers for publish timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def day_name(date: Column) -> Column:
    """Return the English weekday name of a date."""
    return lit(list(DAY_NAMES))[weekday(date)]


def local_day_name(text: Column, timestamp: Column) -> Column:
    """Return the weekday of `text` in its own offset, or null if its parsed `timestamp` is null."""
    return when(
        timestamp.isNotNull(), day_name(substring(text, 1, 10).try_cast("date"))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from `start` to `end`, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
