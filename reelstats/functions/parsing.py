"""Parse string columns into typed values. Malformed values become null instead of raising.

Spark's casts are more permissive than these formats (accepting `NaN`, `12d`, `yes` or a timestamp
without an offset), so each string is validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, split, when
from pyspark.sql.types import DataType

from reelstats.schemas import BOOLEAN, DOUBLE, INT, STRING

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

NUMBER_PATTERN = r"\A *[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)? *\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
PAGE_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d{{1,6}})?{_OFFSET_PATTERN}\z"
)
SNAPSHOT_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}{_OFFSET_PATTERN}\z"
DURATION_PATTERN = r"\AP(?=T?\d)(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?)?\z"

# Seconds per week, day, hour, minute and second, matching the capture groups of DURATION_PATTERN.
_UNIT_SECONDS = (604_800, 86_400, 3_600, 60, 1)


def parse_number(text: Column) -> Column:
    """Parse `12`, ` 12.0 ` or `2.5e3` as a double; `1,204`, `12K`, `inf` and `NaN` become null."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer, returning null for decimals or on overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_flag(text: Column) -> Column:
    """Parse `true` or `false` (case-insensitive) as a boolean."""
    return when(text.rlike(BOOLEAN_PATTERN), text.try_cast("boolean"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a snapshot file field as its declared type."""
    if data_type == STRING:
        return text
    return {DOUBLE: parse_number, INT: parse_integer, BOOLEAN: parse_flag}[data_type](
        text
    )


def parse_page_time(text: Column) -> Column:
    """Parse an API timestamp such as `2024-05-14T23:06:16.25+05:30`."""
    return when(text.rlike(PAGE_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def parse_snapshot_time(text: Column) -> Column:
    """Parse a snapshot timestamp such as `2024-05-14 23:06:16+05:30`."""
    return when(text.rlike(SNAPSHOT_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def page_time_to_snapshot_time(text: Column) -> Column:
    """Convert a valid API timestamp to snapshot format, keeping the offset but not subseconds."""
    reformatted = regexp_replace(text, rf"T({_TIME_PATTERN})(?:\.\d+)?", " $1")
    return when(
        parse_page_time(text).isNotNull(), regexp_replace(reformatted, "Z", "+00:00")
    )


def parse_duration(text: Column) -> Column:
    """Parse an ISO 8601 duration into seconds. Years and months vary in length and yield null."""
    # A missing unit leaves its capture group empty, which the leading zero turns into 0.
    amounts_text = regexp_replace(
        when(text.rlike(DURATION_PATTERN), text),
        DURATION_PATTERN,
        "0$1 0$2 0$3 0$4 0$5",
    )
    amounts = split(amounts_text, " ").cast("array<double>")
    return sum(amounts[index] * seconds for index, seconds in enumerate(_UNIT_SECONDS))
