"""Test string parsing, formatting and column expressions against hand-computed values."""

import math
from datetime import datetime

from pyspark.sql.functions import col, concat_ws, transform

from reelstats.functions import measures, parsing, text, times
from tests.helpers import make_df, rows


def assert_function_outputs(spark, function, cases, input_type="STRING"):
    input_df = make_df(spark, enumerate(cases), f"position INT, value {input_type}")
    results = rows(input_df.select("position", function(col("value")).alias("result")))
    assert dict(zip(cases, (result for _, result in results), strict=True)) == cases


def make_null_cases(*invalid_values):
    return dict.fromkeys([None, "", *invalid_values])


def test_parse_number(spark):
    valid = {
        "12": 12,
        " 12.0 ": 12,
        "2.5e3": 2500,
        "-1E-1": -0.1,
        "20000001": 20_000_001,
    }
    invalid = make_null_cases(
        "1,204", "12K", "inf", "Infinity", "NaN", "12d", "0x1p3", "1 2", "12\n", "٣"
    )
    assert_function_outputs(spark, parsing.parse_number, valid | invalid)


def test_parse_integer(spark):
    valid = {"7": 7, "+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    assert_function_outputs(
        spark,
        parsing.parse_integer,
        valid | make_null_cases("2.5", "2e1", "2147483648"),
    )


def test_parse_flag(spark):
    valid = {"true": True, "tRUE": True, "False": False}
    assert_function_outputs(
        spark, parsing.parse_flag, valid | make_null_cases("yes", "1", "t", " true")
    )


def test_parse_duration(spark):
    valid = {
        "PT1H2M3S": 3723,
        "PT45S": 45,
        "P1DT2H": 93_600,
        "P0D": 0,
        "P2W1D": 1_296_000,
        "PT1M": 60,
        "PT4.25S": 4.25,
    }
    invalid = make_null_cases(
        "P", "PT", "P1M", "P1Y", "PT1S1M", "PT1.5M", "pt1s", "10:05", "-PT1S", "PT1S "
    )
    assert_function_outputs(spark, parsing.parse_duration, valid | invalid)


def test_parse_page_time(spark):
    valid = {
        "2024-02-29T10:00:00Z": datetime(2024, 2, 29, 10),
        "2024-01-01T00:10:00.25+05:30": datetime(2023, 12, 31, 18, 40, 0, 250_000),
    }
    invalid = make_null_cases(
        "2023-02-29T10:00:00Z",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00Z",
        "2024-01-01T25:00:00Z",
        "2024-01-01T10:00:00.1234567Z",
    )
    assert_function_outputs(spark, parsing.parse_page_time, valid | invalid)


def test_parse_snapshot_time(spark):
    valid = {
        "2024-01-01 10:00:00Z": datetime(2024, 1, 1, 10),
        "2023-12-31 23:30:00-08:00": datetime(2024, 1, 1, 7, 30),
    }
    invalid = make_null_cases(
        "2024-01-01 10:00:00.5Z", "2024-01-01T10:00:00Z", "2024-01-01", "junk"
    )
    assert_function_outputs(spark, parsing.parse_snapshot_time, valid | invalid)


def test_page_time_to_snapshot_time_preserves_utc_offset(spark):
    valid = {
        "2024-01-01T10:00:00Z": "2024-01-01 10:00:00+00:00",
        "2024-01-01T00:10:59.999+05:30": "2024-01-01 00:10:59+05:30",
    }
    invalid = make_null_cases("2023-02-29T10:00:00Z")
    assert_function_outputs(spark, parsing.page_time_to_snapshot_time, valid | invalid)


def test_local_weekday_can_differ_from_utc_weekday(spark):
    def format_weekdays_and_hour(value):
        timestamp = parsing.parse_snapshot_time(value)
        utc_weekday = times.day_name(times.utc_date(timestamp))
        local_weekday = times.local_day_name(value, timestamp)
        return concat_ws(" ", local_weekday, utc_weekday, times.utc_hour(timestamp))

    cases = {
        "2024-01-01 02:00:00+05:30": "Monday Sunday 20",
        "1969-12-31 23:59:59Z": "Wednesday Wednesday 23",
        "2024-01-01 02:00:00": "",
    }
    assert_function_outputs(spark, format_weekdays_and_hour, cases)


def test_non_finite_numbers_become_null(spark):
    cases = {
        -1.5: -1.5,
        0.0: 0,
        None: None,
        math.nan: None,
        math.inf: None,
        -math.inf: None,
    }
    assert_function_outputs(spark, measures.finite, cases, "DOUBLE")


def test_tag_set_parses_stringified_list(spark):
    cases = {
        """[' A ', "b's", 'c, d', 'a', '', ' ']""": ["a", "b's", "c, d"],
        """['say "hi"', 'open]""": ['say "hi"'],
        "[]": [],
        "N/A": [],
        None: None,
    }
    assert_function_outputs(spark, text.tag_set, cases)


def test_tag_serialization_round_trip(spark):
    tags = [
        "b's",
        'say "hi"',
        "end\\",
        "e",
        "'\"\\x27\\",
        "\\x27",
        "c, d",
        "",
        "a\nb",
        "🚀",
    ]
    quoted_tags = text.extract_quoted_tags(text.format_tags(col("tags")))
    tags_df = make_df(spark, [(tags,), ([],), (None,)], "tags ARRAY<STRING>")
    assert rows(tags_df.select(transform(quoted_tags, text.read_tag))) == rows(tags_df)


def test_tokenization_preserves_combining_marks(spark):
    cases = {
        "cafe\u0301, x1y слово!": ["cafe\u0301", "x", "y", "слово"],
        "12 \U0001f680": [],
    }
    assert_function_outputs(spark, text.words, cases)
