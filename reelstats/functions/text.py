"""String column helpers for tag lists, tokenization and fingerprinting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    sha2,
    substring,
    transform,
    trim,
    when,
)

# A tag in a serialized list ends at the next quote that matches its opening quote.
QUOTED_TAG_PATTERN = "e?'[^']*'|\"[^\"]*\""
WORD_PATTERN = r"[\p{L}\p{M}]+"

# Escape sequences used inside e'...' for tags with both quote types, in the order applied.
_ESCAPES = (("\\", r"\x5c"), ("'", r"\x27"))


def format_tags(tags: Column) -> Column:
    """Serialize an array of tags to a string such as `['12" vinyl', "cook's"]`.

    Each tag is wrapped unchanged in a quote type it does not contain. Only tags with both types
    are escaped, marked by an `e` before the opening quote. Null tags are written as `None`.
    """

    def quote_tag(tag: Column) -> Column:
        escaped = tag
        for character, escape in _ESCAPES:
            escaped = replace(escaped, lit(character), lit(escape))
        return (
            when(tag.isNull(), "None")
            .when(~tag.contains("'"), concat(lit("'"), tag, lit("'")))
            .when(~tag.contains('"'), concat(lit('"'), tag, lit('"')))
            .otherwise(concat(lit("e'"), escaped, lit("'")))
        )

    return concat(lit("["), array_join(transform(tags, quote_tag), ", "), lit("]"))


def extract_quoted_tags(printed: Column) -> Column:
    """Extract the tags from a serialized list such as `['a', "b's"]`, keeping their quotes."""
    return regexp_extract_all(printed, lit(QUOTED_TAG_PATTERN), 0)


def read_tag(quoted: Column) -> Column:
    """Unquote and unescape a tag from `extract_quoted_tags`, exactly reversing `format_tags`."""
    unescaped = substring(quoted, 3, length(quoted) - 3)
    for character, escape in reversed(_ESCAPES):
        unescaped = replace(unescaped, lit(escape), lit(character))
    unquoted = substring(quoted, 2, length(quoted) - 2)
    return when(quoted.startswith("e"), unescaped).otherwise(unquoted)


def tag_set(printed: Column) -> Column:
    """Parse a serialized list into distinct, trimmed, lowercase, non-empty tags."""
    tags = transform(
        extract_quoted_tags(printed), lambda quoted: lower(trim(read_tag(quoted)))
    )
    return array_remove(array_distinct(tags), "")


def words(text: Column) -> Column:
    """Tokenize text into maximal runs of letters and combining marks, without normalizing."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def fingerprint(text: Column) -> Column:
    """Return a compact key for equality comparisons, to avoid shuffling long strings.

    Strings shorter than a SHA-256 hex digest cannot collide with one and are returned unchanged.
    """
    return when(octet_length(text) < 64, text).otherwise(sha2(text, 256))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the order given."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
