"""Metrics derived from view, like and comment counts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def per_thousand(count: Column, views: Column) -> Column:
    """Return the count per thousand views, or null if `views` is zero or null."""
    return try_divide(count, views) * 1000


def engagement(likes: Column, comments: Column, views: Column) -> Column:
    """Return likes plus comments per thousand views, treating hidden (null) counts as zero."""
    return when(
        views > 0, (zero_if_null(likes) + zero_if_null(comments)) * 1000 / views
    )
