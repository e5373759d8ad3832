"""Helpers that normalize, deduplicate and filter input documents for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    struct,
    to_json,
)

from reelstats.operators.joins import stage_lookup
from reelstats.operators.repeats import deduplicate_by_key


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def sanitize_utf8(column_name: str) -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty(column_name))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text` from every row, for use in a Python task."""
    return docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep the row whose text sorts last for each non-null ID, preserving all columns."""
    row_json = to_json(struct("*"))
    valid_df = df.filter(col(id_column).isNotNull())
    return deduplicate_by_key(valid_df, id_column, [desc(text_column), row_json.desc()])


def select_unique_docs(docs: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `text`) row per non-null ID, treating null text as empty."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    )


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` to `excluded_df` on `doc_id`, shuffling only if `excluded_df` is large."""
    lookup = stage_lookup(excluded_df.select("doc_id"), "unwanted-ids")
    return docs.join(
        lookup.join_side, docs["doc_id"] == lookup.table["doc_id"], "left_anti"
    )
