"""Exact deduplication in pure Spark SQL: group by a 128-bit hash, then verify byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
    unhex,
)

from reelstats.llm.corpus import select_unique_docs
from reelstats.operators.joins import salted_join, stage_lookup, summary_join
from reelstats.storage.scratch import stage

# Matches any ASCII whitespace run except a single space, the common case that needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(docs: DataFrame, *, hash_bytes: int = 16) -> DataFrame:
    """Group documents with equal text after `collapse_whitespace`, marking the lowest id as kept.

    Returns one row per document: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`, the
    digest of the normalized text. Null text is treated as empty. Rows with a null id are dropped,
    rows with the same id count once, and empty input gives an empty result.

    Documents are grouped by the first `hash_bytes` of the digest. Texts are compared only within
    groups of two or more, using a partial aggregation that deduplicates each task's rows before
    the shuffle. Hash collisions add run time but never change the result.
    """
    texts = select_unique_docs(docs)
    normalized_text = collapse_whitespace(col("text"))
    digests = stage(
        texts.select("doc_id", unhex(sha2(normalized_text, 256)).alias("digest")),
        "digests",
    )
    hashed = digests.select("doc_id", substring("digest", 1, hash_bytes).alias("hash"))
    hash_groups = stage_lookup(
        _groups(hashed, "hash").filter(col("group_size") > 1), "hash-groups"
    )
    grouped = summary_join(
        hashed, hash_groups, ["hash"], weight="group_size", spread_by="doc_id"
    )
    members = stage_lookup(grouped.drop("hash"), "hash-members")

    candidates = texts.join(members.join_side, "doc_id").select(
        "doc_id", col("keep_id").alias("hash_group"), normalized_text.alias("text")
    )
    # A text whose minimum id differs from that of its hash group indicates a hash collision.
    text_groups = _groups(candidates, "hash_group", "text")
    colliding_groups = text_groups.filter(col("keep_id") != col("hash_group"))
    collisions = stage_lookup(colliding_groups, "collided-texts")
    duplicates = (
        _resolve_hash_collisions(candidates, collisions.table)
        if collisions.row_count
        else members.join_side
    )

    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _groups(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )


def _resolve_hash_collisions(candidates: DataFrame, collisions: DataFrame) -> DataFrame:
    """Split hash groups that contain collisions into one group per distinct text."""
    matched = salted_join(
        candidates,
        collisions,
        ["hash_group", "text"],
        "left",
        weight="group_size",
        spread_by="doc_id",
    )
    regrouped = stage(
        matched.select("doc_id", coalesce("keep_id", "hash_group").alias("group")),
        "parted",
    )
    return salted_join(
        regrouped,
        _groups(regrouped, "group"),
        ["group"],
        weight="group_size",
        spread_by="doc_id",
    ).drop("group")
