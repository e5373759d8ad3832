"""Assign near-duplicate candidates to comparison tasks, shuffling only ids and sizes.

*Members* are rows of `bucket` and `doc_id`. Each document has a `weight` (roughly its shingle
count) and belongs to a connected `component` of the matches found so far. *Assignments* are rows of
`doc_id`, `component`, `meeting` (the comparison group id) and `side`. In a group with two sides,
only documents on opposite sides are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelstats.llm.crowds import build_prefix_filter_buckets
from reelstats.llm.shingles import SimilarityConfig
from reelstats.operators.joins import (
    StagedLookup,
    lookup_join,
    salted_join,
    stage_lookup,
    summary_join,
)
from reelstats.storage.scratch import stage

# An area is skewed if the members of its open buckets fill more than this many blocks.
CROWD_BLOCKS = 6


def assign_initial_blocks(
    members: DataFrame, block_shingles: int, seed: int
) -> DataFrame:
    """Partition documents into blocks by `home`, the minimum `area` across their buckets.

    Each group's `hub` is the document with the largest total bucket size (`company`).
    """
    docs = members.groupBy("doc_id", "component").agg(
        F.min("area").alias("home"),
        _aliased_max("weight"),
        F.sum("size").alias("company"),
    )
    hub = F.max(struct("company", "doc_id"))["doc_id"].alias("hub")
    return _hash_partition_groups(docs, "home", block_shingles, seed, hub)


def _hash_partition_groups(
    docs: DataFrame, group_col: str, block_shingles: int, seed: int, *extra_aggs: Column
) -> DataFrame:
    """Hash-partition each group into `parts` blocks based on its weight, adding a `block` id."""
    num_parts = least(ceil(F.sum("weight") / block_shingles), ceil(count("*") / 2))
    group_stats = docs.groupBy(group_col).agg(
        num_parts.alias("parts"), count("*").alias("size"), *extra_aggs
    )
    joined = salted_join(
        docs, group_stats, [group_col], weight="size", spread_by="doc_id"
    )
    part = pmod(xxhash64("doc_id", lit(seed)), "parts")
    return stage(
        joined.withColumn("block", xxhash64(group_col, part)).drop("size"), "blocks"
    )


def assign_block_comparisons(blocks: DataFrame) -> DataFrame:
    """Create one comparison group per block, replicating each hub to all blocks of its `home`."""
    parts = sequence(lit(0).cast("long"), col("parts") - 1)
    all_block_ids = transform(parts, lambda part: xxhash64("home", part))
    comparison_ids = when(col("doc_id") == col("hub"), all_block_ids).otherwise(
        array("block")
    )
    assignments = blocks.select(
        "doc_id", "component", explode(comparison_ids).alias("meeting")
    )
    return assignments.withColumn("side", lit(0))


def open_members(members: DataFrame, doc_blocks: DataFrame) -> DataFrame | None:
    """Return the members of open buckets, or None if all buckets are resolved.

    A bucket is open if it spans multiple blocks and multiple components. Each row includes its
    bucket's minimum `home` (`area`), total weight (`load`), largest component by weight (`major`)
    and a hash of its document ids (`guests`).
    """
    members = members.join(doc_blocks, "doc_id")
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.sum("weight").alias("weight"),
        bit_xor(xxhash64("doc_id")).alias("guests"),
        F.min("home").alias("home"),
        F.min("block").alias("first_block"),
        F.max("block").alias("last_block"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        ((count("*") > 1) & (F.min("first_block") < F.max("last_block"))).alias(
            "is_open"
        ),
        F.sum("size").alias("size"),
        F.sum("weight").alias("load"),
        bit_xor("guests").alias("guests"),
        F.min("home").alias("area"),
        F.max(struct("weight", "component")).alias("major"),
    )
    open_buckets = stage_lookup(
        bucket_stats.filter("is_open").drop("is_open"), "open-buckets"
    )
    if not open_buckets.row_count:
        return None
    joined = summary_join(
        members, open_buckets, ["bucket"], weight="size", spread_by="doc_id"
    )
    return stage(joined.drop("home", "block"), "open-members")


def find_skewed_areas(members: DataFrame, block_shingles: int) -> StagedLookup:
    """Find skewed areas and count their documents (`crowd`) and non-singleton components (`pieces`)."""
    area_docs = members.select("area", "doc_id", "component", "weight").distinct()
    component_stats = area_docs.groupBy("area", "component").agg(
        F.sum("weight").alias("weight"), count("*").alias("size")
    )
    area_stats = component_stats.groupBy("area").agg(
        F.sum("weight").alias("total"),
        F.sum("size").alias("crowd"),
        count_if(col("size") > 1).alias("pieces"),
    )
    return stage_lookup(
        area_stats.filter(col("total") > CROWD_BLOCKS * block_shingles), "crowds"
    )


def assign_remaining_comparisons(
    members: DataFrame,
    skewed_areas: StagedLookup,
    doc_blocks: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Assign open bucket members to comparison groups covering every pair that could still match."""
    members = members.withColumn("inviting", col("component") != col("major.component"))
    if not skewed_areas.row_count:
        return _assign_block_pair_comparisons(members, block_shingles)

    joined = summary_join(
        members, skewed_areas, ["area"], "left", weight="crowd", spread_by="doc_id"
    )
    non_skewed = joined.filter(col("crowd").isNull()).select(*members.columns)
    skewed = joined.filter(col("crowd").isNotNull()).groupBy("doc_id", "component")
    skewed = stage_lookup(
        skewed.agg(_is_oversized_component(block_shingles).alias("heavy")), "crowded"
    )
    prefix_buckets = build_prefix_filter_buckets(
        texts.join(skewed.join_side, "doc_id"), similarity
    )
    if (prefix_members := open_members(prefix_buckets, doc_blocks)) is None:
        return _assign_block_pair_comparisons(non_skewed, block_shingles)

    fits_in_block = col("load") <= block_shingles
    small_buckets = prefix_members.filter(fits_in_block).select(
        "doc_id", "component", "guests"
    )
    pair_assignments = _assign_block_pair_comparisons(
        non_skewed.unionByName(prefix_members.filter(~fits_in_block)), block_shingles
    )
    return pair_assignments.union(small_buckets.distinct().withColumn("side", lit(0)))


def _is_oversized_component(block_shingles: int) -> Column:
    """Check whether a document's component dominates any of its buckets and exceeds a block there."""
    in_largest_component = col("component") == col("major.component")
    return bool_or(in_largest_component & (col("major.weight") > block_shingles))


def _assign_block_pair_comparisons(
    members: DataFrame, block_shingles: int
) -> DataFrame:
    """Partition members into blocks and pair each probe block with every block in its bucket.

    A probe block is one with at least one member flagged as `inviting`.
    """
    is_oversized = _is_oversized_component(block_shingles)
    is_probe = bool_or("inviting")
    group_key = xxhash64(
        is_oversized,
        is_probe,
        when(is_oversized, col("component")).otherwise(F.min("area")),
    )
    docs = members.groupBy("doc_id", "component").agg(
        group_key.alias("group"), _aliased_max("weight")
    )
    blocks = _hash_partition_groups(docs, "group", block_shingles, seed=0)
    members = members.join(blocks.select("doc_id", "block"), "doc_id")

    sole_component = when(F.min("component") == F.max("component"), F.min("component"))
    bucket_blocks = members.groupBy("bucket", "block").agg(
        sole_component.alias("sole"), is_probe.alias("inviting")
    )
    bucket_blocks = stage(bucket_blocks, "bucket-blocks")
    probe_blocks = (
        bucket_blocks.filter("inviting")
        .drop("inviting")
        .toDF("bucket", "other", "other_sole")
    )
    block_pair = array_distinct(sort_array(array("block", "other")))
    block_comparisons = (
        lookup_join(bucket_blocks, probe_blocks, ["bucket"])
        .filter(coalesce(col("sole") != col("other_sole"), lit(True)))
        .select(
            "bucket",
            xxhash64(block_pair).alias("meeting"),
            explode(block_pair).alias("block"),
        )
        .groupBy("bucket", "block")
        .agg(collect_set("meeting").alias("meetings"))
    )
    # Most of a document's buckets yield the same comparisons; deduplicate to at most one per block.
    comparison_ids = array_distinct(flatten(collect_set("meetings"))).alias("meetings")
    return (
        lookup_join(members, block_comparisons, ["bucket", "block"])
        .groupBy("doc_id", "component", col("block").alias("side"))
        .agg(comparison_ids)
        .select("doc_id", "component", explode("meetings").alias("meeting"), "side")
    )


def _aliased_max(name: str) -> Column:
    return F.max(name).alias(name)
