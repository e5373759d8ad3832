"""Cluster near duplicates using min-max hash LSH and exact comparison of full shingle sets.

Any two documents that share a band are either connected or compared, without materializing
candidate pairs. Candidates are compared in *blocks* of bounded size, and each block returns only a
spanning forest:

1. Candidates are grouped by the smallest document id they share a bucket with, which fully resolves
   small groups. Larger groups are partitioned into blocks, with the most central member replicated
   to every block.
2. A bucket stays open (unresolved) while it spans multiple blocks and multiple components. If open
   buckets form a *skewed area* of many blocks, their members are repartitioned for as long as that
   keeps merging the fragments of split groups.
3. Documents left in skewed areas are re-bucketed by their rarest shingles (prefix filtering). The
   blocks of each open bucket are then compared pairwise, unless both contain only the same
   component.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, xxhash64

from reelstats.llm import seating
from reelstats.llm.arrays import to_list_array
from reelstats.llm.corpus import select_doc_texts, select_unique_docs
from reelstats.llm.shingles import SimilarityConfig
from reelstats.llm.stars import merge_star_graphs
from reelstats.llm.tasks import map_groups, map_texts
from reelstats.operators.joins import lookup_join, salted_join, stage_lookup
from reelstats.storage.scratch import stage

BLOCK_SHINGLES = 400_000

# Added to each document's weight to also bound the number of short documents per block.
_DOCUMENT_OVERHEAD = 200


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Find connected components of similar documents and mark the smallest id in each as kept.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` and `kept`. Text that is
    null or has no words never matches. Rows with a null id are dropped, rows with the same id count
    once, and empty input returns no rows. `block_shingles` controls the amount of work per task.
    """
    texts = select_doc_texts(select_unique_docs(docs))
    signatures = stage(_compute_signatures(texts, similarity), "signatures")
    non_empty = signatures.filter(col("n_shingles") > 0)
    exact_duplicates = _collapse_exact_duplicates(non_empty, texts)
    is_exact_duplicate = col("doc_id") == col("component")
    members = _assign_lsh_buckets(
        non_empty.join(exact_duplicates, is_exact_duplicate, "left_anti")
    )
    candidates = stage_lookup(members.select("doc_id").distinct(), "candidates")
    texts = stage(
        texts.join(candidates.join_side, "doc_id", "left_semi"), "candidate-texts"
    )

    root_mappings = [exact_duplicates]
    prev_fragment_count = math.inf
    for seed in count():
        blocks = seating.assign_initial_blocks(members, block_shingles, seed)
        root_mappings.append(
            _compare(texts, seating.assign_block_comparisons(blocks), similarity)
        )
        doc_blocks = _relabel_components(blocks, root_mappings[-1]).drop(
            "company", "parts", "hub"
        )
        members = seating.open_members(members.select("bucket", "doc_id"), doc_blocks)
        if members is None:
            break
        skewed_areas = seating.find_skewed_areas(members, block_shingles)
        fragment_count = (
            skewed_areas.table.agg(F.max("pieces")).first()[0]
            if skewed_areas.row_count
            else 0
        )
        if not seating.CROWD_BLOCKS < fragment_count < prev_fragment_count / 2:
            assignments = seating.assign_remaining_comparisons(
                members, skewed_areas, doc_blocks, texts, similarity, block_shingles
            )
            root_mappings.append(_compare(texts, assignments, similarity))
            break
        prev_fragment_count = fragment_count

    labelled = signatures.select(
        "doc_id", "n_shingles", col("doc_id").alias("component")
    )
    for root_mapping in root_mappings:
        labelled = _relabel_components(labelled, root_mapping)
    is_representative = col("doc_id") == col("component")
    return labelled.withColumn("kept", is_representative).withColumnRenamed(
        "component", "component_id"
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> list:
        hashes, bounds = similarity.hashed_sets(batch["text"])
        keys = similarity.band_keys(hashes, bounds).view(np.int64)
        buckets = to_list_array(keys.ravel(), np.arange(len(bounds)) * similarity.bands)
        return [batch["doc_id"], batch["text_hash"], np.diff(bounds), buckets]

    schema = "doc_id long, text_hash long, n_shingles long, buckets array<long>"
    return map_texts(
        texts.withColumn("text_hash", _text_hash()), compute_batch_signatures, schema
    )


def _text_hash() -> Column:
    return xxhash64("text")


def _collapse_exact_duplicates(signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Map documents with byte-identical text to a single representative.

    Texts that share a hash are compared with an aggregation, which deduplicates within each task
    before the shuffle. On a hash collision, the documents are treated as regular candidates.
    """
    hash_matches = _filter_duplicate_keys(
        signatures.select("doc_id", "text_hash"), "text_hash"
    )
    candidates = stage_lookup(
        hash_matches.select("doc_id", col("least").alias("root")), "twins"
    )
    duplicates = candidates.table.filter(col("doc_id") != col("root"))
    if candidates.row_count:
        distinct_texts = (
            texts.join(candidates.join_side, "doc_id").select("root", "text").distinct()
        )
        collisions = distinct_texts.groupBy("root").count().filter(col("count") > 1)
        duplicates = duplicates.join(
            stage_lookup(collisions, "collided-hashes").join_side, "root", "left_anti"
        )
    return duplicates.select(col("doc_id").alias("component"), "root")


def _assign_lsh_buckets(signatures: DataFrame) -> DataFrame:
    weight = (col("n_shingles") + _DOCUMENT_OVERHEAD).alias("weight")
    entries = signatures.select("doc_id", weight, explode("buckets").alias("bucket"))
    members = stage(_filter_duplicate_keys(entries, "bucket"), "bucket-members")
    return members.withColumnRenamed("least", "area").withColumn(
        "component", col("doc_id")
    )


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return rows with a duplicate key, adding its row count (`size`) and minimum id (`least`)."""
    key_stats = df.groupBy(*keys).agg(
        F.min("doc_id").alias("least"), F.count("*").alias("size")
    )
    duplicate_keys = stage(key_stats.filter(col("size") > 1), "shared-keys")
    return salted_join(df, duplicate_keys, keys, weight="size", spread_by="doc_id")


def _compare(
    texts: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run the comparisons assigned in `seats` and return each merged `component`'s new `root`."""

    def compare_group(group: pa.Table) -> list:
        group = group.sort_by([("side", "ascending"), ("doc_id", "ascending")])
        sides = group["side"].to_numpy()
        old_labels = group["component"].to_numpy()
        split_index = int(np.searchsorted(sides, sides[-1]))
        new_labels = similarity.merge_labels(
            group["text"].combine_chunks(), old_labels, split_index
        )
        is_merged = np.isin(new_labels, new_labels[new_labels != old_labels])
        components, first_indices = np.unique(old_labels[is_merged], return_index=True)
        return [components, new_labels[is_merged][first_indices]]

    candidates = lookup_join(seats, texts, ["doc_id"])
    star_edges = stage(
        map_groups(candidates, "meeting", compare_group, "component long, root long"),
        "stars",
    )
    return stage(
        merge_star_graphs(star_edges).filter(col("component") != col("root")), "merges"
    )


def _relabel_components(df: DataFrame, root_mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, root_mapping, ["component"], "left")
    return joined.withColumn("component", coalesce("root", "component")).drop("root")
