"""Re-bucket large groups of similar documents with prefix filtering, without losing any matches.

Thousands of variants of one template share LSH bands whether or not they are near-duplicates, and
comparing all pairs would take quadratic time. Under a global shingle ordering, however, the first
shingle a matching pair shares must be in the prefix of both sets (Xiao et al., WWW 2008). With rare
shingles first, a variant that has many is compared only with the few documents that share one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from reelstats.llm.arrays import offsets_to_row_indices, concat_ranges
from reelstats.llm.shingles import SimilarityConfig
from reelstats.llm.tasks import map_texts
from reelstats.operators.joins import stage_lookup, summary_join
from reelstats.storage.scratch import stage

# Number of hash bins in the broadcast shingle frequency table. Any global ordering is correct, so
# collisions only make pruning less effective.
FREQUENCY_BINS = 1 << 20


def build_prefix_filter_buckets(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (`doc_id`, `bucket`, `inviting`) rows covering all matching pairs across components.

    Each such pair shares a bucket in which at least one document has `inviting` set. `docs` must
    have `doc_id`, `text`, `component` and `heavy`, which flags members of large components.
    """
    prefixes_df = stage(_explode_prefix_shingles(docs, similarity), "early-shingles")
    component, is_heavy, size, max_match_size = map(
        col, ("component", "heavy", "size", "reach")
    )
    # The smaller set of a matching pair must be able to match a set of at least its own size.
    in_index_prefix = max_match_size >= size
    bucket_stats_df = prefixes_df.groupBy("bucket").agg(
        ((F.min(component) < F.max(component)) & bool_or(in_index_prefix)).alias(
            "mixed"
        ),
        count("*").alias("rows"),
        F.min(size).alias("least_size"),
        F.max(max_match_size).alias("most_reach"),
        F.max(when(~is_heavy, max_match_size)).alias("light_reach"),
        F.max(when(~is_heavy & ~in_index_prefix, max_match_size)).alias("guest_reach"),
        (F.min(when(is_heavy, component)) < F.max(when(is_heavy, component))).alias(
            "rivals"
        ),
    )
    candidate_buckets = stage_lookup(
        bucket_stats_df.filter("mixed").drop("mixed"), "mixed-buckets"
    )
    # A bucket's only large component is compared only with documents from small components. Those
    # with the shingle in their index prefix are already flagged `inviting`, which covers the pair.
    is_sole_heavy = is_heavy & ~col("rivals")
    size_limit = when(is_sole_heavy, col("light_reach")).otherwise(col("most_reach"))
    generates_pairs = in_index_prefix & (
        ~is_sole_heavy | (size <= coalesce("guest_reach", lit(0)))
    )
    return (
        summary_join(
            prefixes_df,
            candidate_buckets,
            ["bucket"],
            weight="rows",
            spread_by="doc_id",
        )
        .filter((max_match_size >= col("least_size")) & (size <= size_limit))
        .select("doc_id", "bucket", generates_pairs.alias("inviting"))
    )


def _explode_prefix_shingles(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a row per prefix shingle. `reach` is the max matchable set size at that position."""
    frequencies = docs.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(docs, similarity)
    )
    numerator, denominator = similarity.fraction

    def select_prefix_shingles(batch: pa.RecordBatch) -> list:
        hashes, offsets = similarity.hashed_sets(batch["text"])
        row_indices = offsets_to_row_indices(offsets)
        set_sizes = np.diff(offsets)
        # Sets are already sorted by hash, so frequency ties break consistently across documents.
        order = np.lexsort((frequencies.value[hashes % FREQUENCY_BINS], row_indices))
        size = set_sizes[row_indices]
        max_match_size = (size - concat_ranges(0, set_sizes)) * (
            numerator + denominator
        ) // numerator - size
        in_prefix = denominator * max_match_size >= numerator * size
        passthrough_columns = (
            batch.drop_columns("text").take(row_indices[in_prefix]).columns
        )
        return [
            *passthrough_columns,
            hashes[order[in_prefix]].view(np.int64),
            size[in_prefix],
            max_match_size[in_prefix],
        ]

    schema = (
        "doc_id long, component long, heavy boolean, bucket long, size long, reach long"
    )
    return map_texts(
        docs.select("doc_id", "component", "heavy", "text"),
        select_prefix_shingles,
        schema,
    )


def _estimate_shingle_frequencies(
    docs: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    def count_by_bin(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = similarity.hashed_sets(batch["text"])
        return np.unique((hashes % FREQUENCY_BINS).view(np.int64), return_counts=True)

    partial_counts_df = map_texts(
        docs.select("text"), count_by_bin, "cell long, uses long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), FREQUENCY_BINS
    )
