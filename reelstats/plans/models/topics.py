"""Cluster videos into topics by their text metadata and compare topic performance."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    avg,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expm1,
    lit,
    log,
    log1p,
    lower,
    pmod,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
)

from reelstats.functions.text import words
from reelstats.operators.cosine_kmeans import fit_cosine_clusters
from reelstats.operators.ranking import top_n_per_group
from reelstats.storage.scratch import stage, stage_with_metrics

logger = logging.getLogger(__name__)

NUM_TOPICS = 24
TERMS_PER_TOPIC = 8
# Feature hashing fixes the model size at NUM_TOPICS * NUM_HASH_BUCKETS for any vocabulary.
NUM_HASH_BUCKETS = 1 << 16

_URL_PATTERN = r"https?://\S+"


def assign_topics(
    videos: DataFrame, topics: int = NUM_TOPICS, num_buckets: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Return each video's `topic` and its `top_terms`, along with channel, views and engagement.

    Videos are clustered by cosine similarity of the IDF-weighted distinct terms in their title,
    description and tags. The topic is null only for videos with no terms.
    """
    text = regexp_replace(
        concat_ws(" ", "title", "description", "tags"), _URL_PATTERN, " "
    )
    hashed_terms = transform("terms", lambda term: pmod(F.hash(term), lit(num_buckets)))
    passthrough_cols = ["video_id", "channel_title", "view_count", "engagement"]
    documents, (nonempty_count,) = stage_with_metrics(
        videos.select(
            *passthrough_cols, array_distinct(words(lower(text))).alias("terms")
        ).withColumn("buckets", array_distinct(hashed_terms)),
        "video-terms",
        count_if(size("terms") > 0),
    )
    topic = lit(None).cast("int")
    if nonempty_count:
        idf = _compute_idf(documents, nonempty_count, num_buckets)
        clusters = fit_cosine_clusters(documents, "video_id", idf, topics)
        logger.info(
            "topics settled in %d passes at cost %.4f", clusters.passes, clusters.cost
        )
        topic = clusters.nearest(videos.sparkSession, col("buckets"))
    assignments = documents.withColumn("topic", topic)
    labels = broadcast(
        _get_top_terms(assignments.filter(size("terms") > 0), nonempty_count)
    )
    return assignments.join(labels, "topic", "left").select(
        *passthrough_cols, "topic", "top_terms"
    )


def compute_topic_performance(assignments: DataFrame) -> DataFrame:
    """Aggregate size, views and engagement by topic. `typical_views` is robust to outliers."""
    return assignments.groupBy("topic", "top_terms").agg(
        count("*").alias("videos"),
        count_distinct("channel_title").alias("channels"),
        avg("view_count").alias("avg_views"),
        expm1(avg(log1p("view_count"))).alias("typical_views"),
        avg("engagement").alias("avg_engagement"),
    )


def _compute_idf(
    documents: DataFrame, video_count: int, num_buckets: int
) -> np.ndarray:
    """Compute each bucket's inverse document frequency, smoothed so that it is always positive."""
    bucket_counts = (
        documents.select(explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    bucket_ids, doc_freqs = (
        column.to_numpy() for column in bucket_counts.toArrow().columns
    )
    return np.log(
        (video_count + 1)
        / np.maximum(np.bincount(bucket_ids, doc_freqs, num_buckets), 1)
    )


def _get_top_terms(assignments: DataFrame, video_count: int) -> DataFrame:
    """Return one row per topic with its top terms, ranked by frequency-weighted log lift."""
    # Real terms are never empty, so an empty-string sentinel counts the videos in each topic.
    topic_terms = assignments.select(
        "topic", explode(array_append("terms", "")).alias("term")
    )
    counts = stage(topic_terms.groupBy("topic", "term").count(), "topic-terms")
    topic_sizes = counts.filter(col("term") == "").select(
        "topic", col("count").alias("size")
    )
    base_rate = F.sum("count").over(Window.partitionBy("term")) / video_count
    scored_terms = (
        counts.join(broadcast(topic_sizes), "topic")
        .withColumn("score", col("count") * log(col("count") / col("size") / base_rate))
        .filter(col("score") > 0)
    )
    top_terms = top_n_per_group(
        scored_terms, ["topic"], [desc("score"), "term"], TERMS_PER_TOPIC
    )
    sorted_terms = sort_array(collect_list(struct("rank_no", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        array_join(sorted_terms, ", ").alias("top_terms")
    )
