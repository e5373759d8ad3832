"""Word frequencies in each channel's comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    explode,
    lower,
    max_by,
    struct,
)

from reelstats.functions.text import words
from reelstats.operators.ranking import top_n_per_group
from reelstats.sources.pages import parse_comment_texts, parse_video_items

WORDS_PER_CHANNEL = 20


def get_top_comment_words(
    comment_pages: DataFrame, video_pages: DataFrame, top_n: int = WORDS_PER_CHANNEL
) -> DataFrame:
    """Return each channel's `top_n` most frequent comment words.

    Only top-level comments on each video's latest valid comment page are counted.
    """
    latest_comments = (
        parse_comment_texts(comment_pages)
        .filter(col("texts").isNotNull())
        .groupBy("video_id")
        .agg(
            max_by(array_join("texts", " "), struct("run_id", "page_id")).alias("text")
        )
    )
    video_channels = (
        parse_video_items(video_pages, ["channel_title"])
        .dropna(subset=["video_id", "channel_title"])
        .groupBy("video_id")
        .agg(F.max("channel_title").alias("channel_title"))
    )
    # The rows are already partitioned by `video_id`, so the per-video count needs no shuffle.
    word_counts = (
        latest_comments.join(video_channels, "video_id")
        .select(
            "video_id", "channel_title", explode(words(col("text"))).alias("written")
        )
        .groupBy("video_id", "channel_title", lower("written").alias("word"))
        .count()
        .groupBy("channel_title", "word")
        .agg(F.sum("count").alias("occurrences"), count("*").alias("videos"))
    )
    ranked = top_n_per_group(
        word_counts, ["channel_title"], [desc("occurrences"), "word"], top_n
    )
    return ranked.select("channel_title", "rank_no", "word", "occurrences", "videos")
