"""Queries that fit the models on a landing folder's snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans.grains import read_videos
from reelstats.plans.models.engagement import fit_engagement_regression
from reelstats.plans.models.forecast import forecast_views
from reelstats.plans.models.segments import segment_channels
from reelstats.plans.models.slot_effects import fit_slot_effects
from reelstats.plans.models.topics import assign_topics, compute_topic_performance


def publish_slot_effects(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate the effect of publish weekday and hour on views, controlling for channel size."""
    return fit_slot_effects(read_videos(spark, landing))


def views_forecast_model(spark: SparkSession, landing: str) -> DataFrame:
    """Train on pre-2024 videos and return actual and predicted log views for the rest."""
    return forecast_views(read_videos(spark, landing)).predictions


def engagement_drivers_model(spark: SparkSession, landing: str) -> DataFrame:
    """Regress engagement on duration, tags, title length, captions and definition."""
    return fit_engagement_regression(read_videos(spark, landing))


def channel_segments(spark: SparkSession, landing: str) -> DataFrame:
    """Cluster channels into four segments by publishing style."""
    return segment_channels(read_videos(spark, landing))


def content_topics(spark: SparkSession, landing: str) -> DataFrame:
    """Learn topics from titles, descriptions and tags, and return their views and engagement."""
    return compute_topic_performance(assign_topics(read_videos(spark, landing)))
