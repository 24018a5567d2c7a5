"""Queries that fit a model and return its results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.learning import (
    channel_clusters,
    picture_categories,
    topic_discovery,
    topics,
    view_regression,
)
from channelmart.queries import inputs
from channelmart.sources.datasets import read_table
from channelmart.sources.scratch import resolve_output_folder


def classify_post_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on hand-labelled posts and predict a content category for every post."""
    return topics.classify_topics(
        read_table(spark, data_dir, "raw_messages", spread=True),
        read_table(spark, data_dir, "post_labels"),
        f"{resolve_output_folder(spark, output_dir)}/topic_classifier",
    )


def discover_post_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an unsupervised topic model, write the topic dimension, and return each fact row's topic."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/discovered_topics"
    result = topic_discovery.discover_topics(
        inputs.posts(spark, data_dir, spread=True), output_path
    )
    # The dimension has one row per topic, so it is small enough to broadcast.
    post_topics = result.assignments.join(F.broadcast(result.dimension), "topic_key")
    return post_topics.select(
        *topic_discovery.FACT_KEY, "topic_key", "topic_name", "topic_weight"
    )


def learn_image_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Categorise every image with a classifier trained on human labels instead of the fixed rule."""
    return picture_categories.classify_images(
        read_table(spark, data_dir, "image_boxes"),
        read_table(spark, data_dir, "image_labels"),
        f"{resolve_output_folder(spark, output_dir)}/picture_classifier",
    )


def cluster_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the channels into four clusters by their posting behaviour."""
    return channel_clusters.cluster_channels(inputs.posts(spark, data_dir))


def engagement_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log views on images, detected people, weekends and text length, controlling for channel size."""
    return view_regression.fit_log_views(
        read_table(spark, data_dir, "raw_messages"),
        read_table(spark, data_dir, "raw_detections"),
    )
