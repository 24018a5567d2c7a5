"""Network analysis of channels linked by shared adverts or by mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions import text
from channelmart.functions.keys import fingerprint
from channelmart.operators import graphs
from channelmart.operators.skew import SkewAwareLookup
from channelmart.sources.scratch import materialize

MIN_ADVERT_LENGTH = 40


def copy_rings(posts: DataFrame, min_length: int = MIN_ADVERT_LENGTH) -> DataFrame:
    """Group channels into rings: connected components of channels that post identical long texts.

    A ring is labelled with its minimum channel name, and a channel with no shared texts is a singleton ring. Channels
    that post a text are linked only to the minimum among them, so a text in n channels yields n edges instead of n^2.
    """
    adverts = posts.filter(F.col("message_length") >= min_length)
    hashes = adverts.select(
        F.col("channel_name").alias("source"),
        fingerprint(F.col("message_text")).alias("text"),
    )
    hashes = materialize(hashes.distinct())
    hubs = (
        hashes.groupBy("text")
        .agg(F.min("source").alias("target"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = materialize(
        SkewAwareLookup(hubs, ["text"])
        .join_to(hashes)
        .groupBy("source", "target")
        .count()
    )
    members = graphs.connected_components(
        edges.filter(F.col("source") != F.col("target"))
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_name"), F.count("*").alias("ring_size")
    )
    channel_rings = (
        SkewAwareLookup(rings, ["component"])
        .join_to(members)
        .withColumnRenamed("node", "channel_name")
    )
    shared_counts = edges.groupBy(F.col("source").alias("channel_name")).agg(
        F.sum("count").alias("shared_texts")
    )
    return (
        posts.select("channel_name")
        .distinct()
        .join(channel_rings.join(shared_counts, "channel_name"), "channel_name", "left")
        .select(
            "channel_name",
            F.coalesce("ring_name", "channel_name").alias("ring_name"),
            "ring_size",
            "shared_texts",
        )
        .fillna({"ring_size": 1, "shared_texts": 0})
    )


def mention_rank(posts: DataFrame) -> DataFrame:
    """Compute each channel's PageRank in the ``@`` mention graph and the number of channels that mention it."""
    mentions = materialize(
        posts.select(
            F.col("channel_name").alias("source"),
            F.explode_outer(text.extract_mentions(F.col("message_text"))).alias("node"),
        )
        .groupBy("source", "node")
        .agg(F.count("*").alias("weight"))
    )
    channels = SkewAwareLookup(
        mentions.select(F.col("source").alias("node")).distinct(), ["node"]
    )
    edges = channels.join_to(
        mentions.filter(F.col("source") != F.col("node")), "left_semi"
    )
    in_degrees = edges.groupBy("node").agg(F.count("*").alias("mentioned_by"))
    return (
        graphs.page_rank(channels.rows, edges.withColumnRenamed("node", "target"))
        .join(in_degrees, "node", "left")
        .select(
            F.col("node").alias("channel_name"),
            "mentioned_by",
            F.col("rank").alias("influence"),
        )
        .fillna({"mentioned_by": 0})
    )
