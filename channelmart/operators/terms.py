"""Product and term mentions in posts: exact statistics, weekly trends and sketches."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.errors import require_between
from channelmart.functions import dates, text
from channelmart.operators.marts import post_day
from channelmart.operators.skew import (
    approx_frequent_values,
    task_salt,
    top_per_group,
    top_rows,
)
from channelmart.sources.datasets import create_local_df

MAX_TERMS = 100

# A sketch of 2**14 registers takes 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def term_uses(
    posts: DataFrame, *columns: Column | str, once_per_post: bool = False
) -> DataFrame:
    """Return one row per term occurrence, with ``term`` and the post's ``columns``."""
    tokens = text.pieces(F.col("message_text"))
    term = F.explode(F.array_distinct(tokens) if once_per_post else tokens).alias(
        "term"
    )
    occurrences = (
        posts.select("message_text", *columns).select(term, "*").drop("message_text")
    )
    return occurrences.filter(text.is_term(F.col("term")))


def count_terms(posts: DataFrame) -> DataFrame:
    """Return a single row with the exact distinct term count as ``total_found``."""
    return term_uses(posts).agg(F.count_distinct("term").alias("total_found"))


def term_mentions(
    posts: DataFrame, identity: tuple[str, ...] = ("message_id",)
) -> DataFrame:
    """Aggregate mention counts and engagement per term.

    Views and forwards are summed once per occurrence. Mentions are distinct values of ``identity``, so by default
    posts in different channels that share an id count once; add ``channel_name`` to count them separately.
    """
    return (
        term_uses(posts, *identity, "views", "forwards")
        .groupBy("term")
        .agg(
            F.count_distinct(*identity).alias("mention_count"),
            F.sum("views").alias("total_views"),
            F.sum("forwards").alias("total_forwards"),
        )
    )


def most_mentioned(
    posts: DataFrame,
    limit: int = 10,
    min_mentions: int = 1,
    mentions: DataFrame | None = None,
) -> DataFrame:
    """Return the top rows of ``term_mentions`` with ``term_rank`` and sorted ``channels``.

    Pass ``mentions`` to reuse a precomputed result. Channels are collected in a second scan for the top terms
    only, to avoid shuffling a set of channel names for every term.
    """
    require_ranking_bounds(limit, min_mentions)
    eligible = (term_mentions(posts) if mentions is None else mentions).filter(
        F.col("mention_count") >= min_mentions
    )
    ranked = top_rows(
        eligible,
        [F.desc("mention_count"), F.desc("total_views"), "term"],
        limit,
        "term_rank",
    )
    ranked_rows = ranked.collect()
    top_terms = F.lit([row.term for row in ranked_rows]).cast("array<string>")
    matched_terms = F.array_intersect(text.pieces(F.col("message_text")), top_terms)
    matches = posts.select(F.explode(matched_terms).alias("term"), "channel_name")
    channels = (
        matches.distinct()
        .groupBy("term")
        .agg(F.sort_array(F.collect_list("channel_name")).alias("channels"))
    )
    joined = channels.join(
        F.broadcast(create_local_df(posts.sparkSession, ranked_rows, ranked.schema)),
        "term",
    )
    return joined.select(*ranked.columns, "channels")


def require_ranking_bounds(limit: int, min_mentions: int) -> None:
    require_between("limit", limit, 1, MAX_TERMS)
    require_between("min_mentions", min_mentions, 1)


def term_statistics(posts: DataFrame) -> DataFrame:
    """Compute counts, engagement and first and last seen timestamps for each term.

    Sorting a post's tokens makes duplicates adjacent, so posts can be counted without a distinct. The two
    remaining distinct counts share one shuffle, whose keys spread a frequent term across many tasks.
    """
    position, term = F.col("position"), F.col("term")
    post_columns = [
        "message_id",
        "channel_name",
        "views",
        "forwards",
        "message_timestamp",
    ]
    occurrences = (
        posts.select(
            F.sort_array(text.pieces(F.col("message_text"))).alias("pieces"),
            *post_columns,
        )
        .select("*", F.posexplode_outer("pieces").alias("position", "term"))
        .filter(text.is_term(term))
        .withColumn("is_first_use", ~term.eqNullSafe(F.get("pieces", position - 1)))
    )
    partial_stats = occurrences.groupingSets(
        [["term", "message_id"], ["term", "channel_name"]],
        "term",
        "message_id",
        "channel_name",
    ).agg(
        F.count("*").alias("occurrences"),
        F.count_if("is_first_use").alias("post_count"),
        F.sum("views").alias("total_views"),
        F.sum("forwards").alias("total_forwards"),
        F.min("message_timestamp").alias("first_seen"),
        F.max("message_timestamp").alias("last_seen"),
    )

    def sum_over_channels(name: str) -> Column:
        return F.sum(F.when(F.col("channel_name").isNotNull(), F.col(name))).alias(name)

    return partial_stats.groupBy("term").agg(
        sum_over_channels("occurrences"),
        sum_over_channels("post_count"),
        F.count("message_id").alias("mention_count"),
        F.count("channel_name").alias("channel_count"),
        sum_over_channels("total_views"),
        sum_over_channels("total_forwards"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def trending(posts: DataFrame, limit: int = 10, min_posts: int = 3) -> DataFrame:
    """Return each week's top terms by week-over-week growth in post count."""
    weekly_counts = (
        term_uses(
            posts, dates.week_start(post_day()).alias("week_start"), once_per_post=True
        )
        .groupBy("week_start", "term")
        .agg(F.count("*").alias("post_count"))
    )
    # A term has at most one row per calendar week here.
    window = Window.partitionBy("term").orderBy("week_start")
    is_next_week = F.datediff("week_start", F.lag("week_start").over(window)) == 7
    trending_terms = (
        weekly_counts.withColumn(
            "previous_count",
            F.when(is_next_week, F.lag("post_count").over(window)).otherwise(0),
        )
        .filter(
            (F.col("post_count") >= min_posts)
            & (F.col("post_count") > F.col("previous_count"))
        )
        .withColumn("growth", (F.col("post_count") + 1) / (F.col("previous_count") + 1))
    )
    order = [F.desc("growth"), F.desc("post_count"), "term"]
    ranked = top_per_group(trending_terms, ["week_start"], order, limit, "term_rank")
    return ranked.select(
        "week_start", "term_rank", "term", "post_count", "previous_count", "growth"
    )


def monthly_sketches(posts: DataFrame) -> DataFrame:
    """Return each month's exact term occurrence count and a HyperLogLog ``sketch`` of its distinct terms."""
    return (
        term_uses(posts, dates.month_start(post_day()).alias("month"))
        .groupBy("month", task_salt())
        .agg(
            F.count("*").alias("occurrences"),
            F.hll_sketch_agg("term", SKETCH_BITS).alias("sketch"),
        )
        .groupBy("month")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            F.date_format("month", "yyyy-MM").alias("period"), "occurrences", "sketch"
        )
    )


def merge_sketches(sketches: DataFrame, *group_columns: str) -> DataFrame:
    """Merge any set of monthly sketches into total ``occurrences`` and estimated ``distinct_terms``."""
    return sketches.groupBy(*group_columns).agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).alias("occurrences"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_terms"),
    )


def frequent_terms(posts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the heavy hitters: every term above ``min_share`` of all occurrences, and none below half that share.

    The sketch is sized to keep its error below ``0.25 * min_share``, and terms are reported when their estimated
    share is at least ``0.75 * min_share``.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must be from 0.0001 to 1, not {min_share!r}")
    estimates = approx_frequent_values(
        term_uses(posts), "term", math.ceil(2 / min_share)
    )
    frequent = estimates.filter(F.col("count") >= 0.75 * min_share * F.col("total"))
    return frequent.toDF("term", "occurrences", "total_occurrences")
