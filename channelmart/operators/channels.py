"""Channel-level metrics, cross-channel rankings and per-channel outlier detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.functions import dates
from channelmart.operators.activity import (
    TOTAL_COLUMNS,
    total_aggregates,
    views_per_message,
)
from channelmart.operators.marts import post_day
from channelmart.operators.skew import (
    SkewAwareLookup,
    exact_median,
    task_salt,
    with_running_sum,
)
from channelmart.sources.scratch import materialize

CHANNEL_KEY = ["channel_name"]
SHARE_BLOCKS = 4096
# A KLL sketch of this size is exact for smaller groups, and otherwise within about 0.07% of the true rank.
QUANTILE_SKETCH_SIZE = 4096


def engagement(posts: DataFrame) -> DataFrame:
    """Compute total views, total forwards and average views per post for each channel."""
    totals = posts.groupBy("channel_name").agg(*total_aggregates())
    return totals.select(
        "channel_name", "total_views", "total_forwards", views_per_message()
    )


def media_mix(posts: DataFrame) -> DataFrame:
    """Count posts with and without an image for each channel."""
    return posts.groupBy("channel_name").agg(
        F.count_if("has_image").alias("messages_with_images"),
        F.count_if(~F.col("has_image")).alias("messages_without_images"),
        F.count("*").alias("total_messages"),
    )


def content_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``image_share``, ``weekend_share`` and ``avg_length``."""
    return [
        (F.count_if("has_image") / F.count("*")).alias("image_share"),
        (F.count_if(dates.is_weekend(post_day())) / F.count("*")).alias(
            "weekend_share"
        ),
        F.avg("message_length").alias("avg_length"),
    ]


def rank_by_image_share(
    posts: DataFrame, min_posts: int = 20, z_threshold: float = 2
) -> DataFrame:
    """Rank channels by their share of image posts and flag outliers by z-score."""
    share = F.col("image_share")
    per_channel = posts.groupBy("channel_name").agg(
        F.count("*").alias("message_count"), *content_aggregates()
    )
    channels = materialize(
        per_channel.filter(F.col("message_count") >= min_posts).select(
            "channel_name", "message_count", share
        )
    )
    share_counts = channels.groupBy(share).count().withColumn("descending", -share)
    share_counts = share_counts.withColumn(
        "block", F.floor(F.col("descending") * SHARE_BLOCKS)
    )
    ranks = with_running_sum(share_counts, [], ["descending"], "count").select(
        share, (F.col("running") - F.col("count") + 1).cast("int").alias("share_rank")
    )
    stddev = F.when(F.min(share) < F.max(share), F.stddev_pop(share))
    z_score = (share - channels.agg(F.avg(share)).scalar()) / channels.agg(
        stddev
    ).scalar()
    rounded_z = F.round("z_score", 6)
    reliance = (
        F.when(rounded_z > z_threshold, "high")
        .when(rounded_z < -z_threshold, "low")
        .otherwise("usual")
    )
    return (
        SkewAwareLookup(ranks, ["image_share"])
        .join_to(channels)
        .select(*channels.columns, "share_rank", z_score.alias("z_score"))
        .withColumn("reliance", reliance)
    )


def behavior_profile(posts: DataFrame) -> DataFrame:
    """Profile each channel's posting cadence, inactivity gaps, timing, content and reach.

    Posts are scanned once, using grouping sets to aggregate each channel by day, by hour of day and by view count.
    """
    grains = {
        "day": post_day(),
        "hour": F.hour("message_timestamp"),
        "reach": F.col("views"),
    }
    grouped = posts.withColumns(grains).groupingSets(
        [[*CHANNEL_KEY, grain] for grain in grains], *CHANNEL_KEY, *grains
    )
    content_aggs = F.count_if("has_image").alias("pictures"), F.sum(
        "message_length"
    ).alias("characters")
    summary = materialize(grouped.agg(*total_aggregates(), *content_aggs))
    daily_totals, hourly_totals, view_histogram = (
        summary.dropna(subset=grain) for grain in grains
    )
    weekend_count = F.when(
        dates.is_weekend(F.col("day")), F.col("message_count")
    ).otherwise(0)
    numerators = {
        "weekend_share": weekend_count,
        "image_share": "pictures",
        "avg_length": "characters",
    }
    forward_rate = F.when(
        F.col("total_views") > 0, F.col("total_forwards") / F.col("total_views")
    )
    return (
        daily_totals.groupBy("channel_name")
        .agg(
            *[F.sum(name).alias(name) for name in TOTAL_COLUMNS],
            *[
                (F.sum(numerator) / F.sum("message_count")).alias(name)
                for name, numerator in numerators.items()
            ],
        )
        .join(_posting_cadence(daily_totals), CHANNEL_KEY)
        .join(_peak_hours(hourly_totals), CHANNEL_KEY)
        .join(
            exact_median(view_histogram, CHANNEL_KEY, "reach", "message_count"),
            CHANNEL_KEY,
        )
        .select(
            "channel_name",
            "message_count",
            "active_days",
            "longest_streak",
            "longest_silence",
            "peak_hour",
            "weekend_share",
            "image_share",
            "avg_length",
            F.col("median").alias("median_views"),
            forward_rate.alias("forward_rate"),
        )
    )


def view_outliers(posts: DataFrame, mad_threshold: float = 10) -> DataFrame:
    """Return posts with views more than ``mad_threshold`` median absolute deviations (MAD) above the channel median.

    The median and MAD are both exact and computed from one histogram of views, which avoids sorting the posts.
    """
    histogram = materialize(_view_histogram(posts))
    medians = exact_median(histogram, CHANNEL_KEY, "views", "posts").withColumnRenamed(
        "median", "median_views"
    )
    deviation = F.col("views") - F.col("median_views")
    abs_deviations = (
        SkewAwareLookup(medians, CHANNEL_KEY)
        .join_to(histogram)
        .withColumn("distance", F.abs(deviation))
    )
    stats = exact_median(
        abs_deviations, [*CHANNEL_KEY, "median_views"], "distance", "posts"
    ).filter(F.col("median") > 0)
    mad = F.col("median")
    return (
        SkewAwareLookup(stats, CHANNEL_KEY)
        .join_to(posts)
        .filter(deviation > mad_threshold * mad)
        .select(
            "message_id",
            "channel_name",
            "views",
            "median_views",
            mad.alias("median_deviation"),
            (deviation / mad).alias("outlier_score"),
        )
    )


def view_percentiles(
    posts: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate view percentiles per channel, plus an overall row with a null channel.

    Sketches are merged in two salted stages, so no single task receives a sketch from every other task.
    """
    partial_sketches = (
        posts.select("channel_name", "views", task_salt().alias("salt"))
        .groupingSets([["salt", "channel_name"], ["salt"]], "salt", "channel_name")
        .agg(
            F.count("*").alias("posts"),
            F.kll_sketch_agg_bigint("views", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        merged, F.lit([percentile / 100 for percentile in percentiles])
    )
    return partial_sketches.groupBy("channel_name").agg(
        F.sum("posts").alias("message_count"),
        *[
            estimates[index].cast("int").alias(f"views_p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
    )


def _view_histogram(posts: DataFrame) -> DataFrame:
    return posts.groupBy("channel_name", "views").agg(F.count("*").alias("posts"))


def _posting_cadence(daily_totals: DataFrame) -> DataFrame:
    """Compute posting streaks and gaps. Window partitions have one row per active day, bounded by the calendar."""
    window = Window.partitionBy("channel_name").orderBy("day")
    gap_days = F.datediff("day", F.lag("day").over(window)) - 1
    streak_start = F.max(F.when(~F.col("silence").eqNullSafe(0), F.col("day"))).over(
        window
    )
    return (
        daily_totals.withColumn("silence", gap_days)
        .withColumn("streak", F.datediff("day", streak_start) + 1)
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("active_days"),
            F.max("streak").alias("longest_streak"),
            F.coalesce(F.max("silence"), F.lit(0)).alias("longest_silence"),
        )
    )


def _peak_hours(hourly_totals: DataFrame) -> DataFrame:
    peak_hour = F.min_by("hour", F.struct(-F.col("message_count"), "hour"))
    return hourly_totals.groupBy("channel_name").agg(peak_hour.alias("peak_hour"))
