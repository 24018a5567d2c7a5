"""Analytical queries on channels, post volume, engagement and images."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.operators import (
    activity,
    channel_identity,
    channels,
    networks,
    trends,
    visual,
)
from channelmart.queries import inputs
from channelmart.queries import shared_sql as sql
from channelmart.queries.inputs import TODAY
from channelmart.sources import storage
from channelmart.sources.datasets import read_table, table_path
from channelmart.sources.scratch import materialize, resolve_output_folder
from channelmart.sources.tables import publish


def channel_month_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts and views by channel and month of the year."""
    return activity.month_of_year_views(inputs.posts(spark, data_dir))


CHANNEL_MONTH_VIEWS_SQL = f"""
WITH {sql.POSTS}
SELECT channel_name, month(day)::INT AS month, count(*) AS message_count, sum(views)::BIGINT AS total_views
FROM posts GROUP BY ALL"""


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per channel and calendar month, in chronological order."""
    return activity.monthly_volume(inputs.posts(spark, data_dir)).orderBy(
        "year", "month", "channel_name"
    )


MONTHLY_VOLUME_SQL = f"""
WITH {sql.POSTS}
SELECT channel_name, year(day)::INT AS year, month(day)::INT AS month, count(*) AS message_count
FROM posts GROUP BY ALL"""


def daily_volume(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Count posts per day starting 30 days before ``today``, as a time series for spike detection."""
    return activity.daily_volume(
        inputs.posts(spark, data_dir), today - timedelta(days=30)
    ).orderBy("full_date")


DAILY_VOLUME_SQL = f"""
WITH {sql.POSTS} SELECT day AS full_date, count(*) AS message_count FROM posts WHERE day >= '2025-05-31' GROUP BY day"""


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average engagement per channel, ordered by total views descending."""
    return channels.engagement(inputs.posts(spark, data_dir)).orderBy(
        F.desc("total_views"), "channel_name"
    )


CHANNEL_ENGAGEMENT_SQL = f"""
WITH {sql.POSTS}
SELECT * EXCLUDE message_count FROM (SELECT channel_name, {sql.ACTIVITY_TOTALS} FROM posts GROUP BY channel_name)"""


def channel_media_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's posts with and without an image."""
    return channels.media_mix(inputs.posts(spark, data_dir))


CHANNEL_MEDIA_MIX_SQL = f"""
WITH {sql.POSTS}
SELECT channel_name, count(*) FILTER (has_image) AS messages_with_images,
    count(*) FILTER (NOT has_image) AS messages_without_images, count(*) AS total_messages
FROM posts GROUP BY channel_name"""


def channel_visual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize analysed images, detections per image and categories per channel, ordered by image count descending."""
    return visual.channel_profile(inputs.images(spark, data_dir)).orderBy(
        F.desc("images_analyzed"), "channel_name"
    )


CHANNEL_VISUAL_PROFILE_SQL = f"""
WITH {sql.IMAGES}
SELECT channel_name, count(DISTINCT message_id) AS images_analyzed, avg(num_detections) AS avg_detections_per_image,
    count(*) FILTER (image_category = 'promotional') AS promotional_count,
    count(*) FILTER (image_category = 'product_display') AS product_display_count,
    count(*) FILTER (image_category = 'lifestyle') AS lifestyle_count
FROM images GROUP BY channel_name"""


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return image count, engagement and detection confidence per category, ordered by average views descending."""
    return visual.category_performance(inputs.images(spark, data_dir)).orderBy(
        F.desc("avg_views")
    )


CATEGORY_PERFORMANCE_SQL = f"""
WITH {sql.IMAGES}
SELECT image_category, count(*) AS image_count, avg(views) AS avg_views, avg(forwards) AS avg_forwards,
    avg(confidence_score) AS avg_confidence
FROM images GROUP BY image_category"""


def high_confidence_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent (channel, object class) pairs among high-confidence detections."""
    return visual.top_channel_class_pairs(inputs.images(spark, data_dir))


HIGH_CONFIDENCE_DETECTIONS_SQL = f"""
WITH {sql.IMAGES}
SELECT channel_name, detected_class, count(*) AS detection_count, avg(confidence_score) AS avg_confidence,
    avg(views) AS avg_views
FROM images WHERE confidence_score >= 0.7 GROUP BY ALL
ORDER BY detection_count DESC, channel_name, detected_class NULLS LAST LIMIT 20"""


def people_engagement_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement lift of images with people over product-only images, per channel."""
    return visual.people_lift(inputs.images(spark, data_dir))


PEOPLE_ENGAGEMENT_LIFT_SQL = f"""
WITH {sql.IMAGES}, kinds AS (
    SELECT channel_name, image_category = 'product_display' AS is_product, count(*) AS n, avg(views) AS mean_views,
        avg(forwards) AS mean_forwards, var_samp(views) AS variance
    FROM images WHERE image_category IN ('promotional', 'lifestyle', 'product_display') GROUP BY ALL HAVING n >= 2)
SELECT channel_name, a.n AS people_images, b.n AS product_images, a.mean_views AS people_avg_views,
    b.mean_views AS product_avg_views, a.mean_views / nullif(b.mean_views, 0) AS views_lift,
    a.mean_forwards / nullif(b.mean_forwards, 0) AS forwards_lift,
    (a.mean_views - b.mean_views) / nullif(sqrt(a.variance / a.n + b.variance / b.n), 0) AS t_statistic
FROM kinds a JOIN kinds b USING (channel_name) WHERE NOT a.is_product AND b.is_product"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each channel's daily volume against its trailing four-week baseline and flag spikes."""
    return trends.volume_spikes(inputs.posts(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH {sql.POSTS}, days AS (SELECT channel_name, day, count(*) AS n FROM posts GROUP BY ALL),
scored AS (SELECT * FROM days QUALIFY day - min(day) OVER (PARTITION BY channel_name) >= 28)
SELECT s.channel_name, s.day AS full_date, s.n AS message_count, avg(coalesce(b.n, 0)) AS baseline_mean,
    (s.n - baseline_mean) / greatest(stddev_pop(coalesce(b.n, 0)), 1) AS spike_score,
    round(spike_score, 6) >= 3 AS is_spike
FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM scored) s
LEFT JOIN days b ON b.channel_name = s.channel_name AND b.day = s.day - back
GROUP BY s.channel_name, s.day, s.n"""


def posting_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seasonality in volume and engagement by quarter, month, weekday, weekend and hour."""
    return trends.time_profile(inputs.posts(spark, data_dir))


POSTING_TIME_PROFILE_SQL = f"""
WITH {sql.POSTS}
SELECT time_unit, slot, count(*) AS message_count, count(*) / (SELECT count(*) FROM posts) AS message_share,
    count(DISTINCT channel_name) AS channels, avg(views) AS avg_views, avg(forwards) AS avg_forwards
FROM (SELECT *, unnest(['quarter', 'month', 'day_of_week', 'weekend', 'hour']) AS time_unit,
        unnest([quarter(day), month(day), isodow(day), (isodow(day) >= 6)::INT, hour(message_timestamp)])::INT AS slot
    FROM posts)
GROUP BY time_unit, slot"""


def engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's monthly engagement, month-over-month change and running total, including empty months."""
    return trends.monthly_engagement(inputs.posts(spark, data_dir))


ENGAGEMENT_TREND_SQL = f"""
WITH {sql.POSTS}, dated AS (SELECT *, date_trunc('month', day)::DATE AS month_start FROM posts),
months AS (
    SELECT channel_name, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT channel_name, min(month_start) AS earliest, max(month_start) AS latest FROM dated GROUP BY ALL))
SELECT *, engagement - lag(engagement) OVER by_month AS engagement_change,
    (sum(engagement) OVER by_month)::BIGINT AS running_engagement
FROM (SELECT channel_name, month_start, count(views) AS message_count,
        coalesce(sum(views) + sum(forwards), 0)::BIGINT AS engagement, avg(views) AS avg_views
    FROM months LEFT JOIN dated USING (channel_name, month_start) GROUP BY ALL)
WINDOW by_month AS (PARTITION BY channel_name ORDER BY month_start)"""


def message_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length distribution and average views per bucket for posts with and without an image."""
    return trends.length_distribution(inputs.posts(spark, data_dir))


MESSAGE_LENGTH_DISTRIBUTION_SQL = f"""
WITH {sql.POSTS}
SELECT has_image, if(message_length BETWEEN 1 AND 49, 1, message_length // 50 * 50) AS length_from,
    count(*) AS message_count, avg(views) AS avg_views,
    sum(message_count) OVER (PARTITION BY has_image ORDER BY length_from)
        / sum(message_count) OVER (PARTITION BY has_image) AS cumulative_share
FROM posts GROUP BY has_image, length_from"""


def visual_reliance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by their share of posts with images and flag high and low outliers."""
    return channels.rank_by_image_share(inputs.posts(spark, data_dir))


VISUAL_RELIANCE_OUTLIERS_SQL = f"""
WITH {sql.POSTS}
SELECT *, (rank() OVER (ORDER BY image_share DESC))::INT AS share_rank,
    (image_share - avg(image_share) OVER ()) / nullif(stddev_pop(image_share) OVER (), 0) AS z_score,
    CASE WHEN round(z_score, 6) > 2 THEN 'high' WHEN round(z_score, 6) < -2 THEN 'low' ELSE 'usual' END AS reliance
FROM (SELECT channel_name, count(*) AS message_count, count(*) FILTER (has_image) / count(*) AS image_share
    FROM posts GROUP BY channel_name HAVING count(*) >= 20)"""


def channel_behavior_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each channel's posting behavior: regularity, inactivity gaps, timing, content and reach."""
    return channels.behavior_profile(inputs.posts(spark, data_dir))


CHANNEL_BEHAVIOR_PROFILE_SQL = f"""
WITH {sql.POSTS}, days AS (
    SELECT channel_name, day - (row_number() OVER by_day)::INT AS streak, day - lag(day) OVER by_day - 1 AS silence
    FROM (SELECT DISTINCT channel_name, day FROM posts) WINDOW by_day AS (PARTITION BY channel_name ORDER BY day)),
rhythm AS (
    SELECT channel_name, max(n)::INT AS longest_streak, coalesce(max(silence), 0)::INT AS longest_silence
    FROM (SELECT channel_name, streak, count(*) AS n, max(silence) AS silence FROM days GROUP BY ALL) GROUP BY ALL),
peaks AS (
    SELECT channel_name, first(hour ORDER BY n DESC, hour)::INT AS peak_hour
    FROM (SELECT channel_name, hour(message_timestamp) AS hour, count(*) AS n FROM posts GROUP BY ALL) GROUP BY ALL)
SELECT channel_name, count(*) AS message_count, count(DISTINCT day) AS active_days, longest_streak, longest_silence,
    peak_hour, avg((isodow(day) >= 6)::INT) AS weekend_share, avg(has_image::INT) AS image_share,
    avg(message_length) AS avg_length, median(views::DOUBLE) AS median_views,
    if(sum(views) > 0, sum(forwards) / sum(views), NULL) AS forward_rate
FROM posts JOIN rhythm USING (channel_name) JOIN peaks USING (channel_name) GROUP BY ALL"""


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with views far above their channel's median, which may be viral or inflated."""
    return channels.view_outliers(inputs.posts(spark, data_dir))


ENGAGEMENT_OUTLIERS_SQL = f"""
WITH {sql.POSTS}
SELECT *, median(abs(views - median_views)) OVER (PARTITION BY channel_name) AS median_deviation,
    (views - median_views) / median_deviation AS outlier_score
FROM (SELECT message_id, channel_name, views, median(views::DOUBLE) OVER (PARTITION BY channel_name) AS median_views
    FROM posts)
QUALIFY median_deviation > 0 AND views - median_views > 10 * median_deviation"""


def approx_view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate view count percentiles, per channel and overall."""
    return channels.view_percentiles(inputs.posts(spark, data_dir))


def copy_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of channels linked by identical adverts, a sign of coordinated selling."""
    return networks.copy_rings(inputs.posts(spark, data_dir))


COPY_RINGS_SQL = f"""
WITH RECURSIVE {sql.POSTS},
adverts AS (SELECT DISTINCT channel_name, message_text FROM posts WHERE message_length >= 40),
links AS (
    SELECT a.channel_name, b.channel_name AS other, message_text
    FROM adverts a JOIN adverts b USING (message_text) WHERE a.channel_name <> b.channel_name),
reach(origin, reached) AS (
    SELECT channel_name, channel_name FROM posts
    UNION
    SELECT origin, other FROM reach JOIN (SELECT DISTINCT channel_name, other FROM links) ON channel_name = reached)
SELECT origin AS channel_name, min(reached) AS ring_name, count(*) AS ring_size,
    (SELECT count(DISTINCT message_text) FROM links WHERE links.channel_name = origin) AS shared_texts
FROM reach GROUP BY origin"""


def channel_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by their influence in the channel mention graph."""
    return networks.mention_rank(inputs.posts(spark, data_dir))


def dim_channels_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the channel dimension with effective dates, keeping each channel's identity stable across renames.

    Renames are detected from recrawled posts, so ``recrawl_posts`` is also read if it exists in ``data_dir``.
    """
    fetches = read_table(spark, data_dir, "channel_posts")
    if storage.exists(spark, table_path(data_dir, "recrawl_posts")):
        fetches = fetches.union(read_table(spark, data_dir, "recrawl_posts"))
    observations = materialize(
        channel_identity.extract_name_observations(
            read_table(spark, data_dir, "raw_messages"), fetches
        )
    )
    history = channel_identity.channel_history(observations)
    return publish(
        history, f"{resolve_output_folder(spark, output_dir)}/dim_channels_history"
    )


DIM_CHANNELS_HISTORY_SQL = (
    f"WITH RECURSIVE {sql.CHANNEL_HISTORY} SELECT * FROM channel_history"
)
