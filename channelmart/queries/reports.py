"""The four standard reports, their component queries, and batch processing of saved report requests.

Each ``_report`` query writes its nested JSON document and returns the stored document as flat rows.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.operators import (
    activity,
    marts,
    reports,
    requests,
    search,
    terms,
    visual,
)
from channelmart.queries import inputs
from channelmart.queries import shared_sql as sql
from channelmart.queries.inputs import CHANNEL, KEYWORD, TODAY
from channelmart.session import run_concurrently
from channelmart.sources.datasets import read_table
from channelmart.sources.scratch import resolve_output_folder
from channelmart.sources.tables import JSON_OPTIONS, publish_json


def top_terms(
    spark: SparkSession, data_dir: str, limit: int = 10, min_mentions: int = 1
) -> DataFrame:
    """Return the most mentioned terms with their engagement and channels, without writing a report."""
    ranked = terms.most_mentioned(
        inputs.posts(spark, data_dir, spread=True), limit, min_mentions
    )
    return ranked.withColumn("channels", F.array_join("channels", ";")).orderBy(
        "term_rank"
    )


TOP_TERMS_SQL = f"""
WITH {sql.TERM_OCCURRENCES}
SELECT (row_number() OVER (ORDER BY mention_count DESC, total_views DESC, term))::INT AS term_rank, *
FROM (SELECT term, count(DISTINCT message_id) AS mention_count, sum(views)::BIGINT AS total_views,
        sum(forwards)::BIGINT AS total_forwards,
        string_agg(DISTINCT channel_name, ';' ORDER BY channel_name) AS channels
    FROM term_uses GROUP BY term)
QUALIFY term_rank <= 10"""


def term_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct terms across all posts."""
    return terms.count_terms(inputs.posts(spark, data_dir, spread=True))


TERM_COUNT_SQL = f"WITH {sql.TERM_OCCURRENCES} SELECT count(DISTINCT term) AS total_found FROM term_uses"


def top_terms_report(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    min_mentions: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the most mentioned products and terms across all channels, with their engagement."""
    document = reports.top_terms(
        inputs.posts(spark, data_dir, spread=True), limit, min_mentions
    )
    published = publish_json(
        document, f"{resolve_output_folder(spark, output_dir)}/top_terms_report"
    )
    return published.select(F.inline("products"), "total_found").withColumn(
        "channels", F.array_join("channels", ";")
    )


TOP_TERMS_REPORT_SQL = (
    f"SELECT *, ({TERM_COUNT_SQL}) AS total_found FROM ({TOP_TERMS_SQL})"
)


def channel_activity_report(
    spark: SparkSession,
    data_dir: str,
    channel_name: str = CHANNEL,
    period: str = "daily",
    days_back: int = activity.DEFAULT_DAYS_BACK,
    today: date = TODAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Report one channel's recent posting volume and engagement."""
    posts = inputs.posts(spark, data_dir)
    channels = inputs.read_staged_messages(spark, data_dir)
    document = reports.channel_activity(
        posts, channels, channel_name, today, period, days_back
    )
    published = publish_json(
        document, f"{resolve_output_folder(spark, output_dir)}/channel_activity_report"
    )
    return published.select(
        "channel_name", "period_type", F.inline("activity"), "total_messages"
    )


CHANNEL_ACTIVITY_REPORT_SQL = f"""
WITH {sql.POSTS}
SELECT channel_name, 'daily' AS period_type, day::VARCHAR AS period, {sql.ACTIVITY_TOTALS},
    (sum(message_count) OVER ())::BIGINT AS total_messages
FROM posts WHERE channel_name = '{CHANNEL}' AND day BETWEEN '2025-05-31' AND '2025-06-30' GROUP BY channel_name, day"""


def channel_activity_daily(
    spark: SparkSession,
    data_dir: str,
    days_back: int = activity.DEFAULT_DAYS_BACK,
    today: date = TODAY,
) -> DataFrame:
    """Aggregate daily posting volume and engagement per channel, over the last month by default."""
    return activity.aggregate_by_period(
        activity.filter_recent_posts(inputs.posts(spark, data_dir), today, days_back),
        "daily",
    )


CHANNEL_ACTIVITY_DAILY_SQL = f"""
WITH {sql.POSTS}
SELECT channel_name, day::VARCHAR AS period, {sql.ACTIVITY_TOTALS},
    (sum(message_count) OVER (PARTITION BY channel_name))::BIGINT AS total_messages
FROM posts WHERE day BETWEEN '2025-05-31' AND '2025-06-30' GROUP BY channel_name, period"""


def channel_activity_weekly(
    spark: SparkSession,
    data_dir: str,
    days_back: int = activity.MAX_DAYS_BACK,
    today: date = TODAY,
) -> DataFrame:
    """Aggregate weekly posting volume and engagement per channel, over the last year by default."""
    return activity.aggregate_by_period(
        activity.filter_recent_posts(inputs.posts(spark, data_dir), today, days_back),
        "weekly",
    )


CHANNEL_ACTIVITY_WEEKLY_SQL = f"""
WITH {sql.POSTS}
SELECT channel_name, strftime(date_trunc('week', day), '%Y-%m-%d') AS period, {sql.ACTIVITY_TOTALS},
    (sum(message_count) OVER (PARTITION BY channel_name))::BIGINT AS total_messages
FROM posts WHERE day BETWEEN '2024-06-30' AND '2025-06-30' GROUP BY channel_name, period"""


def channel_message_total(
    spark: SparkSession,
    data_dir: str,
    days_back: int = activity.DEFAULT_DAYS_BACK,
    today: date = TODAY,
) -> DataFrame:
    """Count posts per channel, over the last month by default."""
    recent_posts = activity.filter_recent_posts(
        inputs.posts(spark, data_dir), today, days_back
    )
    return recent_posts.groupBy("channel_name").agg(
        F.count("*").alias("total_messages")
    )


CHANNEL_MESSAGE_TOTAL_SQL = f"""
WITH {sql.POSTS}
SELECT channel_name, count(DISTINCT message_id) AS total_messages
FROM posts WHERE day BETWEEN '2025-05-31' AND '2025-06-30' GROUP BY channel_name"""


def search_messages(
    spark: SparkSession,
    data_dir: str,
    query: str = KEYWORD,
    limit: int = search.DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest posts that contain a keyword, in a single scan and without writing a report."""
    return search.latest_matches(
        search.filter_matching_posts(inputs.posts(spark, data_dir), query), limit
    )


SEARCH_MESSAGES_SQL = f"""
WITH {sql.POSTS}
SELECT (row_number() OVER (ORDER BY message_timestamp DESC, channel_name, message_id))::INT AS hit_rank,
    message_id, channel_name, message_timestamp, left(message_text, 500) AS message_text, views, forwards, has_image
FROM posts WHERE posts.message_text ILIKE '%{KEYWORD}%' QUALIFY hit_rank <= 20"""


def search_count(spark: SparkSession, data_dir: str, query: str = KEYWORD) -> DataFrame:
    """Count the posts that contain a keyword."""
    return search.count_matches(
        search.filter_matching_posts(inputs.posts(spark, data_dir), query)
    )


SEARCH_COUNT_SQL = f"WITH {sql.POSTS} SELECT count(*) AS total_found FROM posts WHERE message_text ILIKE '%{KEYWORD}%'"


def message_search_report(
    spark: SparkSession,
    data_dir: str,
    query: str = KEYWORD,
    limit: int = search.DEFAULT_LIMIT,
    channel_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the latest posts that contain a keyword, with the total match count."""
    posts = inputs.posts(spark, data_dir)
    channels = inputs.read_staged_messages(spark, data_dir)
    document = reports.message_search(posts, channels, query, limit, channel_name)
    published = publish_json(
        document, f"{resolve_output_folder(spark, output_dir)}/message_search_report"
    )
    return published.select(F.inline("messages"), "total_found")


MESSAGE_SEARCH_REPORT_SQL = (
    f"SELECT *, ({SEARCH_COUNT_SQL}) AS total_found FROM ({SEARCH_MESSAGES_SQL})"
)


def visual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the analysed images and the objects detected in them."""
    return visual.image_totals(inputs.images(spark, data_dir))


VISUAL_TOTALS_SQL = f"""
WITH {sql.IMAGES}
SELECT count(DISTINCT message_id) AS total_images, coalesce(sum(num_detections), 0)::BIGINT AS total_detections,
    coalesce(avg(num_detections), 0) AS avg_detections_per_image
FROM images"""


def image_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the analysed images in each category."""
    return visual.category_counts(inputs.images(spark, data_dir))


IMAGE_CATEGORY_COUNTS_SQL = f"""
WITH {sql.IMAGES}
SELECT image_category, count(DISTINCT message_id) AS image_count
FROM images WHERE image_category IS NOT NULL GROUP BY image_category"""


def top_detected_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten object classes that are most often an image's primary detection."""
    return visual.top_classes(inputs.images(spark, data_dir))


TOP_DETECTED_CLASSES_SQL = f"""
WITH {sql.IMAGES}
SELECT detected_class, count(*) AS image_count FROM images WHERE detected_class IS NOT NULL
GROUP BY detected_class ORDER BY image_count DESC, detected_class LIMIT 10"""


def engagement_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average views and forwards of the posts in each image category."""
    return visual.category_engagement(inputs.images(spark, data_dir))


ENGAGEMENT_BY_CATEGORY_SQL = f"""
WITH {sql.IMAGES}
SELECT image_category, avg(views) AS avg_views, avg(forwards) AS avg_forwards
FROM images WHERE image_category IS NOT NULL GROUP BY image_category"""


def visual_content_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report image totals, category counts, the top detected classes and engagement by category."""
    document = reports.visual_content(inputs.images(spark, data_dir))
    stats = publish_json(
        document, f"{resolve_output_folder(spark, output_dir)}/visual_content_report"
    ).select("stats.*")
    totals = stats.selectExpr(
        "'totals' AS section",
        "'all' AS label",
        "total_images AS image_count",
        "total_detections",
        "avg_detections_per_image",
    )
    categories = (
        stats.selectExpr(
            "explode(image_categories) AS (label, image_count)",
            "engagement_by_category",
        )
        .withColumn("means", F.col("engagement_by_category")[F.col("label")])
        .selectExpr("'category' AS section", "label", "image_count", "means.*")
    )
    classes = stats.selectExpr(
        "'top_class' AS section", "inline(top_detected_classes) AS (label, image_count)"
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [totals, categories, classes],
    )


VISUAL_CONTENT_REPORT_SQL = f"""
SELECT 'totals' AS section, 'all' AS label, * RENAME (total_images AS image_count) FROM ({VISUAL_TOTALS_SQL})
UNION ALL BY NAME
SELECT 'category' AS section, image_category AS label, image_count, avg_views, avg_forwards
FROM ({IMAGE_CATEGORY_COUNTS_SQL}) JOIN ({ENGAGEMENT_BY_CATEGORY_SQL}) USING (image_category)
UNION ALL BY NAME
SELECT 'top_class' AS section, detected_class AS label, image_count FROM ({TOP_DETECTED_CLASSES_SQL})"""


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four reports with default parameters and return each as a JSON response body."""
    posts = inputs.posts(spark, data_dir)
    channels = inputs.read_staged_messages(spark, data_dir)
    builders = {
        "top_terms": partial(
            reports.top_terms, inputs.posts(spark, data_dir, spread=True)
        ),
        "channel_activity": partial(
            reports.channel_activity, posts, channels, CHANNEL, TODAY
        ),
        "message_search": partial(reports.message_search, posts, channels, KEYWORD),
        "visual_content": partial(
            reports.visual_content, inputs.images(spark, data_dir)
        ),
    }
    json_reports = [
        document.select(
            F.lit(name).alias("report"),
            F.to_json(F.struct("*"), JSON_OPTIONS).alias("document"),
        )
        for name, document in zip(
            builders, run_concurrently(spark, *builders.values()), strict=True
        )
    ]
    return reduce(DataFrame.union, json_reports)


def channel_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a batch of report requests and resolve each channel name to its key."""
    channels = marts.channel_dimension(inputs.read_staged_messages(spark, data_dir))
    return requests.resolve_channels(
        read_table(spark, data_dir, "report_requests"), channels
    )


CHANNEL_LOOKUP_SQL = """
SELECT request_id, status, if(status = 'ok' AND channel_name <> '', md5(channel_name), NULL) AS channel_key
FROM (SELECT *, CASE
        WHEN endpoint NOT IN ('search', 'activity') THEN 'unknown_endpoint'
        WHEN endpoint = 'search' AND (coalesce(search_text, '') = '' OR row_limit NOT BETWEEN 1 AND 100)
            THEN 'bad_parameter'
        WHEN endpoint = 'activity' AND (coalesce(channel_name, '') = '' OR period_type NOT IN ('daily', 'weekly')
            OR days_back NOT BETWEEN 1 AND 365) THEN 'bad_parameter'
        WHEN channel_name <> ''
            AND channel_name NOT IN (SELECT channel_name FROM raw_messages WHERE message_date IS NOT NULL)
            THEN 'unknown_channel'
        ELSE 'ok' END AS status
    FROM report_requests)"""


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch of keyword searches, each with its own wildcards, channel filter and limit."""
    search_requests = requests.valid_searches(
        read_table(spark, data_dir, "report_requests")
    )
    return search.run_searches(
        inputs.posts(spark, data_dir, spread=True), search_requests
    )


ANSWER_SEARCH_REQUESTS_SQL = rf"""
WITH {sql.POSTS}
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY message_timestamp DESC, p.channel_name, message_id))::INT
        AS hit_rank,
    message_id, p.channel_name, message_timestamp, left(message_text, 500) AS message_text,
    count(*) OVER (PARTITION BY request_id) AS total_found
FROM report_requests r JOIN posts p
    ON lower(message_text) LIKE '%' || lower(search_text) || '%' ESCAPE '\'
    AND coalesce(r.channel_name, '') IN ('', p.channel_name)
WHERE endpoint = 'search' AND search_text <> '' AND coalesce(row_limit, 20) BETWEEN 1 AND 100
QUALIFY hit_rank <= coalesce(row_limit, 20)"""


def answer_activity_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch of activity requests, each with its own channel, date range and period."""
    activity_requests = requests.valid_activity_requests(
        read_table(spark, data_dir, "report_requests")
    )
    return activity.run_activity_requests(
        inputs.posts(spark, data_dir), activity_requests
    )


ANSWER_ACTIVITY_REQUESTS_SQL = f"""
WITH {sql.POSTS}
SELECT request_id, strftime(if(period_type = 'weekly', date_trunc('week', day), day), '%Y-%m-%d') AS period,
    {sql.ACTIVITY_TOTALS}, (sum(message_count) OVER (PARTITION BY request_id))::BIGINT AS total_messages
FROM report_requests JOIN posts USING (channel_name)
WHERE endpoint = 'activity' AND channel_name <> '' AND coalesce(period_type, 'daily') IN ('daily', 'weekly')
    AND coalesce(days_back, 30) BETWEEN 1 AND 365 AND requested_on - day BETWEEN 0 AND coalesce(days_back, 30)
GROUP BY request_id, period"""
