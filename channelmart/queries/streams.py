"""Queries that replay stored tables through the streaming jobs and return the resulting output tables."""

from pyspark.sql import DataFrame, SparkSession

from channelmart.operators import requests
from channelmart.queries import inputs
from channelmart.queries import shared_sql as sql
from channelmart.queries.inputs import RUN_TIME
from channelmart.sources.datasets import read_table
from channelmart.sources.scratch import resolve_output_folder
from channelmart.streaming import activity, alerts, bursts, engagement, raw_tables
from channelmart.streaming.batches import replay_as_stream

BATCHES = 3


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally upsert lake files into the raw message table. The result matches a single full load."""
    folder = resolve_output_folder(spark, output_dir)
    table = inputs.warehouse(spark, data_dir, folder, "raw_messages").raw_messages
    files = _replay_table(spark, data_dir, "lake_files", folder, num_batches)
    raw_tables.ingest_lake_files(
        files, table, f"{folder}/checkpoints/lake_files", RUN_TIME
    )
    return table.read().drop("raw_data", "origin")


INCREMENTAL_INGEST_SQL = f"WITH {sql.LOADED_MESSAGES} SELECT * FROM loaded_messages"


def stream_image_detection(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run object detection once on each incoming image and upsert the results."""
    folder = resolve_output_folder(spark, output_dir)
    table = inputs.warehouse(spark, data_dir, folder, "raw_detections").raw_detections
    files = _replay_table(spark, data_dir, "image_files", folder, num_batches)
    raw_tables.ingest_image_detections(
        files, inputs.model(spark, data_dir), table, f"{folder}/checkpoints/image_files"
    )
    return table.read().drop("loaded_at", "origin")


STREAM_IMAGE_DETECTION_SQL = f"""
WITH {sql.IMAGE_DETECTIONS}, {sql.build_image_detections_cte("detected_pictures")}
{sql.build_upsert_query("raw_detections", "accepted_detections", sql.DETECTION_FIELDS, "modified_at DESC, file_path DESC")}"""


def stream_channel_activity(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain daily activity aggregates per channel, updating them when posts are refetched."""
    folder = resolve_output_folder(spark, output_dir)
    post_stream = _replay_table(spark, data_dir, "channel_posts", folder, num_batches)
    return activity.track_activity(post_stream, f"{folder}/channel_activity")


STREAM_CHANNEL_ACTIVITY_SQL = f"""
WITH {sql.LATEST_FETCHES}
SELECT channel_name, posted_at::DATE AS full_date, {sql.ACTIVITY_TOTALS}
FROM (SELECT * REPLACE (coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards) FROM latest_fetches)
WHERE year(posted_at) BETWEEN 2020 AND 2030 GROUP BY channel_name, full_date"""


def stream_keyword_alerts(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Match incoming posts against the saved searches and emit one alert per matching (search, post) pair."""
    folder = resolve_output_folder(spark, output_dir)
    searches = requests.saved_searches(read_table(spark, data_dir, "report_requests"))
    post_stream = _replay_table(spark, data_dir, "channel_posts", folder, num_batches)
    return alerts.raise_alerts(post_stream, searches, f"{folder}/keyword_alerts")


def stream_posting_bursts(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect posting bursts per channel, merging in late-arriving posts."""
    folder = resolve_output_folder(spark, output_dir)
    post_stream = _replay_table(spark, data_dir, "channel_posts", folder, num_batches)
    return bursts.track_bursts(post_stream, f"{folder}/posting_bursts")


STREAM_POSTING_BURSTS_SQL = """
WITH events AS (
    SELECT *, posted_at >= lag(posted_at) OVER (PARTITION BY channel_name ORDER BY posted_at) + INTERVAL 15 MINUTE
        AS follows_pause
    FROM (SELECT DISTINCT channel_name, message_id, posted_at FROM channel_posts WHERE posted_at IS NOT NULL))
SELECT channel_name, min(posted_at) AS burst_start, max(posted_at) AS burst_end, count(*) AS message_count
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY channel_name ORDER BY posted_at) AS run FROM events)
GROUP BY channel_name, run HAVING count(*) >= 3"""


def stream_image_engagement(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Join the post and detection streams to keep image categories and engagement up to date."""
    folder = resolve_output_folder(spark, output_dir)
    streams = [
        _replay_table(spark, data_dir, name, folder, num_batches)
        for name in ("channel_posts", "image_boxes")
    ]
    return engagement.track_image_engagement(*streams, f"{folder}/image_engagement")


STREAM_IMAGE_ENGAGEMENT_SQL = f"""
WITH {sql.LATEST_FETCHES}, {sql.BOX_SUMMARIES}
SELECT message_id, channel_name, file_path AS image_path, image_category, num_detections,
    coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards
FROM latest_fetches JOIN box_summaries ON file_path = {sql.IMAGE_PATH} WHERE {sql.HAS_IMAGE_MEDIA}"""


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str, folder: str, num_batches: int
) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table_name),
        f"{folder}/landing/{table_name}",
        num_batches,
    )
