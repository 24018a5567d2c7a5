"""Queries on exported posts before ingestion into the lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.operators import fetches
from channelmart.queries import shared_sql as sql
from channelmart.sources.datasets import read_table
from channelmart.sources.scratch import resolve_output_folder
from channelmart.sources.tables import publish, publish_json


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct fetch to a lake record, keeping its raw text and entities alongside the cleaned fields."""
    records = fetches.normalize_fetches(read_table(spark, data_dir, "channel_posts"))
    raw_columns = {
        "raw_message": F.col("_raw.message"),
        "raw_entities": F.array_join("_raw.entities", ";"),
    }
    return records.withColumns(raw_columns).drop("_raw")


NORMALIZE_MESSAGES_SQL = f"""
SELECT DISTINCT fetch_id, message_id, channel_name, {sql.ISO_POSTED_AT} AS message_date,
    coalesce(message_text, '') AS message_text, views, forwards, media IS NOT NULL AS has_media,
    if({sql.HAS_IMAGE_MEDIA}, {sql.IMAGE_PATH}, NULL) AS image_path, message_text AS raw_message,
    coalesce(array_to_string(entities, ';'), '') AS raw_entities
FROM channel_posts"""


def latest_per_channel(
    spark: SparkSession,
    data_dir: str,
    limit: int = fetches.POSTS_PER_CHANNEL,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Return each channel's latest posts by message ID, using the most recent fetch of each post."""
    posts = read_table(spark, data_dir, "channel_posts").drop("media", "entities")
    return fetches.latest_posts_per_channel(posts, limit, channels).select(
        "channel_name",
        "message_id",
        "recency_rank",
        "fetch_id",
        "posted_at",
        "message_text",
        "views",
        "forwards",
    )


LATEST_PER_CHANNEL_SQL = f"""
WITH {sql.LATEST_FETCHES}
SELECT channel_name, message_id,
    (row_number() OVER (PARTITION BY channel_name ORDER BY message_id DESC))::INT AS recency_rank,
    fetch_id, posted_at, message_text, views, forwards
FROM latest_fetches QUALIFY recency_rank <= 1000"""


def image_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the image manifest for exported posts. Missing images are listed in ``pending_downloads``."""
    folder = resolve_output_folder(spark, output_dir)
    posts = read_table(spark, data_dir, "channel_posts")
    image_files = read_table(spark, data_dir, "image_files")
    manifest = publish(
        fetches.picture_manifest(posts, image_files), f"{folder}/image_manifest"
    )
    publish(
        manifest.filter(~F.col("is_stored")).drop("is_stored"),
        f"{folder}/pending_downloads",
    )
    return manifest


IMAGE_MANIFEST_SQL = f"""
WITH {sql.LATEST_FETCHES}
SELECT *, image_path IN (SELECT file_path FROM image_files) AS is_stored,
    count(*) OVER (PARTITION BY image_path) > 1 AS is_shared
FROM (SELECT message_id, channel_name, {sql.IMAGE_PATH} AS image_path FROM latest_fetches WHERE {sql.HAS_IMAGE_MEDIA})"""


def ingest_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each collection run's post, image and failed download counts as JSON, per channel and overall."""
    posts = read_table(spark, data_dir, "channel_posts")
    image_files = read_table(spark, data_dir, "image_files")
    location = f"{resolve_output_folder(spark, output_dir)}/ingest_summary"
    return publish_json(
        fetches.run_summary(posts, image_files), location, folders_by="run_date"
    )


INGEST_SUMMARY_SQL = f"""
WITH run_posts AS (
    SELECT fetched_at::DATE AS run_date, channel_name, {sql.HAS_IMAGE_MEDIA} AS has_picture,
        {sql.IMAGE_PATH} IN (SELECT file_path FROM image_files) AS is_stored,
        min(fetched_at::DATE) OVER (PARTITION BY message_id, channel_name) AS first_run
    FROM channel_posts
    QUALIFY row_number() OVER (
        PARTITION BY message_id, channel_name, fetched_at::DATE ORDER BY fetched_at DESC, fetch_id DESC) = 1),
per_channel AS (
    SELECT run_date, channel_name, 1::BIGINT AS channels, count(*) AS fetched_messages,
        count(*) FILTER (run_date = first_run) AS new_messages,
        (sum(new_messages) OVER (PARTITION BY channel_name ORDER BY run_date))::BIGINT AS total_messages,
        count(*) FILTER (has_picture) AS images, count(*) FILTER (has_picture AND NOT is_stored) AS errors
    FROM run_posts GROUP BY run_date, channel_name)
SELECT * FROM per_channel
UNION ALL
SELECT run_date, NULL, sum(COLUMNS(* EXCLUDE (run_date, channel_name)))::BIGINT FROM per_channel GROUP BY run_date"""


def message_edit_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each post's text with its validity period, as a type 2 slowly changing dimension."""
    versions = fetches.text_versions(read_table(spark, data_dir, "channel_posts"))
    return publish(
        versions, f"{resolve_output_folder(spark, output_dir)}/message_edit_history"
    )


MESSAGE_EDIT_HISTORY_SQL = """
WITH edits AS (
    SELECT *, message_text IS DISTINCT FROM lag(message_text) OVER (
        PARTITION BY message_id, channel_name ORDER BY fetched_at, fetch_id) AS is_edit
    FROM (SELECT DISTINCT message_id, channel_name, fetched_at, fetch_id, coalesce(message_text, '') AS message_text
        FROM channel_posts)),
numbered AS (
    SELECT *, (count(*) FILTER (is_edit) OVER (
        PARTITION BY message_id, channel_name ORDER BY fetched_at, fetch_id))::INT AS version_no
    FROM edits)
SELECT message_id, channel_name, version_no, message_text, min(fetched_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY message_id, channel_name ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS fetches
FROM numbered GROUP BY message_id, channel_name, version_no, message_text"""


def view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view growth rate and the number of view count decreases by post age, from consecutive fetches."""
    return fetches.view_growth(read_table(spark, data_dir, "channel_posts"))


VIEW_GROWTH_SQL = """
WITH readings AS (
    SELECT * FROM channel_posts WHERE views IS NOT NULL AND posted_at <= fetched_at
    QUALIFY row_number() OVER (PARTITION BY message_id, channel_name, fetched_at ORDER BY fetch_id DESC) = 1),
steps AS (
    SELECT ((epoch_us(fetched_at) - epoch_us(posted_at)) // 86400000000)::INT AS age_days,
        lead(views::BIGINT) OVER later - views AS gain,
        lead(epoch_us(fetched_at)) OVER later - epoch_us(fetched_at) AS duration
    FROM readings WINDOW later AS (PARTITION BY message_id, channel_name ORDER BY fetched_at))
SELECT age_days, count(*) AS step_count, sum(gain)::BIGINT AS total_gain, count(*) FILTER (gain < 0) AS falling_steps,
    sum(gain) / (sum(duration) / 3.6e9) AS views_per_hour
FROM steps WHERE gain IS NOT NULL GROUP BY age_days"""
