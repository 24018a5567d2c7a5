"""Queries that upsert into the raw tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from channelmart.operators import audits, detection_rows, pictures
from channelmart.plans import catch_up, loading
from channelmart.queries import inputs
from channelmart.queries import shared_sql as sql
from channelmart.queries.inputs import RUN_TIME
from channelmart.sources.datasets import read_table, table_path
from channelmart.sources.detections_csv import read_lines

_STORED_DETECTION_FIELDS = f"{sql.DETECTION_FIELDS}, loaded_at"


def load_lake_to_raw(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate every JSON file in the lake, upsert its records, and return the raw message table."""
    table = inputs.warehouse(spark, data_dir, output_dir, "raw_messages").raw_messages
    loading.load_lake(table_path(data_dir, "lake_files"), table, loaded_at)
    return table.read().drop("raw_data", "origin")


LOAD_LAKE_TO_RAW_SQL = f"WITH {sql.LOADED_MESSAGES} SELECT * FROM loaded_messages"


def catch_up_nightly_runs(
    spark: SparkSession,
    data_dir: str,
    first_run: date | None = None,
    last_run: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the raw table by applying each nightly export once, in order, and return the run log."""
    table = inputs.warehouse(spark, data_dir, output_dir, "raw_messages").raw_messages
    return catch_up.catch_up(
        read_table(spark, data_dir, "channel_posts"),
        table,
        first_run,
        last_run,
        RUN_TIME,
    )


CATCH_UP_NIGHTLY_RUNS_SQL = """
WITH states AS (
    SELECT message_id, channel_name, views, fetched_at, fetch_id FROM channel_posts
    UNION ALL SELECT message_id, channel_name, views, '-infinity'::TIMESTAMP, 0 FROM raw_messages),
after_each_run AS (
    SELECT run_date, min(fetched_at)::DATE AS first_seen, max(fetched_at)::DATE AS last_seen,
        last(coalesce(views, 0) ORDER BY fetched_at, fetch_id) AS views
    FROM (SELECT DISTINCT fetched_at::DATE AS run_date FROM channel_posts) JOIN states ON fetched_at::DATE <= run_date
    GROUP BY run_date, message_id, channel_name)
SELECT run_date, count(*) FILTER (first_seen = run_date) AS inserted,
    count(*) FILTER (first_seen < run_date AND last_seen = run_date) AS replaced,
    count(*) AS table_rows, sum(views)::BIGINT AS table_views
FROM after_each_run GROUP BY run_date"""


def upsert_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the exported posts directly, bypassing the lake, and return the raw message table."""
    table = inputs.warehouse(spark, data_dir, output_dir, "raw_messages").raw_messages
    loading.load_fetches(read_table(spark, data_dir, "channel_posts"), table, RUN_TIME)
    return table.read().drop("raw_data", "origin")


UPSERT_MESSAGES_SQL = f"""
WITH fetched AS (
    SELECT * REPLACE (coalesce(message_text, '') AS message_text), posted_at AS message_date,
        media IS NOT NULL AS has_media, if({sql.HAS_IMAGE_MEDIA}, {sql.IMAGE_PATH}, NULL) AS image_path,
        {sql.RUN_TIME} AS loaded_at
    FROM channel_posts)
{sql.build_upsert_query("raw_messages", "fetched", f"{sql.MESSAGE_FIELDS}, loaded_at", "fetched_at DESC, fetch_id DESC")}"""


def raw_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, channel count and date range of the raw message table."""
    return audits.table_statistics(read_table(spark, data_dir, "raw_messages"))


RAW_TABLE_STATS_SQL = """
SELECT count(*) AS total_messages, count(DISTINCT channel_name) AS unique_channels,
    min(message_date) AS earliest_message, max(message_date) AS latest_message
FROM raw_messages"""


def read_detections_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the detection CSV files into typed fields, without deduplicating keys."""
    lines = detection_rows.from_lines(
        read_lines(spark, table_path(data_dir, "detection_lines"))
    )
    return lines.filter("reject_reason IS NULL").select(
        "file_path", "line_no", *detection_rows.FIELDS
    )


READ_DETECTIONS_CSV_SQL = f"""
WITH {sql.CSV_DETECTIONS} SELECT file_path, line_no, {sql.DETECTION_FIELDS} FROM accepted_detections"""


def load_detections_csv(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean and upsert the detection CSV rows, and return the raw detection table."""
    table = inputs.warehouse(
        spark, data_dir, output_dir, "raw_detections"
    ).raw_detections
    loading.load_detection_csv(
        table_path(data_dir, "detection_lines"), table, loaded_at
    )
    return table.read().drop("origin")


LOAD_DETECTIONS_CSV_SQL = (
    f"WITH {sql.LOADED_DETECTIONS} SELECT * FROM loaded_detections"
)


def upsert_detections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert an external detector's results, keeping the latest per key, and return the raw detection table."""
    table = inputs.warehouse(
        spark, data_dir, output_dir, "raw_detections"
    ).raw_detections
    detections = pictures.csv_rows(read_table(spark, data_dir, "image_boxes"))
    loading.load_detections(
        detection_rows.from_pictures(detections, seen_at="detected_at"), table, RUN_TIME
    )
    return table.read().drop("origin")


UPSERT_DETECTIONS_SQL = f"""
WITH {sql.RECORDED_DETECTIONS}, {sql.build_image_detections_cte("recorded_pictures")}
{sql.build_upsert_query("raw_detections", "accepted_detections", _STORED_DETECTION_FIELDS, "modified_at DESC, file_path DESC")}"""
