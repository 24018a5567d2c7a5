"""Queries that run data quality checks and audits on the warehouse."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.operators import audits, quality
from channelmart.plans import builds
from channelmart.queries import inputs
from channelmart.queries import shared_sql as sql
from channelmart.queries import warehouse as star
from channelmart.queries.inputs import RUN_TIME
from channelmart.schemas import POST_KEY
from channelmart.session import run_concurrently
from channelmart.sources.datasets import read_table


def quality_report(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = quality.ALL_MODELS,
    now: datetime = RUN_TIME,
    raise_on_failure: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the configured warehouse checks, then store and return each check's failure count and pass status."""
    warehouse = inputs.warehouse(
        spark, data_dir, output_dir, "raw_messages", "raw_detections"
    )
    return builds.check_warehouse(
        warehouse, models, now, raise_on_failure=raise_on_failure
    ).rows


QUALITY_REPORT_SQL = f"""
WITH stg AS ({star.STG_MESSAGES_SQL}), channels AS ({star.DIM_CHANNELS_SQL}), dates AS ({star.DIM_DATES_SQL}),
messages AS ({star.MESSAGE_FACT_SQL}), detections AS ({star.IMAGE_FACT_SQL}),
results AS (
    SELECT 'stg_messages' AS model, 'not_null' AS check_name,
        count(*) - count(COLUMNS(['message_id', 'channel_name', 'message_date'])) FROM stg
    UNION ALL BY NAME SELECT 'dim_channels' AS model, 'not_null' AS check_name,
        count(*) - count(COLUMNS(['channel_key', 'channel_name'])) FROM channels
    UNION ALL BY NAME SELECT 'dim_dates' AS model, 'not_null' AS check_name,
        count(*) - count(COLUMNS(['date_key', 'full_date'])) FROM dates
    UNION ALL BY NAME SELECT 'fct_messages' AS model, 'not_null' AS check_name,
        count(*) - count(COLUMNS(['message_id', 'channel_key', 'date_key', 'views', 'forwards'])) FROM messages
    UNION ALL BY NAME SELECT 'fct_image_detections' AS model, 'not_null' AS check_name,
        count(*) - count(COLUMNS(['message_id', 'channel_key', 'date_key'])) FROM detections
    UNION ALL BY NAME SELECT 'dim_channels' AS model, 'unique' AS check_name,
        (SELECT count(*) FROM (SELECT 1 FROM channels GROUP BY channel_key HAVING count(*) > 1)) AS channel_key,
        (SELECT count(*) FROM (SELECT 1 FROM channels GROUP BY channel_name HAVING count(*) > 1)) AS channel_name
    UNION ALL BY NAME SELECT 'dim_dates' AS model, 'unique' AS check_name,
        (SELECT count(*) FROM (SELECT 1 FROM dates GROUP BY date_key HAVING count(*) > 1)) AS date_key,
        (SELECT count(*) FROM (SELECT 1 FROM dates GROUP BY full_date HAVING count(*) > 1)) AS full_date
    UNION ALL BY NAME SELECT 'fct_messages' AS model, 'unique' AS check_name,
        (SELECT count(*) FROM (SELECT 1 FROM messages GROUP BY message_id HAVING count(*) > 1)) AS message_id
    UNION ALL BY NAME SELECT 'fct_messages' AS model, 'relationships' AS check_name,
        (SELECT count(*) FROM messages ANTI JOIN channels USING (channel_key)) AS channel_key,
        (SELECT count(*) FROM messages ANTI JOIN dates USING (date_key)) AS date_key
    UNION ALL BY NAME SELECT 'fct_image_detections' AS model, 'relationships' AS check_name,
        (SELECT count(*) FROM detections ANTI JOIN channels USING (channel_key)) AS channel_key,
        (SELECT count(*) FROM detections ANTI JOIN dates USING (date_key)) AS date_key,
        (SELECT count(*) FROM detections ANTI JOIN messages USING (message_id)) AS message_id
    UNION ALL BY NAME SELECT 'stg_messages' AS model, 'no_future_dates' AS check_name,
        count(*) AS message_date FROM stg WHERE stg.message_date > {sql.RUN_TIME}
    UNION ALL BY NAME SELECT 'stg_messages' AS model, 'no_negative_views' AS check_name,
        count(*) AS views FROM stg WHERE stg.views < 0)
SELECT *, failures = 0 AS passed
FROM (UNPIVOT results ON COLUMNS(* EXCLUDE (model, check_name)) INTO NAME column_name VALUE failures)"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw messages with nulls in required columns, before staging drops them or fills in a default."""
    required_columns = [*POST_KEY, "message_date", "views", "forwards"]
    return quality.find_null_values(
        read_table(spark, data_dir, "raw_messages"), required_columns, POST_KEY
    )


CHECK_NOT_NULL_SQL = """
SELECT message_id, channel_name, 'message_id' AS column_name FROM raw_messages WHERE message_id IS NULL
UNION ALL SELECT message_id, channel_name, 'channel_name' FROM raw_messages WHERE channel_name IS NULL
UNION ALL SELECT message_id, channel_name, 'message_date' FROM raw_messages WHERE message_date IS NULL
UNION ALL SELECT message_id, channel_name, 'views' FROM raw_messages WHERE views IS NULL
UNION ALL SELECT message_id, channel_name, 'forwards' FROM raw_messages WHERE forwards IS NULL"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the message fact table, which occur when different channels use the same ID."""
    return quality.find_duplicate_values(inputs.posts(spark, data_dir), ["message_id"])


CHECK_UNIQUE_SQL = f"""
WITH {sql.POSTS} SELECT message_id, count(*) AS occurrences FROM posts GROUP BY message_id HAVING count(*) > 1"""


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detections whose channel, ID or post is missing from the marts, which the image fact table would drop."""
    detections = read_table(spark, data_dir, "raw_detections").select(*POST_KEY)
    posts = inputs.posts(spark, data_dir)

    def find_orphans(
        relationship: str, join_keys: Sequence[str], parent: DataFrame
    ) -> DataFrame:
        return quality.find_orphan_rows(detections, join_keys, parent).withColumn(
            "relationship", F.lit(relationship)
        )

    orphans = run_concurrently(
        spark,
        partial(
            find_orphans,
            "channel",
            ["channel_name"],
            inputs.read_staged_messages(spark, data_dir),
        ),
        partial(find_orphans, "message_id", ["message_id"], posts),
        partial(find_orphans, "message", POST_KEY, posts),
    )
    return reduce(DataFrame.union, orphans)


CHECK_RELATIONSHIPS_SQL = f"""
WITH {sql.POSTS}
SELECT message_id, channel_name, 'channel' AS relationship
FROM raw_detections ANTI JOIN (SELECT * FROM raw_messages WHERE message_date IS NOT NULL) USING (channel_name)
UNION ALL
SELECT message_id, channel_name, 'message_id' FROM raw_detections ANTI JOIN posts USING (message_id)
UNION ALL
SELECT message_id, channel_name, 'message' FROM raw_detections ANTI JOIN posts USING (message_id, channel_name)"""


def check_no_future_dates(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Find staged posts dated after ``now``."""
    return quality.future_dated(inputs.read_staged_messages(spark, data_dir), now)


CHECK_NO_FUTURE_DATES_SQL = f"""
SELECT message_id, channel_name, message_date FROM raw_messages WHERE message_date > {sql.RUN_TIME}"""


def check_no_negative_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged posts with a negative view count."""
    return quality.negative_views(inputs.read_staged_messages(spark, data_dir))


CHECK_NO_NEGATIVE_VIEWS_SQL = """
SELECT message_id, channel_name, views FROM raw_messages WHERE message_date IS NOT NULL AND views < 0"""


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw message table and both fact tables, to verify a run."""
    return quality.row_counts(
        {
            "raw_messages": read_table(spark, data_dir, "raw_messages"),
            "fct_messages": inputs.posts(spark, data_dir),
            "fct_image_detections": inputs.images(spark, data_dir),
        }
    )


LAYER_ROW_COUNTS_SQL = f"""
WITH {sql.IMAGES}
SELECT 'raw_messages' AS table_name, count(*) AS row_count FROM raw_messages
UNION ALL SELECT 'fct_messages', count(*) FROM posts
UNION ALL SELECT 'fct_image_detections', count(*) FROM images"""


def image_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts per channel whose image is stored, analysed, pending detection or missing."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("raw_messages", "image_files", "raw_detections")
    ]
    return audits.picture_coverage(*tables)


IMAGE_COVERAGE_AUDIT_SQL = f"""
WITH picture_posts AS (
    SELECT channel_name, image_path IN (SELECT file_path FROM image_files) AS is_stored,
        EXISTS (FROM raw_detections d WHERE d.message_id = m.message_id AND d.channel_name = m.channel_name) AS by_name,
        EXISTS (FROM raw_detections d WHERE d.message_id = m.message_id
            AND d.channel_name = {sql.sanitize_folder_name("m.channel_name")}) AS by_folder
    FROM raw_messages m WHERE {sql.HAS_IMAGE})
SELECT channel_name, count(*) AS picture_posts, count(*) FILTER (is_stored) AS stored,
    count(*) FILTER (by_name) AS analysed, count(*) FILTER (by_folder AND NOT by_name) AS misnamed,
    count(*) FILTER (is_stored AND NOT by_name AND NOT by_folder) AS waiting,
    count(*) - analysed - misnamed - waiting AS lost
FROM picture_posts GROUP BY channel_name"""


def message_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing message ID ranges per channel, indicating posts that were deleted or need to be refetched."""
    return audits.id_gaps(read_table(spark, data_dir, "raw_messages"))


MESSAGE_ID_GAPS_SQL = """
SELECT channel_name, lag(message_id) OVER by_id + 1 AS first_missing, message_id - 1 AS last_missing,
    message_id - first_missing AS missing, lag(message_date) OVER by_id AS date_before, message_date AS date_after
FROM raw_messages WINDOW by_id AS (PARTITION BY channel_name ORDER BY message_id) QUALIFY missing > 0"""
