"""Queries that derive, build and refresh the star schema."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions import keys
from channelmart.operators import activity, audits, marts, quality
from channelmart.plans import builds, loading, nightly, renames
from channelmart.queries import inputs
from channelmart.queries import shared_sql as sql
from channelmart.queries.inputs import RUN_TIME
from channelmart.schemas import POST_KEY
from channelmart.session import run_concurrently
from channelmart.sources.datasets import read_table, table_path
from channelmart.sources.scratch import resolve_output_folder
from channelmart.sources.tables import publish
from channelmart.sources.warehouse import Warehouse


def stg_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging layer: dated raw messages with default values, message length and an image flag."""
    return inputs.read_staged_messages(spark, data_dir)


STG_MESSAGES_SQL = f"""
SELECT message_id, channel_name, message_date, loaded_at, coalesce(message_text, '') AS message_text,
    coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards, coalesce(has_media, false) AS has_media,
    image_path, length(coalesce(message_text, ''))::INT AS message_length, {sql.HAS_IMAGE} AS has_image
FROM raw_messages WHERE message_date IS NOT NULL"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deterministic hash keys for each raw message's channel, natural key and content."""
    return read_table(spark, data_dir, "raw_messages").select(
        *POST_KEY,
        keys.surrogate_key("channel_name").alias("channel_key"),
        keys.surrogate_key("channel_name", "message_id").alias("message_key"),
        keys.surrogate_key("message_text", "views", "forwards", "image_path").alias(
            "content_key"
        ),
    )


SURROGATE_KEY_SQL = """
SELECT message_id, channel_name, md5(channel_name) AS channel_key,
    md5(channel_name || '|' || message_id) AS message_key,
    md5(concat(message_text, '|', views, '|', forwards, '|', image_path)) AS content_key
FROM raw_messages"""


def dim_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel dimension: surrogate key, first and last post dates and post count."""
    return marts.channel_dimension(inputs.read_staged_messages(spark, data_dir))


DIM_CHANNELS_SQL = """
SELECT md5(channel_name) AS channel_key, channel_name, min(message_date)::DATE AS first_message_date,
    max(message_date)::DATE AS last_message_date, count(*) AS total_messages
FROM raw_messages WHERE message_date IS NOT NULL GROUP BY channel_name"""


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the post count for each day."""
    daily_counts = (
        inputs.posts(spark, data_dir)
        .groupBy("date_key")
        .agg(F.count("*").alias("message_count"))
    )
    # Safe to broadcast: the counts have at most one row per calendar day.
    return (
        marts.date_dimension(spark)
        .join(F.broadcast(daily_counts), "date_key", "left")
        .fillna({"message_count": 0})
    )


DIM_DATES_SQL = f"""
WITH {sql.POSTS}, calendar AS (
    SELECT range::DATE AS day FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY))
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date, year(day)::INT AS year,
    quarter(day)::INT AS quarter, month(day)::INT AS month, week(day)::INT AS week,
    dayofmonth(day)::INT AS day_of_month, isodow(day)::INT AS day_of_week, dayname(day) AS day_name,
    isodow(day) >= 6 AS is_weekend, count(message_id) AS message_count
FROM calendar LEFT JOIN posts USING (day) GROUP BY day"""


def fct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the message fact table from the raw messages without materializing it."""
    return marts.message_fact(inputs.read_staged_messages(spark, data_dir))


def build_message_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, publish and validate staging, both dimensions and the message fact; return the stored fact table."""
    warehouse = inputs.warehouse(spark, data_dir, output_dir, "raw_messages")
    builds.build_message_marts(warehouse, now=RUN_TIME)
    return warehouse.marts["fct_messages"].read()


MESSAGE_FACT_SQL = f"""
WITH {sql.POSTS}
SELECT message_id, md5(channel_name) AS channel_key, date_key, message_timestamp, message_text, message_length,
    views, forwards, has_media, has_image, image_path
FROM posts"""


def fct_image_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the image fact table from both raw tables without materializing it."""
    return marts.image_fact(
        read_table(spark, data_dir, "raw_detections"), fct_messages(spark, data_dir)
    )


def build_image_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, publish and validate the image fact, which joins detections to their posts; return the stored table."""
    warehouse = inputs.warehouse(
        spark, data_dir, output_dir, "raw_messages", "raw_detections"
    )
    builds.build_image_mart(warehouse, RUN_TIME)
    return warehouse.marts["fct_image_detections"].read()


IMAGE_FACT_SQL = f"""
WITH {sql.IMAGES}
SELECT message_id, md5(channel_name) AS channel_key, date_key, detected_class, confidence_score, image_category,
    num_detections, views, forwards, image_path, true AS has_image
FROM images"""


def materialize_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every layer to the catalog and return each table's row count, queried by its catalog name."""
    warehouse = inputs.warehouse(
        spark, data_dir, output_dir, "raw_messages", "raw_detections"
    )
    builds.publish_models(warehouse, quality.ALL_MODELS, column_statistics=True)
    names = [
        "raw.messages",
        "raw.detections",
        "staging.stg_messages",
        *(f"marts.{name}" for name in warehouse.marts),
    ]
    return quality.row_counts(
        {name: spark.table(warehouse.namespace_prefix + name) for name in names}
    )


MATERIALIZE_TABLES_SQL = f"""
WITH {sql.IMAGES}
SELECT 'raw.messages' AS table_name, count(*) AS row_count FROM raw_messages
UNION ALL SELECT 'raw.detections', count(*) FROM raw_detections
UNION ALL SELECT 'staging.stg_messages', count(message_date) FROM raw_messages
UNION ALL SELECT 'marts.dim_channels', count(DISTINCT channel_name) FROM raw_messages WHERE message_date IS NOT NULL
UNION ALL SELECT 'marts.dim_dates', DATE '2031-01-01' - DATE '2020-01-01'
UNION ALL SELECT 'marts.fct_messages', count(*) FROM posts
UNION ALL SELECT 'marts.fct_image_detections', count(*) FROM images"""


def publish_mart_catalog(
    spark: SparkSession, data_dir: str, buckets: int = 4, output_dir: str | None = None
) -> DataFrame:
    """Publish the marts to the catalog with their descriptions and return the resulting data dictionary.

    Both fact tables are partitioned by month, and the message fact is also bucketed by post. Row and null counts are
    exact; distinct counts are catalog estimates.
    """
    warehouse = inputs.warehouse(
        spark, data_dir, output_dir, "raw_messages", "raw_detections", buckets=buckets
    )
    return builds.publish_catalog(warehouse, RUN_TIME)


def incremental_fct_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the message fact partitioned by day, load the lake, and overwrite only the affected partitions.

    Returns row and view counts for those days before and after the load. If ``output_dir`` already contains the fact
    table, it is used as the baseline.
    """
    warehouse = inputs.warehouse(
        spark, data_dir, output_dir, "raw_messages", grain="day"
    )
    if not warehouse.marts["fct_messages"].exists():
        builds.rebuild_marts(warehouse, ["fct_messages"])
    loading.load_lake(
        table_path(data_dir, "lake_files"), warehouse.raw_messages, RUN_TIME
    )
    return builds.update_message_fact(warehouse)


INCREMENTAL_FCT_MESSAGES_SQL = f"""
WITH {sql.LOADED_MESSAGES}, {sql.POSTS}, {sql.build_posts_cte("loaded_messages", "new_posts")},
both_facts AS (SELECT *, false AS is_after FROM posts UNION ALL SELECT *, true FROM new_posts)
SELECT date_key, count(*) FILTER (NOT is_after) AS rows_before, sum(if(is_after, 0, views))::BIGINT AS views_before,
    count(*) FILTER (is_after) AS rows_after, sum(if(is_after, views, 0))::BIGINT AS views_after
FROM both_facts
WHERE date_key IN (SELECT date_key FROM both_facts SEMI JOIN accepted_records USING (message_id, channel_name))
GROUP BY date_key"""


def incremental_image_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the image fact, update it from the lake and CSV files, and return each row with its change type."""
    warehouse = inputs.warehouse(
        spark, data_dir, output_dir, "raw_messages", "raw_detections", grain="day"
    )
    fact_table = warehouse.marts["fct_image_detections"]
    if not fact_table.exists():
        builds.rebuild_marts(warehouse, quality.IMAGE_MODELS)
    previous_df = fact_table.read()
    _load_raw_tables(warehouse, data_dir)
    builds.update_image_fact(warehouse, RUN_TIME)
    return audits.row_changes(
        previous_df, fact_table.read(), builds.CHANNEL_MESSAGE_KEY
    ).drop("has_image")


_POST_LOAD_CTES = f"""{sql.LOADED_MESSAGES}, {sql.LOADED_DETECTIONS},
{sql.build_posts_cte("loaded_messages", "new_posts")}, {sql.build_images_cte("loaded_detections", "new_posts", "new_images")}"""

_IMAGE_VALUE_COLUMNS = """date_key, detected_class, confidence_score, image_category, num_detections, views, forwards,
    image_path"""

INCREMENTAL_IMAGE_MART_SQL = f"""
WITH {sql.IMAGES}, {_POST_LOAD_CTES}
SELECT message_id, md5(channel_name) AS channel_key,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete'
        WHEN earlier IS DISTINCT FROM later THEN 'update' ELSE 'unchanged' END AS change_type,
    unnest(coalesce(later, earlier))
FROM (SELECT message_id, channel_name, struct_pack({_IMAGE_VALUE_COLUMNS}) AS earlier FROM images)
FULL JOIN (SELECT message_id, channel_name, struct_pack({_IMAGE_VALUE_COLUMNS}) AS later FROM new_images)
USING (message_id, channel_name)"""


def warehouse_freshness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the message marts, load the lake, and measure fact table freshness per channel through the catalog."""
    warehouse = inputs.warehouse(spark, data_dir, output_dir, "raw_messages")
    if not warehouse.marts["fct_messages"].exists():
        builds.build_message_marts(warehouse, now=RUN_TIME)
    else:
        warehouse.publish(["stg_messages", "fct_messages"])
    loading.load_lake(
        table_path(data_dir, "lake_files"), warehouse.raw_messages, RUN_TIME
    )
    return builds.measure_freshness(warehouse)


WAREHOUSE_FRESHNESS_SQL = f"""
WITH {sql.LOADED_MESSAGES}, {sql.POSTS}, {sql.build_posts_cte("loaded_messages", "new_posts")}
SELECT channel_name, count(*) AS raw_rows, count(message_date) AS staged_rows, count(stored) AS fact_rows,
    count(rebuilt) FILTER (stored IS NULL) AS missing_facts, count(stored) FILTER (rebuilt IS NULL) AS surplus_facts,
    count(stored) FILTER (rebuilt IS NOT NULL AND rebuilt IS DISTINCT FROM stored) AS stale_facts,
    missing_facts + surplus_facts + stale_facts = 0 AS is_fresh, max(loaded_at) AS last_loaded_at
FROM loaded_messages
LEFT JOIN (SELECT message_id, channel_name, posts AS stored FROM posts) USING (message_id, channel_name)
LEFT JOIN (SELECT message_id, channel_name, new_posts AS rebuilt FROM new_posts) USING (message_id, channel_name)
GROUP BY channel_name"""


def reclaim_warehouse_storage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all marts, load, rebuild and vacuum superseded files; report live and stored row counts per table."""
    warehouse = inputs.warehouse(
        spark, data_dir, output_dir, "raw_messages", "raw_detections"
    )
    builds.publish_models(warehouse, quality.ALL_MODELS)
    _load_raw_tables(warehouse, data_dir)
    builds.publish_models(warehouse, quality.ALL_MODELS)
    builds.check_warehouse(warehouse, now=RUN_TIME, raise_on_failure=False)
    bytes_freed = warehouse.free_replaced()

    def summarize_table(name: str) -> DataFrame:
        table = warehouse.tables()[name]
        return table.read().select(
            F.lit(name.removeprefix("marts.").replace(".", "_")).alias("table_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(
                F.sum("views" if "views" in table.schema.names else F.lit(0))
            ).alias("total_views"),
            table.stored_rows().agg(F.count("*")).scalar().alias("stored_rows"),
            F.lit(bytes_freed[name]).cast("bigint").alias("bytes_freed"),
        )

    return reduce(DataFrame.union, map(summarize_table, bytes_freed))


RECLAIMED_TABLES_SQL = f"""
WITH {_POST_LOAD_CTES}
SELECT table_name, row_count, coalesce(views, 0)::BIGINT AS total_views, row_count AS stored_rows FROM (
    SELECT 'raw_messages' AS table_name, count(*) AS row_count, sum(views) AS views FROM loaded_messages
    UNION ALL SELECT 'raw_detections', count(*), 0 FROM loaded_detections
    UNION ALL SELECT 'dim_channels', count(DISTINCT channel_name), 0 FROM loaded_messages WHERE message_date NOT NULL
    UNION ALL SELECT 'dim_dates', DATE '2031-01-01' - DATE '2020-01-01', 0
    UNION ALL SELECT 'fct_messages', count(*), sum(views) FROM new_posts
    UNION ALL SELECT 'fct_image_detections', count(*), sum(views) FROM new_images)"""


def _load_raw_tables(warehouse: Warehouse, data_dir: str) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: loading.load_lake(
            table_path(data_dir, "lake_files"), warehouse.raw_messages, RUN_TIME
        ),
        lambda: loading.load_detection_csv(
            table_path(data_dir, "detection_lines"), warehouse.raw_detections, RUN_TIME
        ),
    )


def publish_clean_marts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine invalid messages, publish validated marts from the rest, and reconcile row counts per channel."""
    return builds.publish_clean_marts(
        inputs.warehouse(spark, data_dir, output_dir, "raw_messages"), now
    )


PUBLISH_CLEAN_MARTS_SQL = f"""
SELECT channel_name, count(*) AS raw_rows, count(*) FILTER (message_date IS NULL) AS undated,
    count(*) FILTER (message_date > {sql.RUN_TIME}) AS future_dated,
    count(*) FILTER (year(message_date) < 2020) AS before_calendar,
    count(*) FILTER (message_date BETWEEN '2020-01-01' AND {sql.RUN_TIME} AND views < 0) AS negative_views,
    raw_rows - undated - future_dated - before_calendar - negative_views AS published
FROM raw_messages GROUP BY channel_name"""


def merge_renamed_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both crawls and publish a fact table with each renamed channel's posts deduplicated under its new name."""
    crawls = [
        read_table(spark, data_dir, name) for name in ("channel_posts", "recrawl_posts")
    ]
    warehouse = inputs.warehouse(spark, data_dir, output_dir, "raw_messages")
    return renames.merge_renamed_channels(warehouse, crawls, RUN_TIME)


MERGE_RENAMED_CHANNELS_SQL = f"""
WITH RECURSIVE {sql.CHANNEL_HISTORY}, names AS (
    SELECT DISTINCT any_name.channel_name, channel_key, last_name.channel_name AS current_name
    FROM channel_history any_name JOIN channel_history last_name USING (channel_key) WHERE last_name.is_current),
keyed AS (SELECT * REPLACE (coalesce(channel_key, md5(channel_name)) AS channel_key)
    FROM post_rows LEFT JOIN names USING (channel_name))
SELECT channel_key, message_id, coalesce(current_name, channel_name) AS channel_name, posted_at AS message_timestamp,
    coalesce(message_text, '') AS message_text, coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards,
    (count(DISTINCT keyed.channel_name) OVER (PARTITION BY channel_key, message_id))::INT AS names_seen
FROM keyed
QUALIFY year(posted_at) BETWEEN 2020 AND 2030 AND row_number() OVER (PARTITION BY channel_key, message_id
    ORDER BY crawl_no DESC, seen_at DESC NULLS LAST, fetch_id DESC, keyed.channel_name DESC) = 1"""


def activity_summary_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard table of posts and engagement by channel, month and day."""
    rollups = activity.activity_rollups(inputs.posts(spark, data_dir))
    return publish(
        rollups, f"{resolve_output_folder(spark, output_dir)}/activity_summary"
    )


ACTIVITY_SUMMARY_LEVELS_SQL = f"""
WITH {sql.POSTS}, members AS (
    SELECT 'channel_day' AS level, channel_name AS name, day AS period_start, * FROM posts
    UNION ALL SELECT 'channel_month', channel_name, date_trunc('month', day)::DATE, * FROM posts
    UNION ALL SELECT 'channel', channel_name, NULL, * FROM posts
    UNION ALL SELECT 'day', NULL, day, * FROM posts
    UNION ALL SELECT 'all', NULL, NULL, * FROM posts)
SELECT level, name AS channel_name, period_start, count(*) AS message_count,
    count(DISTINCT members.channel_name) AS channels, count(*) FILTER (has_image) AS image_messages,
    sum(views)::BIGINT AS total_views, sum(forwards)::BIGINT AS total_forwards, avg(views) AS avg_views
FROM members GROUP BY level, name, period_start"""


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full nightly job without stopping on failed checks and return row counts per channel and layer."""
    warehouse = inputs.warehouse(
        spark, data_dir, output_dir, "raw_messages", "raw_detections"
    )
    paths = nightly.Locations(
        exported_posts=table_path(data_dir, "channel_posts"),
        lake_root=f"{warehouse.location}/lake",
        picture_root=table_path(data_dir, "image_files"),
        detections_csv=f"{warehouse.location}/detections_csv",
        collector_files=table_path(data_dir, "lake_files"),
    )
    options = nightly.Options(stop_on_failed_checks=False, retry_delay_seconds=0)
    nightly.refresh_warehouse(
        warehouse, paths, inputs.model(spark, data_dir), run_time, options
    )
    facts = [
        warehouse.marts[name].read()
        for name in ("fct_messages", "fct_image_detections")
    ]
    return audits.channel_layers(warehouse.raw_messages.read(), *facts)


REFRESH_WAREHOUSE_SQL = f"""
WITH {sql.LANDED_LAKE},
whole_lake AS (FROM landed_lake UNION ALL BY NAME SELECT *, false AS is_new FROM elements WHERE lake_date IS NULL),
{sql.build_typed_records_cte("whole_lake")},
messages AS ({sql.build_upsert_query("raw_messages", "accepted_records", sql.MESSAGE_FIELDS, sql.LATEST_RECORD_ORDER)}),
{sql.IMAGE_DETECTIONS}, {sql.build_image_detections_cte("detected_pictures")},
detections AS ({sql.build_upsert_query("raw_detections", "accepted_detections", sql.DETECTION_FIELDS, "image_path DESC")}),
{sql.build_posts_cte("messages")}, {sql.build_images_cte("detections")}
SELECT channel_name, count(*) AS raw_rows, count(posts.views) AS fact_messages,
    coalesce(sum(posts.views), 0)::BIGINT AS total_views, count(images.views) AS fact_images,
    count(*) FILTER (image_category = 'promotional') AS promotional_images,
    coalesce(sum(num_detections), 0)::BIGINT AS total_detections
FROM messages LEFT JOIN posts USING (message_id, channel_name) LEFT JOIN images USING (message_id, channel_name)
GROUP BY channel_name"""
