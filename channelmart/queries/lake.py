"""Queries that ingest posts into the message lake, read it and maintain it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.json_values import json_type
from channelmart.operators import lake_records
from channelmart.operators.fetches import POSTS_PER_CHANNEL
from channelmart.plans import compaction, landing
from channelmart.queries import shared_sql as sql
from channelmart.sources.datasets import read_table, table_path
from channelmart.sources.files import read_json_files
from channelmart.sources.lake import FOLDER_KEY, RECORD_KEY, MessageLake
from channelmart.sources.scratch import resolve_output_folder


def scrape_to_lake(
    spark: SparkSession,
    data_dir: str,
    channels: Sequence[str] | None = None,
    limit: int = POSTS_PER_CHANNEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the exported posts with the existing collector files and return the resulting lake records."""
    root = f"{resolve_output_folder(spark, output_dir)}/lake"
    collector_files = table_path(data_dir, "lake_files")
    landing.land_posts(
        read_table(spark, data_dir, "channel_posts"),
        root,
        channels,
        limit,
        collector_files,
    )
    field_names = (
        "channel_name",
        "message_text",
        "views",
        "forwards",
        "has_media",
        "image_path",
    )
    fields = [lake_records.field(name).alias(name) for name in field_names]
    records = MessageLake(spark, root, collector_files).records()
    return records.select(
        *RECORD_KEY, *fields, F.col("origin.is_fetch").alias("is_new")
    )


SCRAPE_TO_LAKE_SQL = f"""
WITH {sql.LANDED_LAKE}
SELECT lake_date, folder, id AS message_id, {sql.json_field("channel_name", "VARCHAR")} AS channel_name,
    {sql.json_field("message_text", "VARCHAR")} AS message_text, {sql.json_field("views", "INT")} AS views,
    {sql.json_field("forwards", "INT")} AS forwards, {sql.json_field("has_media", "BOOLEAN")} AS has_media,
    {sql.json_field("image_path", "VARCHAR")} AS image_path, is_new
FROM landed_lake"""


def write_message_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exported posts to a new lake and return the record count and ID range per folder."""
    root = f"{resolve_output_folder(spark, output_dir)}/new_lake"
    landing.land_posts(read_table(spark, data_dir, "channel_posts"), root)
    records_by_folder = MessageLake(spark, root).landed_records().groupBy(*FOLDER_KEY)
    return records_by_folder.agg(
        F.count("*").alias("records"),
        F.min("message_id").alias("first_id"),
        F.max("message_id").alias("last_id"),
    )


WRITE_MESSAGE_LAKE_SQL = f"""
WITH {sql.FETCHED_RECORDS}
SELECT lake_date, folder, count(DISTINCT id) AS records, min(id) AS first_id, max(id) AS last_id
FROM fetched_records GROUP BY ALL"""


def merge_message_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge of the exported posts, counting added, replaced and kept records per affected folder."""
    incoming = landing.fetched_records(read_table(spark, data_dir, "channel_posts"))
    lake = MessageLake(spark, table_path(data_dir, "lake_files"))
    merged = landing.merge_records(
        incoming, lake.collector_entries(incoming.select(*FOLDER_KEY).distinct())
    )
    return merged.groupBy(*FOLDER_KEY).agg(
        F.count_if(~F.col("was_present")).alias("added"),
        F.count_if(F.col("was_present") & F.col("was_fetched")).alias("replaced"),
        F.count_if(~F.col("was_fetched")).alias("kept"),
    )


MERGE_MESSAGE_LAKE_SQL = f"""
WITH {sql.LANDED_LAKE}
SELECT lake_date, folder, count(*) FILTER (only_new) AS added, count(*) FILTER (any_new AND NOT only_new) AS replaced,
    count(*) FILTER (NOT any_new) AS kept
FROM (SELECT lake_date, folder, id, bool_or(is_new) AS any_new, bool_and(is_new) AS only_new
    FROM candidates GROUP BY ALL)
GROUP BY lake_date, folder HAVING bool_or(any_new)"""


def read_message_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON array element in the lake with its source location, type and text, before validation."""
    elements = _read_lake_entries(spark, data_dir).filter(
        F.col("element_no").isNotNull()
    )
    element_type = json_type(F.col("element")).alias("json_type")
    return elements.select(
        "file_path", "modified_at", "element_no", element_type, "record_text"
    )


def parse_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lake element, returning its source location and either its typed fields or a reject reason."""
    parsed = lake_records.with_typed_fields(_read_lake_entries(spark, data_dir)).filter(
        F.col("element_no").isNotNull()
    )
    return parsed.select(
        "file_path", "element_no", "reject_reason", *lake_records.FIELD_TYPES
    )


PARSE_RAW_MESSAGES_SQL = f"""
WITH {sql.TYPED_RECORDS}
SELECT file_path, element_no, reject_reason, {sql.MESSAGE_FIELDS} FROM accepted_records
UNION ALL BY NAME
SELECT file_path, element_no, reject_reason FROM typed_records WHERE reject_reason IS NOT NULL"""


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, loaded message count and error count per JSON file in the lake, plus a totals row."""
    return lake_records.file_summary(
        lake_records.with_typed_fields(_read_lake_entries(spark, data_dir))
    )


LOAD_SUMMARY_SQL = f"""
WITH {sql.TYPED_RECORDS}, per_file AS (
    SELECT file_path, status, 1::BIGINT AS files_processed, count(element_no) - count(reject_reason) AS messages_loaded,
        if(status = 'loaded', count(reject_reason), 1) AS errors
    FROM json_files LEFT JOIN typed_records USING (file_path) GROUP BY file_path, status)
SELECT * FROM per_file
UNION ALL
SELECT NULL, 'total', coalesce(sum(COLUMNS(* EXCLUDE (file_path, status))), 0)::BIGINT FROM per_file"""


def lake_raw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates that loading the lake would apply to the raw table, without writing."""
    parsed = lake_records.with_typed_fields(_read_lake_entries(spark, data_dir))
    return lake_records.pending_changes(
        parsed, read_table(spark, data_dir, "raw_messages")
    )


LAKE_RAW_CHANGES_SQL = f"""
WITH {sql.TYPED_RECORDS}, compared AS (
    SELECT message_id, channel_name, file_path, s.message_id IS NULL AS is_new,
        n.views::BIGINT - s.views AS views_change,
        concat_ws(',',
            if(n.message_date IS DISTINCT FROM s.message_date, 'message_date', NULL),
            if(n.message_text IS DISTINCT FROM s.message_text, 'message_text', NULL),
            if(n.views IS DISTINCT FROM s.views, 'views', NULL),
            if(n.forwards IS DISTINCT FROM s.forwards, 'forwards', NULL),
            if(n.has_media IS DISTINCT FROM s.has_media, 'has_media', NULL),
            if(n.image_path IS DISTINCT FROM s.image_path, 'image_path', NULL)) AS differing
    FROM accepted_records n LEFT JOIN raw_messages s USING (message_id, channel_name)
    QUALIFY row_number() OVER (PARTITION BY message_id, channel_name ORDER BY {sql.LATEST_ELEMENT_ORDER}) = 1)
SELECT message_id, channel_name, file_path,
    CASE WHEN is_new THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END AS change_type,
    if(is_new, '', differing) AS changed_columns, views_change
FROM compared"""


def lake_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lake's fields and JSON types, including when each first appeared, to detect schema drift."""
    return lake_records.field_profile(_read_lake_entries(spark, data_dir))


LAKE_FIELD_PROFILE_SQL = f"""
WITH {sql.JSON_ELEMENTS}, objects AS (SELECT * FROM elements WHERE json_type(record) = 'OBJECT')
SELECT field.key AS field_name,
    CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN field.type = 'VARCHAR' THEN 'string'
        ELSE lower(field.type) END AS json_type,
    count(*) AS records, count(DISTINCT file_path) AS files, count(*) / (SELECT count(*) FROM objects) AS record_share,
    min(modified_at) AS first_modified_at,
    list_contains(string_split('{sql.MESSAGE_FIELDS}, _raw', ', '), field.key) AS is_expected
FROM objects, json_each(record) AS field GROUP BY 1, 2"""


def compact_message_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the lake into JSON Lines partitioned by day and return summary counts per partition."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/compacted_lake"
    return compaction.compact_lake(
        spark, table_path(data_dir, "lake_files"), output_path
    )


COMPACT_MESSAGE_LAKE_SQL = f"""
WITH {sql.JSON_ELEMENTS}
SELECT lake_date, count(DISTINCT file_path) AS source_files, count(*) AS records,
    count(DISTINCT {sql.json_field("channel_name", "VARCHAR")}) AS channels,
    coalesce(sum(length({sql.json_field("message_text", "VARCHAR")})), 0)::BIGINT AS text_characters
FROM elements WHERE lake_date IS NOT NULL AND json_type(record) = 'OBJECT' GROUP BY lake_date"""


def _read_lake_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_records.parse_json_files(
        read_json_files(spark, table_path(data_dir, "lake_files"))
    )
