"""Join posts to their image detection results, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.paths import IMAGE_ROOT
from channelmart.operators import pictures
from channelmart.operators.fetches import FETCH_ORDER, has_picture, post_picture_path
from channelmart.schemas import POST_KEY
from channelmart.sources.keyed import KeyedTable, KeyRanges, post_key_ranges
from channelmart.sources.scratch import temporary_table
from channelmart.streaming.batches import MicroBatch, process_available

_ENGAGEMENT_SCHEMA = """
    message_id BIGINT, channel_name STRING, image_path STRING, image_category STRING, num_detections INT,
    views INT, forwards INT"""

# Join state per image path: the latest fetch of each post that maps to it, and the detection result.
_JOIN_STATE_KEY = ("image_path", "is_post", "channel_name")
# Strip the extension and the last three digits of the ID so that images with nearby IDs share a key range.
_PATH_RANGES = KeyRanges("left(image_path, length(image_path) - 7)", "image_path")
_JOIN_STATE_SCHEMA = """
    image_path STRING, is_post BOOLEAN, channel_name STRING,
    post STRUCT<fetched_at: TIMESTAMP_NTZ, fetch_id: BIGINT, message_id: BIGINT, has_picture: BOOLEAN,
        views: INT, forwards: INT>,
    result STRUCT<detected_at: TIMESTAMP_NTZ, image_category: STRING, num_detections: INT>"""


def engagement_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{location}/image_engagement",
        _ENGAGEMENT_SCHEMA,
        POST_KEY,
        post_key_ranges(),
        "image_path IS NOT NULL",
    )


def track_image_engagement(
    fetches: DataFrame,
    detections: DataFrame,
    location: str,
    image_root: str = IMAGE_ROOT,
) -> DataFrame:
    """Join the fetch and detection streams into the engagement table at ``location`` and return the table.

    Join state for both streams is retained indefinitely. A later fetch updates a row's engagement metrics, or
    deletes the row if the post no longer has an image.
    """
    engagement = engagement_table(fetches.sparkSession, location)
    join_state = KeyedTable(
        fetches.sparkSession,
        f"{location}/sides",
        _JOIN_STATE_SCHEMA,
        _JOIN_STATE_KEY,
        _PATH_RANGES,
    )
    posts = fetches.fillna({"views": 0, "forwards": 0}).select(
        post_picture_path(image_root).alias("image_path"),
        F.lit(True).alias("is_post"),
        "channel_name",
        F.struct(
            *FETCH_ORDER,
            "message_id",
            has_picture().alias("has_picture"),
            "views",
            "forwards",
        ).alias("post"),
    )
    results = pictures.summarize(detections).select(
        F.col("file_path").alias("image_path"),
        F.lit(False).alias("is_post"),
        F.lit("").alias("channel_name"),
        F.struct("detected_at", "image_category", "num_detections").alias("result"),
    )

    def process_batch(batch: MicroBatch) -> None:
        existing = join_state.lookup(batch.rows.select("image_path"))
        grouped = batch.rows.unionByName(existing).groupBy(*_JOIN_STATE_KEY)
        with temporary_table(
            grouped.agg(F.max("post").alias("post"), F.max("result").alias("result"))
        ) as updates:
            batch.upsert_once(engagement, _join_posts_to_detections(updates))
            batch.upsert_once(join_state, updates)

    process_available(
        posts.unionByName(results, allowMissingColumns=True),
        f"{location}/checkpoint",
        process_batch,
    )
    return engagement.read()


def _join_posts_to_detections(join_state: DataFrame) -> DataFrame:
    results = join_state.filter(~F.col("is_post")).select("image_path", "result.*")
    joined = (
        join_state.filter("is_post")
        .select("image_path", "channel_name", "post.*")
        .join(results, "image_path")
    )
    return joined.withColumn(
        "image_path", F.when(F.col("has_picture"), F.col("image_path"))
    )
