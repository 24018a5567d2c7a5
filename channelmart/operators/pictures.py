"""Validate image files, link them to posts and summarize their object detections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions import bitmaps, boxes
from channelmart.functions.boxes import DEFAULT_RULE, MIN_CONFIDENCE, CategoryRule
from channelmart.functions.paths import channel_folder, picture_key, parse_message_id
from channelmart.operators.skew import SkewAwareLookup

MIN_SIDE_PIXELS = 32


def validate(images: DataFrame, min_side: int = MIN_SIDE_PIXELS) -> DataFrame:
    """Return each image's validation status, dimensions and size, based on its content rather than its extension."""
    header = F.col("header")
    size_bytes = F.col("content_bytes")
    status = (
        F.when(size_bytes == 0, "empty")
        .when(header.isNull(), "unknown_format")
        .when(size_bytes < bitmaps.expected_size_bytes(header), "truncated")
        .when(F.least(header["width"], header["height"]) < min_side, "low_resolution")
        .otherwise("ok")
    )
    metadata = images.select(
        "file_path",
        bitmaps.bitmap_header(F.col("content")).alias("header"),
        F.length("content").cast("bigint").alias("content_bytes"),
    )
    dimensions = [
        header[name].try_cast("int").alias(name) for name in ("width", "height")
    ]
    return metadata.select("file_path", status.alias("status"), *dimensions, size_bytes)


def link_to_posts(images: DataFrame, channels: DataFrame) -> DataFrame:
    """Derive each image's post key from its path, resolving the folder to a channel name in ``channels``."""
    folder_lookup = (
        channels.select("channel_name")
        .distinct()
        .groupBy(channel_folder(F.col("channel_name")).alias("folder"))
        .agg(F.count("*").alias("candidates"), F.min("channel_name").alias("candidate"))
    )
    image_keys = images.select(
        "file_path", picture_key(F.col("file_path")).alias("key")
    ).select("file_path", "key.*")
    id_text = F.col("id_text")
    message_id = parse_message_id(id_text)
    status = (
        F.when(F.col("folder").isNull(), "no_key")
        .when(message_id.isNull(), "bad_id")
        .when(F.col("candidates").isNull(), "unknown_channel")
        .when(F.col("candidates") > 1, "ambiguous_channel")
        .otherwise("linked")
    )
    return (
        SkewAwareLookup(folder_lookup, ["folder"])
        .join_to(image_keys, "left")
        .select(
            "file_path",
            "folder",
            id_text,
            message_id.alias("message_id"),
            F.when(F.col("candidates") == 1, F.col("candidate")).alias("channel_name"),
            status.alias("status"),
        )
    )


def summarize(
    detections: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    rule: CategoryRule = DEFAULT_RULE,
) -> DataFrame:
    """Filter ``boxes`` by confidence and replace them with their top class, max confidence, category and count."""
    confident_boxes = F.col("kept")
    summary_columns = {
        "detected_class": boxes.top_class(confident_boxes),
        "confidence_score": boxes.max_confidence(confident_boxes),
        "image_category": rule.category(confident_boxes),
        "num_detections": F.size(confident_boxes),
    }
    filtered = detections.withColumn(
        "kept", boxes.filter_boxes_by_confidence(F.col("boxes"), min_confidence)
    )
    return filtered.withColumns(summary_columns).drop("boxes", "kept")


def csv_rows(
    detections: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    rule: CategoryRule = DEFAULT_RULE,
) -> DataFrame:
    """Convert detector output to the detection CSV columns. Keys are strings parsed from the path, or null."""
    key = picture_key(F.col("file_path"))
    key_columns = {
        "message_id": key["id_text"],
        "channel_name": key["folder"],
        "image_path": F.col("file_path"),
    }
    return summarize(detections, min_confidence, rule).withColumns(key_columns)
