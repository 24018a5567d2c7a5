"""Queries on the image store and object detection results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.boxes import MIN_CONFIDENCE
from channelmart.operators import detector_quality, pictures
from channelmart.plans import detection
from channelmart.plans.registry import PictureRegistry
from channelmart.queries import inputs
from channelmart.queries import shared_sql as sql
from channelmart.session import run_concurrently
from channelmart.sources.datasets import read_table, table_path
from channelmart.sources.detections_csv import read_csv, write_detections
from channelmart.sources.files import list_images, read_images
from channelmart.sources.scratch import materialize, resolve_output_folder
from channelmart.sources.tables import publish, publish_json
from channelmart.vision.inference import Model, detect, with_min_image_size

FIRST_REGISTRY_RUN = datetime(2025, 7, 8)


def scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored files that have an image extension, without reading their contents."""
    return list_images(spark, table_path(data_dir, "image_files"))


SCAN_IMAGES_SQL = (
    f"WITH {sql.IMAGE_FILES} SELECT file_path, modified_at, byte_count FROM pictures"
)


def validate_image_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each image's integrity and resolution, and write reports of invalid files and counts by status."""
    folder = resolve_output_folder(spark, output_dir)
    results = materialize(
        pictures.validate(read_images(spark, table_path(data_dir, "image_files")))
    )
    run_concurrently(
        spark,
        lambda: publish(
            results.filter(F.col("status") != "ok"), f"{folder}/faulty_pictures"
        ),
        lambda: publish_json(
            results.groupBy("status").count(), f"{folder}/picture_status_counts"
        ),
    )
    return results


VALIDATE_IMAGE_FILES_SQL = f"""
WITH {sql.BITMAPS}
SELECT file_path,
    CASE WHEN content_bytes = 0 THEN 'empty' WHEN NOT is_bitmap THEN 'unknown_format'
        WHEN NOT is_readable THEN 'truncated' WHEN width < 32 OR height < 32 THEN 'low_resolution'
        ELSE 'ok' END AS status,
    if(is_bitmap, width, NULL)::INT AS width, if(is_bitmap, height, NULL)::INT AS height, content_bytes
FROM bitmaps"""


def link_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each image path to its post and original channel name, or report why it is unmatched."""
    return pictures.link_to_posts(
        scan_images(spark, data_dir), read_table(spark, data_dir, "raw_messages")
    )


LINK_IMAGES_SQL = f"""
WITH {sql.IMAGE_FILES}, folders AS (
    SELECT {sql.sanitize_folder_name("channel_name")} AS folder, list(DISTINCT channel_name) AS names FROM raw_messages GROUP BY 1)
SELECT file_path, folder, id_text,
    if(regexp_full_match(id_text, '[0-9]+'), nullif(TRY_CAST(id_text AS BIGINT), 0), NULL) AS message_id,
    if(len(names) = 1, names[1], NULL) AS channel_name,
    CASE WHEN folder IS NULL THEN 'no_key' WHEN message_id IS NULL THEN 'bad_id'
        WHEN names IS NULL THEN 'unknown_channel' WHEN len(names) > 1 THEN 'ambiguous_channel'
        ELSE 'linked' END AS status
FROM pictures LEFT JOIN folders USING (folder)"""


def detect_objects(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return one row per object detected in the stored images, plus one per image with no detections.

    The default model is the colour-based stub detector for the ``object_classes`` table.
    """
    images = read_images(spark, table_path(data_dir, "image_files")).select(
        "file_path", "content"
    )
    detections = detect(images, model or inputs.model(spark, data_dir), min_confidence)
    bbox_columns = [
        F.col("bbox")[i].cast("int").alias(name)
        for i, name in enumerate(("x1", "y1", "x2", "y2"))
    ]
    objects = detections.select(
        "file_path",
        F.col("problem").isNull().alias("is_readable"),
        F.inline_outer("boxes"),
    )
    return objects.select("*", *bbox_columns).drop("bbox")


DETECT_OBJECTS_SQL = f"""
WITH {sql.COLOUR_BOXES}
SELECT file_path, is_readable, class_id, class_name, confidence, x1, y1, x2, y2
FROM bitmaps LEFT JOIN colour_boxes USING (file_path)"""


def detect_images_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run object detection on the stored images, categorise them, write the CSV and return its rows."""
    csv_path = f"{resolve_output_folder(spark, output_dir)}/detections_csv"
    detection.detect_to_csv(
        spark,
        table_path(data_dir, "image_files"),
        inputs.model(spark, data_dir),
        csv_path,
    )
    return read_csv(spark, csv_path).fillna("", ["message_id", "channel_name"])


DETECT_IMAGES_TO_CSV_SQL = (
    f"WITH {sql.IMAGE_DETECTIONS} SELECT {sql.DETECTION_FIELDS} FROM detected_pictures"
)


def write_detections_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export an external detector's recorded bounding boxes as a detection CSV and return its rows."""
    csv_path = f"{resolve_output_folder(spark, output_dir)}/recorded_detections_csv"
    detections = pictures.csv_rows(read_table(spark, data_dir, "image_boxes"))
    write_detections(detections.dropna(subset="message_id"), csv_path)
    return read_csv(spark, csv_path).fillna("", ["message_id", "channel_name"])


WRITE_DETECTIONS_CSV_SQL = f"WITH {sql.RECORDED_DETECTIONS} SELECT {sql.DETECTION_FIELDS} FROM recorded_pictures"


def retry_failed_detections(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill an external detector's output by running inference only on images with no recorded result.

    The default model is the colour-based stub detector, configured to fail on small images as a trained network can.
    """
    return detection.backfill_detections(
        read_images(spark, table_path(data_dir, "image_files")),
        read_table(spark, data_dir, "image_boxes"),
        model
        or with_min_image_size(inputs.model(spark, data_dir), pictures.MIN_SIDE_PIXELS),
        f"{resolve_output_folder(spark, output_dir)}/completed_detections",
    )


RETRY_FAILED_DETECTIONS_SQL = f"""
WITH {sql.COLOUR_BOXES}, {sql.BOX_SUMMARIES}, finished AS (FROM image_boxes WHERE boxes IS NOT NULL)
SELECT file_path, 'recorded' AS status, detected_class, confidence_score, image_category, num_detections
FROM box_summaries SEMI JOIN finished USING (file_path) SEMI JOIN pictures USING (file_path)
UNION ALL
SELECT p.file_path, status, coalesce(first(class_name ORDER BY confidence DESC, class_id), 'none'),
    coalesce(max(confidence), 0), {sql.image_category_expr("list(class_id)")}, count(class_id)::INT
FROM (SELECT file_path, CASE WHEN NOT is_readable THEN 'unreadable' WHEN least(width, height) < 32 THEN 'detector_error'
        ELSE 'recovered' END AS status
    FROM bitmaps ANTI JOIN finished USING (file_path)) p
LEFT JOIN colour_boxes b ON b.file_path = p.file_path AND status = 'recovered'
GROUP BY p.file_path, status"""


def build_picture_registry(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_REGISTRY_RUN,
    model: Model | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one row per distinct image, with its first stored path, repost counts and detection results.

    An initial load registers the images stored before ``first_run``. An incremental load then registers the current
    store, running inference only on new content.
    """
    registry = PictureRegistry(
        spark, f"{resolve_output_folder(spark, output_dir)}/pictures"
    )
    model = model or inputs.model(spark, data_dir)
    for stored_before in (first_run, None):
        registry.register(
            table_path(data_dir, "image_files"), model, min_confidence, stored_before
        )
    return registry.pictures.read()


BUILD_PICTURE_REGISTRY_SQL = f"""
WITH {sql.COLOUR_BOXES}, contents AS (
    SELECT sha256(content) AS content_key, count(*) AS file_count,
        count(DISTINCT (folder, message_id)) FILTER (message_id > 0) AS post_count,
        count(DISTINCT folder) FILTER (message_id > 0) AS folder_count, min(modified_at) AS first_stored_at,
        first(file_path ORDER BY modified_at, file_path) AS first_path
    FROM (SELECT *, if(regexp_full_match(id_text, '[0-9]+'), TRY_CAST(id_text AS BIGINT), 0) AS message_id
        FROM pictures)
    GROUP BY content_key)
SELECT contents.*, is_readable,
    coalesce(first(class_name ORDER BY confidence DESC, class_id), 'none') AS detected_class,
    coalesce(max(confidence), 0) AS confidence_score, {sql.image_category_expr("list(class_id)")} AS image_category,
    count(class_id)::INT AS num_detections
FROM contents JOIN bitmaps ON file_path = first_path LEFT JOIN colour_boxes USING (file_path) GROUP BY ALL"""


def summarize_detections(
    spark: SparkSession, data_dir: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Summarise each image's recorded bounding boxes as its top class, confidence, category and box count."""
    return pictures.summarize(
        read_table(spark, data_dir, "image_boxes"), min_confidence
    ).drop("detected_at")


SUMMARIZE_DETECTIONS_SQL = f"""
WITH {sql.BOX_SUMMARIES}
SELECT file_path, detected_class, confidence_score, image_category, num_detections FROM box_summaries"""


def classify_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's category under the person-and-product rule, with its highest detection confidence."""
    return summarize_detections(spark, data_dir).select(
        "file_path", "image_category", "confidence_score"
    )


CLASSIFY_IMAGES_SQL = f"WITH {sql.BOX_SUMMARIES} SELECT file_path, image_category, confidence_score FROM box_summaries"


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare image categories across confidence thresholds, without rerunning inference."""
    return detector_quality.threshold_sweep(read_table(spark, data_dir, "image_boxes"))


CONFIDENCE_THRESHOLD_SWEEP_SQL = f"""
WITH thresholds AS (SELECT unnest([10, 25, 40, 55, 70, 85]) AS threshold_pct),
categories AS (SELECT unnest(['promotional', 'product_display', 'lifestyle', 'other']) AS image_category),
outcomes AS (
    SELECT threshold_pct, len(class_ids) AS boxes, {sql.image_category_expr("class_ids")} AS image_category,
        max(image_category) FILTER (threshold_pct = 25) OVER (PARTITION BY file_path) AS usual_category
    FROM (SELECT file_path, threshold_pct,
            [box.class_id FOR box IN boxes IF box.confidence > threshold_pct / 100 AND box.confidence <= 1] AS class_ids
        FROM image_boxes, thresholds))
SELECT threshold_pct, image_category, count(usual_category) AS images, coalesce(sum(boxes), 0)::BIGINT AS kept_boxes,
    count(*) FILTER (image_category <> usual_category) AS changed_images
FROM (FROM thresholds, categories) LEFT JOIN outcomes USING (threshold_pct, image_category) GROUP BY ALL"""


def detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision and recall of the recorded detections against ground-truth boxes."""
    return detector_quality.box_accuracy(
        read_table(spark, data_dir, "image_boxes"),
        read_table(spark, data_dir, "image_labels"),
    )


def category_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of rule-based image categories against human labels."""
    return detector_quality.rule_confusion(
        read_table(spark, data_dir, "image_boxes"),
        read_table(spark, data_dir, "image_labels"),
    )


CATEGORY_RULE_CONFUSION_SQL = f"""
WITH {sql.BOX_SUMMARIES}
SELECT category AS label_category, image_category AS rule_category, count(*) AS images,
    images / sum(images) OVER (PARTITION BY category) AS label_share
FROM image_labels JOIN box_summaries USING (file_path) WHERE category IS NOT NULL GROUP BY category, image_category"""


def finetune_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fine-tune the detector on hand-annotated health products and return its detections for every image.

    ``source`` is ``goods`` for product photos and ``store`` for stored images. New classes are treated as products.
    """
    return detection.tune_and_detect(
        read_table(spark, data_dir, "goods_photos", spread=True),
        read_images(spark, table_path(data_dir, "image_files")),
        read_table(spark, data_dir, "image_labels"),
        read_table(spark, data_dir, "object_classes"),
        f"{resolve_output_folder(spark, output_dir)}/tuned_detector",
    )
