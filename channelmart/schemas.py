"""Explicit Spark DDL schemas for all input and stored tables. Schemas are never inferred.

Timestamps are timezone-naive and represent UTC.
"""

# Message IDs are sequential within a channel, so a post needs a composite key.
POST_KEY = ("message_id", "channel_name")

CHANNEL_POSTS = """
    fetch_id BIGINT, fetched_at TIMESTAMP_NTZ, message_id BIGINT, channel_name STRING,
    posted_at TIMESTAMP_NTZ, message_text STRING, views INT, forwards INT,
    media STRUCT<kind: STRING, mime_type: STRING>, entities ARRAY<STRING>"""

LAKE_FILES = "file_path STRING, modified_at TIMESTAMP_NTZ, content STRING"

IMAGE_FILES = (
    "file_path STRING, modified_at TIMESTAMP_NTZ, byte_count BIGINT, content BINARY"
)

IMAGE_BOXES = """
    file_path STRING, detected_at TIMESTAMP_NTZ,
    boxes ARRAY<STRUCT<class_id: INT, class_name: STRING, confidence: DOUBLE, bbox: ARRAY<DOUBLE>>>"""

DETECTION_LINES = "file_path STRING, line_no BIGINT, line_text STRING"

DETECTIONS_CSV = """
    message_id STRING, channel_name STRING, image_path STRING, detected_class STRING,
    confidence_score DOUBLE, image_category STRING, num_detections INT"""

RAW_MESSAGES = """
    message_id BIGINT, channel_name STRING, message_date TIMESTAMP_NTZ, message_text STRING, views INT,
    forwards INT, has_media BOOLEAN, image_path STRING, raw_data STRING, loaded_at TIMESTAMP_NTZ"""

RAW_DETECTIONS = """
    message_id BIGINT, channel_name STRING, image_path STRING, detected_class STRING,
    confidence_score DECIMAL(5,4), image_category STRING, num_detections INT, loaded_at TIMESTAMP_NTZ"""

# Maximum length, in characters, of string columns in the raw tables.
MAX_LENGTHS = {
    "channel_name": 255,
    "image_path": 500,
    "detected_class": 100,
    "image_category": 50,
}

# Record provenance. Between two fetches, or two file records, the greater origin takes precedence.
# A fetch overrides files written up to ``beats_files_until`` and is overridden by later ones.
ORIGIN = """STRUCT<is_fetch: BOOLEAN, seen_at: TIMESTAMP_NTZ, fetch_id: BIGINT,
    file_path: STRING, position: BIGINT, beats_files_until: TIMESTAMP_NTZ>"""

POST_LABELS = (
    "label_id BIGINT, message_id BIGINT, channel_name STRING, fold STRING, topic STRING"
)

IMAGE_LABELS = """
    file_path STRING, fold STRING, category STRING,
    drawn_boxes ARRAY<STRUCT<class_id: INT, bbox: ARRAY<DOUBLE>>>"""

GOODS_PHOTOS = """
    file_path STRING, fold STRING, content BINARY,
    drawn_boxes ARRAY<STRUCT<class_id: INT, class_name: STRING, bbox: ARRAY<DOUBLE>>>"""

OBJECT_CLASSES = "class_id BIGINT, class_name STRING, rgb INT"

REPORT_REQUESTS = """
    request_id BIGINT, endpoint STRING, requested_on DATE, search_text STRING, channel_name STRING,
    row_limit INT, period_type STRING, days_back INT"""

DIM_CHANNELS = """
    channel_key STRING, channel_name STRING, first_message_date DATE, last_message_date DATE,
    total_messages BIGINT"""

DIM_DATES = """
    date_key INT, full_date DATE, year INT, quarter INT, month INT, week INT, day_of_month INT,
    day_of_week INT, day_name STRING, is_weekend BOOLEAN"""

FCT_MESSAGES = """
    message_id BIGINT, channel_key STRING, date_key INT, message_timestamp TIMESTAMP_NTZ,
    message_text STRING, message_length INT, views INT, forwards INT, has_media BOOLEAN,
    has_image BOOLEAN, image_path STRING"""

FCT_IMAGE_DETECTIONS = """
    message_id BIGINT, channel_key STRING, date_key INT, detected_class STRING,
    confidence_score DECIMAL(5,4), image_category STRING, num_detections INT, views INT, forwards INT,
    image_path STRING, has_image BOOLEAN"""

CHECK_RESULTS = "model STRING, check_name STRING, column_name STRING, failures BIGINT, passed BOOLEAN"

INPUT_TABLES = {
    "channel_posts": CHANNEL_POSTS,
    "recrawl_posts": CHANNEL_POSTS,
    "lake_files": LAKE_FILES,
    "raw_messages": RAW_MESSAGES,
    "image_files": IMAGE_FILES,
    "image_boxes": IMAGE_BOXES,
    "detection_lines": DETECTION_LINES,
    "raw_detections": RAW_DETECTIONS,
    "post_labels": POST_LABELS,
    "image_labels": IMAGE_LABELS,
    "goods_photos": GOODS_PHOTOS,
    "object_classes": OBJECT_CLASSES,
    "report_requests": REPORT_REQUESTS,
}
