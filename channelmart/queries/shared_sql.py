"""Shared DuckDB expressions and common table expressions (CTEs) used to build the SQL queries."""

RUN_TIME = "TIMESTAMP '2025-07-19 02:00:00'"

_SPACE = r"[\t-\r\x{85}\pZ]"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def sanitize_folder_name(name: str) -> str:
    return strip_whitespace(rf"""regexp_replace({name}, '[<>:"/\\|?*]', '_', 'g')""")


def image_category_expr(class_ids: str) -> str:
    has_person = f"list_contains({class_ids}, 0)"
    has_product = f"list_has_any({class_ids}, [39, 41] || range(46, 80))"
    return f"""CASE WHEN {has_person} AND {has_product} THEN 'promotional' WHEN {has_product} THEN 'product_display'
        WHEN {has_person} THEN 'lifestyle' ELSE 'other' END"""


def json_field(name: str, sql_type: str) -> str:
    """Build SQL to extract a field from the JSON column ``record``, or null if it is mistyped or out of range."""
    json_types = {"VARCHAR": "'VARCHAR'", "BOOLEAN": "'BOOLEAN'"}.get(
        sql_type, "'BIGINT', 'UBIGINT'"
    )
    cast_expr = f"TRY_CAST(record ->> '$.{name}' AS {sql_type})"
    return f"CASE WHEN json_type(record, '$.{name}') IN ({json_types}) THEN {cast_expr} END"


def build_posts_cte(raw_messages: str, name: str = "posts") -> str:
    return f"""{name} AS (
    SELECT message_id, channel_name, message_date AS message_timestamp, message_date::DATE AS day,
        strftime(message_date, '%Y%m%d')::INT AS date_key, coalesce(message_text, '') AS message_text,
        length(coalesce(message_text, ''))::INT AS message_length, coalesce(views, 0) AS views,
        coalesce(forwards, 0) AS forwards, coalesce(has_media, false) AS has_media, {HAS_IMAGE} AS has_image,
        image_path
    FROM {raw_messages} WHERE year(message_date) BETWEEN 2020 AND 2030)"""


def build_images_cte(
    raw_detections: str, posts: str = "posts", name: str = "images"
) -> str:
    return f"""{name} AS (
    SELECT d.*, p.date_key, p.views, p.forwards
    FROM {raw_detections} d JOIN {posts} p USING (message_id, channel_name) WHERE p.has_image)"""


def build_upsert_query(target: str, source: str, columns: str, order_by: str) -> str:
    """Build a SELECT that merges ``source`` into ``target``, taking the first source row per post by ``order_by``."""
    return f"""
    SELECT {columns} FROM {target} ANTI JOIN {source} USING (message_id, channel_name)
    UNION ALL
    SELECT {columns} FROM {source}
    QUALIFY row_number() OVER (PARTITION BY message_id, channel_name ORDER BY {order_by}) = 1"""


HAS_IMAGE = "coalesce(replace(image_path, ' ', '') <> '', false)"
HAS_IMAGE_MEDIA = "coalesce(media.kind = 'photo' OR media.kind = 'document' AND media.mime_type LIKE 'image/%', false)"
IMAGE_PATH = f"'data/raw/images/' || {sanitize_folder_name('channel_name')} || '/' || message_id || '.jpg'"
ISO_POSTED_AT = (
    "replace(strftime(posted_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"
)
ACTIVITY_TOTALS = """count(*) AS message_count, sum(views)::BIGINT AS total_views,
    sum(forwards)::BIGINT AS total_forwards, avg(views) AS avg_views_per_message"""
MESSAGE_FIELDS = "message_id, channel_name, message_date, message_text, views, forwards, has_media, image_path"
DETECTION_FIELDS = """message_id, channel_name, image_path, detected_class, confidence_score, image_category,
    num_detections"""

POSTS = build_posts_cte("raw_messages")
IMAGES = f"{POSTS}, {build_images_cte('raw_detections')}"

TERM_OCCURRENCES = f"""{POSTS}, term_uses AS (
    SELECT * FROM (SELECT * EXCLUDE message_text, unnest(string_split(lower(message_text), ' ')) AS term FROM posts)
    WHERE length(term) >= 3 AND NOT regexp_full_match(term, '[0-9]+'))"""

LATEST_FETCHES = """latest_fetches AS (
    SELECT * FROM channel_posts
    QUALIFY row_number() OVER (PARTITION BY message_id, channel_name ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

JSON_ELEMENTS = r"""json_files AS (
    SELECT *, CASE WHEN NOT json_valid(content) THEN 'invalid_json'
        WHEN json_type(content) <> 'ARRAY' THEN 'not_array' ELSE 'loaded' END AS status
    FROM lake_files WHERE ends_with(file_path, '.json')),
elements AS (
    SELECT file_path, modified_at, (generate_subscripts(records, 1) - 1)::INT AS element_no,
        unnest(records) AS record,
        nullif(regexp_extract(file_path, '/(\d{4}-\d\d-\d\d)/[^/]*\.json$', 1), '') AS lake_date,
        regexp_extract(file_path, '([^/]*)\.json$', 1) AS folder
    FROM (SELECT *, json_extract(if(status = 'loaded', content, '[]'), '$[*]') AS records FROM json_files))"""


def build_typed_records_cte(source: str) -> str:
    """Build the ``typed_records`` CTE, parsing each JSON ``record`` into raw table columns and a rejection reason."""
    types = {
        "message_id": "BIGINT",
        "channel_name": "VARCHAR",
        "message_text": "VARCHAR",
        "views": "INT",
        "forwards": "INT",
        "has_media": "BOOLEAN",
        "image_path": "VARCHAR",
    }
    not_null = {
        name: f"coalesce(json_type(record, '$.{name}'), 'NULL') <> 'NULL'"
        for name in types
    }
    iso_pattern = r"^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|([+-])(\d\d):?(\d\d))?$"
    return f"""typed_fields AS (
    SELECT *, {", ".join(f"{json_field(name, sql_type)} AS {name}" for name, sql_type in types.items())},
        regexp_extract({json_field("message_date", "VARCHAR")}, '{iso_pattern}', ['clock', 'sign', 'h', 'm']) AS iso
    FROM {source}),
typed_records AS (
    SELECT * REPLACE (coalesce(message_text, '') AS message_text,
            if(json_exists(record, '$.has_media'), has_media, false) AS has_media),
        TRY_CAST(iso.clock AS TIMESTAMP) - to_minutes(coalesce(
            60 * TRY_CAST(iso.sign || iso.h AS INT) + TRY_CAST(iso.sign || iso.m AS INT), 0)) AS message_date,
        CASE WHEN coalesce(json_type(record), 'NULL') <> 'OBJECT' THEN 'not_object'
            WHEN NOT ({not_null["message_id"]} AND {not_null["channel_name"]}) THEN 'missing_key'
            WHEN {" OR ".join(f"{not_null[name]} AND {name} IS NULL" for name in types)} THEN 'bad_value'
            WHEN length(channel_name) > 255 OR length(image_path) > 500 THEN 'too_long' END AS reject_reason
    FROM typed_fields),
accepted_records AS (SELECT *, {RUN_TIME} AS loaded_at FROM typed_records WHERE reject_reason IS NULL)"""


TYPED_RECORDS = f"{JSON_ELEMENTS}, {build_typed_records_cte('elements')}"
LATEST_ELEMENT_ORDER = "modified_at DESC, file_path DESC, element_no DESC"
LOADED_MESSAGES = f"""{TYPED_RECORDS}, loaded_messages AS (
    {build_upsert_query("raw_messages", "accepted_records", f"{MESSAGE_FIELDS}, loaded_at", LATEST_ELEMENT_ORDER)})"""

FETCHED_RECORDS = f"""fetched_records AS (
    SELECT strftime(coalesce(posted_at, fetched_at), '%Y-%m-%d') AS lake_date, {sanitize_folder_name("channel_name")} AS folder,
        message_id AS id, true AS is_new, fetched_at AS modified_at, fetch_id,
        json_object('message_id', message_id, 'channel_name', channel_name, 'message_date', {ISO_POSTED_AT},
            'message_text', coalesce(message_text, ''), 'views', views, 'forwards', forwards,
            'has_media', media IS NOT NULL, 'image_path', if({HAS_IMAGE_MEDIA}, {IMAGE_PATH}, NULL)) AS record
    FROM channel_posts
    QUALIFY dense_rank() OVER (PARTITION BY channel_name, fetched_at::DATE ORDER BY message_id DESC) <= 1000)"""

LATEST_RECORD_ORDER = (
    "is_new DESC, modified_at DESC, fetch_id DESC, file_path DESC, element_no DESC"
)
LANDED_LAKE = f"""{JSON_ELEMENTS}, {FETCHED_RECORDS},
candidates AS (
    SELECT *, {json_field("message_id", "BIGINT")} AS id, false AS is_new FROM elements
    WHERE lake_date IS NOT NULL AND id IS NOT NULL
    UNION ALL BY NAME SELECT * FROM fetched_records),
landed_lake AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY lake_date, folder, id ORDER BY {LATEST_RECORD_ORDER}) = 1)"""


def build_typed_detections_cte(source: str) -> str:
    """Build the ``accepted_detections`` CTE, casting the seven strings in ``fields`` and dropping invalid rows."""
    return rf"""detection_texts AS (
    SELECT *, list_transform(fields, lambda field: nullif({strip_whitespace("field")}, '')) AS f,
        coalesce(regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false) AS has_score,
        coalesce(regexp_full_match(f[7], '[+-]?\d+'), false) AS has_count
    FROM {source}),
accepted_detections AS (
    SELECT *, TRY_CAST(f[1] AS BIGINT) AS message_id, f[2] AS channel_name, f[3] AS image_path,
        f[4] AS detected_class, TRY_CAST(if(has_score, f[5], NULL) AS DECIMAL(5, 4)) AS confidence_score,
        f[6] AS image_category, TRY_CAST(if(has_count, f[7], NULL) AS INT) AS num_detections,
        {RUN_TIME} AS loaded_at
    FROM detection_texts
    WHERE regexp_full_match(f[1], '[+-]?\d+') AND message_id <> 0 AND length(channel_name) <= 255
        AND has_score = (confidence_score IS NOT NULL) AND has_count = (num_detections IS NOT NULL)
        AND NOT coalesce(length(f[3]) > 500 OR length(f[4]) > 100 OR length(f[6]) > 50, false))"""


CSV_DETECTIONS = f"""csv_lines AS (
    SELECT file_path, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM detection_lines
    WHERE line_no > 1 AND len(string_split(line_text, '"')) % 2 = 1 AND len(fields) >= 6),
{build_typed_detections_cte("csv_lines")}"""

LATEST_LINE_ORDER = "file_path DESC, line_no DESC"
LOADED_DETECTIONS = f"""{CSV_DETECTIONS}, loaded_detections AS (
    {build_upsert_query("raw_detections", "accepted_detections", f"{DETECTION_FIELDS}, loaded_at", LATEST_LINE_ORDER)})"""


def _header_int_expr(offset: int, size: int) -> str:
    hex_digits = " || ".join(
        f"bytes[{2 * pos + 1}:{2 * pos + 2}]"
        for pos in reversed(range(offset, offset + size))
    )
    return f"TRY_CAST('0x' || {hex_digits} AS BIGINT)"


PATH_KEY = r"""string_split(replace(file_path, '\', '/'), '/') AS segments,
        segments[list_position(segments, 'images') + 2] AS file_name,
        if(file_name IS NULL, NULL, segments[list_position(segments, 'images') + 1]) AS folder,
        regexp_replace(file_name, '(.)\.[^.]+$', '\1') AS id_text"""

IMAGE_FILES = rf"""pictures AS (
    SELECT *, {PATH_KEY}
    FROM image_files WHERE regexp_matches(file_path, '(?i)[^/\\]\.(jpe?g|png|bmp|gif|webp)$'))"""

BITMAPS = f"""{IMAGE_FILES}, bitmaps AS (
    SELECT file_path, bytes, octet_length(content) AS content_bytes, {_header_int_expr(10, 4)} AS pixel_offset,
        {_header_int_expr(18, 4)} AS width, {_header_int_expr(22, 4)} AS stored_height,
        least(stored_height, 4294967296 - stored_height) AS height, (width * 3 + 3) // 4 * 4 AS row_bytes,
        content_bytes >= 54 AND bytes[1:4] = '424D' AND {_header_int_expr(28, 6)} = 24
            AND width BETWEEN 1 AND 2147483647 AND height <> 0 AS is_bitmap,
        is_bitmap AND content_bytes >= pixel_offset + row_bytes::HUGEINT * height AS is_readable
    FROM (SELECT *, hex(content) AS bytes FROM pictures))"""

COLOUR_BOXES = f"""{BITMAPS}, pixel_rows AS (
    SELECT file_path, if(height = stored_height, height - 1 - row_no, row_no) AS y,
        regexp_extract_all(substr(bytes, 2 * (pixel_offset + row_no * row_bytes) + 1, 6 * width), '.{{6}}') AS colours
    FROM (SELECT *, unnest(range(height)) AS row_no FROM bitmaps WHERE is_readable)),
colour_boxes AS (
    SELECT file_path, class_id, class_name, min(x)::INT AS x1, min(y)::INT AS y1, max(x)::INT + 1 AS x2,
        max(y)::INT + 1 AS y2, count(*) / ((x2 - x1) * (y2 - y1)) AS confidence
    FROM (SELECT file_path, y, generate_subscripts(colours, 1) - 1 AS x, unnest(colours) AS colour FROM pixel_rows)
    JOIN object_classes ON colour = printf('%02X%02X%02X', rgb % 256, rgb // 256 % 256, rgb // 65536)
    GROUP BY file_path, class_id, class_name HAVING confidence > 0.25)"""

IMAGE_DETECTIONS = f"""{COLOUR_BOXES}, detected_pictures AS (
    SELECT id_text AS message_id, folder AS channel_name, file_path AS image_path,
        coalesce(first(class_name ORDER BY confidence DESC, class_id), 'none') AS detected_class,
        coalesce(max(confidence), 0) AS confidence_score, {image_category_expr("list(class_id)")} AS image_category,
        count(class_id)::INT AS num_detections, modified_at
    FROM pictures LEFT JOIN colour_boxes USING (file_path)
    WHERE folder IS NOT NULL GROUP BY id_text, folder, file_path, modified_at)"""

BOX_SUMMARIES = f"""box_summaries AS (
    SELECT file_path, detected_at, list_transform(kept, lambda box: box.confidence) AS confidences,
        list_transform(kept, lambda box: box.class_id) AS class_ids,
        coalesce(list_max(confidences), 0) AS confidence_score,
        if(len(kept) > 0, kept[list_position(confidences, confidence_score)].class_name, 'none') AS detected_class,
        {image_category_expr("class_ids")} AS image_category, coalesce(len(kept), 0)::INT AS num_detections
    FROM (SELECT *, list_filter(boxes, lambda box: box.confidence > 0.25 AND box.confidence <= 1) AS kept
        FROM image_boxes))"""

RECORDED_DETECTIONS = f"""{BOX_SUMMARIES}, recorded_pictures AS (
    SELECT *, id_text AS message_id, folder AS channel_name, file_path AS image_path, detected_at AS modified_at
    FROM (SELECT *, {PATH_KEY} FROM box_summaries) WHERE folder IS NOT NULL)"""


def build_image_detections_cte(source: str) -> str:
    """Build the ``accepted_detections`` CTE from rows with the detection CSV's columns and ``modified_at``."""
    return f"""picture_fields AS (
    SELECT image_path AS file_path, modified_at, [message_id, channel_name, image_path, detected_class,
        confidence_score::VARCHAR, image_category, num_detections::VARCHAR] AS fields
    FROM {source}),
{build_typed_detections_cte("picture_fields")}"""


CHANNEL_HISTORY = """post_rows AS (
    SELECT 0 AS crawl_no, NULL AS fetch_id, loaded_at AS seen_at, message_date AS posted_at, * FROM raw_messages
    UNION ALL BY NAME SELECT 1 AS crawl_no, fetched_at AS seen_at, * FROM channel_posts
    UNION ALL BY NAME SELECT 2 AS crawl_no, fetched_at AS seen_at, * FROM recrawl_posts),
follows AS (
    SELECT channel_name AS name, next_name
    FROM (SELECT *, lead(channel_name)
            OVER (PARTITION BY message_id, posted_at, message_text ORDER BY seen_at, channel_name) AS next_name
        FROM post_rows WHERE seen_at IS NOT NULL AND posted_at IS NOT NULL AND message_text <> '')
    WHERE next_name <> channel_name GROUP BY ALL HAVING count(DISTINCT message_id) >= 3),
connected(name, other) AS (
    SELECT DISTINCT channel_name, channel_name FROM post_rows
    UNION SELECT connected.name, ties.next_name
    FROM connected JOIN (FROM follows UNION SELECT next_name, name FROM follows) ties ON ties.name = other),
name_changes AS (
    SELECT * FROM (SELECT DISTINCT channel_name, seen_at FROM post_rows WHERE seen_at IS NOT NULL)
    JOIN (SELECT name AS channel_name, min(other) AS channel FROM connected GROUP BY name) USING (channel_name)
    QUALIFY channel_name IS DISTINCT FROM lag(channel_name) OVER (PARTITION BY channel ORDER BY seen_at, channel_name)),
channel_history AS (
    SELECT md5(first(channel_name) OVER in_time) AS channel_key, (row_number() OVER in_time)::INT AS version_no,
        channel_name, seen_at AS valid_from, lead(seen_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
    FROM name_changes WINDOW in_time AS (PARTITION BY channel ORDER BY seen_at, channel_name))"""
