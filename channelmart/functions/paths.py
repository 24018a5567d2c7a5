"""Path conventions for the message lake and the image store."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmart.functions.text import strip_whitespace

IMAGE_ROOT = "data/raw/images"

# Characters that are invalid in file names, and the recognised image extensions.
UNSAFE_CHARACTERS = '<>:"/\\|?*'
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "gif", "webp")

# SQL expression for the parent directory of ``file_path``.
PARENT_FOLDER = "left(file_path, length(file_path) - length(substring_index(file_path, '/', -1)) - 1)"

_IMAGE_NAME = rf"(?i)[^/\\]\.(?:{'|'.join(IMAGE_EXTENSIONS)})\z"
_IMAGE_KEY = r"(?<![^/\\])images[/\\]([^/\\]*)[/\\]([^/\\]*)"
_LAST_EXTENSION = r"(?!\A)\.[^.]+\z"
_LAKE_FILE = r"/(\d{4}-\d\d-\d\d)/([^/]*)\.json\z"


def channel_folder(channel_name: Column) -> Column:
    """Sanitise a channel name for use as a directory name. Several channels can map to the same directory."""
    return strip_whitespace(
        F.translate(channel_name, UNSAFE_CHARACTERS, "_" * len(UNSAFE_CHARACTERS))
    )


def build_image_path(
    channel_name: Column, message_id: Column, root: str = IMAGE_ROOT
) -> Column:
    """Build the storage path for a post's image. The extension is ``.jpg`` regardless of format."""
    folder = channel_folder(channel_name)
    return F.concat(
        F.lit(f"{root}/"), folder, F.lit("/"), message_id.cast("string"), F.lit(".jpg")
    )


def is_image_file(file_path: Column) -> Column:
    return file_path.rlike(_IMAGE_NAME)


def picture_key(file_path: Column) -> Column:
    """Extract the ``folder`` and ``id_text`` after a path's first ``images`` segment, or null if there is no match."""
    folder, file_name = (
        F.regexp_extract(file_path, _IMAGE_KEY, group) for group in (1, 2)
    )
    key = F.struct(
        folder.alias("folder"),
        F.regexp_replace(file_name, _LAST_EXTENSION, "").alias("id_text"),
    )
    return F.when(file_path.rlike(_IMAGE_KEY), key)


def parse_message_id(id_text: Column) -> Column:
    """Parse an image's file stem as a ``message_id``. Return null unless it is a positive 64-bit integer."""
    return F.when(id_text.rlike(r"\A0*[1-9]\d*\z"), id_text.try_cast("bigint"))


def is_json_file(file_path: Column) -> Column:
    return file_path.endswith(".json")


def parse_lake_path(file_path: Column) -> dict[str, Column]:
    """Extract ``lake_date`` and ``folder`` from a path ending in ``/YYYY-MM-DD/folder.json``, or nulls otherwise."""
    is_lake_path = file_path.rlike(_LAKE_FILE)
    return {
        "lake_date": F.when(is_lake_path, F.regexp_extract(file_path, _LAKE_FILE, 1)),
        "folder": F.when(is_lake_path, F.regexp_extract(file_path, _LAKE_FILE, 2)),
    }
