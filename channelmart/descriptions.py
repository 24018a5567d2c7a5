"""Table and column descriptions for the marts, shown to SQL users in the catalog."""

from collections.abc import Mapping
from typing import NamedTuple


class TableDescription(NamedTuple):
    table: str
    columns: Mapping[str, str]


_SHARED_FACT_COLUMNS = {
    "message_id": "The post's number, which is unique only within its channel",
    "channel_key": "The post's channel; joins to dim_channels",
    "date_key": "The day of posting in UTC, as YYYYMMDD; joins to dim_dates",
    "month_key": "The month of posting, as YYYYMM; filter on it to read only some partitions",
    "views": "The post's views when it was last loaded; 0 if unknown",
    "forwards": "How often the post had been forwarded when it was last loaded; 0 if unknown",
}

MARTS = {
    "dim_channels": TableDescription(
        "One row per exact channel name that has a dated post",
        {
            "channel_key": "The lower-case hex MD5 of the channel's name",
            "channel_name": "The name as collected, with its case and white space",
            "first_message_date": "The day of the channel's earliest post",
            "last_message_date": "The day of the channel's latest post",
            "total_messages": "The channel's dated posts, also those outside the calendar",
        },
    ),
    "dim_dates": TableDescription(
        "One row per day of the warehouse's calendar",
        {
            "date_key": "The day as the number YYYYMMDD",
            "full_date": "The day as a date",
            "year": "The calendar year",
            "quarter": "The quarter of the year, from 1 to 4",
            "month": "The month of the year, from 1 to 12",
            "week": "The ISO week number, which around New Year can be the neighbouring year's",
            "day_of_month": "The day of the month, from 1 to 31",
            "day_of_week": "The ISO weekday, from 1 for Monday to 7 for Sunday",
            "day_name": "The weekday's English name",
            "is_weekend": "Whether the day is a Saturday or Sunday",
        },
    ),
    "fct_messages": TableDescription(
        "One row per post whose date lies on the calendar",
        _SHARED_FACT_COLUMNS
        | {
            "message_timestamp": "When the post was published, in UTC",
            "message_text": "The post's whole text; empty if it has none",
            "message_length": "The number of code points in the text",
            "has_media": "Whether the post has an attachment of any kind",
            "has_image": "Whether the post names a stored picture",
            "image_path": "Where the post's picture is stored, if it has one",
        },
    ),
    "fct_image_detections": TableDescription(
        "One row per analysed picture whose post is in fct_messages",
        _SHARED_FACT_COLUMNS
        | {
            "detected_class": "The class of the most confident object, or 'none'",
            "confidence_score": "The detector's confidence in that object, from 0 to 1",
            "image_category": "promotional, product_display, lifestyle or other, by the people and products shown",
            "num_detections": "The number of objects found in the picture",
            "image_path": "The file that the detector analysed",
            "has_image": "Always true, since only posts with a picture are joined",
        },
    ),
}
