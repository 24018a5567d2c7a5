"""The star schema: staging, two dimension tables and two fact tables.

Both dimension keys are derived from the post's own columns, so the message fact is built without a join or a
shuffle. Reports consume *posts* and *images*: fact rows that also include ``channel_name``.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions import dates
from channelmart.functions.keys import surrogate_key
from channelmart.schemas import POST_KEY

# Staging is written as SQL so that the DataFrame and the catalog view share one definition.
STAGING_FILTER = (
    "message_id IS NOT NULL AND channel_name IS NOT NULL AND message_date IS NOT NULL"
)
HAS_IMAGE = "coalesce(trim(image_path) <> '', false)"
STAGING_COLUMNS = (
    "message_id",
    "channel_name",
    "message_date",
    "loaded_at",
    "coalesce(message_text, '') AS message_text",
    "coalesce(views, 0) AS views",
    "coalesce(forwards, 0) AS forwards",
    "coalesce(has_media, false) AS has_media",
    "image_path",
    "coalesce(length(message_text), 0) AS message_length",
    f"{HAS_IMAGE} AS has_image",
)

OUTCOMES = ("undated", "future_dated", "before_calendar", "negative_views", "published")


@dataclass(frozen=True)
class DayRange:
    """A range of whole days from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    @property
    def start(self) -> Column:
        return dates.timestamp_literal(datetime.combine(self.first, time()))

    @property
    def end(self) -> Column:
        """The exclusive upper bound of the range."""
        return dates.timestamp_literal(
            datetime.combine(self.last + timedelta(days=1), time())
        )

    def holds(self, timestamp_col: str) -> Column:
        return (F.col(timestamp_col) >= self.start) & (F.col(timestamp_col) < self.end)


CALENDAR = DayRange(date(2020, 1, 1), date(2030, 12, 31))


def stage_messages(raw_messages: DataFrame) -> DataFrame:
    """Drop rows with a null key or date, fill defaults, and add ``message_length`` and ``has_image``."""
    return raw_messages.filter(STAGING_FILTER).selectExpr(*STAGING_COLUMNS)


def staging_sql(raw_table: str) -> str:
    """Return the SQL equivalent of ``stage_messages`` for a catalog table."""
    return (
        f"SELECT {', '.join(STAGING_COLUMNS)} FROM {raw_table} WHERE {STAGING_FILTER}"
    )


def channel_dimension(staged: DataFrame) -> DataFrame:
    """Build one row per exact channel name. Posts outside the calendar are counted here but excluded from the fact."""
    channels = staged.groupBy("channel_name").agg(
        dates.day_of(F.min("message_date")).alias("first_message_date"),
        dates.day_of(F.max("message_date")).alias("last_message_date"),
        F.count("*").alias("total_messages"),
    )
    return channels.select(surrogate_key("channel_name").alias("channel_key"), "*")


def apply_channel_changes(
    dimension: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update the channel dimension from removed and added staged posts, dropping empty channels.

    Counts are always exact. A channel is flagged ``needs_recount`` if it lost a post on its first or last date and no
    added post matches or extends that bound, because the date must then be recomputed from its remaining posts.
    """
    combined = (
        dimension.withColumn("side", F.lit("stored"))
        .unionByName(channel_dimension(removed).withColumn("side", F.lit("removed")))
        .unionByName(channel_dimension(added).withColumn("side", F.lit("added")))
    )

    def get_value(side: str, name: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(name)))

    date_bounds, needs_recount = [], F.lit(False)
    for name, bound_fn in {
        "first_message_date": F.least,
        "last_message_date": F.greatest,
    }.items():
        bound = bound_fn(get_value("stored", name), get_value("added", name))
        needs_recount |= bound.eqNullSafe(
            get_value("removed", name)
        ) & ~bound.eqNullSafe(get_value("added", name))
        date_bounds.append(bound.alias(name))
    total = F.sum(
        F.when(F.col("side") == "removed", -1).otherwise(1) * F.col("total_messages")
    )
    channels = combined.groupBy("channel_key", "channel_name").agg(
        *date_bounds,
        total.alias("total_messages"),
        needs_recount.alias("needs_recount"),
    )
    return channels.filter(F.col("total_messages") > 0)


def date_dimension(spark: SparkSession, calendar: DayRange = CALENDAR) -> DataFrame:
    """Build one row per calendar day, with ISO week numbers and weekdays."""
    offsets = spark.range(0, (calendar.last - calendar.first).days + 1, numPartitions=1)
    day = F.col("full_date")
    return offsets.select(
        F.date_add(F.lit(calendar.first), F.col("id").cast("int")).alias("full_date")
    ).select(
        dates.date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("week"),
        F.dayofmonth(day).alias("day_of_month"),
        dates.iso_weekday(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        dates.is_weekend(day).alias("is_weekend"),
    )


def calendar_posts(staged: DataFrame, calendar: DayRange = CALENDAR) -> DataFrame:
    """Return the staged posts within the calendar range as fact rows that include ``channel_name``."""
    return staged.filter(calendar.holds("message_date")).select(
        "message_id",
        "channel_name",
        surrogate_key("channel_name").alias("channel_key"),
        dates.date_key(dates.day_of("message_date")).alias("date_key"),
        F.col("message_date").alias("message_timestamp"),
        "message_text",
        "message_length",
        "views",
        "forwards",
        "has_media",
        "has_image",
        "image_path",
    )


def message_fact(staged: DataFrame, calendar: DayRange = CALENDAR) -> DataFrame:
    """Build one row per post within the calendar range, with foreign keys to both dimensions."""
    return calendar_posts(staged, calendar).drop("channel_name")


def filter_posts_by_date(posts: DataFrame, days: DayRange) -> DataFrame:
    """Filter posts by date. Key filters prune a stored fact's partitions; the timestamp is pushed down to Parquet."""
    first_key, last_key = (
        day.year * 10000 + day.month * 100 + day.day for day in (days.first, days.last)
    )
    if "month_key" in posts.columns:
        posts = posts.filter(
            F.col("month_key").between(first_key // 100, last_key // 100)
        )
    return posts.filter(
        F.col("date_key").between(first_key, last_key) & days.holds("message_timestamp")
    )


def post_day() -> Column:
    return dates.day_of("message_timestamp")


def analysed_images(raw_detections: DataFrame, posts: DataFrame) -> DataFrame:
    """Enrich detections with their post's date key and engagement, dropping those with no matching image post."""
    engagement = posts.filter("has_image").select(
        *POST_KEY, "date_key", "views", "forwards"
    )
    return raw_detections.join(engagement, list(POST_KEY))


def image_fact(raw_detections: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one row per detection whose post is in the message fact and has an image."""
    join_keys = ["message_id", "channel_key"]
    engagement = messages.filter("has_image").select(
        *join_keys, "date_key", "views", "forwards", "has_image"
    )
    # Bucketed detections already have ``channel_key``. Spark only uses the bucketing if the join is on that column.
    if "channel_key" not in raw_detections.columns:
        raw_detections = raw_detections.withColumn(
            "channel_key", surrogate_key("channel_name")
        )
    return raw_detections.join(engagement, join_keys).select(
        *join_keys,
        "date_key",
        "detected_class",
        "confidence_score",
        "image_category",
        "num_detections",
        "views",
        "forwards",
        "image_path",
        "has_image",
    )


def with_outcome(
    raw_messages: DataFrame, now: datetime, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Add ``outcome``: the first reason to exclude a row from the clean marts, or ``published`` if there is none."""
    message_date = F.col("message_date")
    outcome = (
        F.when(message_date.isNull(), "undated")
        .when(
            (message_date > dates.timestamp_literal(now))
            | (message_date >= calendar.end),
            "future_dated",
        )
        .when(message_date < calendar.start, "before_calendar")
        .when(F.col("views") < 0, "negative_views")
        .otherwise("published")
    )
    return raw_messages.withColumn("outcome", outcome)
