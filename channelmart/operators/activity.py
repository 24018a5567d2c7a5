"""Channel posting volume and engagement metrics by period."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.errors import require_between
from channelmart.functions import dates
from channelmart.operators.marts import (
    CALENDAR,
    DayRange,
    post_day,
    filter_posts_by_date,
)

PERIOD_TYPES = ("daily", "weekly")
DEFAULT_DAYS_BACK = 30
MAX_DAYS_BACK = 365
TOTAL_COLUMNS = ("message_count", "total_views", "total_forwards")


def total_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute ``TOTAL_COLUMNS`` from posts."""
    return [
        F.count("*").alias("message_count"),
        F.sum("views").alias("total_views"),
        F.sum("forwards").alias("total_forwards"),
    ]


def views_per_message() -> Column:
    return (F.col("total_views") / F.col("message_count")).alias(
        "avg_views_per_message"
    )


def filter_recent_posts(
    posts: DataFrame, today: date, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Return posts from ``today`` and the preceding ``days_back`` full days."""
    require_between("days_back", days_back, 1, MAX_DAYS_BACK)
    return filter_posts_by_date(
        posts, DayRange(today - timedelta(days=days_back), today)
    )


def aggregate_by_period(posts: DataFrame, period_type: str = "daily") -> DataFrame:
    """Aggregate activity by channel and day or week (labelled by its Monday). Periods with no posts are omitted."""
    if period_type not in PERIOD_TYPES:
        raise ValueError(f"period must be one of {PERIOD_TYPES}, not {period_type!r}")
    period = _period_start(post_day(), F.lit(period_type))
    return _with_overall_count(
        posts.groupBy("channel_name", period).agg(*total_aggregates()), "channel_name"
    )


def run_activity_requests(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``aggregate_by_period`` results for valid requests, each with its own channel, range and period type.

    Posts are pre-aggregated once by channel and day. Each request is exploded into at most 366 dates and joined to
    those totals.
    """
    daily_totals = posts.groupBy("channel_name", post_day().alias("day")).agg(
        *total_aggregates()
    )
    requested_dates = F.sequence(
        F.date_sub("requested_on", F.col("days_back")), "requested_on"
    )
    period_totals = (
        requests.withColumn("day", F.explode(requested_dates))
        .join(daily_totals, ["channel_name", "day"])
        .groupBy("request_id", _period_start(F.col("day"), F.col("period_type")))
        .agg(*[F.sum(name).alias(name) for name in TOTAL_COLUMNS])
    )
    return _with_overall_count(period_totals, "request_id")


def daily_volume(
    posts: DataFrame, since: date, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Count posts per day across all channels from ``since`` onwards, including future dates."""
    by_day = filter_posts_by_date(posts, DayRange(since, calendar.last)).groupBy(
        post_day().alias("full_date")
    )
    return by_day.agg(F.count("*").alias("message_count"))


def monthly_volume(posts: DataFrame) -> DataFrame:
    """Count posts per channel and calendar month."""
    by_month = posts.groupBy(
        "channel_name",
        F.year(post_day()).alias("year"),
        F.month(post_day()).alias("month"),
    )
    return by_month.agg(F.count("*").alias("message_count"))


def month_of_year_views(posts: DataFrame) -> DataFrame:
    """Aggregate post counts and views by channel and month of year, across all years."""
    by_month = posts.groupBy("channel_name", F.month(post_day()).alias("month"))
    return by_month.agg(*total_aggregates()).drop("total_forwards")


def activity_rollups(posts: DataFrame) -> DataFrame:
    """Roll up daily channel totals to the channel-day, channel-month, channel, day and grand total levels."""
    metric_columns = (
        "message_count",
        "image_messages",
        "total_views",
        "total_forwards",
    )
    daily_totals = (
        posts.groupBy("channel_name", post_day().alias("day"))
        .agg(*total_aggregates(), F.count_if("has_image").alias("image_messages"))
        .withColumns(
            {"month": dates.month_start(F.col("day")), "member": F.col("channel_name")}
        )
    )
    grouping_sets = [
        ["channel_name", "day"],
        ["channel_name", "month"],
        ["channel_name"],
        ["day"],
        [],
    ]
    rollups = daily_totals.groupingSets(
        grouping_sets, "channel_name", "day", "month"
    ).agg(
        F.count_distinct("member").alias("channels"),
        *[F.sum(name).alias(name) for name in metric_columns],
    )
    labels = {"channel_name": "channel", "day": "day", "month": "month"}
    level = F.concat_ws(
        "_", *[F.when(F.col(name).isNotNull(), label) for name, label in labels.items()]
    )
    return rollups.select(
        F.when(level == "", "all").otherwise(level).alias("level"),
        "channel_name",
        F.coalesce("day", "month").alias("period_start"),
        metric_columns[0],
        "channels",
        *metric_columns[1:],
        views_per_message().alias("avg_views"),
    )


def _period_start(day: Column, period_type: Column) -> Column:
    return (
        F.when(period_type == "weekly", dates.week_start(day))
        .otherwise(day)
        .alias("period")
    )


def _with_overall_count(period_totals: DataFrame, partition_key: str) -> DataFrame:
    overall = (
        F.sum("message_count")
        .over(Window.partitionBy(partition_key))
        .alias("total_messages")
    )
    return period_totals.select(
        partition_key,
        F.col("period").cast("string"),
        *TOTAL_COLUMNS,
        views_per_message(),
        overall,
    )
