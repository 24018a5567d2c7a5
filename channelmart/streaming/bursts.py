"""Detect bursts of rapid posting by sessionizing each channel's posts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmart.functions import dates
from channelmart.sources.keyed import KeyedTable, KeyRanges, post_key_ranges
from channelmart.sources.scratch import temporary_table
from channelmart.streaming.batches import MicroBatch, process_available

SESSION_GAP = timedelta(minutes=15)
MIN_BURST_POSTS = 3

_EVENT_KEY = ("channel_name", "message_id", "posted_at")
_EVENT_SCHEMA = "channel_name STRING, message_id BIGINT, posted_at TIMESTAMP_NTZ"
_SESSION_SCHEMA = "channel_name STRING, burst_start TIMESTAMP_NTZ, burst_end TIMESTAMP_NTZ, message_count BIGINT"


def session_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of all posting sessions, including those with too few posts to be a burst."""
    key = ["channel_name", "burst_start"]
    key_ranges = KeyRanges(*key, age="date(burst_start)")
    return KeyedTable(
        spark,
        f"{location}/bursts",
        _SESSION_SCHEMA,
        key,
        key_ranges,
        live="message_count > 0",
    )


def track_bursts(
    fetches: DataFrame, location: str, min_posts: int = MIN_BURST_POSTS
) -> DataFrame:
    """Merge a stream of fetches into the session table at ``location`` and return the bursts.

    Posts less than ``SESSION_GAP`` apart belong to the same session. Repeated fetches of a post are deduplicated,
    and a late-arriving post can extend a session or merge two.
    """
    sessions = session_table(fetches.sparkSession, location)
    seen = KeyedTable(
        fetches.sparkSession,
        f"{location}/events",
        _EVENT_SCHEMA,
        _EVENT_KEY,
        post_key_ranges("date(posted_at)"),
    )

    def process_batch(batch: MicroBatch) -> None:
        unseen = batch.rows.distinct().join(
            seen.lookup(batch.rows), seen.key, "left_anti"
        )
        with temporary_table(unseen) as events, temporary_table(
            _compute_session_updates(events, sessions)
        ) as updates:
            # Commit the events last so that a retried batch still treats them as new.
            batch.upsert_once(sessions, updates)
            batch.upsert_once(seen, events)

    process_available(
        fetches.select(*_EVENT_KEY).dropna(subset="posted_at"),
        f"{location}/checkpoint",
        process_batch,
    )
    return sessions.read().filter(F.col("message_count") >= min_posts)


def _compute_session_updates(events: DataFrame, sessions: KeyedTable) -> DataFrame:
    """Return new and updated sessions, plus tombstones (count 0) for existing sessions merged into them.

    Events in the same ``SESSION_GAP``-wide time bucket always share a session, so they are pre-aggregated into one
    interval. This limits the window to two intervals per bucket, regardless of the channel's post volume.
    """
    epoch = dates.timestamp_literal(datetime(1970, 1, 1))
    time_bucket = F.floor(
        F.floor(dates.seconds_between(epoch, F.col("posted_at")))
        / SESSION_GAP.total_seconds()
    )
    intervals = events.groupBy("channel_name", time_bucket.alias("slot")).agg(
        F.min("posted_at").alias("burst_start"),
        F.max("posted_at").alias("burst_end"),
        F.count("*").alias("message_count"),
        F.lit(True).alias("is_new"),
    )
    existing = _find_adjacent_sessions(events, sessions).withColumn(
        "is_new", F.lit(False)
    )

    start = F.col("burst_start")
    channel_window = Window.partitionBy("channel_name").orderBy(start, "is_new")
    prev_max_end = F.max("burst_end").over(
        channel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        F.col("reached").isNull() | (start >= F.col("reached") + F.lit(SESSION_GAP)),
        start,
    )
    session_window = Window.partitionBy("channel_name", "run_start")
    return (
        intervals.drop("slot")
        .unionByName(existing)
        .withColumn("reached", prev_max_end)
        .withColumns(
            {
                "opens": session_start.isNotNull(),
                "run_start": F.max(session_start).over(channel_window),
            }
        )
        .withColumns(
            {
                "burst_end": F.max("burst_end").over(session_window),
                "message_count": F.when(
                    F.col("opens"), F.sum("message_count").over(session_window)
                ).otherwise(0),
                "is_changed": F.max("is_new").over(session_window),
            }
        )
        .filter(F.col("is_changed") & (F.col("opens") | ~F.col("is_new")))
    )


def _find_adjacent_sessions(events: DataFrame, sessions: KeyedTable) -> DataFrame:
    """Return existing sessions within ``SESSION_GAP`` of a day on which their channel has a new event."""
    gap = F.lit(SESSION_GAP)
    days = F.sequence(
        dates.day_of(F.col("burst_start") - gap), dates.day_of(F.col("burst_end") + gap)
    )
    event_days = events.select(
        "channel_name", dates.day_of("posted_at").alias("day")
    ).distinct()
    sessions_by_day = sessions.lookup(event_days).withColumn("day", F.explode(days))
    return (
        sessions_by_day.join(event_days, event_days.columns, "left_semi")
        .drop("day")
        .distinct()
    )
