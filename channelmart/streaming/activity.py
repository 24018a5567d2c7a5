"""Incrementally maintain daily activity aggregates for each channel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions import dates
from channelmart.operators.activity import TOTAL_COLUMNS, views_per_message
from channelmart.operators.fetches import FETCH_ORDER
from channelmart.operators.marts import CALENDAR
from channelmart.schemas import POST_KEY
from channelmart.sources.keyed import KeyedTable, KeyRanges, post_key_ranges
from channelmart.sources.scratch import temporary_table
from channelmart.streaming.batches import MicroBatch, process_available

_DAY_KEY = ("channel_name", "full_date")
_ACTIVITY_SCHEMA = """
    channel_name STRING, full_date DATE, message_count BIGINT, total_views BIGINT, total_forwards BIGINT,
    avg_views_per_message DOUBLE"""
_POST_STATE_SCHEMA = """
    message_id BIGINT, channel_name STRING,
    state STRUCT<fetched_at: TIMESTAMP_NTZ, fetch_id: BIGINT, day: DATE, views: INT, forwards: INT>"""


def activity_table(spark: SparkSession, location: str) -> KeyedTable:
    key_ranges = KeyRanges("full_date", "channel_name", age="full_date")
    return KeyedTable(
        spark,
        f"{location}/activity",
        _ACTIVITY_SCHEMA,
        _DAY_KEY,
        key_ranges,
        live="message_count > 0",
    )


def state_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the state table holding each post's latest contribution to the aggregates."""
    return KeyedTable(
        spark,
        f"{location}/post_states",
        _POST_STATE_SCHEMA,
        POST_KEY,
        post_key_ranges(age="state.day"),
    )


def track_activity(fetches: DataFrame, location: str) -> DataFrame:
    """Merge a stream of fetches into the activity table at ``location`` and return the table.

    When a post is fetched again, its previous contribution is retracted and the new one added, so daily totals
    are updated without reading that day's other posts.
    """
    activity, states = (
        get_table(fetches.sparkSession, location)
        for get_table in (activity_table, state_table)
    )
    day = F.when(CALENDAR.holds("posted_at"), dates.day_of("posted_at")).alias("day")
    snapshots = fetches.fillna({"views": 0, "forwards": 0}).select(
        *POST_KEY, F.struct(*FETCH_ORDER, day, "views", "forwards").alias("state")
    )

    def process_batch(batch: MicroBatch) -> None:
        state = F.col("state")
        prev_state = F.col("earlier")
        incoming = batch.rows.groupBy(*POST_KEY).agg(F.max(state).alias("state"))
        existing = states.lookup(batch.rows).withColumnRenamed("state", "earlier")
        updates = incoming.join(existing, list(POST_KEY), "left").filter(
            prev_state.isNull() | (state > prev_state)
        )
        with temporary_table(updates) as changes:
            contributions = F.inline(
                F.array(_activity_delta(state, 1), _activity_delta(prev_state, -1))
            )
            deltas = changes.select("channel_name", contributions).dropna(
                subset="full_date"
            )
            # Commit the state table last so that a retried batch computes the same changes.
            batch.upsert_once(activity, _apply_deltas(deltas, activity))
            batch.upsert_once(states, changes)

    process_available(snapshots, f"{location}/checkpoint", process_batch)
    return activity.read()


def _activity_delta(state: Column, sign: int) -> Column:
    weight = F.lit(sign).cast("bigint")
    return F.struct(
        state["day"].alias("full_date"),
        weight.alias("message_count"),
        (weight * state["views"]).alias("total_views"),
        (weight * state["forwards"]).alias("total_forwards"),
    )


def _apply_deltas(deltas: DataFrame, activity: KeyedTable) -> DataFrame:
    existing = activity.lookup(deltas).select(*deltas.columns)
    totals = (
        deltas.union(existing)
        .groupBy(*_DAY_KEY)
        .agg(*[F.sum(name).alias(name) for name in TOTAL_COLUMNS])
    )
    return totals.withColumn(
        "avg_views_per_message", F.when(F.col("message_count") > 0, views_per_message())
    )
