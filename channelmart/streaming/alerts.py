"""Generate alerts for posts that match saved searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.operators.search import match_searches
from channelmart.schemas import POST_KEY
from channelmart.sources.keyed import KeyedTable, post_key_ranges
from channelmart.sources.scratch import temporary_table
from channelmart.streaming.batches import MicroBatch, process_available

_ALERT_SCHEMA = (
    "request_id BIGINT, message_id BIGINT, channel_name STRING, fetch_id BIGINT"
)


def alert_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{location}/alerts",
        _ALERT_SCHEMA,
        ["request_id", *POST_KEY],
        post_key_ranges(),
    )


def raise_alerts(fetches: DataFrame, searches: DataFrame, location: str) -> DataFrame:
    """Insert an alert the first time a fetched post matches a search, and return all alerts.

    Alerts are insert-only: later fetches of the post never update an existing alert.
    """
    alerts = alert_table(fetches.sparkSession, location)

    def process_batch(batch: MicroBatch) -> None:
        matches = match_searches(batch.rows, searches, [*POST_KEY, "fetch_id"])
        with temporary_table(
            matches.groupBy(*alerts.key).agg(F.min("fetch_id").alias("fetch_id"))
        ) as candidates:
            batch.upsert_once(
                alerts,
                candidates.join(alerts.lookup(candidates), alerts.key, "left_anti"),
            )

    process_available(
        fetches.select(*POST_KEY, "fetch_id", "message_text"),
        f"{location}/checkpoint",
        process_batch,
    )
    return alerts.read()
