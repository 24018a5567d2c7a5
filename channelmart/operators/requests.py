"""Validate saved report requests using the same bounds and defaults as individual requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.operators import activity, search


def saved_searches(requests: DataFrame) -> DataFrame:
    """Return search requests with non-empty search text."""
    return requests.filter(_is_search())


def valid_searches(requests: DataFrame) -> DataFrame:
    """Return valid search requests with defaults applied."""
    return _with_defaults(requests).filter(_is_valid_search())


def valid_activity_requests(requests: DataFrame) -> DataFrame:
    """Return valid activity requests with defaults applied."""
    return _with_defaults(requests).filter(_is_valid_activity())


def resolve_channels(requests: DataFrame, channels: DataFrame) -> DataFrame:
    """Return each request's ``status``, looking up ``channel_key`` for ``ok`` requests that specify a channel."""
    has_channel_name = F.col("channel_name") != ""
    status = (
        F.when(~F.col("endpoint").isin("search", "activity"), "unknown_endpoint")
        .when(~_is_valid_search() & ~_is_valid_activity(), "bad_parameter")
        .when(has_channel_name & F.col("channel_key").isNull(), "unknown_channel")
        .otherwise("ok")
    )
    joined = _with_defaults(requests).join(
        channels.select("channel_name", "channel_key"), "channel_name", "left"
    )
    channel_key = F.when((status == "ok") & has_channel_name, F.col("channel_key"))
    return joined.select(
        "request_id", status.alias("status"), channel_key.alias("channel_key")
    )


def _with_defaults(requests: DataFrame) -> DataFrame:
    return requests.fillna(
        {
            "search_text": "",
            "channel_name": "",
            "row_limit": search.DEFAULT_LIMIT,
            "period_type": "daily",
            "days_back": activity.DEFAULT_DAYS_BACK,
        }
    )


def _is_search() -> Column:
    return (F.col("endpoint") == "search") & (F.col("search_text") != "")


def _is_valid_search() -> Column:
    return _is_search() & F.col("row_limit").between(1, search.MAX_LIMIT)


def _is_valid_activity() -> Column:
    return (
        (F.col("endpoint") == "activity")
        & (F.col("channel_name") != "")
        & F.col("period_type").isin(*activity.PERIOD_TYPES)
        & F.col("days_back").between(1, activity.MAX_DAYS_BACK)
    )
