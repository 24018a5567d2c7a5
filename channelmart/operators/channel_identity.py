"""Channel identity resolution: detect renames and assign each channel one key across all its names.

The source tables have no channel id, but a renamed channel's old posts are re-ingested under its new name. A rename is
therefore inferred when enough posts, matched on id, timestamp and text, are next observed under another name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions.keys import surrogate_key
from channelmart.operators import graphs
from channelmart.operators.skew import SkewAwareLookup, with_previous, with_running_sum
from channelmart.schemas import POST_KEY
from channelmart.sources.scratch import materialize

MIN_RENAME_POSTS = 3

OBSERVATION_SCHEMA = (
    "message_id BIGINT, channel_name STRING, seen_at TIMESTAMP_NTZ, post BINARY"
)

_OBSERVATION_ORDER = ["seen_at", "channel_name"]


def extract_name_observations(raw_messages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return distinct observations of posts under a channel name, using fetch time, or load time for stored rows.

    ``post`` is a hash of the message id, posting time and text. It is empty if the posting time or text is missing.
    """
    stored = raw_messages.select(*POST_KEY, "loaded_at", "message_date", "message_text")
    fetched = fetches.select(
        *POST_KEY, F.col("fetched_at").alias("seen_at"), "posted_at", "message_text"
    )
    digest = F.unhex(F.md5(F.concat_ws("|", "message_id", "posted_at", "message_text")))
    post_hash = F.when(
        F.isnotnull("posted_at") & (F.col("message_text") != ""), digest
    ).otherwise(F.lit(b""))
    return (
        fetched.union(stored)
        .dropna(subset="seen_at")
        .select(*POST_KEY, "seen_at", post_hash.alias("post"))
        .distinct()
    )


def channel_history(
    observations: DataFrame, min_posts: int = MIN_RENAME_POSTS
) -> DataFrame:
    """Build the SCD Type 2 channel dimension, with one version per consecutive run of observations under one name.

    A channel is a connected component of the rename graph, and its ``channel_key`` is derived from its first name. A
    version is valid from its first observation until the next version starts. Reverting to an earlier name creates a
    new version. ``observations`` is scanned multiple times.
    """
    components = graphs.connected_components(_detect_renames(observations, min_posts))
    lookup = SkewAwareLookup(
        components.select(F.col("node").alias("channel_name"), "component"),
        ["channel_name"],
    )
    with_components = lookup.join_to(
        observations.select(*_OBSERVATION_ORDER).distinct(), "left"
    )
    channel = F.to_json(
        F.struct(
            "component",
            F.when(F.isnull("component"), F.col("channel_name")).alias("name"),
        )
    )
    timeline = materialize(
        with_components.select(channel.alias("channel"), *_OBSERVATION_ORDER)
    )
    lagged = with_previous(timeline, ["channel"], _OBSERVATION_ORDER, ["channel_name"])
    return _build_name_versions(
        materialize(
            lagged.filter(
                ~F.col("previous.channel_name").eqNullSafe(F.col("channel_name"))
            )
        )
    )


def resolve_current_names(history: DataFrame, posts: DataFrame) -> DataFrame:
    """Map each name to its ``channel_key`` and ``current_name``. Names found only in ``posts`` map to themselves."""
    current = history.filter("is_current").select(
        "channel_key", F.col("channel_name").alias("current_name")
    )
    name_mapping = (
        history.select("channel_name", "channel_key")
        .distinct()
        .join(current, "channel_key")
    )
    return name_mapping.join(
        posts.select("channel_name").distinct(), "channel_name", "full"
    ).select(
        "channel_name",
        F.coalesce("channel_key", surrogate_key("channel_name")).alias("channel_key"),
        F.coalesce("current_name", "channel_name").alias("current_name"),
    )


def merge_channel_posts(raw_messages: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Deduplicate each channel's posts to their latest state under its current name, adding a ``names_seen`` count.

    ``raw_messages`` must have a ``crawl_no`` column, null for rows never fetched by a crawl. The highest ``crawl_no``
    takes precedence, with ties broken by the latest fetch, or by the latest load for uncrawled rows.
    """
    fetch = F.when(
        F.isnotnull("crawl_no"), F.struct("origin.seen_at", "origin.fetch_id")
    ).alias("fetch")
    state = F.struct(
        F.col("message_date").alias("message_timestamp"),
        F.coalesce("message_text", F.lit("")).alias("message_text"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("views", "forwards")],
    )
    resolved_messages = SkewAwareLookup(name_mapping, ["channel_name"]).join_to(
        raw_messages
    )
    posts = resolved_messages.groupBy("channel_key", "message_id", "current_name").agg(
        F.max(
            F.struct(
                "crawl_no", fetch, "loaded_at", "channel_name", state.alias("state")
            )
        ).alias("latest"),
        F.count("*").cast("int").alias("names_seen"),
    )
    current_name = F.col("current_name").alias("channel_name")
    return posts.select(
        "channel_key", "message_id", current_name, "latest.state.*", "names_seen"
    )


def _detect_renames(observations: DataFrame, min_posts: int) -> DataFrame:
    """Return the (old name, new name) transitions observed for at least ``min_posts`` distinct posts."""
    lagged = with_previous(
        observations.filter(F.col("post") != b""),
        ["post"],
        _OBSERVATION_ORDER,
        ["channel_name"],
    )
    edges = lagged.select("previous.channel_name", "channel_name", "message_id").toDF(
        "source", "target", "message_id"
    )
    pairs = edges.filter(F.col("source") != F.col("target")).groupBy("source", "target")
    return pairs.agg(F.count_distinct("message_id").alias("posts")).filter(
        F.col("posts") >= min_posts
    )


def _build_name_versions(changes: DataFrame) -> DataFrame:
    """Assign a version number to each name change and set ``valid_to`` to the start of the next version."""
    is_first = F.isnull("previous")
    channel_keys = changes.filter(is_first).select(
        "channel", surrogate_key("channel_name").alias("channel_key")
    )
    keyed_changes = (
        SkewAwareLookup(channel_keys, ["channel"])
        .join_to(changes.drop("previous", "block"))
        .withColumn("one", F.lit(1))
    )
    lagged = materialize(
        with_previous(
            keyed_changes, ["channel_key"], _OBSERVATION_ORDER, _OBSERVATION_ORDER
        )
    )
    end_times = lagged.filter(~is_first).select(
        "previous.*", F.col("seen_at").alias("valid_to")
    )
    return (
        with_running_sum(lagged, ["channel_key"], _OBSERVATION_ORDER, "one")
        .join(end_times, _OBSERVATION_ORDER, "left")
        .select(
            "channel_key",
            F.col("running").cast("int").alias("version_no"),
            "channel_name",
            F.col("seen_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
