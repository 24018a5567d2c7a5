"""Transformations of exported fetches. Each row is one snapshot of a post, and the export may contain duplicates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.errors import require_between
from channelmart.functions import dates
from channelmart.functions.origins import fetch_origin
from channelmart.functions.paths import IMAGE_ROOT, build_image_path
from channelmart.operators.skew import (
    SkewAwareLookup,
    latest_per_key,
    top_per_group,
    with_previous,
    with_running_sum,
)
from channelmart.schemas import POST_KEY

POSTS_PER_CHANNEL = 1000
FETCH_ORDER = ("fetched_at", "fetch_id")
SUMMARY_COUNTS = (
    "channels",
    "fetched_messages",
    "new_messages",
    "total_messages",
    "images",
    "errors",
)


def has_picture() -> Column:
    """Return whether a fetch's attachment is a photo or a document with an image MIME type."""
    kind = F.col("media.kind")
    mime_type = F.col("media.mime_type")
    return F.coalesce(
        (kind == "photo") | ((kind == "document") & mime_type.startswith("image/")),
        F.lit(False),
    )


def post_picture_path(image_root: str = IMAGE_ROOT) -> Column:
    return build_image_path(F.col("channel_name"), F.col("message_id"), image_root)


def run_date() -> Column:
    """Return the date that identifies a fetch's collection run. There is one run per day."""
    return dates.day_of("fetched_at").alias("run_date")


def filter_channels(fetches: DataFrame, channels: Sequence[str] | None) -> DataFrame:
    """Filter fetches to the given channels, or keep them all if ``channels`` is None."""
    return (
        fetches
        if channels is None
        else fetches.filter(F.col("channel_name").isin(list(channels)))
    )


def latest_fetches(fetches: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest fetch for each combination of post and ``per`` columns."""
    return latest_per_key(fetches, [*POST_KEY, *per], FETCH_ORDER)


def lake_record(image_root: str = IMAGE_ROOT) -> Column:
    """Build the lake record for a fetch: cleaned fields, plus the original values under ``_raw``."""
    posted_at_iso = dates.iso_text(F.col("posted_at"))
    has_media = F.col("media").isNotNull()
    raw_fields = F.struct(
        F.col("message_id").alias("id"),
        posted_at_iso.alias("date"),
        F.col("message_text").alias("message"),
        "views",
        "forwards",
        has_media.alias("media"),
        F.coalesce("entities", F.array()).alias("entities"),
    )
    return F.struct(
        *POST_KEY,
        posted_at_iso.alias("message_date"),
        F.coalesce("message_text", F.lit("")).alias("message_text"),
        "views",
        "forwards",
        has_media.alias("has_media"),
        F.when(has_picture(), post_picture_path(image_root)).alias("image_path"),
        raw_fields.alias("_raw"),
    )


def record_json(record: Column) -> Column:
    return F.to_json(record, {"ignoreNullFields": "false"})


def normalize_fetches(fetches: DataFrame, image_root: str = IMAGE_ROOT) -> DataFrame:
    """Deduplicate fetches by ``fetch_id`` and convert each to a lake record."""
    deduplicated = fetches.dropDuplicates(["fetch_id"])
    return deduplicated.select(
        "fetch_id", lake_record(image_root).alias("record")
    ).select("fetch_id", "record.*")


def to_raw_messages(fetches: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the raw table's columns to each fetch, as if it had been loaded through the lake."""
    record = F.col("record")
    raw_columns = {
        name: record[name] for name in ("message_text", "has_media", "image_path")
    } | {
        "message_date": F.col("posted_at"),
        "raw_data": record_json(record),
        "loaded_at": dates.timestamp_literal(loaded_at),
        "origin": fetch_origin(),
    }
    return (
        fetches.withColumn("record", lake_record())
        .withColumns(raw_columns)
        .drop("record")
    )


def latest_posts_per_channel(
    fetches: DataFrame,
    limit: int = POSTS_PER_CHANNEL,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest fetch of the ``limit`` posts with the highest ids in each channel, with ``recency_rank``."""
    latest = latest_fetches(
        _filter_top_ids(filter_channels(fetches, channels), ["channel_name"], limit)
    )
    # Each window partition has at most ``limit`` rows at this point.
    recency_window = Window.partitionBy("channel_name").orderBy(F.desc("message_id"))
    return latest.withColumn("recency_rank", F.row_number().over(recency_window))


def apply_run_limit(fetches: DataFrame, limit: int = POSTS_PER_CHANNEL) -> DataFrame:
    """Keep the fetches of the ``limit`` newest posts per run and channel, and add ``run_date``."""
    return _filter_top_ids(
        fetches.select("*", run_date()), ["channel_name", "run_date"], limit
    )


def picture_manifest(
    fetches: DataFrame, stored_images: DataFrame, image_root: str = IMAGE_ROOT
) -> DataFrame:
    """List each post's expected image path, flagging whether it is in ``stored_images`` and whether posts share it."""
    latest = latest_fetches(
        fetches.select(*POST_KEY, *FETCH_ORDER, has_picture().alias("has_picture"))
    )
    expected = latest.filter("has_picture").select(
        *POST_KEY, post_picture_path(image_root).alias("image_path")
    )
    # Paths collide only for posts with the same id whose channel names differ in unsafe characters.
    is_shared = F.count("*").over(Window.partitionBy("image_path")) > 1
    return _with_is_stored(expected, stored_images).select(
        *POST_KEY, "image_path", "is_stored", is_shared.alias("is_shared")
    )


def run_summary(
    fetches: DataFrame, stored_images: DataFrame, image_root: str = IMAGE_ROOT
) -> DataFrame:
    """Aggregate collection counts per run and channel, plus a total row per run with a null channel.

    A post counts as new in the first run that fetches it. An image missing from ``stored_images`` counts as an error.
    """
    projected = fetches.select(
        *POST_KEY, *FETCH_ORDER, run_date(), has_picture().alias("has_picture")
    )
    posts = latest_fetches(projected, per=["run_date"]).withColumn(
        "image_path", post_picture_path(image_root)
    )
    # Each window partition has one row per run, and the window reuses the shuffle from the join to the stored paths.
    first_run = F.min("run_date").over(Window.partitionBy("image_path", "channel_name"))
    per_channel = (
        _with_is_stored(posts, stored_images)
        .withColumn("is_new", F.col("run_date") == first_run)
        .groupBy("run_date", "channel_name")
        .agg(
            F.lit(1).alias("channels"),
            F.count("*").alias("fetched_messages"),
            F.count_if("is_new").alias("new_messages"),
            F.count_if("has_picture").alias("images"),
            F.count_if(F.col("has_picture") & ~F.col("is_stored")).alias("errors"),
        )
    )
    running_total = F.sum("new_messages").over(
        Window.partitionBy("channel_name").orderBy("run_date")
    )
    return (
        per_channel.withColumn("total_messages", running_total)
        .groupingSets(
            [["run_date", "channel_name"], ["run_date"]], "run_date", "channel_name"
        )
        .agg(*[F.sum(name).alias(name) for name in SUMMARY_COUNTS])
    )


def text_versions(fetches: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each post's text. Reverting to an earlier text creates a new version."""
    text = F.col("message_text")
    snapshots = fetches.select(
        *POST_KEY, *FETCH_ORDER, F.coalesce(text, F.lit("")).alias("message_text")
    )
    snapshots = snapshots.dropDuplicates([*POST_KEY, *FETCH_ORDER])
    is_edit = ~text.eqNullSafe(F.col("previous.message_text"))
    lagged = with_previous(
        snapshots, POST_KEY, FETCH_ORDER, ["message_text"], positions=fetches
    )
    versioned = with_running_sum(
        lagged.withColumn("edits", is_edit.cast("int")), POST_KEY, FETCH_ORDER, "edits"
    )

    # The first fetch of a version is also emitted for the previous version, to set that version's ``valid_to``.
    version = F.col("running").cast("int")
    starts_version = F.col("edits") == 1
    target_versions = F.when(
        starts_version & (version > 1), F.array(version, version - 1)
    ).otherwise(F.array(version))
    is_own_version = F.col("version_no") == version
    valid_to = F.max(F.when(~is_own_version, F.col("fetched_at")))
    return (
        versioned.withColumn("version_no", F.explode(target_versions))
        .groupBy(*POST_KEY, "version_no")
        .agg(
            F.max(F.when(is_own_version & starts_version, text)).alias("message_text"),
            F.min("fetched_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            F.count_if(is_own_version).alias("fetches"),
        )
    )


def view_growth(fetches: DataFrame) -> DataFrame:
    """Aggregate view deltas between consecutive fetches of a post, by the post's age in days at the earlier fetch."""
    valid = fetches.filter(
        F.col("views").isNotNull() & (F.col("posted_at") <= F.col("fetched_at"))
    )
    snapshots = valid.groupBy(*POST_KEY, "fetched_at").agg(
        F.max_by("posted_at", "fetch_id").alias("posted_at"),
        F.max_by("views", "fetch_id").alias("views"),
    )
    lagged = with_previous(
        snapshots,
        POST_KEY,
        ["fetched_at"],
        ["fetched_at", "posted_at", "views"],
        positions=valid,
    )
    previous = F.col("previous")
    age_seconds = dates.seconds_between(previous["posted_at"], previous["fetched_at"])
    deltas = lagged.filter(previous.isNotNull()).select(
        F.floor(F.floor(age_seconds) / 86400).cast("int").alias("age_days"),
        (F.col("views").cast("bigint") - previous["views"]).alias("gain"),
        dates.seconds_between(previous["fetched_at"], F.col("fetched_at")).alias(
            "seconds"
        ),
    )
    return deltas.groupBy("age_days").agg(
        F.count("*").alias("step_count"),
        F.sum("gain").alias("total_gain"),
        F.count_if(F.col("gain") < 0).alias("falling_steps"),
        (F.sum("gain") / (F.sum("seconds").cast("double") / 3600)).alias(
            "views_per_hour"
        ),
    )


def _filter_top_ids(fetches: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Keep the fetches of the ``limit`` highest message ids in each group.

    Only the ids of groups with more than ``limit`` fetches are ranked, giving a cutoff id for each group that has at
    least ``limit`` distinct ids. Fetches are then filtered map-side, so the text of older posts is never shuffled.
    """
    require_between("limit", limit, 1)
    ids = fetches.select(*keys, "message_id")
    over_limit = SkewAwareLookup(
        ids.groupBy(*keys).count().filter(F.col("count") > limit).drop("count"), keys
    )
    ranks = top_per_group(
        over_limit.join_to(ids, "left_semi").distinct(),
        keys,
        [F.desc("message_id")],
        limit,
        "rank",
    )
    cutoffs = ranks.filter(F.col("rank") == limit).select(
        *keys, F.col("message_id").alias("lowest_id")
    )
    meets_cutoff = F.col("lowest_id").isNull() | (
        F.col("message_id") >= F.col("lowest_id")
    )
    return (
        SkewAwareLookup(cutoffs, keys)
        .join_to(fetches, "left")
        .filter(meets_cutoff)
        .drop("lowest_id")
    )


def _with_is_stored(df: DataFrame, stored_images: DataFrame) -> DataFrame:
    paths = stored_images.select(
        F.col("file_path").alias("image_path"), F.lit(True).alias("is_stored")
    )
    return df.join(paths, "image_path", "left").fillna({"is_stored": False})
