"""The four standard reports, each returned as a single nested row of parameters, totals and items."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.errors import UnknownChannelError
from channelmart.operators import activity, search, terms, visual
from channelmart.sources.scratch import materialize


def top_terms(
    posts: DataFrame,
    limit: int = 10,
    min_mentions: int = 1,
    identity: tuple[str, ...] = ("message_id",),
) -> DataFrame:
    """Report the most mentioned terms and the distinct term count; see ``terms.term_mentions`` for ``identity``."""
    terms.require_ranking_bounds(limit, min_mentions)
    mentions = materialize(terms.term_mentions(posts, identity))
    products = terms.most_mentioned(posts, limit, min_mentions, mentions)
    return products.agg(_collect_sorted(*products.columns).alias("products")).select(
        F.lit(limit).alias("limit"),
        F.lit(min_mentions).alias("min_mentions"),
        mentions.agg(F.count("*")).scalar().alias("total_found"),
        "products",
    )


def channel_activity(
    posts: DataFrame,
    channels: DataFrame,
    channel_name: str,
    today: date,
    period_type: str = "daily",
    days_back: int = activity.DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Report a channel's recent activity per period. The list is empty for a known channel with no recent posts."""
    recent_posts = activity.filter_recent_posts(
        posts.filter(F.col("channel_name") == channel_name), today, days_back
    )
    period_totals = activity.aggregate_by_period(recent_posts, period_type)
    require_channel(channels, channel_name)
    return period_totals.select(
        F.lit(channel_name).alias("channel_name"),
        F.lit(period_type).alias("period_type"),
        F.lit(today).alias("today"),
        F.lit(days_back).alias("days_back"),
        F.coalesce(F.sum("message_count"), F.lit(0)).alias("total_messages"),
        _collect_sorted(
            "period", *activity.TOTAL_COLUMNS, "avg_views_per_message"
        ).alias("activity"),
    )


def message_search(
    posts: DataFrame,
    channels: DataFrame,
    query: str,
    limit: int = search.DEFAULT_LIMIT,
    channel_name: str | None = None,
) -> DataFrame:
    """Report the latest posts containing a keyword and the total match count. Message text is scanned once."""
    matches = search.filter_matching_posts(posts, query, channel_name)
    if channel_name:
        require_channel(channels, channel_name)
    hits = search.latest_matches_with_total(matches, limit)
    return hits.select(
        F.lit(query).alias("query"),
        F.lit(limit).alias("limit"),
        F.lit(channel_name or None).cast("string").alias("channel_filter"),
        F.coalesce(F.max("total_found"), F.lit(0)).alias("total_found"),
        _collect_sorted(*hits.drop("total_found").columns).alias("messages"),
    )


def visual_content(
    images: DataFrame, identity: tuple[str, ...] = ("message_id",)
) -> DataFrame:
    """Report image totals, categories, top classes and engagement. Empty input gives zeros and empty collections."""
    stat_columns = [
        "detected_class",
        "image_category",
        "num_detections",
        "views",
        "forwards",
    ]
    projected = materialize(images.select(*identity, *stat_columns))

    def to_category_map(df: DataFrame, value: Column) -> Column:
        return df.agg(
            F.map_from_entries(_collect_sorted("image_category", value))
        ).scalar()

    counts = to_category_map(
        visual.category_counts(projected, identity), F.col("image_count")
    )
    engagement = to_category_map(
        visual.category_engagement(projected), F.struct("avg_views", "avg_forwards")
    )
    item = F.struct(
        F.col("detected_class").alias("class"), F.col("image_count").alias("count")
    ).alias("item")
    top_classes = (
        visual.top_classes(projected)
        .agg(_collect_sorted(-F.col("image_count"), item)["item"])
        .scalar()
    )
    stats = F.struct(
        "*",
        counts.alias("image_categories"),
        top_classes.alias("top_detected_classes"),
        engagement.alias("engagement_by_category"),
    )
    return visual.image_totals(projected, identity).select(stats.alias("stats"))


def require_channel(channels: DataFrame, channel_name: str) -> None:
    """Raise ``UnknownChannelError`` unless a row of ``channels`` has exactly this name."""
    if channels.filter(F.col("channel_name") == channel_name).isEmpty():
        raise UnknownChannelError(f"there is no channel named {channel_name!r}")


def _collect_sorted(*columns: Column | str) -> Column:
    """Collect a small result set into an array of structs sorted by ``columns``."""
    return F.sort_array(F.collect_list(F.struct(*columns)))
