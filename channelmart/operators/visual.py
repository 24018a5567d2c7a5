"""Aggregations of image detections and their relationship to engagement.

Functions that take ``key_columns`` count images as distinct values of those columns. The default key is
``message_id`` alone, so images from different channels that share an id are counted once.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.functions.boxes import CATEGORIES_WITH_PEOPLE

TOP_CLASSES = 10
HIGH_CONFIDENCE = Decimal("0.7")


def image_totals(
    images: DataFrame, key_columns: tuple[str, ...] = ("message_id",)
) -> DataFrame:
    """Return one row of image and detection totals. All values are zero for empty input."""
    return images.agg(
        F.count_distinct(*key_columns).alias("total_images"),
        F.sum("num_detections").alias("total_detections"),
        F.avg("num_detections").alias("avg_detections_per_image"),
    ).fillna(0)


def category_counts(
    images: DataFrame, key_columns: tuple[str, ...] = ("message_id",)
) -> DataFrame:
    """Count the distinct images in each non-null category."""
    by_category = images.dropna(subset="image_category").groupBy("image_category")
    return by_category.agg(F.count_distinct(*key_columns).alias("image_count"))


def category_engagement(images: DataFrame) -> DataFrame:
    """Return mean views and forwards for each non-null category."""
    return (
        images.dropna(subset="image_category")
        .groupBy("image_category")
        .agg(*_mean_engagement())
    )


def top_classes(images: DataFrame, limit: int = TOP_CLASSES) -> DataFrame:
    """Return the most frequent primary detected classes, including ``none`` for images without detections."""
    counts = (
        images.dropna(subset="detected_class")
        .groupBy("detected_class")
        .agg(F.count("*").alias("image_count"))
    )
    return counts.orderBy(F.desc("image_count"), "detected_class").limit(limit)


def category_performance(images: DataFrame) -> DataFrame:
    """Return image count, mean engagement and mean confidence per category, keeping null as its own group."""
    count = F.count("*").alias("image_count")
    return images.groupBy("image_category").agg(
        count, *_mean_engagement(), _mean_confidence()
    )


def channel_profile(images: DataFrame) -> DataFrame:
    """Return each channel's analysed image count, mean detections per image and counts for selected categories."""
    categories = ("promotional", "product_display", "lifestyle")
    return images.groupBy("channel_name").agg(
        F.count("*").alias("images_analyzed"),
        F.avg("num_detections").alias("avg_detections_per_image"),
        *[
            F.count_if(F.col("image_category") == name).alias(f"{name}_count")
            for name in categories
        ],
    )


def top_channel_class_pairs(
    images: DataFrame, min_confidence: Decimal = HIGH_CONFIDENCE, limit: int = 20
) -> DataFrame:
    """Return the most frequent (channel, primary class) pairs among detections that meet ``min_confidence``."""
    return (
        images.filter(F.col("confidence_score") >= min_confidence)
        .groupBy("channel_name", "detected_class")
        .agg(
            F.count("*").alias("detection_count"),
            _mean_confidence(),
            F.avg("views").alias("avg_views"),
        )
        .orderBy(
            F.desc("detection_count"),
            "channel_name",
            F.asc_nulls_last("detected_class"),
        )
        .limit(limit)
    )


def people_lift(images: DataFrame) -> DataFrame:
    """Return each channel's engagement lift of images with people over product-only ones, with Welch's t-statistic."""

    def build_group_stats(in_group: Column) -> Column:
        views, forwards = (
            F.when(in_group, F.col(name)) for name in ("views", "forwards")
        )
        return F.struct(
            F.count(views).alias("images"),
            F.avg(views).alias("views"),
            F.avg(forwards).alias("forwards"),
            F.var_samp(views).alias("variance"),
        )

    channel_stats = images.groupBy("channel_name").agg(
        build_group_stats(F.col("image_category").isin(*CATEGORIES_WITH_PEOPLE)).alias(
            "people"
        ),
        build_group_stats(F.col("image_category") == "product_display").alias(
            "product"
        ),
    )
    people = F.col("people")
    product = F.col("product")
    standard_error = F.sqrt(
        people["variance"] / people["images"] + product["variance"] / product["images"]
    )
    return channel_stats.filter(
        (people["images"] >= 2) & (product["images"] >= 2)
    ).select(
        "channel_name",
        people["images"].alias("people_images"),
        product["images"].alias("product_images"),
        people["views"].alias("people_avg_views"),
        product["views"].alias("product_avg_views"),
        F.try_divide(people["views"], product["views"]).alias("views_lift"),
        F.try_divide(people["forwards"], product["forwards"]).alias("forwards_lift"),
        F.try_divide(people["views"] - product["views"], standard_error).alias(
            "t_statistic"
        ),
    )


def _mean_engagement() -> list[Column]:
    return [F.avg("views").alias("avg_views"), F.avg("forwards").alias("avg_forwards")]


def _mean_confidence() -> Column:
    # Divide as a double because Spark would limit the decimal average to eight decimal places.
    total = F.sum("confidence_score").cast("double")
    return F.try_divide(total, F.count("confidence_score")).alias("avg_confidence")
