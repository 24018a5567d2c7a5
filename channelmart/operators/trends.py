"""Patterns in posting volume and engagement over time and text length.

All window functions run over aggregated rows, so window size depends on the date range, not the number of posts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmart.functions import dates
from channelmart.operators.activity import TOTAL_COLUMNS, total_aggregates
from channelmart.operators.marts import post_day


def volume_spikes(
    posts: DataFrame, baseline_days: int = 28, min_score: float = 3
) -> DataFrame:
    """Flag spikes in each channel's daily post count by trailing z-score, counting days without posts as zero."""
    count = F.col("message_count")
    daily_window = Window.partitionBy("channel_name").orderBy(F.unix_date("full_date"))
    baseline_window = daily_window.rangeBetween(-baseline_days, -1)
    # Integer sums keep the variance exact, so a score at the threshold is not affected by rounding error.
    decimal_count = count.cast("decimal(12,0)")
    daily_stats = (
        posts.groupBy("channel_name", post_day().alias("full_date"))
        .agg(F.count("*").alias("message_count"))
        .withColumns(
            {
                "first_day": F.first("full_date").over(daily_window),
                "sum": F.coalesce(F.sum(count).over(baseline_window), F.lit(0)),
                "squares": F.coalesce(
                    F.sum(decimal_count * decimal_count).over(baseline_window), F.lit(0)
                ),
            }
        )
    )
    scaled_variance = baseline_days * F.col("squares") - F.col("sum").cast(
        "decimal(14,0)"
    ) * F.col("sum")
    mean = F.col("sum") / baseline_days
    z_score = (count - mean) / F.greatest(
        F.sqrt(scaled_variance) / baseline_days, F.lit(1.0)
    )
    return daily_stats.filter(
        F.datediff("full_date", "first_day") >= baseline_days
    ).select(
        "channel_name",
        "full_date",
        count,
        mean.alias("baseline_mean"),
        z_score.alias("spike_score"),
        (F.round(z_score, 6) >= min_score).alias("is_spike"),
    )


def time_profile(posts: DataFrame) -> DataFrame:
    """Aggregate volume and engagement by quarter, month, weekday, weekend and hour across all years and channels."""
    day = post_day()
    time_buckets = {
        "quarter": F.quarter(day),
        "month": F.month(day),
        "day_of_week": dates.iso_weekday(day),
        "weekend": dates.is_weekend(day).cast("int"),
        "hour": F.hour("message_timestamp"),
    }
    count = F.col("message_count")
    return (
        posts.withColumns(time_buckets)
        .unpivot(
            ["channel_name", "views", "forwards"],
            list(time_buckets),
            "time_unit",
            "slot",
        )
        .groupBy("time_unit", "slot", "channel_name")
        .agg(*total_aggregates())
        .groupBy("time_unit", "slot")
        .agg(
            F.count("*").alias("channels"),
            *[F.sum(name).alias(name) for name in TOTAL_COLUMNS]
        )
        .select(
            "time_unit",
            "slot",
            count,
            (count / F.sum(count).over(Window.partitionBy("time_unit"))).alias(
                "message_share"
            ),
            "channels",
            (F.col("total_views") / count).alias("avg_views"),
            (F.col("total_forwards") / count).alias("avg_forwards"),
        )
    )


def monthly_engagement(posts: DataFrame) -> DataFrame:
    """Return gap-filled monthly views plus forwards per channel, with month-over-month change and a running total."""
    month = F.col("month_start")
    engagement = F.col("engagement")
    monthly_window = Window.partitionBy("channel_name").orderBy(month)
    active = posts.groupBy(
        "channel_name", dates.month_start(post_day()).alias("month_start")
    ).agg(*total_aggregates())
    # Explode each active month into one row per month until the next active one, which fills gaps without a join.
    months_covered = F.coalesce(
        F.months_between(F.lead(month).over(monthly_window), month).cast("int"),
        F.lit(1),
    )
    is_active = F.col("step") == 0
    all_months = (
        active.withColumn("covered", months_covered)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
        .select(
            "channel_name",
            F.add_months(month, F.col("step")).alias("month_start"),
            F.when(is_active, F.col("message_count"))
            .otherwise(0)
            .alias("message_count"),
            F.when(is_active, F.col("total_views") + F.col("total_forwards"))
            .otherwise(0)
            .alias("engagement"),
            F.when(is_active, F.col("total_views") / F.col("message_count")).alias(
                "avg_views"
            ),
        )
    )
    return all_months.select(
        "*",
        (engagement - F.lag(engagement).over(monthly_window)).alias(
            "engagement_change"
        ),
        F.sum(engagement).over(monthly_window).alias("running_engagement"),
    )


def length_distribution(posts: DataFrame, bin_width: int = 50) -> DataFrame:
    """Return post count and mean views by text length bin and ``has_image``. Empty texts have their own bin."""
    length = F.col("message_length")
    count = F.col("message_count")
    bin_start = F.when(length == 0, 0).otherwise(
        F.greatest(length - length % bin_width, F.lit(1))
    )
    bins = posts.groupBy("has_image", bin_start.alias("length_from")).agg(
        F.count("*").alias("message_count"), F.avg("views").alias("avg_views")
    )
    window = Window.partitionBy("has_image")
    cumulative_share = F.sum(count).over(window.orderBy("length_from")) / F.sum(
        count
    ).over(window)
    return bins.withColumn("cumulative_share", cumulative_share)
