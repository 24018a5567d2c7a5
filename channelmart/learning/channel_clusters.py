"""Cluster channels by posting behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.learning.training_data import repartition_deterministically
from channelmart.operators.channels import content_aggregates
from channelmart.session import run_concurrently
from channelmart.sources.scratch import materialize

FEATURES = ("image_share", "weekend_share", "avg_length", "avg_log_views")
MIN_POSTS = 10
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100


def cluster_channels(
    posts: DataFrame, num_clusters: int = 4, min_posts: int = MIN_POSTS
) -> DataFrame:
    """Return each channel's features and ``cluster_no``, using k-means on features scaled to unit variance.

    K-means can converge to a poor local optimum, so it runs with several fixed seeds and the lowest-cost model is used.
    """
    # Decimal sums are order-independent, which keeps reruns deterministic.
    log_views = F.log1p(F.greatest("views", F.lit(0))).cast("decimal(17,15)")
    profiles = posts.groupBy("channel_name").agg(
        F.count("*").alias("posts"),
        *content_aggregates(),
        (F.sum(log_views).cast("double") / F.count("*")).alias("avg_log_views"),
    )
    channels = materialize(profiles.filter(F.col("posts") >= min_posts).drop("posts"))
    channel_count = channels.count()
    if channel_count == 0:
        return channels.withColumn("cluster_no", F.lit(0))

    sorted_df = repartition_deterministically(channels, "channel_name")
    stddevs = sorted_df.agg(
        *[F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled = [
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(FEATURES, stddevs, strict=True)
    ]
    features_df = sorted_df.withColumn("features", array_to_vector(F.array(*scaled)))
    # The block solver fails when there are fewer distinct points than clusters.
    make_kmeans = partial(
        KMeans,
        k=num_clusters,
        predictionCol="cluster_no",
        maxIter=MAX_ITERATIONS,
        solver="row",
    )
    models = run_concurrently(
        posts.sparkSession,
        *[partial(make_kmeans(seed=seed).fit, features_df) for seed in SEEDS],
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / channel_count, 9)
    )
    return best_model.transform(features_df).drop("features")
