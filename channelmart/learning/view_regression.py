"""Regress views on post features, controlling for channel size with fixed effects."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions import dates
from channelmart.functions.boxes import CATEGORIES_WITH_PEOPLE
from channelmart.operators import marts
from channelmart.schemas import POST_KEY
from channelmart.sources.datasets import create_local_df

# Features are considered collinear when their correlation matrix has an eigenvalue below this threshold.
MIN_EIGENVALUE = 1e-10


def fit_log_views(raw_messages: DataFrame, raw_detections: DataFrame) -> DataFrame:
    """Return least-squares coefficients from regressing ln(1 + views) on four features with per-channel intercepts.

    The fit needs only within-channel covariances, so one aggregation replaces a dummy variable per channel
    and leaves a system of four equations. All coefficients are null if there is no unique solution.
    """
    posts = marts.calendar_posts(
        marts.stage_messages(raw_messages.filter(F.col("views") >= 0))
    )
    person_detections = raw_detections.filter(
        F.col("image_category").isin(*CATEGORIES_WITH_PEOPLE)
    )
    features = {
        "has_image": F.col("has_image"),
        "has_person": F.col("has_image") & F.col("image_category").isNotNull(),
        "is_weekend": dates.is_weekend(marts.post_day()),
        "log_length": F.log1p("message_length"),
    }
    columns = {name: value.cast("double") for name, value in features.items()} | {
        "log_views": F.log1p("views")
    }
    variables = list(columns)
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    moments = [
        (F.covar_pop(variables[i], variables[j]) * F.count("*")).alias(f"cell_{i}_{j}")
        for i, j in index_pairs
    ]
    channel_moments = (
        posts.join(
            person_detections.select(*POST_KEY, "image_category"),
            list(POST_KEY),
            "left",
        )
        .withColumns(columns)
        .groupBy("channel_name")
        .agg(F.count("*").alias("posts"), *moments)
    )
    posts_used, *sums = (
        channel_moments.agg(*map(F.sum, channel_moments.columns[1:])).fillna(0).first()
    )

    scatter = np.zeros((len(variables), len(variables)))
    for (i, j), value in zip(index_pairs, sums, strict=True):
        scatter[i, j] = scatter[j, i] = value
    coefficients = _solve(scatter[:-1, :-1], scatter[:-1, -1])
    rows = [
        (name, value, posts_used)
        for name, value in zip(features, coefficients, strict=True)
    ]
    return create_local_df(
        raw_messages.sparkSession,
        rows,
        "feature STRING, coefficient DOUBLE, posts_used BIGINT",
    )


def _solve(scatter: np.ndarray, target: np.ndarray) -> list[float | None]:
    scale = np.sqrt(np.diag(scatter))
    if (
        scale.all()
        and np.linalg.eigvalsh(scatter / np.outer(scale, scale))[0] > MIN_EIGENVALUE
    ):
        return np.linalg.solve(scatter, target).tolist()
    return [None] * len(target)
