"""Tests for blockwise LDA topic fitting, using posts with synthetic term buckets."""

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from channelmart.functions.keys import surrogate_key
from channelmart.learning import topic_discovery
from channelmart.learning.saved_models import load_model
from channelmart.learning.topic_fitting import fit_in_blocks
from channelmart.queries import inputs, learning
from channelmart.sources.datasets import read_table
from tests.builders import values


@np.vectorize
def exp_digamma(x):
    return math.exp(
        (math.lgamma(x * (1 + 1e-6)) - math.lgamma(x * (1 - 1e-6))) / (2e-6 * x)
    )


def test_blockwise_fit_matches_per_post_reference_implementation(spark):
    rng = np.random.default_rng(1)
    posts = [
        sorted((n % 3 * 12 + rng.choice(16, n % 15, replace=False)).tolist())
        for n in range(60)
    ]
    features_df = spark.createDataFrame(
        [(Vectors.sparse(50, post, [1.0] * len(post)),) for post in posts], ["features"]
    )
    lda = LDA(k=3, seed=7, **topic_discovery.LDA_SETTINGS | {"maxIter": 3})

    topics = lda.fit(features_df, {lda.maxIter: 0}).topicsMatrix().toArray()
    for iteration in (1, 2, 3):
        exp_elog_beta = exp_digamma(topics) / exp_digamma(topics.sum(axis=0))
        estimate = np.full(topics.shape, 0.02)
        for post in posts:
            gamma, mean_change = np.ones(3), 1
            while True:
                joint = exp_elog_beta[post] * exp_digamma(gamma)
                responsibilities = joint / joint.sum(axis=1, keepdims=True)
                if mean_change <= 1e-3:
                    break
                gamma, mean_change = (
                    1 + responsibilities.sum(axis=0),
                    np.abs(1 + responsibilities.sum(axis=0) - gamma).mean(),
                )
            estimate[post] += responsibilities
        topics = topics + (0.1 + iteration) ** -0.01 * (estimate - topics)
    np.testing.assert_allclose(
        fit_in_blocks(lda, features_df).topicsMatrix().toArray(), topics, rtol=2e-3
    )


def test_blockwise_fit_agrees_with_labels_and_saves_model(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(topic_discovery, "FEW_POSTS", 0)
    result_df = learning.discover_post_topics(spark, sample_dir, str(tmp_path))
    assert result_df.count() == inputs.posts(spark, sample_dir).count()
    labels_df = read_table(spark, sample_dir, "post_labels").withColumn(
        "channel_key", surrogate_key("channel_name")
    )
    label_counts = defaultdict(Counter)
    for topic_key, label in values(
        result_df.join(labels_df.dropna(), ["message_id", "channel_key"]),
        "topic_key",
        "topic",
    ):
        label_counts[topic_key][label] += 1
    assert sum(max(counts.values()) for counts in label_counts.values()) > 0.6 * sum(
        map(Counter.total, label_counts.values())
    )

    saved_model = load_model(spark, f"{tmp_path}/discovered_topics").stages[-1]
    assert (saved_model.getK(), saved_model.getSeed()) == (
        topic_discovery.TOPICS,
        topic_discovery.SEED,
    )
    assert saved_model.getMaxIter() == topic_discovery.LDA_SETTINGS["maxIter"]
