"""Fit an LDA topic model to a large number of short posts.

Spark's optimizer runs a separate inference loop per post, and for a dozen words the loop overhead far exceeds the
arithmetic. This module runs the same variational update as one job per iteration: tasks vectorize inference over
thousands of posts at a time, and Spark sums the expected word-topic counts.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import LDA, LDAModel, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# As in Spark, a post has converged once the mean absolute change in its topic weights is at most this value.
CONVERGENCE_TOLERANCE = 1e-3
# Shape of the gamma distribution Spark uses to initialize a post's topic weights during inference.
GAMMA_SHAPE = 100.0
WORDS_PER_BLOCK = 1 << 16


def fit_in_blocks(lda: LDA, features_df: DataFrame) -> LDAModel:
    """Fit ``lda`` with fixed priors to binary word ``features``. Every iteration processes each post once."""
    spark = features_df.sparkSession
    # With zero iterations, Spark returns its random initialization, which depends only on the seed and bucket count.
    initial_model = lda.fit(features_df.limit(1), {lda.maxIter: 0})
    topics = initial_model.topicsMatrix().toArray()
    priors = (
        initial_model.estimatedDocConcentration().toArray().astype(np.float32)[:, None]
    )
    posts = features_df.select(
        F.unwrap_udt("features")["indices"].alias("buckets")
    ).filter(F.size("buckets") > 0)
    names = [f"topic_{i}" for i in range(lda.getK())]
    schema = ", ".join(["bucket BIGINT", *(f"{name} DOUBLE" for name in names)])
    for iteration in range(1, lda.getMaxIter() + 1):
        word_probs = _exp_digamma(topics) / _exp_digamma(topics.sum(axis=0))
        # Only the ratios between a word's topic probabilities matter, and those fit in single precision.
        probs_bc = spark.sparkContext.broadcast(
            (word_probs.T / word_probs.max(axis=1)).astype(np.float32, order="C")
        )
        counts_df = posts.mapInArrow(
            partial(_expected_topic_counts, probs_bc, priors, names), schema
        )
        buckets, *topic_counts = (
            counts_df.groupBy("bucket").sum(*names).toArrow().columns
        )
        probs_bc.destroy()
        estimate = np.full(topics.shape, lda.getTopicConcentration())
        estimate[buckets.to_numpy()] += np.column_stack(topic_counts)
        learning_rate = (lda.getLearningOffset() + iteration) ** -lda.getLearningDecay()
        topics = (1 - learning_rate) * topics + learning_rate * estimate
    return _with_topics_matrix(
        spark, initial_model.copy({initial_model.maxIter: lda.getMaxIter()}), topics
    )


def _expected_topic_counts(
    probs_bc: Broadcast,
    priors: np.ndarray,
    names: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the expected count per topic for each hash bucket that occurs in the partition."""
    # Posts are padded with an extra bucket that has zero probability in every topic.
    padded_probs = np.pad(probs_bc.value, ((0, 0), (0, 1)))
    counts = np.zeros(padded_probs.shape)
    pad_bucket = padded_probs.shape[1] - 1
    for batch in batches:
        for block in _batch_by_length(batch["buckets"], pad_bucket):
            responsibilities = _topic_responsibilities(
                padded_probs.take(block, axis=1), priors
            )
            for topic_counts, responsibility in zip(
                counts, responsibilities, strict=True
            ):
                topic_counts += np.bincount(
                    block.ravel(), responsibility.ravel(), len(topic_counts)
                )
    nonzero_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [nonzero_buckets, *counts[:, nonzero_buckets]], ["bucket", *names]
    )


def _batch_by_length(posts: pa.ListArray, pad_bucket: int) -> Iterator[np.ndarray]:
    """Group posts of similar length into padded matrices of bucket indices, with one column per post."""
    buckets = np.append(posts.values.to_numpy(), pad_bucket)
    offsets = posts.offsets.to_numpy()
    lengths = np.diff(offsets)
    length_bins = np.ceil(1.5 * np.log2(np.maximum(lengths, 4)))
    for length_bin in np.unique(length_bins):
        post_indices = np.flatnonzero(length_bins == length_bin)
        positions = np.arange(lengths[post_indices].max())[:, None]
        for chunk in np.array_split(
            post_indices, 1 + len(post_indices) * len(positions) // WORDS_PER_BLOCK
        ):
            yield buckets[
                np.where(positions < lengths[chunk], offsets[chunk] + positions, -1)
            ]


def _topic_responsibilities(word_probs: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Return topic responsibilities with the same (topic, word, post) shape as the likelihoods in ``word_probs``."""
    eps = np.finfo(np.float32).tiny
    weights = np.ones((len(word_probs), word_probs.shape[2]), np.float32)
    indices = np.arange(weights.shape[1])
    is_active = np.ones(weights.shape[1], bool)
    while is_active.any():
        indices = indices[is_active]
        probs = word_probs.take(indices, axis=2)
        gamma = weights.take(indices, axis=1)
        is_active = is_active[is_active]
        # Dropping converged posts requires a copy, so defer it until half of them have converged.
        while 2 * np.count_nonzero(is_active) > len(indices):
            theta = _exp_digamma(gamma)
            updated = priors + theta * np.einsum(
                "twp,wp->tp", probs, 1 / (np.einsum("twp,tp->wp", probs, theta) + eps)
            )
            delta = (updated - gamma) * is_active
            gamma = gamma + delta
            is_active = np.abs(delta).sum(axis=0) > CONVERGENCE_TOLERANCE * len(delta)
        weights[:, indices] = gamma
    joint = word_probs * _exp_digamma(weights)[:, None]
    return joint / (joint.sum(axis=0) + eps)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to five digits using the asymptotic series at ``x + 3`` and backward recurrence."""
    z = x + 2.5
    return (z + (1 / 24 - 37 / 5760 / (z * z)) / z) * np.exp(
        -1 / x - 1 / (x + 1) - 1 / (x + 2)
    )


def _with_topics_matrix(
    spark: SparkSession, model: LDAModel, topics: np.ndarray
) -> LDAModel:
    """Copy the model with a new ``topicsMatrix``. Uses the JVM API because PySpark has no constructor for this."""
    package = spark._jvm.org.apache.spark
    matrix = Matrices.dense(*topics.shape, topics.ravel("F"))
    priors = (
        Vectors.fromML(model.estimatedDocConcentration()),
        model.getTopicConcentration(),
    )
    mllib_lda = callJavaFunc(
        spark.sparkContext,
        package.mllib.clustering.LocalLDAModel,
        matrix,
        *priors,
        GAMMA_SHAPE,
    )
    fitted = LocalLDAModel(
        package.ml.clustering.LocalLDAModel(
            model.uid, len(topics), mllib_lda, spark._jsparkSession
        )
    )
    return fitted.copy(
        {
            fitted.getParam(param.name): value
            for param, value in model.extractParamMap().items()
        }
    )
