"""Discover post topics with an unsupervised model and add them to the star schema as a dimension."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions import text
from channelmart.learning.saved_models import save_model
from channelmart.learning.topic_fitting import fit_in_blocks
from channelmart.learning.training_data import with_words, word_counter
from channelmart.session import run_concurrently
from channelmart.sources.datasets import create_local_df
from channelmart.sources.scratch import temporary_table
from channelmart.sources.tables import publish

FACT_KEY = ("message_id", "channel_key")
TOPICS = 8
WORD_BUCKETS = 1 << 15
TOP_WORDS = 8
SEED = 7

# Every iteration reads all posts and almost fully replaces the previous estimate. Most buckets are empty, so their
# prior is small. A uniform document-topic prior keeps early iterations from converging on noise.
LDA_SETTINGS = {
    "maxIter": 15,
    "subsamplingRate": 1.0,
    "learningOffset": 0.1,
    "learningDecay": 0.01,
    "topicConcentration": 0.02,
    "docConcentration": [1.0],
    "optimizeDocConcentration": False,
}

# Up to this many posts, Spark's built-in optimizer takes only seconds and needs no Python workers.
FEW_POSTS = 20_000

# Words with a document frequency above this fraction carry no topic signal and are treated as stop words.
MAX_POST_SHARE = 0.25

# Topic key for posts with no informative terms.
NO_TOPIC = 0


class Topics(NamedTuple):
    """The topic dimension and the table that maps each message fact row to its ``topic_key``."""

    dimension: DataFrame
    assignments: DataFrame


def discover_topics(
    posts: DataFrame,
    location: str,
    num_topics: int = TOPICS,
    buckets: int = WORD_BUCKETS,
) -> Topics:
    """Fit an LDA topic model and save it, ``dim_topics`` and ``message_topics`` under ``location``.

    Words are hashed, so the vocabulary is not truncated, and every iteration reads every post. Each post is assigned
    its dominant topic and that topic's weight. Topics are named after the words in their highest-probability buckets.
    """
    spark = posts.sparkSession
    post_count = posts.count()
    terms = with_words(posts).select(
        *FACT_KEY, F.array_distinct(F.filter("words", text.is_term)).alias("terms")
    )
    dimension_rows = [(NO_TOPIC, "no topic", [])]
    with temporary_table(
        terms.select(F.explode("terms").alias("word")).groupBy("word").count()
    ) as doc_freqs:
        # Safe to collect: the number of stop words is at most a few times the average post's word count.
        is_stop_word = F.col("count") > MAX_POST_SHARE * post_count
        stop_words = [row.word for row in doc_freqs.filter(is_stop_word).collect()]
        if doc_freqs.filter(~is_stop_word).isEmpty():
            weight = F.lit(None).cast("double").alias("topic_weight")
            no_topic_df = posts.select(
                *FACT_KEY, F.lit(NO_TOPIC).alias("topic_key"), weight
            )
            assignments = publish(no_topic_df, f"{location}/message_topics")
        else:
            remover = StopWordsRemover(
                inputCol="terms",
                outputCol="words",
                stopWords=stop_words,
                caseSensitive=True,
            )
            hashing_tf = word_counter(buckets, binary=True)
            with temporary_table(
                hashing_tf.transform(remover.transform(terms)).drop("terms", "words")
            ) as features_df:
                estimator = LDA(k=num_topics, seed=SEED, **LDA_SETTINGS)
                lda = (
                    fit_in_blocks(estimator, features_df)
                    if post_count > FEW_POSTS
                    else estimator.fit(features_df)
                )
                assignments, _, topic_rows = run_concurrently(
                    spark,
                    lambda: publish(
                        _assign_dominant_topics(lda.transform(features_df)),
                        f"{location}/message_topics",
                    ),
                    lambda: save_model(
                        spark, PipelineModel([remover, hashing_tf, lda]), location
                    ),
                    lambda: _build_topic_rows(
                        lda, hashing_tf, doc_freqs.filter(~is_stop_word)
                    ),
                )
            dimension_rows += topic_rows
    dimension = create_local_df(
        spark,
        dimension_rows,
        "topic_key INT, topic_name STRING, top_words ARRAY<STRING>",
    )
    return Topics(publish(dimension.coalesce(1), f"{location}/dim_topics"), assignments)


def _build_topic_rows(
    lda: LDAModel, hashing_tf: HashingTF, doc_freqs: DataFrame
) -> list[tuple]:
    """Return each topic's key, name and top words. Each hash bucket is represented by its most frequent word."""
    topics = lda.describeTopics(TOP_WORDS).collect()
    hashed_df = hashing_tf.transform(doc_freqs.withColumn("words", F.array("word")))
    bucket = F.unwrap_udt("features")["indices"][0]
    candidates_df = hashed_df.filter(
        bucket.isin([index for topic in topics for index in topic.termIndices])
    )
    word_by_bucket = dict(
        candidates_df.groupBy(bucket)
        .agg(F.max(F.struct("count", "word"))["word"])
        .collect()
    )
    top_words = [
        [
            word_by_bucket[index]
            for index in topic.termIndices
            if index in word_by_bucket
        ]
        for topic in topics
    ]
    return [
        (topic.topic + 1, " ".join(words[:3]), words)
        for topic, words in zip(topics, top_words, strict=True)
    ]


def _assign_dominant_topics(scored_df: DataFrame) -> DataFrame:
    weights = F.col("weights")
    max_weight = F.nullif(F.array_max(weights), F.lit(0.0))
    return scored_df.select(
        *FACT_KEY, vector_to_array("topicDistribution").alias("weights")
    ).select(
        *FACT_KEY,
        F.coalesce(F.array_position(weights, max_weight), F.lit(NO_TOPIC))
        .cast("int")
        .alias("topic_key"),
        max_weight.alias("topic_weight"),
    )
