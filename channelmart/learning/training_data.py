"""Helpers for preparing training data."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions import text

ROWS_PER_TASK = 200_000


def with_words(posts: DataFrame) -> DataFrame:
    return posts.withColumn("words", text.words(F.col("message_text")))


def word_counter(buckets: int, binary: bool = False) -> HashingTF:
    """Return a stage that hashes ``words`` into ``features``. Every word gets a bucket, whatever the vocabulary size."""
    return HashingTF(
        numFeatures=buckets, binary=binary, inputCol="words", outputCol="features"
    )


def repartition_deterministically(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition and sort by key so that random initialization and sums do not depend on the input partitioning."""
    return df.repartition(
        1 + df.count() // ROWS_PER_TASK, *key_cols
    ).sortWithinPartitions(*key_cols)
