"""Classify posts by topic with a model trained on manual labels."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.learning.saved_models import save_classifier
from channelmart.learning.training_data import with_words, word_counter
from channelmart.operators.skew import latest_per_key
from channelmart.schemas import POST_KEY
from channelmart.sources.scratch import temporary_table

WORD_BUCKETS = 1 << 16
# Most buckets are empty, so standard add-one smoothing would dominate the observed counts.
SMOOTHING = 0.3


def classify_topics(
    raw_messages: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train a classifier on the train fold and predict a topic for every post with text.

    Each post uses its latest label with a non-null topic. The model and its test-fold accuracy are saved under
    ``model_path``. If there are no training posts, no model is trained and every prediction is null.
    """
    posts = raw_messages.filter(F.col("message_text") != "").select(
        *POST_KEY, "message_text"
    )
    latest_labels = latest_per_key(
        labels.dropna(subset="topic"), POST_KEY, ["label_id"]
    )
    latest_labels = latest_labels.select(
        *POST_KEY, F.col("topic").alias("label_topic"), "fold"
    )
    with temporary_table(posts.join(latest_labels, list(POST_KEY))) as labelled:
        model = train_topic_model(labelled.filter(F.col("fold") == "train"))
        scored_df = predict_topics(labelled, model)
        save_classifier(
            model,
            model_path,
            scored_df,
            "label_topic",
            accuracy=F.col("predicted_topic"),
        )
    return (
        predict_topics(posts, model)
        .drop("message_text")
        .join(latest_labels, list(POST_KEY), "left")
    )


def train_topic_model(
    train_df: DataFrame, buckets: int = WORD_BUCKETS
) -> PipelineModel | None:
    """Fit complement naive Bayes to predict ``label_topic`` from ``message_text``. Return None for empty input.

    Training only aggregates counts, so it is deterministic.
    """
    if train_df.isEmpty():
        return None
    words_df = with_words(train_df)
    indexer = StringIndexer(
        inputCol="label_topic", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_df)
    hashing_tf = word_counter(buckets)
    nb_model = NaiveBayes(smoothing=SMOOTHING, modelType="complement").fit(
        hashing_tf.transform(indexer_model.transform(words_df))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_topic", labels=indexer_model.labels
    )
    return PipelineModel(
        [
            hashing_tf,
            nb_model.setRawPredictionCol("").setProbabilityCol(""),
            label_decoder,
        ]
    )


def predict_topics(posts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_topic`` to rows with a ``message_text``."""
    if model is None:
        return posts.withColumn("predicted_topic", F.lit(None).cast("string"))
    return model.transform(with_words(posts)).select(*posts.columns, "predicted_topic")
