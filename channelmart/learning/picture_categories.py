"""Classify images from their detection boxes with a trained model, as an alternative to the fixed rule."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions import boxes
from channelmart.functions.boxes import DEFAULT_RULE
from channelmart.learning.saved_models import load_model, save_accuracy, save_model
from channelmart.learning.training_data import (
    repartition_deterministically,
    word_counter,
)
from channelmart.session import run_concurrently
from channelmart.sources.scratch import temporary_table

CONFIDENCE_LEVELS = [0.0, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5]
FEATURE_BUCKETS = 1 << 14
REGULARISATION = 0.001
MAX_ITERATIONS = 40


def classify_images(
    detections: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train a classifier on the train fold and predict a category for every image.

    The model is saved under ``model_path``, along with the test-fold accuracy of both the model and the rule.
    If there are no training images, no model is trained and every prediction is null.
    """
    images = _add_detection_features(detections.select("file_path", "boxes"))
    labels_df = labels.dropna(subset="category").select(
        "file_path", F.col("category").alias("label_category"), "fold"
    )
    rule_category = DEFAULT_RULE.category(
        boxes.filter_boxes_by_confidence(F.col("boxes"))
    ).alias("rule_category")
    with temporary_table(
        images.select("file_path", "words", rule_category).join(labels_df, "file_path")
    ) as labelled:
        model = _train(labelled.filter(F.col("fold") == "train"))
        if model is not None:
            save_model(detections.sparkSession, model, model_path)
            # A freshly fitted model's training summary references the session, which is not serializable once it
            # has observed metrics. Reloading the model drops the summary.
            model = load_model(detections.sparkSession, model_path)
        predictions = {
            "accuracy": F.col("predicted_category"),
            "rule_accuracy": F.col("rule_category"),
        }
        save_accuracy(
            model_path, _predict(labelled, model), "label_category", **predictions
        )
    return (
        _predict(images, model)
        .drop("boxes", "words")
        .join(labels_df, "file_path", "left")
    )


def predict_categories(images: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a saved model's ``predicted_category`` to rows with ``boxes``."""
    return _predict(_add_detection_features(images), model).drop("words")


def _train(train_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, first aggregating images with identical features and label into one weighted row."""
    if train_df.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="label_category", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model, weighted_df = run_concurrently(
        train_df.sparkSession,
        lambda: indexer.fit(train_df),
        lambda: repartition_deterministically(
            train_df.groupBy("words", "label_category").count(),
            "words",
            "label_category",
        ),
    )
    hashing_tf = word_counter(FEATURE_BUCKETS)
    lr_model = LogisticRegression(
        weightCol="count",
        regParam=REGULARISATION,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(hashing_tf.transform(indexer_model.transform(weighted_df)))
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=indexer_model.labels,
    )
    return PipelineModel([hashing_tf, lr_model, label_decoder])


def _predict(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    if model is None:
        return features_df.withColumn("predicted_category", F.lit(None).cast("string"))
    return model.transform(features_df).select(
        *features_df.columns, "predicted_category"
    )


def _add_detection_features(images: DataFrame) -> DataFrame:
    """Add ``words``: tokens for confident classes and for the thresholds the top person and product scores exceed.

    One token per class lets the model learn where annotators disagree with the rule about what counts as a product.
    """
    top_scores = DEFAULT_RULE.best_confidences(
        boxes.filter_boxes_by_confidence(F.col("boxes"), 0.0)
    )
    levels = [
        F.when(F.col(kind) > level, f"{kind} above {level}")
        for kind in top_scores
        for level in CONFIDENCE_LEVELS
    ]
    classes = boxes.filter_boxes_by_confidence(F.col("boxes"))["class_id"].cast(
        "array<string>"
    )
    tokens = F.sort_array(F.array_compact(F.array_union(classes, F.array(*levels))))
    return images.withColumns(top_scores).withColumn("words", tokens).drop(*top_scores)
