"""Test ML models using held-out accuracy and reference solutions."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from channelmart.functions.keys import surrogate_key
from channelmart.learning import (
    channel_clusters,
    picture_categories,
    topic_discovery,
    topics,
    view_regression,
)
from channelmart.learning.saved_models import load_model
from channelmart.queries import inputs, learning, shared_sql
from channelmart.sources.datasets import create_local_df, read_table
from tests.builders import box, make_df, message, posts, values
from tests.comparison import assert_matches_sql, connect


def held_out_accuracy(predictions, prediction_col, label_col):
    pairs = values(predictions.filter("fold = 'test'"), prediction_col, label_col)
    return sum(prediction == label for prediction, label in pairs) / len(pairs)


def read_reported_accuracy(model_path):
    (file,) = model_path.glob("accuracy/data/*/part-*")
    return json.loads(file.read_text())


def test_topic_classifier_is_accurate_and_saved_model_reproduces_predictions(
    spark, sample_dir, tmp_path
):
    result = learning.classify_post_topics(spark, sample_dir, str(tmp_path))
    accuracy = held_out_accuracy(result, "predicted_topic", "label_topic")
    assert accuracy >= 0.75
    assert read_reported_accuracy(tmp_path / "topic_classifier")[
        "accuracy"
    ] == pytest.approx(accuracy)

    text_messages = read_table(spark, sample_dir, "raw_messages").filter(
        "message_text <> ''"
    )
    rescored = topics.predict_topics(
        text_messages, load_model(spark, str(tmp_path / "topic_classifier"))
    )
    columns = ("message_id", "channel_name", "predicted_topic")
    assert values(rescored, *columns) == values(result, *columns)


@pytest.mark.parametrize(
    ("first_fold", "predicted"), [("train", "medicine"), ("test", None)]
)
def test_topic_classifier_uses_only_latest_label_of_training_posts(
    spark, tmp_path, first_fold, predicted
):
    texts = ["pills", "cream", "!!!", "", None]
    raw = make_df(
        spark,
        "raw_messages",
        [message(n, date=None, message_text=text) for n, text in enumerate(texts)],
    )
    annotations = [
        (0, "train", "advice"),
        (0, first_fold, "medicine"),
        (0, "train", None),
    ]
    annotations += [(1, "test", "cosmetics"), (3, "train", "x")]
    labels = [
        message(message_id, label_id=n, fold=fold, topic=topic)
        for n, (message_id, fold, topic) in enumerate(annotations)
    ]
    assert values(
        topics.classify_topics(
            raw, make_df(spark, "post_labels", labels), str(tmp_path)
        )
    ) == [
        (0, "alpha", predicted, "medicine", first_fold),
        (1, "alpha", predicted, "cosmetics", "test"),
        (2, "alpha", predicted, None, None),
    ]


def test_rare_word_in_large_vocabulary_determines_topic(spark):
    common_text = " ".join(f"word{n}" for n in range(12_000))
    rows = [
        (common_text, "advice"),
        (common_text, "medicine"),
        ("usual", "advice"),
        ("zzrare", "medicine"),
    ]
    model = topics.train_topic_model(
        create_local_df(spark, rows, "message_text STRING, label_topic STRING")
    )
    unlabeled = create_local_df(spark, [("usual",), ("zzrare",)], "message_text STRING")
    assert values(topics.predict_topics(unlabeled, model)) == rows[2:]


def test_image_classifier_is_accurate_and_ignores_test_labels(
    spark, sample_dir, tmp_path
):
    result = learning.learn_image_categories(spark, sample_dir, str(tmp_path))
    accuracy = held_out_accuracy(result, "predicted_category", "label_category")
    report = read_reported_accuracy(tmp_path / "picture_classifier")
    assert (
        accuracy >= 0.65
        and report["accuracy"] == pytest.approx(accuracy)
        and 0 < report["rule_accuracy"] < 1
    )

    boxes = read_table(spark, sample_dir, "image_boxes")
    expected = values(result, "file_path", "predicted_category")
    rescored = picture_categories.predict_categories(
        boxes, load_model(spark, str(tmp_path / "picture_classifier"))
    )
    assert values(rescored, "file_path", "predicted_category") == expected

    labels = read_table(spark, sample_dir, "image_labels")
    corrupted = labels.withColumn(
        "category",
        F.when(F.col("fold") == "train", F.col("category")).otherwise("spoiled"),
    )
    retrained = picture_categories.classify_images(
        boxes.repartition(5), corrupted, str(tmp_path / "again")
    )
    assert values(retrained, "file_path", "predicted_category") == expected


@pytest.mark.parametrize(
    ("fold", "predicted"), [("train", "lifestyle"), ("test", None)]
)
def test_image_classifier_keeps_images_with_missing_or_invalid_boxes(
    spark, tmp_path, fold, predicted
):
    box_lists = [[box(0, 0.9)], None, [], [None, box(None, float("nan"), None)]]
    boxes = make_df(
        spark,
        "image_boxes",
        [
            {"file_path": str(n), "boxes": box_list}
            for n, box_list in enumerate(box_lists)
        ],
    )
    labels = make_df(
        spark,
        "image_labels",
        [{"file_path": "0", "fold": fold, "category": "lifestyle"}],
    )
    result = picture_categories.classify_images(boxes, labels, str(tmp_path))
    assert values(result, "predicted_category") == [predicted] * 4


def test_clusters_are_compact_and_independent_of_partitioning(spark, sample_dir):
    result = learning.cluster_channels(spark, sample_dir)
    features_sql = f"""WITH {shared_sql.POSTS}
        SELECT channel_name, avg(has_image::INT) AS image_share, avg((isodow(day) > 5)::INT) AS weekend_share,
            avg(message_length) AS avg_length, avg(ln(1.0::DOUBLE + greatest(views, 0))) AS avg_log_views
        FROM posts GROUP BY channel_name HAVING count(*) >= 10"""
    assert_matches_sql(result.drop("cluster_no"), features_sql, sample_dir)

    data = np.array([row[1:] for row in values(result)])
    points = (data[:, :4] - data[:, :4].mean(axis=0)) / data[:, :4].std(axis=0)
    clusters = data[:, 4].astype(int)
    centroids = np.array(
        [points[clusters == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    distances = ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert distances[range(len(points)), clusters].sum() <= 0.6 * (points**2).sum()
    assert values(
        channel_clusters.cluster_channels(
            inputs.posts(spark, sample_dir).repartition(5)
        )
    ) == values(result)


@pytest.mark.parametrize("channels", ["", "a", "ab"])
def test_few_or_identical_channels_form_one_cluster(spark, channels):
    rows = [message(n, channel) for channel in channels for n in range(10)] + [
        message(1, "too small")
    ]
    assert values(
        channel_clusters.cluster_channels(posts(spark, rows)), "cluster_no"
    ) == [0] * len(channels)


def test_regression_matches_least_squares_with_channel_fixed_effects(spark, data_dir):
    observations_sql = f"""WITH known AS (FROM raw_messages WHERE views >= 0), {shared_sql.build_posts_cte("known")}
        SELECT dense_rank() OVER (ORDER BY channel_name) - 1, ln(1.0::DOUBLE + views), has_image,
            coalesce(has_image AND image_category IN ('promotional', 'lifestyle'), false), isodow(day) > 5,
            ln(1 + message_length)
        FROM posts LEFT JOIN raw_detections USING (message_id, channel_name)"""
    data = np.array(connect(data_dir).sql(observations_sql).fetchall(), dtype=float)
    channels = data[:, 0].astype(int)
    solution = np.linalg.lstsq(
        np.hstack([data[:, 2:], np.eye(channels.max() + 1)[channels]]), data[:, 1]
    )[0]
    features = ["has_image", "has_person", "is_weekend", "log_length"]
    expected = [
        (name, pytest.approx(value), len(data))
        for name, value in zip(features, solution[:4], strict=True)
    ]
    assert values(learning.engagement_drivers(spark, data_dir)) == expected


@pytest.mark.parametrize("size", [0, 12])
def test_coefficients_are_null_when_features_are_collinear(spark, size):
    rows = [
        message(
            n,
            date=f"2025-06-{n + 1:02}",
            views=n * n,
            message_text="x" * n,
            image_path="a.jpg" if n % 3 else None,
        )
        for n in range(size)
    ]
    detections = [message(n) | {"image_category": "lifestyle"} for n in range(size)]
    fit = view_regression.fit_log_views(
        make_df(spark, "raw_messages", rows),
        make_df(spark, "raw_detections", detections),
    )
    assert values(fit, "coefficient", "posts_used") == [(None, size)] * 4


def test_discovered_topics_align_with_unseen_labels(spark, sample_dir):
    result = learning.discover_post_topics(spark, sample_dir)
    assert result.count() == inputs.posts(spark, sample_dir).count()
    labels = read_table(spark, sample_dir, "post_labels").withColumn(
        "channel_key", surrogate_key("channel_name")
    )
    label_counts = defaultdict(Counter)
    for topic_key, label in values(
        result.join(labels.dropna(), ["message_id", "channel_key"]),
        "topic_key",
        "topic",
    ):
        label_counts[topic_key][label] += 1
    majority_count = sum(max(counts.values()) for counts in label_counts.values())
    assert (
        majority_count / sum(counts.total() for counts in label_counts.values()) > 0.6
    )


def test_posts_without_shared_words_have_no_topic(spark, tmp_path):
    result = topic_discovery.discover_topics(
        posts(spark, [message(1, message_text="alone")]), str(tmp_path)
    )
    assert (
        values(result.assignments, "topic_key")
        == values(result.dimension, "topic_key")
        == [topic_discovery.NO_TOPIC]
    )


def test_image_classifier_learns_product_class_missed_by_rules(spark, tmp_path):
    annotations = [(40, "product_display"), (2, "other")] * 6
    boxes = [
        {"file_path": str(n), "boxes": [box(class_id, 0.9)]}
        for n, (class_id, _) in enumerate(annotations)
    ]
    labels = [
        {
            "file_path": str(n),
            "fold": "test" if n < 2 else "train",
            "category": category,
        }
        for n, (_, category) in enumerate(annotations)
    ]
    tables = make_df(spark, "image_boxes", boxes), make_df(
        spark, "image_labels", labels
    )
    picture_categories.classify_images(*tables, str(tmp_path))
    assert read_reported_accuracy(tmp_path) == {
        "test_rows": 2,
        "accuracy": 1.0,
        "rule_accuracy": 0.5,
    }


def test_image_classifier_trains_in_session_with_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    boxes = [{"file_path": str(n), "boxes": [box(n, 0.9)]} for n in (2, 40)]
    labels = [
        {"file_path": str(n), "fold": "train", "category": f"kind {n}"} for n in (2, 40)
    ]
    tables = make_df(spark, "image_boxes", boxes), make_df(
        spark, "image_labels", labels
    )
    result = picture_categories.classify_images(*tables, str(tmp_path))
    assert values(result, "file_path", "predicted_category") == [
        ("2", "kind 2"),
        ("40", "kind 40"),
    ]
