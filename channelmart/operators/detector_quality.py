"""Evaluation metrics for the object detector and the category rule, from stored detections and ground-truth labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.functions import boxes
from channelmart.functions.boxes import (
    CATEGORIES,
    DEFAULT_RULE,
    MIN_CONFIDENCE,
    CategoryRule,
)
from channelmart.sources.datasets import create_local_df

THRESHOLD_PERCENTS = (10, 25, 40, 55, 70, 85)
MIN_OVERLAP = 0.5


def threshold_sweep(
    detections: DataFrame,
    percents: Sequence[int] = THRESHOLD_PERCENTS,
    rule: CategoryRule = DEFAULT_RULE,
) -> DataFrame:
    """Count images, boxes and category changes (relative to the default threshold) per threshold and category."""
    percents = sorted(set(percents))
    valid = detections.select(
        boxes.filter_boxes_by_confidence(F.col("boxes"), 0.0).alias("boxes")
    )
    scores = valid.withColumns(
        {
            "confidences": F.col("boxes.confidence"),
            **rule.best_confidences(F.col("boxes")),
        }
    )

    def category_at_threshold(threshold: Column | float) -> Column:
        return boxes.category_name(
            F.col("person") > threshold, F.col("product") > threshold
        )

    threshold = F.col("threshold_pct") / 100
    outcomes = scores.withColumn("threshold_pct", F.explode(F.lit(percents))).select(
        "threshold_pct",
        category_at_threshold(threshold).alias("image_category"),
        F.lit(1).alias("images"),
        F.size(
            F.filter("confidences", lambda confidence: confidence > threshold)
        ).alias("kept_boxes"),
        (category_at_threshold(threshold) != category_at_threshold(MIN_CONFIDENCE))
        .cast("int")
        .alias("changed_images"),
    )
    empty_groups = [
        (percent, category, 0, 0, 0) for percent in percents for category in CATEGORIES
    ]
    return (
        outcomes.union(
            create_local_df(detections.sparkSession, empty_groups, outcomes.schema)
        )
        .groupBy("threshold_pct", "image_category")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("images", "kept_boxes", "changed_images")
            ]
        )
    )


def box_accuracy(
    detections: DataFrame, labels: DataFrame, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Compute precision and recall per class over the images that have ground-truth boxes."""
    joined = detections.select("file_path", "boxes").join(
        labels.select("file_path", "drawn_boxes"), "file_path"
    )
    return with_precision_and_recall(count_matches(joined, min_overlap=min_overlap))


def count_matches(
    images: DataFrame, *group_cols: str, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Count the ``predicted``, ``drawn`` (ground-truth) and ``matched`` boxes per class in annotated images."""
    confident_boxes = boxes.filter_boxes_by_confidence(
        F.col("boxes"), with_corners=True
    )
    annotated = images.dropna(subset="drawn_boxes").select(
        *group_cols,
        F.filter(confident_boxes, boxes.is_well_formed).alias("predicted"),
        F.filter("drawn_boxes", boxes.is_well_formed).alias("drawn"),
    )
    predicted = F.col("predicted")
    truth = F.col("drawn")
    classes = {
        "predicted": predicted["class_id"],
        "drawn": truth["class_id"],
        "matched": F.transform(
            _match_boxes(predicted, truth, min_overlap),
            lambda index: truth[index]["class_id"],
        ),
    }
    classes_by_role = F.map_from_arrays(
        F.lit(list(classes)), F.array(*classes.values())
    )
    return (
        annotated.select(
            *group_cols, F.explode(classes_by_role).alias("role", "classes")
        )
        .select(*group_cols, "role", F.explode("classes").alias("class_id"))
        .groupBy(*group_cols, "class_id")
        .agg(*[F.count_if(F.col("role") == role).alias(role) for role in classes])
    )


def with_precision_and_recall(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "box_precision": F.try_divide("matched", "predicted"),
            "box_recall": F.try_divide("matched", "drawn"),
        }
    )


def rule_confusion(
    detections: DataFrame, labels: DataFrame, rule: CategoryRule = DEFAULT_RULE
) -> DataFrame:
    """Build the confusion matrix of ground-truth categories against the rule's predicted categories."""
    category = rule.category(boxes.filter_boxes_by_confidence(F.col("boxes")))
    predicted = detections.select("file_path", category.alias("rule_category"))
    truth = labels.select(
        "file_path", F.col("category").alias("label_category")
    ).dropna()
    cells = truth.join(predicted, "file_path").groupBy(
        "label_category", "rule_category"
    )
    share = F.col("images") / F.sum("images").over(Window.partitionBy("label_category"))
    return cells.agg(F.count("*").alias("images")).withColumn("label_share", share)


def _match_boxes(predicted: Column, truth: Column, min_overlap: float) -> Column:
    """Return the indices of the ground-truth boxes that are matched to a prediction.

    Matching is greedy: by descending confidence, each prediction takes the unmatched same-class box with the best IoU.
    """

    def with_sort_key(box: Column, index: Column) -> Column:
        return F.struct(
            (-box["confidence"]).alias("doubt"),
            index.alias("position"),
            box.alias("box"),
        )

    def match_prediction(matched: Column, prediction: Column) -> Column:
        def score_candidate(truth_box: Column, index: Column) -> Column:
            is_eligible = (
                truth_box["class_id"] == prediction["box"]["class_id"]
            ) & ~F.array_contains(matched, index)
            iou = boxes.intersection_over_union(
                prediction["box"]["bbox"], truth_box["bbox"]
            )
            sort_key = F.struct((-iou).alias("distance"), index.alias("position"))
            return F.when(is_eligible & (iou >= min_overlap), sort_key)

        best_index = F.array_min(F.transform(truth, score_candidate))["position"]
        return F.concat(matched, F.array_compact(F.array(best_index)))

    return F.aggregate(
        F.sort_array(F.transform(predicted, with_sort_key)),
        F.array().cast("array<int>"),
        match_prediction,
    )
