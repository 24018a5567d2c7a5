"""Fine-tune the colour model on new classes using manually annotated images.

The base model still detects its own classes. The rest of each image is segmented into regions, which a naive Bayes
classifier assigns to a class or to the background. It learns each class's distribution over a grid of colours, so a
class can cover several packaging variants and shades. Training is a single pass of exact sums, so it produces the same
model on any cluster.

A tuned model is a small table: the base model's ``class_id``, ``class_name`` and ``rgb``, and the classifier's
``log_prior`` and ``log_likelihoods``. The background row has a null ``class_id``.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions import bitmaps, boxes
from channelmart.operators.detector_quality import MIN_OVERLAP
from channelmart.sources.datasets import create_local_df
from channelmart.sources.scratch import temporary_table
from channelmart.sources.tables import Table
from channelmart.vision.colour_model import ColourDetector
from channelmart.vision.decoding import decode_bitmap
from channelmart.vision.inference import (
    Box,
    Model,
    collect_classes,
    compute_fingerprint,
)
from channelmart.vision.regions import (
    NUM_FEATURES,
    SPANS_FEATURE_INDEX,
    Regions,
    find_unknown_regions,
)

SMOOTHING = 0.01
REGIONS_PER_BATCH = 2000

_TUNED_CLASSES_SCHEMA = "class_id BIGINT, class_name STRING, rgb INT, log_prior DOUBLE, log_likelihoods ARRAY<DOUBLE>"


def tuned_classes_table(spark: SparkSession, location: str) -> Table:
    """Return the table where the tuning job stores its model."""
    return Table(spark, f"{location}/classes", _TUNED_CLASSES_SCHEMA)


def tune_classes(examples_df: DataFrame, base_classes_df: DataFrame) -> DataFrame:
    """Train on the images' ``content`` and ``drawn_boxes`` and return the tuned model's table.

    Unreadable images, unannotated images and malformed boxes are skipped. Each new class takes the most frequent name
    among its boxes, with ties broken by the name that sorts first.
    """
    is_readable = F.length("content") >= bitmaps.expected_size_bytes(
        bitmaps.bitmap_header(F.col("content"))
    )
    annotated_df = examples_df.filter(is_readable & F.isnotnull("drawn_boxes"))
    training_df = annotated_df.select(
        "content", F.filter("drawn_boxes", boxes.is_well_formed).alias("drawn")
    )
    name_counts_df = (
        training_df.select(F.inline("drawn")).groupBy("class_id", "class_name").count()
    )
    most_frequent_name = F.min(
        F.struct(F.isnull("class_name"), -F.col("count"), "class_name")
    )["class_name"]
    annotated_classes = collect_classes(
        name_counts_df.groupBy("class_id").agg(most_frequent_name)
    )
    base_classes = collect_classes(
        base_classes_df.select("class_id", "class_name", "rgb")
    )

    class_info = {
        class_id: (name or f"class {class_id}", None)
        for class_id, name in annotated_classes
    }
    class_info |= {class_id: (name, rgb) for class_id, name, rgb in base_classes} | {
        None: ("background", None)
    }
    params = _fit_classifier(
        training_df,
        sorted(dict(annotated_classes)),
        np.sort([rgb for *_, rgb in base_classes]),
    )
    rows = [
        (class_id, *info, *params.get(class_id, (None, None)))
        for class_id, info in class_info.items()
    ]
    return create_local_df(examples_df.sparkSession, rows, _TUNED_CLASSES_SCHEMA)


def build_tuned_model(tuned_classes_df: DataFrame) -> Model:
    """Build a model from the output of ``tune_classes``. New classes are treated as products."""
    classes = collect_classes(tuned_classes_df.orderBy("class_id"))
    new_class_ids = [
        class_id
        for class_id, _, rgb, *_ in classes
        if class_id is not None and rgb is None
    ]
    rule = replace(
        boxes.DEFAULT_RULE,
        product_classes=(*boxes.DEFAULT_RULE.product_classes, *new_class_ids),
    )
    return Model(
        partial(TunedDetector, classes),
        fingerprint=compute_fingerprint("tuned", classes),
        rule=rule,
    )


class TunedDetector:
    """Detector that yields the base model's boxes plus every other region not classified as background."""

    def __init__(self, classes: Sequence[tuple]):
        base_classes = [row[:3] for row in classes if row[2] is not None]
        self._base = ColourDetector(base_classes)
        self._known_colours = np.sort([rgb for *_, rgb in base_classes])
        self._learned = [row for row in classes if row[3] is not None]
        self._priors, self._likelihoods = (
            np.array([row[column] for row in self._learned]) for column in (3, 4)
        )

    def __call__(self, pixels: np.ndarray, min_confidence: float) -> Iterator[Box]:
        yield from self._base(pixels, min_confidence)
        if not self._learned:
            return
        regions = find_unknown_regions(pixels, self._known_colours)
        for bbox, feature_indices, weights in zip(
            regions.bboxes.tolist(), *regions.features(), strict=True
        ):
            scores = self._priors + (
                self._likelihoods.take(feature_indices, axis=1) * weights
            ).sum(axis=1)
            class_id, class_name, *_ = self._learned[best_index := scores.argmax()]
            if class_id is not None:
                yield Box(
                    class_id,
                    class_name,
                    float(1 / np.exp(scores - scores[best_index]).sum()),
                    bbox,
                )


def _fit_classifier(
    training_df: DataFrame, class_ids: list[int], known_colours: np.ndarray
) -> dict[int | None, tuple]:
    """Fit the classifier and return the log prior and log likelihoods of each class that has examples.

    Each region is labelled with the class of the box with the highest IoU, or as background below ``MIN_OVERLAP``.
    """

    def score_overlap(annotation: Column) -> Column:
        iou = boxes.intersection_over_union(annotation["bbox"], F.col("bbox"))
        return F.struct(iou.alias("share"), annotation["class_id"].alias("class_id"))

    best_match = F.array_max(F.transform("drawn", score_overlap))
    class_index = F.array_position(
        F.lit(class_ids).cast("array<int>"), best_match["class_id"]
    )
    label = (
        F.when(best_match["share"] >= MIN_OVERLAP, class_index)
        .otherwise(0)
        .alias("label")
    )
    region_schema = "bbox ARRAY<DOUBLE>, feature ARRAY<INT>, weight ARRAY<DOUBLE>"
    schema = (
        f"drawn {training_df.schema['drawn'].dataType.simpleString()}, {region_schema}"
    )
    regions_df = training_df.mapInArrow(
        partial(_extract_region_features, known_colours), schema
    ).select(label, "feature", "weight")
    weights_df = regions_df.select("label", F.inline(F.arrays_zip("feature", "weight")))
    with temporary_table(
        weights_df.groupBy("label", "feature").agg(F.sum("weight").alias("weight"))
    ) as sums_df:
        if not (
            labels := sorted(
                label for (label,) in sums_df.select("label").distinct().collect()
            )
        ):
            return {}
        model = NaiveBayes(smoothing=SMOOTHING, weightCol="regions").fit(
            _to_weighted_examples(sums_df)
        )
    params = zip(
        model.pi.toArray().tolist(), model.theta.toArray().tolist(), strict=True
    )
    return dict(
        zip(([None, *class_ids][label] for label in labels), params, strict=True)
    )


def _to_weighted_examples(sums_df: DataFrame) -> DataFrame:
    """Build two rows per label: the feature sums with weight 1, and a zero vector weighted by the remaining regions.

    Naive Bayes depends only on each label's feature sums and region count, so this is equivalent to one row per region.
    """
    per_label_df = sums_df.groupBy("label").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "weight"))).alias("sums"),
        F.sum(F.when(F.col("feature") >= SPANS_FEATURE_INDEX, F.col("weight"))).alias(
            "flags"
        ),
    )
    examples_df = per_label_df.select(
        "*",
        F.posexplode(F.array(F.lit(1.0), F.col("flags") - 1)).alias("row", "regions"),
    )

    def get_weight(feature: Column) -> Column:
        return F.coalesce(F.when(F.col("row") == 0, F.col("sums")[feature]), F.lit(0.0))

    features = array_to_vector(
        F.transform(F.sequence(F.lit(0), F.lit(NUM_FEATURES - 1)), get_weight)
    )
    return examples_df.select("label", "regions", features.alias("features"))


def _extract_region_features(
    known_colours: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, buffered_regions = [], []
        for row_index, content in enumerate(batch["content"]):
            buffered_regions.append(
                find_unknown_regions(decode_bitmap(content.as_py()), known_colours)
            )
            row_indices += [row_index] * len(buffered_regions[-1].spans)
            if row_indices and (
                len(row_indices) >= REGIONS_PER_BATCH or row_index == len(batch) - 1
            ):
                regions = Regions(
                    *map(np.concatenate, zip(*buffered_regions, strict=True))
                )
                columns = batch["drawn"].take(row_indices), *map(
                    _to_list_array, (regions.bboxes, *regions.features())
                )
                yield pa.record_batch(
                    list(columns), ["drawn", "bbox", "feature", "weight"]
                )
                row_indices, buffered_regions = [], []


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )
