"""Run object detection on the image store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.boxes import MIN_CONFIDENCE, CategoryRule
from channelmart.operators import detector_quality, pictures
from channelmart.operators.skew import SkewAwareLookup
from channelmart.plans.registry import PictureRegistry
from channelmart.session import run_concurrently
from channelmart.sources.detections_csv import read_csv, write_csv, write_detections
from channelmart.sources.files import read_images
from channelmart.sources.scratch import temporary_table
from channelmart.sources.tables import publish, publish_json
from channelmart.vision import tuning
from channelmart.vision.colour_model import build_colour_model
from channelmart.vision.inference import DETECTOR_ERROR, UNREADABLE, Model, detect


def detect_to_csv(
    spark: SparkSession,
    picture_root: str,
    model: Model,
    output_path: str,
    min_confidence: float = MIN_CONFIDENCE,
    rule: CategoryRule | None = None,
    registry: PictureRegistry | None = None,
) -> dict[str, int]:
    """Run the model on every image under ``picture_root`` and overwrite the CSV in the ``output_path`` directory.

    Images whose path has no post key are skipped. Images that are unreadable or cause a detector error keep a row with
    no detections. All three cases are counted in the result and listed in ``output_path + "_problems"``.
    With a ``registry``, inference runs only on images that are unregistered or previously caused a detector error.
    ``rule`` defaults to the model's category rule.
    """
    if registry:
        analysis = registry.analyse(
            picture_root, model, min_confidence, retry_errors=True
        )
        detections = analysis.per_file()
        registry_counts = analysis.counts
    else:
        images = read_images(spark, picture_root).select("file_path", "content")
        detections = detect(images, model, min_confidence)
        registry_counts = {}
    has_key = F.col("message_id").isNotNull()
    has_error = F.col("problem").isNotNull()
    with temporary_table(
        pictures.csv_rows(detections, min_confidence, rule or model.rule)
    ) as results:
        errors = results.select(
            "file_path",
            F.when(has_key, F.col("problem")).otherwise("no_key").alias("problem"),
        )
        counts_df = results.agg(
            F.count_if(has_key).alias("pictures"),
            F.count_if(~has_key).alias("skipped"),
            F.count_if(has_key & F.col("problem").startswith(UNREADABLE)).alias(
                "unreadable"
            ),
            F.count_if(has_key & F.col("problem").startswith(DETECTOR_ERROR)).alias(
                "detector_errors"
            ),
        )
        counts, _, _ = run_concurrently(
            spark,
            counts_df.first,
            lambda: write_detections(results.filter(has_key), output_path),
            lambda: publish_json(
                errors.filter(has_error), _problems_folder(output_path)
            ),
        )
    return counts.asDict() | registry_counts


def backfill_detections(
    images: DataFrame, existing_detections: DataFrame, model: Model, output_path: str
) -> DataFrame:
    """Run the model only on images without ``boxes`` in ``existing_detections`` and return a summary of all images.

    Each image's ``status`` is ``recorded``, ``recovered`` or its error type. The summary overwrites the CSV in the
    ``output_path`` directory. Images that still fail are listed with their errors in ``output_path + "_problems"``.
    """
    processed = existing_detections.dropna(subset="boxes").select("file_path", "boxes")
    missing = SkewAwareLookup(
        images.select("file_path").join(processed, "file_path", "left_anti"),
        ["file_path"],
    )
    pending = missing.join_to(images.select("file_path", "content"), "left_semi")
    recorded = (
        pictures.summarize(processed)
        .join(images, "file_path", "left_semi")
        .withColumn("status", F.lit("recorded"))
    )
    with temporary_table(
        pictures.summarize(detect(pending, model), rule=model.rule)
    ) as retried:
        status = F.coalesce(F.substring_index("problem", ":", 1), F.lit("recovered"))
        summary = retried.select(
            "file_path", status.alias("status"), *recorded.columns[1:-1]
        ).unionByName(recorded)
        write_csv(summary, output_path, "file_path")
        publish_json(
            retried.dropna(subset="problem").select("file_path", "problem"),
            _problems_folder(output_path),
        )
    return read_csv(summary.sparkSession, output_path, summary.schema)


def _problems_folder(csv_dir: str) -> str:
    return f"{csv_dir.rstrip('/')}_problems"


def tune_and_detect(
    goods: DataFrame,
    images: DataFrame,
    labels: DataFrame,
    base_classes: DataFrame,
    location: str,
) -> DataFrame:
    """Tune the colour model on the train fold of the labelled goods and store images, then run it on both datasets.

    Returns each image's ``source``, its ``boxes`` as JSON and their summary. Writes to ``location`` the tuned model
    (for ``load_tuned_model``), all ``boxes``, and the ``accuracy`` of the tuned and untuned models on the test fold.
    """
    spark = goods.sparkSession
    columns = ["file_path", "fold", "drawn_boxes", "content"]
    labelled = SkewAwareLookup(labels.select(*columns[:3]), ["file_path"]).join_to(
        images.select("file_path", "content")
    )
    examples = _union_with_source(goods.select(*columns), labelled)
    classes = tuning.tune_classes(
        examples.filter(F.col("fold") == "train"), base_classes
    )
    tuning.tuned_classes_table(spark, location).replace(classes.coalesce(1))
    models = {
        "untuned": build_colour_model(base_classes),
        "tuned": load_tuned_model(spark, location),
    }

    new_class_ids = [
        row.class_id
        for row in classes.filter("rgb IS NULL AND class_id IS NOT NULL")
        .select("class_id")
        .collect()
    ]
    metrics = [
        _evaluate_on_test_set(examples, model, new_class_ids).withColumn(
            "model", F.lit(name)
        )
        for name, model in models.items()
    ]
    all_images = _union_with_source(
        goods.select("file_path", "content"), images.select("file_path", "content")
    )
    detections, _ = run_concurrently(
        spark,
        lambda: publish(detect(all_images, models["tuned"]), f"{location}/boxes"),
        lambda: publish_json(reduce(DataFrame.union, metrics), f"{location}/accuracy"),
    )
    results = detections.withColumns(
        {"is_readable": F.isnull("problem"), "json": F.to_json("boxes")}
    ).drop("problem")
    return pictures.summarize(results, rule=models["tuned"].rule).withColumnRenamed(
        "json", "boxes"
    )


def load_tuned_model(spark: SparkSession, location: str) -> Model:
    """Load the model saved by ``tune_and_detect`` for use in any detection job."""
    classes = tuning.tuned_classes_table(spark, location)
    if not classes.exists():
        raise FileNotFoundError(f"no tuned model has been saved at {location}")
    return tuning.build_tuned_model(classes.read())


def _union_with_source(goods: DataFrame, store_images: DataFrame) -> DataFrame:
    store_images = store_images.withColumn("source", F.lit("store"))
    return goods.select(F.lit("goods").alias("source"), "*").unionByName(
        store_images, allowMissingColumns=True
    )


def _evaluate_on_test_set(
    examples: DataFrame, model: Model, new_class_ids: list[int]
) -> DataFrame:
    """Compute precision and recall on each source's readable test images, separately for new and existing classes."""
    detections = detect(examples.filter(F.col("fold") == "test"), model).filter(
        F.isnull("problem")
    )
    class_counts = detector_quality.count_matches(detections, "source")
    grouped = class_counts.groupBy(
        "source", F.col("class_id").isin(new_class_ids).alias("is_new_class")
    )
    sums = [F.sum(name).alias(name) for name in ("predicted", "drawn", "matched")]
    return detector_quality.with_precision_and_recall(grouped.agg(*sums))
