"""Persist fitted models and their accuracy metrics. Saving a model atomically replaces the previous version."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelmart.session import run_concurrently
from channelmart.sources import storage
from channelmart.sources.tables import Table, publish_json


def save_model(spark: SparkSession, model: PipelineModel, location: str) -> None:
    table = _model_table(spark, location)
    part = table.new_part()
    model.save(table.part_path(part))
    table.commit(table.version(), [part])


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    table = _model_table(spark, location)
    if not table.exists():
        raise FileNotFoundError(f"no model has been saved at {location}")
    return PipelineModel.load(
        storage.literal(table.part_path(table.version().parts[0]))
    )


def save_classifier(
    model: PipelineModel | None,
    location: str,
    scored_df: DataFrame,
    label: str,
    **predictions: Column,
) -> None:
    """Save the classifier, if any, and the accuracy of each prediction column on the test fold of ``scored_df``."""
    writes = [partial(save_accuracy, location, scored_df, label, **predictions)]
    if model is not None:
        writes.append(partial(save_model, scored_df.sparkSession, model, location))
    run_concurrently(scored_df.sparkSession, *writes)


def save_accuracy(
    location: str, scored_df: DataFrame, label: str, **predictions: Column
) -> None:
    metrics = [
        F.avg(pred.eqNullSafe(F.col(label)).cast("int")).alias(name)
        for name, pred in predictions.items()
    ]
    accuracy_df = scored_df.filter(F.col("fold") == "test").agg(
        F.count("*").alias("test_rows"), *metrics
    )
    publish_json(accuracy_df, f"{location}/accuracy")


def _model_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, f"{location}/model", StructType())
