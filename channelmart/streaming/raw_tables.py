"""Incrementally ingest lake files and images into the raw tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions.boxes import MIN_CONFIDENCE
from channelmart.functions.dates import utc_now
from channelmart.functions.paths import is_image_file
from channelmart.operators import detection_rows, lake_records, pictures
from channelmart.plans import loading
from channelmart.sources.warehouse import RawDetections, RawMessages
from channelmart.streaming.batches import MicroBatch, process_available
from channelmart.vision.inference import Model, detect


def ingest_lake_files(
    files: DataFrame,
    table: RawMessages,
    checkpoint: str,
    loaded_at: datetime | None = None,
) -> None:
    """Upsert a stream of lake files using the same rules as the full load.

    Rows track their source file, so a late-arriving older file never overwrites newer data. A row from a fetch
    is overwritten by any file, unless that file was already in the lake when the fetch landed.
    """
    records = lake_records.with_typed_fields(lake_records.parse_json_files(files))
    _load_batches(records, loading.load_messages, table, checkpoint, loaded_at)


def ingest_image_detections(
    files: DataFrame,
    model: Model,
    table: RawDetections,
    checkpoint: str,
    min_confidence: float = MIN_CONFIDENCE,
    loaded_at: datetime | None = None,
) -> None:
    """Run detection once per incoming image and upsert the result, keeping the latest file for each post.

    Files that are unreadable, or whose path does not identify a post, are recorded in the table's quarantine.
    """
    detections = detect(
        files.filter(is_image_file(F.col("file_path"))), model, min_confidence
    )
    summaries = pictures.csv_rows(detections, min_confidence, model.rule)
    candidates = detection_rows.from_pictures(summaries, "modified_at", "problem")
    _load_batches(candidates, loading.load_detections, table, checkpoint, loaded_at)


def _load_batches(
    stream: DataFrame,
    load: Callable,
    table: RawMessages | RawDetections,
    checkpoint: str,
    loaded_at: datetime | None,
) -> None:
    def process_batch(batch: MicroBatch) -> None:
        if not (batch.is_in(table) and batch.is_in(table.quarantine)):
            load(batch.rows, table, loaded_at or utc_now(), batch.marks)

    process_available(stream, checkpoint, process_batch)
