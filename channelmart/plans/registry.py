"""Image registry that deduplicates files by content hash and caches detection results across runs.

Files with an unchanged path, modification time and size are not reread. All others are hashed, and identical files map
to one image. Inference runs once per image, model and confidence threshold, however often the image is reposted.
"""

import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.boxes import MIN_CONFIDENCE
from channelmart.functions.dates import timestamp_literal, utc_now
from channelmart.functions.paths import PARENT_FOLDER, picture_key, parse_message_id
from channelmart.operators import pictures
from channelmart.operators.skew import SkewAwareLookup
from channelmart.session import run_concurrently
from channelmart.sources import files, storage
from channelmart.sources.keyed import KeyedTable, KeyRanges
from channelmart.sources.scratch import materialize
from channelmart.sources.tables import Table
from channelmart.vision.inference import DETECTOR_ERROR, RESULT, Model, detect

_FINGERPRINT_COLUMNS = ["file_path", "modified_at", "byte_count"]
_FILES_SCHEMA = (
    "file_path STRING, modified_at TIMESTAMP_NTZ, byte_count BIGINT, content_key STRING"
)
_PICTURES_SCHEMA = """
    content_key STRING, file_count BIGINT, post_count BIGINT, folder_count BIGINT, first_stored_at TIMESTAMP_NTZ,
    first_path STRING, is_readable BOOLEAN, detected_class STRING, confidence_score DOUBLE, image_category STRING,
    num_detections INT"""


class AnalysisResult(NamedTuple):
    """A run's ``files`` with their ``content_key``, the model's detections per known image (``found``), and counts."""

    files: DataFrame
    found: DataFrame
    counts: dict[str, int]

    def per_file(self) -> DataFrame:
        """Return detection results per file, equivalent to calling ``detect`` on the run's files."""
        return (
            SkewAwareLookup(self.found, ["content_key"])
            .join_to(self.files)
            .select("file_path", "boxes", "problem")
        )


class PictureRegistry:
    """Image registry stored at ``location``. Each run's counts are written to the ``runs`` subfolder.

    ``files`` maps files to content hashes, ``detections`` stores results per image and analysis, and ``pictures``
    aggregates both. Each table commits atomically and the first two are independent, so a run is safe to interrupt.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        folder_ranges = KeyRanges(PARENT_FOLDER, "file_path", age="date(modified_at)")
        self.files = KeyedTable(
            spark, f"{location}/files", _FILES_SCHEMA, ["file_path"], folder_ranges
        )
        key = ["analysis", "content_key"]
        schema = f"analysis STRING, content_key STRING, {RESULT}"
        self.detections = KeyedTable(
            spark, f"{location}/detections", schema, key, KeyRanges(*key)
        )
        self.pictures = Table(spark, f"{location}/pictures", _PICTURES_SCHEMA)

    def analyse(
        self,
        root: str,
        model: Model,
        min_confidence: float = MIN_CONFIDENCE,
        modified_before: datetime | None = None,
        retry_errors: bool = False,
    ) -> AnalysisResult:
        """Map the files under ``root`` to content hashes and run inference on images with no cached result.

        Set ``retry_errors`` to also reprocess images on which the detector raised. The counts cover files listed
        (``files``), files read (``files_read``), and distinct images ``analysed`` or ``reused`` from the cache.
        """
        listing = files.list_images(self.spark, root)
        if modified_before:
            listing = listing.filter(
                F.col("modified_at") < timestamp_literal(modified_before)
            )
        file_hashes = self._link(listing, root)
        analysis_name = _analysis_name(model, min_confidence)
        cached = self._found_by(analysis_name)
        if retry_errors:
            cached = cached.filter(
                ~F.coalesce("problem", F.lit("")).startswith(DETECTOR_ERROR)
            )
        deduped = file_hashes.groupBy("content_key").agg(
            F.min("file_path").alias("file_path"), F.min("byte_count")
        )
        pending = (
            deduped.join(cached, "content_key", "left_anti")
            .drop("content_key")
            .toDF("file_path", "byte_count")
        )
        # Recompute the content key in case a file has changed since it was hashed.
        contents = files.read_listed_images(pending, root).select(
            F.lit(analysis_name).alias("analysis"), _content_key(), "content"
        )

        file_stats = file_hashes.agg(
            F.count("*"), F.count_if("was_read"), F.count_distinct("content_key")
        )
        num_analysed, _, (num_files, num_read, num_images) = run_concurrently(
            self.spark,
            lambda: self.detections.upsert(detect(contents, model, min_confidence)),
            lambda: self.files.upsert(file_hashes.filter("was_read")),
            file_stats.first,
        )
        counts = {
            "files": num_files,
            "files_read": num_read,
            "analysed": num_analysed,
            "reused": num_images - num_analysed,
        }
        report_name = f"{utc_now():%Y-%m-%dT%H%M%S}-{uuid.uuid4().hex}.json"
        storage.create_json(self.spark, f"{self.location}/runs", report_name, counts)
        return AnalysisResult(file_hashes, self._found_by(analysis_name), counts)

    def register(
        self,
        root: str,
        model: Model,
        min_confidence: float = MIN_CONFIDENCE,
        modified_before: datetime | None = None,
    ) -> dict[str, int]:
        """Analyse the files under ``root``, refresh the ``pictures`` table, and return the run's counts.

        Files deleted from storage remain in the registry. An image that occurs only in deleted files, and so was
        never processed by this model, has null detections.
        """
        analysis = self.analyse(root, model, min_confidence, modified_before)
        source_versions = {
            "files": self.files.version().number,
            "detections": self.detections.version().number,
        }
        source_versions["analysis"] = _analysis_name(model, min_confidence)
        if self.pictures.version().marks != source_versions:
            is_readable = F.coalesce(
                F.col("problem").startswith(DETECTOR_ERROR), F.lit(True)
            )
            summary = pictures.summarize(
                analysis.found, min_confidence, model.rule
            ).withColumn("is_readable", is_readable)
            self.pictures.replace(
                _repost_stats(self.files.read()).join(summary, "content_key", "left"),
                source_versions,
            )
        return analysis.counts

    def _link(self, listing: DataFrame, root: str) -> DataFrame:
        """Add ``content_key`` to each listed file. Only new or changed files are hashed, as flagged by ``was_read``."""
        joined = listing.join(self.files.lookup(listing), _FINGERPRINT_COLUMNS, "left")
        unchanged = joined.dropna(subset="content_key").withColumn(
            "was_read", F.lit(False)
        )
        changed = files.read_listed_images(
            joined.filter(F.isnull("content_key")).drop("content_key"), root
        )
        return materialize(
            unchanged.union(
                changed.select(*_FINGERPRINT_COLUMNS, _content_key(), F.lit(True))
            )
        )

    def _found_by(self, analysis_name: str) -> DataFrame:
        return (
            self.detections.read()
            .filter(F.col("analysis") == analysis_name)
            .drop("analysis")
        )


def _analysis_name(model: Model, min_confidence: float) -> str:
    """Return the cache key. A model without a fingerprint gets a random one, so other runs never reuse its results."""
    return f"{model.fingerprint or uuid.uuid4().hex} above {float(min_confidence)}"


def _content_key() -> Column:
    return F.sha2("content", 256).alias("content_key")


def _repost_stats(file_hashes: DataFrame) -> DataFrame:
    """Return each image's earliest path and timestamp, and its file, post and channel folder counts."""
    key = picture_key(F.col("file_path"))
    parsed = file_hashes.withColumns(
        {"folder": key["folder"], "message_id": parse_message_id(key["id_text"])}
    )
    earliest_file = F.min(F.struct("modified_at", "file_path"))
    return parsed.groupBy("content_key").agg(
        F.count("*").alias("file_count"),
        F.count_distinct("folder", "message_id").alias("post_count"),
        F.count_distinct(F.when(F.isnotnull("message_id"), F.col("folder"))).alias(
            "folder_count"
        ),
        earliest_file["modified_at"].alias("first_stored_at"),
        earliest_file["file_path"].alias("first_path"),
    )
