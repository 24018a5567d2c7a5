"""Nightly pipeline that builds and validates the marts from exported posts and stored images."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from channelmart import schemas
from channelmart.errors import ChecksFailedError, StepFailedError
from channelmart.functions.boxes import MIN_CONFIDENCE
from channelmart.functions.dates import as_utc
from channelmart.functions.paths import IMAGE_ROOT
from channelmart.operators import detection_rows, lake_records
from channelmart.operators.fetches import POSTS_PER_CHANNEL
from channelmart.operators.quality import IMAGE_MODELS, MESSAGE_MODELS
from channelmart.plans import builds, detection, landing, loading
from channelmart.plans.registry import PictureRegistry
from channelmart.sources import storage
from channelmart.sources.datasets import read_parquet
from channelmart.sources.detections_csv import read_csv
from channelmart.sources.files import is_parquet_path
from channelmart.sources.lake import MessageLake
from channelmart.sources.warehouse import Warehouse
from channelmart.vision.inference import Model

MAX_RETRIES = 2

logger = logging.getLogger(__name__)

Counts = dict[str, int]


@dataclass(frozen=True)
class Locations:
    """Input and output paths for a pipeline run. See ``MessageLake`` for ``collector_files``."""

    exported_posts: str
    lake_root: str
    picture_root: str
    detections_csv: str
    collector_files: str | None = None


@dataclass(frozen=True)
class Options:
    channels: Sequence[str] | None = None
    posts_per_channel: int = POSTS_PER_CHANNEL
    min_confidence: float = MIN_CONFIDENCE
    message_identity: Sequence[str] = builds.GLOBAL_MESSAGE_KEY
    stop_on_failed_checks: bool = True
    retry_delay_seconds: float = 60
    rewrite_all: bool = False


def refresh_warehouse(
    warehouse: Warehouse,
    paths: Locations,
    model: Model,
    run_time: datetime,
    options: Options | None = None,
) -> list[dict[str, Any]]:
    """Run the six pipeline steps in order and return a log of each attempt's step, status and counts.

    ``run_time`` identifies the run; rerunning with the same value skips completed steps. A step that raises is
    retried twice before ``StepFailedError`` is raised. Failed data quality checks are not retried: they raise
    ``ChecksFailedError`` before any downstream step runs, unless ``stop_on_failed_checks`` is false. The warehouse's
    image registry caches results, so each run only reads new files and only runs inference on new content.

    Loads after the first are incremental: only changed raw rows and the affected fact partitions are written, so
    ``loaded_at`` records when a row last changed. Set ``rewrite_all`` to reload every row and rebuild every mart.
    """
    spark, options = warehouse.spark, options or Options()
    incremental = not options.rewrite_all

    def refresh_marts(models: Sequence[str]) -> Counts:
        report = builds.refresh_marts(
            warehouse, models, run_time, options.message_identity, options.rewrite_all
        )
        return {"checks": report.checks, "failed_checks": report.failed_checks}

    def land_posts() -> Counts:
        fetches = read_parquet(spark, paths.exported_posts, schemas.CHANNEL_POSTS)
        return landing.land_posts(
            fetches,
            paths.lake_root,
            options.channels,
            options.posts_per_channel,
            paths.collector_files,
            picture_root=(
                IMAGE_ROOT
                if is_parquet_path(paths.picture_root)
                else paths.picture_root.rstrip("/")
            ),
            # The next step scans the whole lake and quarantines invalid entries.
            inspect_whole_lake=False,
        )

    def load_messages() -> Counts:
        entries = MessageLake(
            spark, paths.lake_root, paths.collector_files
        ).current_entries()
        typed_entries = lake_records.with_typed_fields(entries)
        counts = loading.load_messages(
            typed_entries, warehouse.raw_messages, run_time, only_changes=incremental
        )
        return {
            name: counts[name]
            for name in ("messages_loaded", "errors", "rows_changed")
            if name in counts
        }

    def build_message_marts() -> Counts:
        return refresh_marts(MESSAGE_MODELS)

    def detect_objects() -> Counts:
        registry = PictureRegistry(spark, warehouse.picture_registry)
        return detection.detect_to_csv(
            spark,
            paths.picture_root,
            model,
            paths.detections_csv,
            options.min_confidence,
            model.rule,
            registry,
        )

    def load_detections() -> Counts:
        candidates = detection_rows.from_pictures(read_csv(spark, paths.detections_csv))
        return loading.load_detections(
            candidates, warehouse.raw_detections, run_time, only_changes=incremental
        )

    def build_image_mart() -> Counts:
        return refresh_marts(IMAGE_MODELS)

    log = _RunLog(warehouse, run_time)
    accepted_statuses = (
        {"finished"} if options.stop_on_failed_checks else {"finished", "checks_failed"}
    )
    for step in (
        land_posts,
        load_messages,
        build_message_marts,
        detect_objects,
        load_detections,
        build_image_mart,
    ):
        if log.status(step.__name__) not in accepted_statuses:
            _run_step(step, log, options.retry_delay_seconds)
        if log.status(step.__name__) not in accepted_statuses:
            raise ChecksFailedError(
                f"{step.__name__} failed checks; see {warehouse.check_results.location}"
            )
    return log.entries


class _RunLog:
    """Log of a run's step attempts, persisted as one JSON file per attempt."""

    def __init__(self, warehouse: Warehouse, run_time: datetime):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.location}/runs/{as_utc(run_time):%Y-%m-%dT%H%M%S}"
        file_names = storage.list_child_names(self._spark, self._folder)
        self.entries = [
            storage.read_json(self._spark, f"{self._folder}/{name}")
            for name in file_names
        ]

    def status(self, step: str) -> str | None:
        return next(
            (
                entry["status"]
                for entry in reversed(self.entries)
                if entry["step"] == step
            ),
            None,
        )

    def add(self, step: str, status: str, **details: Any) -> None:
        entry = {"step": step, "status": status, **details}
        storage.create_json(
            self._spark, self._folder, f"{len(self.entries):04}-{step}.json", entry
        )
        self.entries.append(entry)
        logger.log(
            logging.INFO if status == "finished" else logging.WARNING, "%s", entry
        )


def _run_step(
    step: Callable[[], Counts], log: _RunLog, retry_delay_seconds: float
) -> None:
    for retries_left in range(MAX_RETRIES, -1, -1):
        try:
            counts = step()
        except Exception as error:
            log.add(step.__name__, "failed", error=str(error))
            if not retries_left:
                raise StepFailedError(
                    f"{step.__name__} failed {MAX_RETRIES + 1} times"
                ) from error
            time.sleep(retry_delay_seconds)
        else:
            log.add(
                step.__name__,
                "checks_failed" if counts.get("failed_checks") else "finished",
                counts=counts,
            )
            return
