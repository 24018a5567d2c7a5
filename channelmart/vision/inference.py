"""Run object detection on each row of an image DataFrame."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelmart.functions.boxes import DEFAULT_RULE, MIN_CONFIDENCE, CategoryRule
from channelmart.vision.decoding import decode_bitmap

MAX_CLASSES = 10_000
UNREADABLE = "unreadable"
DETECTOR_ERROR = "detector_error"

RESULT = """
    boxes ARRAY<STRUCT<class_id: BIGINT, class_name: STRING, confidence: DOUBLE, bbox: ARRAY<DOUBLE>>>,
    problem STRING"""


class Box(NamedTuple):
    """A detected object. ``bbox`` is x1, y1, x2, y2 in pixels from the top left."""

    class_id: int
    class_name: str
    confidence: float
    bbox: list[float]


# Takes an image's pixels and a confidence threshold. Boxes below the threshold may be omitted.
Detector = Callable[[np.ndarray, float], Iterable[Box]]


class Model(NamedTuple):
    """A detector loader, called once per task, and the image decoder to use with it.

    Stored results are keyed by ``fingerprint``, which must change with anything that affects them. ``rule`` defines
    which of the model's classes are people and which are products.
    """

    load: Callable[[], Detector]
    decode: Callable[[bytes], np.ndarray] = decode_bitmap
    fingerprint: str | None = None
    rule: CategoryRule = DEFAULT_RULE


def compute_fingerprint(*parameters: object) -> str:
    """Return a SHA-256 digest of plain values, such as a model's type and classes."""
    return hashlib.sha256(repr(parameters).encode()).hexdigest()


def with_min_image_size(model: Model, min_size: int) -> Model:
    """Wrap the model so that it raises on images with a side shorter than ``min_size`` pixels."""

    def load() -> Detector:
        detector = model.load()

        def validate_and_detect(
            pixels: np.ndarray, min_confidence: float
        ) -> Iterable[Box]:
            if min(pixels.shape[:2]) < min_size:
                raise ValueError(f"a side is shorter than {min_size} pixels")
            return detector(pixels, min_confidence)

        return validate_and_detect

    return model._replace(
        load=load,
        fingerprint=model.fingerprint
        and compute_fingerprint(model.fingerprint, min_size),
    )


def collect_classes(object_classes: DataFrame) -> list[tuple]:
    """Collect a model's class table to the driver. Its size is capped because it is sent to every task."""
    classes = object_classes.limit(MAX_CLASSES + 1).collect()
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"a model takes at most {MAX_CLASSES} classes")
    return [tuple(row) for row in classes]


def detect(
    images: DataFrame, model: Model, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace each image's ``content`` with the ``boxes`` above the confidence threshold, sorted by class.

    If decoding fails or the detector raises, the image gets no boxes and a ``problem`` prefixed with
    ``UNREADABLE`` or ``DETECTOR_ERROR``. A model that cannot be loaded fails the job. Images are never
    shuffled.
    """
    if not 0 <= min_confidence <= 1:
        raise ValueError(f"min_confidence must be from 0 to 1, not {min_confidence!r}")
    result_schema = StructType.fromDDL(RESULT)
    result_fields = list(to_arrow_schema(result_schema))

    def process_image(
        detector: Detector, content: bytes
    ) -> tuple[list[Box], str | None]:
        try:
            pixels = model.decode(content)
        except Exception as error:
            return [], f"{UNREADABLE}: {error}"
        try:
            return (
                sorted(
                    box
                    for box in detector(pixels, min_confidence)
                    if box.confidence > min_confidence
                ),
                None,
            )
        except Exception as error:
            return [], f"{DETECTOR_ERROR}: {error!r}"

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = model.load()
        for batch in batches:
            results = [
                process_image(detector, content.as_py()) for content in batch["content"]
            ]
            output = batch.drop_columns("content")
            for index, field in enumerate(result_fields):
                output = output.append_column(
                    field, pa.array([row[index] for row in results], field.type)
                )
            yield output

    return images.mapInArrow(
        process_batches, StructType([*images.drop("content").schema, *result_schema])
    )
