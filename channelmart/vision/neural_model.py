"""An adapter for pretrained single-stage detectors exported to ONNX.

The network takes one RGB image as a ``[1, 3, side, side]`` tensor of floats from 0 to 1, and returns
``[1, 4 + classes, candidates]``: each candidate's centre, width and height, then a score per class.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from channelmart.sources import storage
from channelmart.vision.decoding import get_pillow_decoder
from channelmart.vision.inference import (
    Box,
    Model,
    collect_classes,
    compute_fingerprint,
)

MAX_WEIGHT_BYTES = 1 << 30
INPUT_SIZE = 640
PADDING_GREY = 114
NMS_IOU_THRESHOLD = 0.7


def build_neural_model(
    weights_path: str,
    object_classes: DataFrame,
    input_side: int = INPUT_SIZE,
    decode: Callable[[bytes], np.ndarray] | None = None,
) -> Model:
    """Build a model from an ONNX file and broadcast its weights. Images are decoded with Pillow by default."""
    spark = object_classes.sparkSession
    class_names = dict(collect_classes(object_classes.select("class_id", "class_name")))
    weights_df = spark.read.format("binaryFile").load(storage.literal(weights_path))
    if weights_df.select("length").first()[0] > MAX_WEIGHT_BYTES:
        raise ValueError(f"{weights_path} is larger than {MAX_WEIGHT_BYTES} bytes")
    weights = spark.sparkContext.broadcast(
        bytes(weights_df.select("content").first()[0])
    )

    def load() -> NeuralDetector:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Use a single thread, as Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return NeuralDetector(
            onnxruntime.InferenceSession(weights.value, options),
            class_names,
            input_side,
        )

    decode = decode or get_pillow_decoder()
    settings = (
        sorted(class_names.items()),
        input_side,
        getattr(decode, "__qualname__", repr(decode)),
    )
    return Model(
        load,
        decode,
        compute_fingerprint(hashlib.sha256(weights.value).hexdigest(), *settings),
    )


class NeuralDetector:
    """Letterbox an image, run inference and non-max suppression, and return boxes in image coordinates."""

    def __init__(
        self, session: Any, class_names: Mapping[int, str], input_side: int = INPUT_SIZE
    ):
        self._session = session
        self._class_names = class_names
        self._side = input_side

    def __call__(self, pixels: np.ndarray, min_confidence: float) -> Iterator[Box]:
        size = np.array(pixels.shape[1::-1])
        scale = self._side / size.max()
        width, height = np.maximum(np.rint(size * scale), 1).astype(int)
        left = (self._side - width) // 2
        top = (self._side - height) // 2
        canvas = np.full((self._side, self._side, 3), PADDING_GREY, dtype=np.float32)
        canvas[top : top + height, left : left + width] = _resize_axis(
            _resize_axis(pixels, height, 0), width, 1
        )

        input_feed = {
            self._session.get_inputs()[0].name: canvas.transpose(2, 0, 1)[np.newaxis]
            / 255
        }
        candidates = self._session.run(None, input_feed)[0][0].T
        candidates = candidates[candidates[:, 4:].max(axis=1) > min_confidence]
        class_ids = candidates[:, 4:].argmax(axis=1)
        scores = candidates[:, 4:].max(axis=1)
        centres = candidates[:, :2] - (left, top)
        half_sizes = candidates[:, 2:4] / 2
        bboxes = np.hstack([centres - half_sizes, centres + half_sizes]) / scale
        for index in _non_max_suppression(bboxes, scores, class_ids):
            bbox = bboxes[index].clip(0, np.tile(size, 2)).tolist()
            yield Box(
                int(class_ids[index]),
                self._class_names[class_ids[index]],
                float(scores[index]),
                bbox,
            )


def _resize_axis(pixels: np.ndarray, length: int, axis: int) -> np.ndarray:
    """Resize along one axis by linear interpolation."""
    max_index = pixels.shape[axis] - 1
    source_coords = ((np.arange(length) + 0.5) * (max_index + 1) / length - 0.5).clip(
        0, max_index
    )
    lower = source_coords.astype(int)
    weight = (source_coords - lower).reshape(
        [length if dim == axis else 1 for dim in range(3)]
    )
    return (
        pixels.take(lower, axis) * (1 - weight)
        + pixels.take(np.minimum(lower + 1, max_index), axis) * weight
    )


def _non_max_suppression(
    bboxes: np.ndarray, scores: np.ndarray, class_ids: np.ndarray
) -> Iterator[int]:
    """Yield the indices of boxes kept by greedy per-class non-max suppression, highest score first."""
    areas = (bboxes[:, 2:] - bboxes[:, :2]).prod(axis=1)
    remaining = np.argsort(-scores, kind="stable")
    while remaining.size:
        best, remaining = remaining[0], remaining[1:]
        yield best
        top_left = np.maximum(bboxes[remaining, :2], bboxes[best, :2])
        bottom_right = np.minimum(bboxes[remaining, 2:], bboxes[best, 2:])
        intersection = (bottom_right - top_left).clip(min=0).prod(axis=1)
        exceeds_iou = intersection > NMS_IOU_THRESHOLD * (
            areas[remaining] + areas[best] - intersection
        )
        remaining = remaining[
            ~(exceeds_iou & (class_ids[remaining] == class_ids[best]))
        ]
