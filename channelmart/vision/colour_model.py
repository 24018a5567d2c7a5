"""A stub detector that identifies each class by exact colour match. Requires no weights or inference runtime."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from channelmart.vision.inference import (
    Box,
    Model,
    collect_classes,
    compute_fingerprint,
)


def build_colour_model(object_classes: DataFrame) -> Model:
    """Build a colour model from a table of ``class_id``, ``class_name`` and ``rgb``."""
    classes = sorted(
        collect_classes(object_classes.select("class_id", "class_name", "rgb"))
    )
    return Model(
        partial(ColourDetector, classes),
        fingerprint=compute_fingerprint("colours", classes),
    )


class ColourDetector:
    """Detect the bounding box of all pixels in each class's colour, using its fill ratio as the confidence."""

    def __init__(self, classes: Sequence[tuple[int, str, int]]):
        self._classes_by_colour = defaultdict(list)
        for class_id, class_name, rgb in classes:
            self._classes_by_colour[rgb].append((class_id, class_name))
        self._is_known = np.zeros(1 << 24, dtype=bool)
        self._is_known[
            [rgb for rgb in self._classes_by_colour if 0 <= rgb < 1 << 24]
        ] = True

    def __call__(self, pixels: np.ndarray, min_confidence: float) -> Iterator[Box]:
        for rgb, fill_ratio, bbox in find_colour_regions(pixels, self._is_known):
            for class_id, class_name in self._classes_by_colour[rgb]:
                yield Box(class_id, class_name, fill_ratio, bbox)


def find_colour_regions(
    pixels: np.ndarray, colour_mask: np.ndarray
) -> Iterator[tuple[int, float, list[float]]]:
    """Yield ``(rgb, fill_ratio, bbox)`` for each colour in the image that ``colour_mask`` selects."""
    red, green, blue = pixels.transpose(2, 0, 1).astype(np.int32, order="C")
    colours = (red << 16 | green << 8 | blue).ravel()
    (indices,) = colour_mask.take(colours).nonzero()
    if not len(indices):
        return
    indices = indices.take(colours.take(indices).argsort(kind="stable"))
    colours = colours.take(indices)
    (group_ends,) = (colours[1:] != colours[:-1]).nonzero()
    starts = [0, *(group_ends + 1).tolist()]
    width = pixels.shape[1]
    columns = indices - indices // width * width
    x_mins = np.minimum.reduceat(columns, starts).tolist()
    x_maxs = np.maximum.reduceat(columns, starts).tolist()
    # An image has few regions, so plain Python arithmetic is faster here than a NumPy call.
    for start, end, x1, x_max in zip(
        starts, [*starts[1:], len(indices)], x_mins, x_maxs, strict=True
    ):
        y1 = indices.item(start) // width
        x2 = x_max + 1
        y2 = indices.item(end - 1) // width + 1
        yield colours.item(start), (end - start) / ((x2 - x1) * (y2 - y1)), [
            *map(float, (x1, y1, x2, y2))
        ]
