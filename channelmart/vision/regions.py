"""Generate region proposals by colour segmentation and extract their features for a classifier."""

from itertools import product
from typing import NamedTuple

import numpy as np

# Adjacent colours that differ by at most this much in every channel are merged into one region.
MAX_SHADE_STEP = 12
MIN_REGION_SIDE = 2
# A power of two, so feature values are short binary fractions whose floating-point sums are exact in any order.
GRID_STEP = 32

_GRID_POINTS = 256 // GRID_STEP + 1
_CELL_CORNERS = np.array(list(product((0, 1), repeat=3)))
_GRID_STRIDES = np.array([_GRID_POINTS**2, _GRID_POINTS, 1])
_CHANNEL_SHIFTS = np.array([[16], [8], [0]])

# Feature layout: the RGB grid points, then one indicator for full-width regions and one for all other regions.
SPANS_FEATURE_INDEX = _GRID_POINTS**3
NUM_FEATURES = SPANS_FEATURE_INDEX + 2


class Regions(NamedTuple):
    """One row per region: its bounding box, mean colour, and whether it ``spans`` the image width (e.g. a wall)."""

    bboxes: np.ndarray
    colours: np.ndarray
    spans: np.ndarray

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse feature indices and weights per region: eight RGB grid cell corners and a span indicator."""
        cells, fractions = np.divmod(self.colours.round()[:, None] / GRID_STEP, 1)
        indices = np.empty((len(cells), 9), np.int32)
        weights = np.ones((len(cells), 9))
        indices[:, :-1], indices[:, -1] = (
            cells.astype(int) + _CELL_CORNERS
        ) @ _GRID_STRIDES, SPANS_FEATURE_INDEX + ~self.spans
        weights[:, :-1] = np.where(_CELL_CORNERS, fractions, 1 - fractions).prod(axis=2)
        return indices, weights


def find_unknown_regions(pixels: np.ndarray, known_colours: np.ndarray) -> Regions:
    """Return the image regions that contain none of ``known_colours``, which must be sorted.

    All pixels of the same colour share a region, so an object split by occlusion still yields a single region.
    The computation uses run-length encoded rows and is vectorized across all regions.
    """
    channels = pixels.astype(np.int32)
    width = pixels.shape[1]
    packed = (
        channels[:, :, 0] << 16 | channels[:, :, 1] << 8 | channels[:, :, 2]
    ).ravel()
    is_edge = np.empty(len(packed) + 1, bool)
    is_edge[1:-1], is_edge[::width] = packed[1:] != packed[:-1], True
    (edges,) = is_edge.nonzero()
    starts = edges[:-1]
    lengths = edges[1:] - edges[:-1]
    colours, colour_ids = np.unique(packed[starts], return_inverse=True)
    palette = colours >> _CHANNEL_SHIFTS & 255
    is_unknown = known_colours.searchsorted(colours) == known_colours.searchsorted(
        colours, "right"
    )

    labels = _label_connected_shades(
        colour_ids.repeat(lengths).reshape(-1, width), palette, is_unknown
    )[colour_ids]
    (runs,) = is_unknown[colour_ids].nonzero()
    runs = runs[labels[runs].argsort(kind="stable")]
    labels, lengths, (rows, columns) = (
        labels[runs],
        lengths[runs],
        np.divmod(starts[runs], width),
    )
    (offsets,) = (labels != np.concatenate(([-1], labels[:-1]))).nonzero()
    xy_min = np.minimum.reduceat([columns, rows], offsets, axis=1)
    xy_max = np.maximum.reduceat([columns + lengths, rows + 1], offsets, axis=1)
    means = np.add.reduceat(
        palette[:, colour_ids[runs]] * lengths, offsets, axis=1
    ) / np.add.reduceat(lengths, offsets)
    widths, heights = xy_max - xy_min
    is_large = np.minimum(widths, heights) >= MIN_REGION_SIDE
    return Regions(
        np.concatenate([xy_min, xy_max], dtype=float).T[is_large],
        means.T[is_large],
        widths[is_large] == width,
    )


def _label_connected_shades(
    colour_ids: np.ndarray, palette: np.ndarray, is_unknown: np.ndarray
) -> np.ndarray:
    """Label each colour with the smallest ID in its connected component of adjacent, similar, unknown colours."""
    src = np.concatenate([colour_ids[1:], colour_ids[:, 1:]], axis=None)
    dst = np.concatenate([colour_ids[:-1], colour_ids[:, :-1]], axis=None)
    (borders,) = (src != dst).nonzero()
    src = src[borders]
    dst = dst[borders]
    labels = np.arange(len(is_unknown))
    distances = np.abs(palette.take(src, axis=1) - palette.take(dst, axis=1)).max(
        axis=0
    )
    should_merge = (distances <= MAX_SHADE_STEP) & is_unknown[src] & is_unknown[dst]
    while should_merge.any():
        src, dst = src[should_merge], dst[should_merge]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
        src, dst = labels[src], labels[dst]
        should_merge = src != dst
    return labels
