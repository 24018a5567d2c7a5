"""Expressions over an image's array of detected bounding boxes. All are row-level and require no shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_CONFIDENCE = 0.25
CATEGORIES = ("promotional", "product_display", "lifestyle", "other")
CATEGORIES_WITH_PEOPLE = ("promotional", "lifestyle")


@dataclass(frozen=True)
class CategoryRule:
    """Classifies images by whether they contain a person, a product, both or neither.

    The defaults are the class ids used by standard 80-class COCO detectors.
    """

    person_classes: tuple[int, ...] = (0,)
    product_classes: tuple[int, ...] = (39, 41, *range(46, 80))

    def is_person(self, box: Column) -> Column:
        return box["class_id"].isin(*self.person_classes)

    def is_product(self, box: Column) -> Column:
        return box["class_id"].isin(*self.product_classes)

    def best_confidences(self, boxes: Column) -> dict[str, Column]:
        """Return the maximum ``person`` and ``product`` confidences, each 0 if not detected."""
        predicates = {"person": self.is_person, "product": self.is_product}
        return {
            object_type: max_confidence(F.filter(boxes, predicate))
            for object_type, predicate in predicates.items()
        }

    def category(self, boxes: Column) -> Column:
        return category_name(
            F.exists(boxes, self.is_person), F.exists(boxes, self.is_product)
        )


DEFAULT_RULE = CategoryRule()


def category_name(has_person: Column, has_product: Column) -> Column:
    return (
        F.when(has_person & has_product, "promotional")
        .when(has_product, "product_display")
        .when(has_person, "lifestyle")
        .otherwise("other")
    )


def filter_boxes_by_confidence(
    boxes: Column, min_confidence: float = MIN_CONFIDENCE, with_corners: bool = False
) -> Column:
    """Return the boxes with a confidence above the threshold and at most 1. The result is never null.

    Selecting fields explicitly lets the Parquet scan prune the coordinates, which make up most of a box's data.
    """
    fields = ["class_id", "class_name", "confidence"] + (
        ["bbox"] if with_corners else []
    )
    projected_boxes = F.arrays_zip(*[boxes[field].alias(field) for field in fields])
    filtered_boxes = F.filter(
        projected_boxes,
        lambda box: (box["confidence"] > min_confidence) & (box["confidence"] <= 1),
    )
    return F.coalesce(filtered_boxes, F.array())


def max_confidence(boxes: Column) -> Column:
    """Return the maximum confidence in an array of boxes, or 0 if it is empty."""
    return F.coalesce(F.array_max(boxes["confidence"]), F.lit(0.0))


def top_class(boxes: Column) -> Column:
    """Return the class name of the highest-confidence box (first on ties), or ``"none"`` if there are no boxes."""
    position = F.array_position(
        boxes["confidence"], F.array_max(boxes["confidence"])
    ).cast("int")
    return F.when(
        F.size(boxes) > 0, F.get(boxes, position - 1)["class_name"]
    ).otherwise("none")


def is_well_formed(box: Column) -> Column:
    """Check that a box has a class id, four finite coordinates and a positive width and height."""
    x1, y1, x2, y2 = _corners(box["bbox"])
    is_finite = F.forall(
        box["bbox"], lambda coordinate: F.abs(coordinate) < float("inf")
    )
    return (
        box["class_id"].isNotNull()
        & (F.size(box["bbox"]) == 4)
        & is_finite
        & (x1 < x2)
        & (y1 < y2)
    )


def intersection_over_union(bbox_a: Column, bbox_b: Column) -> Column:
    """Compute the IoU of two ``x1, y1, x2, y2`` bounding boxes, from 0 to 1."""
    ax1, ay1, ax2, ay2 = _corners(bbox_a)
    bx1, by1, bx2, by2 = _corners(bbox_b)
    width = F.greatest(F.least(ax2, bx2) - F.greatest(ax1, bx1), F.lit(0.0))
    height = F.greatest(F.least(ay2, by2) - F.greatest(ay1, by1), F.lit(0.0))
    intersection = width * height
    return F.try_divide(
        intersection,
        (ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - intersection,
    )


def _corners(bbox: Column) -> list[Column]:
    return [F.get(bbox, index) for index in range(4)]
