"""Tests for fine-tuning the detector on new classes, using small synthetic images."""

import json

import numpy as np
import pytest

from channelmart.plans import detection
from channelmart.queries import pictures
from channelmart.vision import tuning
from channelmart.vision.decoding import decode_bitmap
from channelmart.vision.regions import (
    NUM_FEATURES,
    SPANS_FEATURE_INDEX,
    find_unknown_regions,
)
from tests.builders import CLASSES, PERSON, make_bitmap, make_df, values, write_tables

PURPLE = 0x6020A0
YELLOW = 0xE0D020
TEAL = 0x10A0A0


def photo(colour, annotations):
    """Build an annotated image of a product package with a shaded side, next to a person."""
    shapes = (colour, 1, 1, 4, 6), (colour - 0x060606, 4, 1, 6, 6), (PERSON, 7, 1, 9, 9)
    return {"content": make_bitmap(10, 10, *shapes), "drawn_boxes": annotations}


def test_tuning_learns_class_across_package_colours_and_names_it_from_annotations(
    spark,
):
    labels = ["syrup", "syrup", None, None, None, "sirup"]
    colours = [
        PURPLE,
        PURPLE + 0x050302,
        PURPLE - 0x020504,
        YELLOW,
        YELLOW + 0x040404,
        YELLOW - 0x030001,
    ]
    examples = [
        photo(colour, [(80, label, [1, 1, 6, 6])])
        for colour, label in zip(colours, labels, strict=True)
    ]
    examples += [
        photo(TEAL, []),
        photo(PURPLE, None),
        photo(TEAL, [(81, "boxless", None)]),
    ]
    examples += [
        {"content": b"junk", "drawn_boxes": [(82, "unreadable", [1, 1, 6, 6])]}
    ]
    base_classes_df = make_df(spark, "object_classes", CLASSES)
    tuned_classes_df = tuning.tune_classes(
        make_df(spark, "goods_photos", examples), base_classes_df
    )
    assert values(tuned_classes_df, "class_name") == [
        "background",
        "bottle",
        "car",
        "person",
        "syrup",
    ]
    reordered_df = make_df(spark, "goods_photos", examples[::-1]).coalesce(1)
    assert values(tuning.tune_classes(reordered_df, base_classes_df)) == values(
        tuned_classes_df
    )

    detector = tuning.build_tuned_model(tuned_classes_df).load()
    for colour, expected_products in (
        (PURPLE + 0x030303, ["syrup"]),
        (YELLOW - 0x020202, ["syrup"]),
        (TEAL, []),
    ):
        detections = list(detector(decode_bitmap(photo(colour, None)["content"]), 0.25))
        assert [(box.class_name, box.bbox) for box in detections] == [
            ("person", [7, 1, 9, 9])
        ] + [(name, [1, 1, 6, 6]) for name in expected_products]


def test_feature_extraction_returns_nine_sparse_features_per_region():
    shapes = (
        (0x202020, 0, 0, 6, 6),
        (0x604020, 0, 2, 2, 6),
        (0x684020, 2, 2, 4, 6),
        (PERSON, 4, 2, 6, 6),
    )
    pixels = decode_bitmap(make_bitmap(6, 6, *shapes, (TEAL, 5, 5, 6, 6)))
    regions = find_unknown_regions(pixels, np.array([PERSON]))
    assert regions.bboxes.tolist() == [[0, 0, 6, 2], [0, 2, 4, 6]]
    assert regions.colours.tolist() == [[32, 32, 32], [100, 64, 32]]

    (indices, weights), dense = regions.features(), np.zeros((2, NUM_FEATURES))
    np.put_along_axis(dense, indices, weights, axis=1)
    assert indices.shape == (2, 9)
    assert [{index: row[index] for index in np.flatnonzero(row)} for row in dense] == [
        {81 + 9 + 1: 1, SPANS_FEATURE_INDEX: 1},
        {
            3 * 81 + 2 * 9 + 1: 0.875,
            4 * 81 + 2 * 9 + 1: 0.125,
            SPANS_FEATURE_INDEX + 1: 1,
        },
    ]
    assert find_unknown_regions(pixels[2:5, 4:], np.array([PERSON])).features()[
        0
    ].shape == (0, 9)


def test_held_out_folds_are_excluded_from_training(spark, tmp_path):
    held_out_photos = [
        {
            "file_path": "1.bmp",
            "fold": "test",
            **photo(PURPLE, [(80, "syrup", [1, 1, 6, 6])]),
        }
    ]
    detections_df = pictures.finetune_detector(
        spark,
        write_tables(tmp_path, goods_photos=held_out_photos, object_classes=CLASSES),
    )
    assert values(detections_df, "source", "detected_class", "num_detections") == [
        ("goods", "person", 1)
    ]
    with pytest.raises(FileNotFoundError):
        detection.load_tuned_model(spark, str(tmp_path))


def test_tuned_detector_detects_held_out_products_and_retains_base_classes(
    spark, sample_dir, tmp_path
):
    detections_df = pictures.finetune_detector(spark, sample_dir, str(tmp_path))
    model_dir = tmp_path / "tuned_detector"
    metrics = [
        json.loads(line)
        for file in model_dir.glob("accuracy/data/*/part-*")
        for line in file.open()
    ]
    accuracy = {
        (row["model"], row["source"], row["is_new_class"]): row for row in metrics
    }
    for source, is_new_class, min_score in (
        ("goods", True, 0.85),
        ("store", False, 0.7),
    ):
        assert (
            min(
                accuracy["tuned", source, is_new_class][metric]
                for metric in ("box_precision", "box_recall")
            )
            > min_score
        )
    assert accuracy["untuned", "goods", True]["box_recall"] == 0

    predictions = [
        (json.loads(boxes), category)
        for boxes, category in values(detections_df, "boxes", "image_category")
    ]
    assert {box["class_id"] for boxes, _ in predictions for box in boxes} > {
        0,
        39,
        *range(80, 90),
    }
    assert {
        category
        for boxes, category in predictions
        if boxes and boxes[0]["class_id"] >= 80
    } == {"product_display"}
    assert 89 in detection.load_tuned_model(spark, str(model_dir)).rule.product_classes
