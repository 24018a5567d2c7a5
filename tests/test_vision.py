"""Tests for object detection, CSV output, and detector evaluation and tuning, using synthetic images and models."""

import csv
import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from channelmart.operators import pictures
from channelmart.queries import pictures as picture_queries
from channelmart.vision.colour_model import build_colour_model
from channelmart.vision.decoding import decode_bitmap
from channelmart.vision.inference import Model, detect, with_min_image_size
from channelmart.vision.neural_model import NeuralDetector, build_neural_model
from tests.builders import (
    BOTTLE,
    CAR,
    CLASSES,
    NOW,
    PERSON,
    Stopped,
    make_bitmap,
    box,
    make_df,
    make_image_file,
    values,
    write_file_tree,
)
from tests.comparison import connect


@pytest.fixture(scope="module")
def model(spark):
    return build_colour_model(make_df(spark, "object_classes", CLASSES))


def read_csv_rows(directory):
    """Return the rows of all CSV files under a directory in path order, parsed with Python's csv module."""
    files = sorted(Path(directory).rglob("*.csv"))
    return [
        tuple(row)
        for file in files
        for row in csv.reader(file.read_text(encoding="utf-8").splitlines())
    ]


@pytest.mark.parametrize("top_down", [False, True])
def test_boxes_enclose_all_pixels_of_a_colour(spark, model, top_down):
    shapes = [
        (PERSON, 1, 0, 5, 2),
        (BOTTLE, 3, 1, 7, 4),
        (CAR, 0, 5, 1, 6),
        (CAR, 3, 6, 4, 7),
    ]
    images_df = make_df(
        spark,
        "image_files",
        [make_image_file("a.jpg", make_bitmap(7, 7, *shapes, top_down=top_down))],
    )
    assert detect(images_df, model).first().boxes == [
        (0, "person", 0.75, [1, 0, 5, 2]),
        (39, "bottle", 1.0, [3, 1, 7, 4]),
    ]
    assert [
        detection.class_name
        for detection in detect(images_df, model, 0.2).first().boxes
    ] == ["person", "car", "bottle"]


def test_oversized_header_dimensions_are_reported_as_truncated(spark, model):
    bitmap = make_bitmap(1, 1)
    images_df = make_df(
        spark,
        "image_files",
        [make_image_file("a.jpg", bitmap[:18] + b"\xff\xff\xff\x7f" * 2 + bitmap[26:])],
    )
    assert values(pictures.validate(images_df), "status", "width") == [
        ("truncated", 2**31 - 1)
    ]
    assert values(detect(images_df, model), "boxes", "problem") == [
        ([], "unreadable: the bitmap is cut off")
    ]


def test_model_load_error_fails_job_but_per_image_error_does_not(spark, model):
    widths = {"a.jpg": 1, "b.jpg": 2}
    images_df = make_df(
        spark,
        "image_files",
        [
            make_image_file(name, make_bitmap(widths[name], 2, (CAR, 0, 0, 1, 1)))
            for name in widths
        ],
    )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        detect(images_df, Model(lambda: 1 / 0)).collect()
    assert values(
        detect(images_df, with_min_image_size(model, 2)), "boxes.class_name", "problem"
    ) == [
        ([], "detector_error: ValueError('a side is shorter than 2 pixels')"),
        (["car"], None),
    ]


def test_top_detection_can_be_unrelated_to_image_category(spark):
    boxes_per_image = [
        [box(0, 0.5), box(2, 0.9), box(39, 0.9)],
        [box(40, 0.9), box(0, 0.25)],
        None,
    ]
    detections_df = make_df(
        spark,
        "image_boxes",
        [
            {"file_path": str(i), "boxes": boxes}
            for i, boxes in enumerate(boxes_per_image)
        ],
    )
    assert values(pictures.summarize(detections_df).drop("detected_at")) == [
        ("0", "class 2", 0.9, "promotional", 3),
        ("1", "class 40", 0.9, "other", 1),
        ("2", "none", 0.0, "other", 0),
    ]


def test_detector_accuracy_matches_reference_implementation(spark, data_dir):
    def filter_valid_boxes(boxes):
        complete = [
            b
            for b in boxes or []
            if b and b["class_id"] is not None and len(b["bbox"] or []) == 4
        ]
        finite = [
            b
            for b in complete
            if all(coord is not None and math.isfinite(coord) for coord in b["bbox"])
        ]
        return [
            b
            for b in finite
            if b["bbox"][0] < b["bbox"][2] and b["bbox"][1] < b["bbox"][3]
        ]

    def compute_iou(a, b):
        intersection = math.prod(
            max(min(a[i + 2], b[i + 2]) - max(a[i], b[i]), 0) for i in (0, 1)
        )
        return intersection / (
            sum((bbox[2] - bbox[0]) * (bbox[3] - bbox[1]) for bbox in (a, b))
            - intersection
        )

    prediction_counts = Counter()
    label_counts = Counter()
    true_positives = Counter()
    query = "SELECT boxes, drawn_boxes FROM image_boxes JOIN image_labels USING (file_path) WHERE drawn_boxes NOT NULL"
    for predictions, labels in connect(data_dir).sql(query).fetchall():
        unmatched_labels = filter_valid_boxes(labels)
        label_counts.update(label["class_id"] for label in unmatched_labels)
        confident_predictions = [
            b
            for b in filter_valid_boxes(predictions)
            if 0.25 < (b["confidence"] or 0) <= 1
        ]
        for pred in sorted(confident_predictions, key=lambda b: -b["confidence"]):
            prediction_counts[pred["class_id"]] += 1
            ious = [
                compute_iou(pred["bbox"], label["bbox"])
                * (label["class_id"] == pred["class_id"])
                for label in unmatched_labels
            ]
            if max(ious, default=0) >= 0.5:
                true_positives[
                    unmatched_labels.pop(ious.index(max(ious)))["class_id"]
                ] += 1

    def compute_match_rate(class_id, totals):
        return true_positives[class_id] / totals[class_id] if totals[class_id] else None

    class_ids = sorted(prediction_counts + label_counts)
    expected = [
        (
            c,
            prediction_counts[c],
            label_counts[c],
            true_positives[c],
            compute_match_rate(c, prediction_counts),
            compute_match_rate(c, label_counts),
        )
        for c in class_ids
    ]
    assert (
        true_positives
        and values(picture_queries.detector_accuracy(spark, data_dir)) == expected
    )


CLASS_NAMES = {0: "person", 1: "cart"}

# Centre (x, y), width, height and two class scores per candidate box, for a 32x32 pixel input.
CANDIDATES = np.array(
    [
        [8, 16, 8, 8, 0.9, 0.1],
        [8, 16.5, 8, 8, 0.8, 0.1],
        [8, 16, 8, 8, 0.1, 0.5],
        [30, 16, 8, 8, 0.75, 0],
        [9, 9, 2, 2, 0.2, 0],
    ],
    dtype=np.float32,
).T[np.newaxis]


def test_image_is_letterboxed_to_model_input_size():
    input_feeds = []
    session = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="pixels")],
        run=lambda _, feed: input_feeds.append(feed) or [CANDIDATES],
    )
    red_image = decode_bitmap(make_bitmap(64, 32, (PERSON, 0, 0, 64, 32)))
    list(NeuralDetector(session, CLASS_NAMES, 32)(red_image, 0.25))
    tensor = input_feeds[0]["pixels"]
    assert (tensor.shape, tensor.dtype) == ((1, 3, 32, 32), np.float32)
    assert np.allclose(tensor[0, :, 8:24].mean(axis=(1, 2)), [1, 0, 0]) and np.allclose(
        tensor[0, :, :8], 114 / 255
    )


def test_onnx_model_runs_in_spark_tasks(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "network.onnx").write_bytes(_build_constant_onnx_model(CANDIDATES))
    classes_df = make_df(
        spark,
        "object_classes",
        [
            {"class_id": class_id, "class_name": CLASS_NAMES[class_id]}
            for class_id in CLASS_NAMES
        ],
    )
    onnx_model = build_neural_model(
        str(tmp_path / "network.onnx"), classes_df, input_side=32, decode=decode_bitmap
    )
    detections = (
        detect(
            make_df(
                spark, "image_files", [make_image_file("a.jpg", make_bitmap(64, 32))]
            ),
            onnx_model,
        )
        .first()
        .boxes
    )
    assert [(b.class_name, b.confidence, b.bbox) for b in detections] == [
        ("person", 0.75, [52, 8, 64, 24]),
        ("person", pytest.approx(0.9), [8, 8, 24, 24]),
        ("cart", 0.5, [8, 8, 24, 24]),
    ]


def _build_constant_onnx_model(output: np.ndarray) -> bytes:
    """Build an ONNX model that ignores its input and returns ``output``, hand-encoded by protobuf field number."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value

    def encode_message(*fields):
        return b"".join(
            encode_field(field_number, value) for field_number, value in fields
        )

    def encode_float_value_info(name):
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, 1)))))
        )

    tensor = encode_message(
        *[(1, dim) for dim in output.shape],
        (2, 1),
        (8, b"stored"),
        (9, output.tobytes())
    )
    node = encode_message((1, b"stored"), (2, b"candidates"), (4, b"Identity"))
    io_fields = (11, encode_float_value_info(b"pixels")), (
        12,
        encode_float_value_info(b"candidates"),
    )
    graph = encode_message((1, node), (2, b"graph"), (5, tensor), *io_fields)
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))
