"""A small synthetic dataset of edge cases: nulls, ties, duplicates, boundary values and corrupt records."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests import builders
from tests.builders import BOTTLE, CAR, PERSON, Record

CHANNELS = ["ZorvellaPharma"] * 5 + [
    "a/b",
    "a|b",
    "a_b",
    "Shop ",
    "shop",
    'x, "y"',
    "ሞቀሊ 💊",
    " ",
    "images",
    "Ａ",
]
FOLDERS = ["ZorvellaPharma"] * 3 + [
    "a_b",
    "Shop",
    "shop",
    "x, _y_",
    "ሞቀሊ 💊",
    "images",
    "",
    " padded ",
]
WORDS = [
    "Zelvarin",
    "SYRUP",
    "children",
    "50%",
    "123",
    "123\n",
    "ab",
    "",
    "b_12",
    "крем",
    "💊💊💊",
    "a\tb",
    "ée",
    "a\\b",
]
ADVERTS = [
    f"advert number {number} that is long enough to link channels"
    for number in range(12)
]
EDGE_TIMES = [
    None,
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 1, 1),
    datetime(2021, 1, 1),
    datetime(2025, 3, 9, 2, 30, 0, 500000),
    datetime(2025, 5, 31),
    datetime(2025, 6, 30, 23, 59, 59),
    datetime(2025, 7, 19, 2),
    datetime(2025, 7, 19, 2, 0, 0, 1),
    datetime(2030, 12, 31, 23, 59, 59),
    datetime(2031, 1, 1),
]
COUNTS = [None, 0, -3, 2**31 - 1, -(2**31), *range(95, 125)]
CATEGORIES = [None, "promotional", "product_display", "lifestyle", "other", "Other"]


def write(data_dir: Path) -> str:
    rng = random.Random(5)
    images = _random_image_files(rng)
    return builders.write_tables(
        data_dir,
        raw_messages=_random_raw_messages(rng),
        channel_posts=_random_fetches(rng),
        lake_files=_random_lake_files(rng),
        image_files=images,
        image_boxes=[_random_boxes(rng, image["file_path"]) for image in images[5:]],
        image_labels=[
            _random_image_label(rng, image["file_path"]) for image in images[:-5]
        ],
        detection_lines=_random_detection_lines(rng),
        raw_detections=_random_raw_detections(rng),
        object_classes=[
            *builders.CLASSES,
            {"class_id": 41, "class_name": "cup", "rgb": BOTTLE},
        ],
        report_requests=_random_requests(rng),
    )


def _random_keys(rng: random.Random, count: int) -> list[tuple[int, str]]:
    return sorted(
        {
            (rng.choice([*range(1, 120), 5_000_000_000, -4]), rng.choice(CHANNELS))
            for _ in range(count)
        }
    )


def _random_text(rng: random.Random) -> str | None:
    typical_text = " ".join(rng.choices(WORDS, k=rng.randrange(9)))
    return rng.choices(
        [typical_text, None, "x" * 600 + " zelvarin", rng.choice(ADVERTS)],
        [60, 5, 2, 1],
    )[0]


def _random_timestamp(rng: random.Random, days: int = 60) -> datetime | None:
    recent = datetime(2025, 7, 2) - timedelta(
        days=rng.randrange(days), minutes=5 * rng.randrange(40)
    )
    return rng.choice(EDGE_TIMES) if rng.random() < 0.2 else recent


def _path(rng: random.Random, message_id: int) -> str | None:
    return rng.choice(
        [
            None,
            "",
            "  ",
            "\t",
            *[f"data/raw/images/{rng.choice(FOLDERS)}/{message_id}.jpg"] * 5,
        ]
    )


def _random_raw_messages(rng: random.Random) -> list[Record]:
    return [
        {
            "message_id": message_id,
            "channel_name": channel,
            "message_date": _random_timestamp(rng),
            "message_text": _random_text(rng),
            "views": rng.choice(COUNTS),
            "forwards": rng.choice(COUNTS),
            "has_media": rng.choice([None, True, False]),
            "image_path": _path(rng, message_id),
            "loaded_at": _random_timestamp(rng),
        }
        for message_id, channel in _random_keys(rng, 700)
    ]


def _random_fetches(rng: random.Random) -> list[Record]:
    media_types = [
        ("photo", None),
        ("document", "image/png"),
        ("document", "IMAGE/PNG"),
        ("poll", "image/png"),
        (None, None),
    ]
    fetches = [
        {
            "fetch_id": fetch_id,
            "fetched_at": datetime(2025, 7, 9 + rng.randrange(3), 2, rng.randrange(2)),
            "message_id": rng.choice([1, *range(1, 25)]),
            "channel_name": rng.choice([*CHANNELS, "c" * 300]),
            "posted_at": _random_timestamp(rng, days=2),
            "message_text": rng.choice([None, "", "same", "same", _random_text(rng)]),
            "views": rng.choice(COUNTS),
            "forwards": rng.choice(COUNTS),
            "media": rng.choice([None, *media_types]),
            "entities": rng.choice([None, [], [None], ["Bold", None, "Url"]]),
        }
        for fetch_id in rng.sample(range(1000), 400)
    ]
    return fetches + fetches[:40]


def _random_lake_files(rng: random.Random) -> list[Record]:
    dates = [
        "2025-07-01T23:30:00-03:30",
        "2025-07-01T00:00:00.25Z",
        "2025-07-01 10:00:00",
        "2025-06-01",
        "2025-02-30",
    ]
    bad_values = {
        "message_id": [None, "7", 7.5, 2**63, True],
        "channel_name": [None, 5, "c" * 256],
        "message_date": [None, 20250701, "2025", "soon"],
        "message_text": [None, ["text"]],
        "views": [None, "1.2K", 2**31, 12.0],
        "has_media": [None, "yes", 1],
        "image_path": ["p" * 501, {}],
        "extra": [4.5, {"like": [1]}],
    }

    def random_element() -> object:
        record = builders.record(
            rng.randrange(1, 25), rng.choice(CHANNELS), rng.choice(dates)
        )
        record |= {
            "message_text": _random_text(rng),
            "views": rng.choice(COUNTS),
            "has_media": True,
        }
        if rng.random() < 0.5:
            field = rng.choice(list(bad_values))
            record[field] = rng.choice(bad_values[field])
        record.pop(rng.choice([*bad_values, *[None] * 20]), None)
        return rng.choices(
            [record, None, 17, [], {}, json.dumps(record)], [40, 1, 1, 1, 1, 1]
        )[0]

    def random_content() -> str:
        valid_json = json.dumps(
            [random_element() for _ in range(rng.randrange(9))],
            ensure_ascii=rng.random() < 0.5,
        )
        contents = [
            valid_json,
            valid_json[:-2],
            valid_json + " x",
            "",
            "null",
            '{"message_id": 1}',
        ]
        return rng.choices(contents, [20, 1, 1, 1, 1, 1])[0]

    path_templates = ["2025-07-01/{}.json"] * 4 + ["2025-06-30/{}.json"]
    path_templates += ["2025-07-01/{}.json.tmp", "2025-07-01/{}.JSON", "{}.json"]
    return [
        builders.make_lake_file(
            f"lake/c{i}/" + rng.choice(path_templates).format(rng.choice(FOLDERS)),
            random_content(),
            f"2025-07-0{rng.randrange(7, 9)}",
        )
        for i in range(90)
    ]


def _random_image_files(rng: random.Random) -> list[Record]:
    def random_shape() -> tuple[int, int, int, int, int]:
        x, y = rng.randrange(20), rng.randrange(20)
        return (
            rng.choice([PERSON, BOTTLE, CAR]),
            x,
            y,
            x + rng.randrange(1, 14),
            y + rng.randrange(1, 14),
        )

    def random_content() -> bytes:
        shapes = [random_shape() for _ in range(rng.randrange(4))]
        bitmap = builders.make_bitmap(
            rng.randrange(30, 35), 33, *shapes, top_down=rng.random() < 0.2
        )
        corrupt_variants = [
            b"",
            b"<html>",
            bitmap[:53],
            bitmap[:-1],
            bitmap[:28] + b"\x08" + bitmap[29:],
        ]
        return rng.choice(corrupt_variants) if rng.random() < 0.2 else bitmap

    names = ["{}.jpg"] * 12 + ["{}.JPG", "{}.2.png", "0{}.webp", "+{}.gif", " {} .bmp"]
    names += ["{}.txt", ".jpg", "0.jpg", "9" * 20 + ".jpg"]
    roots = ["data/raw/images/{}/"] * 12 + [
        "data\\raw\\images\\{}\\",
        "thumbs/{}/",
        "images/",
        "images/old/images/{}/",
    ]
    paths = {
        rng.choice(roots).format(rng.choice(FOLDERS))
        + rng.choice(names).format(rng.randrange(1, 25))
        for _ in range(200)
    }
    return [
        builders.make_image_file(path, random_content(), f"2025-07-1{rng.randrange(2)}")
        for path in sorted(paths)
    ]


def _random_bbox(rng: random.Random) -> list[float | None] | None:
    x, y = rng.randrange(4), rng.randrange(4)
    malformed = [
        None,
        [1, 2, 3],
        [5, 0, 5, 9],
        [0, 0, float("inf"), 9],
        [0, 0, float("nan"), 9],
        [0, None, 9, 9],
    ]
    return rng.choice(malformed) if rng.random() < 0.15 else [x, y, x + 9, y + 9]


def _inject_nulls(rng: random.Random, items: list) -> list | None:
    return rng.choice([items] * 6 + [None, [None, *items]])


def _random_boxes(rng: random.Random, path: str) -> Record:
    confidences = [
        None,
        float("nan"),
        1.5,
        -1.0,
        0.1,
        0.25,
        0.4,
        0.55,
        0.69995,
        0.9,
        0.9,
        1.0,
    ]
    boxes = [
        builders.box(
            rng.choice([0, 0, 39, 40, 79, None]),
            rng.choice(confidences),
            _random_bbox(rng),
        )
        for _ in range(rng.randrange(8))
    ]
    return {
        "file_path": path,
        "detected_at": builders.NOW,
        "boxes": _inject_nulls(rng, boxes),
    }


def _random_image_label(rng: random.Random, path: str) -> Record:
    class_ids = [0, 0, 39, 5, None]
    annotations = [
        {"class_id": rng.choice(class_ids), "bbox": _random_bbox(rng)}
        for _ in range(rng.randrange(5))
    ]
    return {
        "file_path": path,
        "fold": rng.choice(["train", "test"]),
        "category": rng.choice(CATEGORIES),
        "drawn_boxes": _inject_nulls(rng, annotations),
    }


def _random_detection_lines(rng: random.Random) -> list[Record]:
    def random_line() -> str:
        fields = [
            rng.choice(
                [
                    *map(str, range(1, 25)),
                    "0",
                    "-0",
                    "+7",
                    "",
                    "abc",
                    "1.0",
                    "9" * 20,
                    " 5\t",
                ]
            ),
            rng.choice([*FOLDERS, "c" * 256]),
            rng.choice(["", 'a, "b"/7.jpg', "images/7.jpg", "images/8.jpg", "p" * 501]),
            rng.choice(["", "none", " person ", "bottle"]),
            rng.choice(
                [
                    "",
                    "0.69995",
                    "-0.00005",
                    "7.5e-1",
                    ".5",
                    "1.",
                    "83%",
                    "0,83",
                    "9.99995",
                    "NaN",
                ]
            ),
            rng.choice(["", "other", "promotional"]),
            rng.choice(["", "2", "+3", "2.0", "-1", "3000000000"]),
            "extra",
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            fields[: rng.choice([0, 5, 6, 7, 7, 7, 7, 7, 8])]
        )
        return buffer.getvalue() + rng.choice([""] * 15 + [',"cut off'])

    return [
        {
            "file_path": f"processed/2025-07-0{day}/run.csv",
            "line_no": line_no,
            "line_text": random_line(),
        }
        for day in (2, 5)
        for line_no in range(1, 150)
    ]


def _random_raw_detections(rng: random.Random) -> list[Record]:
    return [
        {
            "message_id": message_id,
            "channel_name": channel,
            "image_path": _path(rng, message_id),
            "detected_class": rng.choice([None, "none", "person", *"ABCDEFGHIJ"]),
            "confidence_score": rng.choice(
                [None, Decimal("0.6999"), Decimal("0.7"), Decimal("0.9123")]
            ),
            "image_category": rng.choice(CATEGORIES),
            "num_detections": rng.choice([None, 0, 1, 7]),
        }
        for message_id, channel in _random_keys(rng, 900)
    ]


def _random_requests(rng: random.Random) -> list[Record]:
    keywords = [
        None,
        "",
        "ZELVARIN",
        "%",
        "_",
        "50%",
        "50\\%",
        "50\\",
        "b\\_12",
        "a\\\\b",
        "\\syrup",
        "💊_💊",
        "ab%КРЕМ",
    ]
    return [
        {
            "request_id": request_id,
            "endpoint": rng.choice(["search"] * 6 + ["activity"] * 6 + ["health"]),
            "requested_on": rng.choice(
                [date(2025, 6, 30), date(2025, 6, 3), date(2020, 1, 5)]
            ),
            "search_text": keywords[request_id % len(keywords)],
            "channel_name": rng.choice([None] * 6 + ["", "Shop", *CHANNELS]),
            "row_limit": rng.choice([None, None, 1, 3, 100, 0, 101]),
            "period_type": rng.choice([None, "daily", "weekly", "weekly", "Daily"]),
            "days_back": rng.choice([None, 1, 7, 365, 0, 366]),
        }
        for request_id in range(130)
    ]
