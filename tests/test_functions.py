"""Test column functions against hand-computed values and Python's parsers. Malformed inputs are synthetic."""

import csv
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from channelmart.functions import dates, json_values, keys, paths, text, wildcards
from channelmart.sources.datasets import create_local_df
from tests.builders import at


@pytest.fixture
def evaluate(spark):
    def evaluate(function, inputs, data_type="STRING"):
        df = create_local_df(
            spark, [(value,) for value in inputs], f"value {data_type}"
        )
        return dict(
            zip(
                inputs,
                (row[0] for row in df.select(function(F.col("value"))).collect()),
                strict=True,
            )
        )

    return evaluate


def test_iso_timestamps_are_parsed_as_utc(evaluate):
    expected = {
        "2024-01-15": at("2024-01-15"),
        "2024-01-15T01:30:00+03:00": at("2024-01-14T22:30"),
        "2024-01-15T01:30:00-00:30": at("2024-01-15T02:00"),
        "2024-01-15T01:30+0545": at("2024-01-14T19:45"),
        "2024-01-15T01-05": at("2024-01-15T06:00"),
        "2024-01-15 01:30:59.9999999Z": at("2024-01-15T01:30:59.999999"),
        "20240115T013000": at("2024-01-15T01:30"),
        "2025-03-09T02:30:00": at("2025-03-09T02:30"),
        "2025-W23-1": at("2025-06-02"),
        "2020W537T23:30-01:00": at("2021-01-04T00:30"),
    }
    invalid_inputs = [
        "",
        "2024",
        "2024-01",
        "2024-0115",
        "2024-02-30",
        "2024-01-15T25:00",
    ]
    invalid_inputs += [
        "2024-01-15\n",
        "15/01/2024",
        "1 2 3",
        None,
        "2025-W53-1",
        "2025-W00-1",
        "2025-W23-8",
        "Wednesday",
    ]
    assert evaluate(
        dates.parse_iso_timestamp, [*expected, *invalid_inputs]
    ) == expected | dict.fromkeys(invalid_inputs)


def test_iso_text_matches_python_isoformat(evaluate):
    timestamps = [
        at("2025-03-09T02:30"),
        at("2024-01-15T00:00:00.5"),
        at("0987-01-01T23:59:59.000001"),
    ]
    expected = {ts: f"{ts.isoformat()}+00:00" for ts in timestamps} | {None: None}
    assert evaluate(dates.iso_text, list(expected), "TIMESTAMP_NTZ") == expected


def test_strict_cast_does_not_coerce_json_types(evaluate):
    expected = {"12": 12, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", '"12"', "12.0", "1e1", "true", "null"])
    assert (
        evaluate(
            lambda value: json_values.strict_cast(F.parse_json(value), "int"),
            list(expected),
        )
        == expected
    )


def test_wildcards_match_recursive_reference_implementation(spark):
    @cache
    def is_match(pattern, subject):
        if not pattern:
            return not subject
        if pattern[0] == "%":
            return any(
                is_match(pattern[1:], subject[offset:])
                for offset in range(len(subject) + 1)
            )
        if pattern[0] == "\\":
            return subject[:1] == pattern[1] and is_match(pattern[2:], subject[1:])
        return (
            bool(subject)
            and pattern[0] in ("_", subject[0])
            and is_match(pattern[1:], subject[1:])
        )

    rng = random.Random(2)
    keywords = [
        "".join(rng.choices("a.%_\\💊", k=rng.randrange(1, 5))) for _ in range(80)
    ]
    subjects = [
        "".join(rng.choices("aa.%_\\💊\n", k=rng.randrange(7))) for _ in range(200)
    ]
    matches = F.array(
        *[
            wildcards.contains_pattern(keyword).matches(F.col("subject"))
            for keyword in keywords
        ]
    )
    df = create_local_df(
        spark, [(subject,) for subject in subjects], "subject STRING"
    ).select("subject", matches)
    for subject, actual in df.collect():
        assert actual == [is_match(f"%{keyword}%", subject) for keyword in keywords]


def test_many_wildcards_do_not_backtrack(evaluate):
    subject = "a" * 4000
    assert evaluate(wildcards.contains_pattern("a%" * 30 + "b").matches, [subject]) == {
        subject: False
    }


def test_terms_require_three_characters_and_a_non_digit(evaluate):
    expected = {
        "abc": True,
        "ab": False,
        "123": False,
        "123\n": True,
        "50%": True,
        "١٢٣": True,
        "💊💊": False,
    }
    assert evaluate(text.is_term, list(expected)) == expected


def test_channel_folder_names_are_sanitized(evaluate):
    expected = {
        '<a>:"b"/\\|?*': "_a___b______",
        " \t Shop \n": "Shop",
        "a  b": "a  b",
        " ": "",
    }
    assert evaluate(paths.channel_folder, list(expected)) == expected


def test_picture_key_uses_first_images_path_segment(evaluate):
    expected = {
        "data/images/shop/1.JPG": ("shop", "1"),
        "data\\images\\shop\\1.2.png": ("shop", "1.2"),
        "images/images/7.jpg": ("images", "7"),
        "images/old/images/shop/7.jpg": ("old", "images"),
        "images/7.jpg": None,
        "Images/shop/7.jpg": None,
    }
    assert evaluate(paths.picture_key, list(expected)) == expected


def test_surrogate_key_treats_null_as_empty_string(spark):
    df = create_local_df(
        spark, [("a", None), ("a", ""), (None, "a")], "first STRING, second STRING"
    )
    with_null, with_empty, swapped = (
        row[0] for row in df.select(keys.surrogate_key("first", "second")).collect()
    )
    assert with_null == with_empty != swapped
