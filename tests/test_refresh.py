"""Test that incremental loads and mart refreshes write only changed rows."""

from datetime import date, timedelta

import pytest
from channelmart.operators.marts import DayRange
from channelmart.operators.quality import IMAGE_MODELS
from channelmart.plans import builds
from channelmart.sources.datasets import create_local_df
from channelmart.sources.keyed import KeyedTable, KeyRanges
from tests.builders import NOW, values

PHOTO_MEDIA = ("photo", None)


def test_change_detection_compares_all_but_ignored_columns(spark, tmp_path):
    schema = "id INT, a STRING, b STRING, seen STRUCT<at: TIMESTAMP_NTZ>, stamp INT"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], KeyRanges("'all'", "id"))
    table.upsert(
        create_local_df(spark, [(n, "x", None, (NOW,), 0) for n in range(8)], schema)
    )
    incoming = [
        (0, "x", None, (NOW,), 0),
        (1, "x", None, (NOW,), 1),
        (2, None, "x", (NOW,), 0),
        (3, "x", "", (NOW,), 0),
        (4, "x", "null", (NOW,), 0),
        (5, "X", None, (NOW,), 0),
        (6, "x", None, (NOW + timedelta(microseconds=1),), 0),
        (7, "x", None, None, 0),
        (8, "x", None, (NOW,), 0),
    ]
    assert (
        values(
            table.without_stored(
                create_local_df(spark, incoming, schema), ignoring=["stamp"]
            )
        )
        == incoming[2:]
    )
    assert table.without_stored(create_local_df(spark, [], schema)).isEmpty()
