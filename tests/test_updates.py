"""Tests that incremental mart updates process only changed data and match a full rebuild."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from channelmart.operators import marts
from channelmart.plans import builds
from tests.builders import NOW, Stopped, make_df, message, values

MODELS = ("dim_channels", "fct_messages")


def day(offset):
    return str(date(2025, 1, 1) + timedelta(offset))


def list_part_files(table, parts):
    return [
        file
        for part in sorted(parts)
        for file in Path(table.part_path(part)).glob("part-*")
    ]


def test_incremental_channel_update_matches_rebuild_or_is_flagged_for_recount(spark):
    rng = random.Random(0)
    unchanged, removed, added = (
        [
            message(n, f"c{rng.randrange(80)}", date=day(rng.randrange(5)))
            for n in range(100)
        ]
        for _ in range(3)
    )

    def make_staged_df(rows):
        return marts.stage_messages(make_df(spark, "raw_messages", rows))

    updated_df = marts.apply_channel_changes(
        marts.channel_dimension(make_staged_df(unchanged + removed)),
        make_staged_df(removed),
        make_staged_df(added),
    )
    expected_df = marts.channel_dimension(make_staged_df(unchanged + added))
    assert values(updated_df, "channel_name", "total_messages") == values(
        expected_df, "channel_name", "total_messages"
    )
    unflagged_rows = values(
        updated_df.filter("NOT needs_recount").drop("needs_recount")
    )
    assert len(unflagged_rows) > 30 and set(unflagged_rows) < set(values(expected_df))
