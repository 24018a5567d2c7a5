"""Tests for detecting renamed channels and merging their posts, using synthetic data."""

from hashlib import md5

import pytest

from channelmart.operators import channel_identity
from channelmart.queries import warehouse
from channelmart.sources.tables import Table
from tests.builders import (
    Stopped,
    at,
    fetch,
    make_df,
    message,
    inject_failure,
    values,
    write_tables,
)
from tests.comparison import assert_matches_sql


def stored(channel, message_ids, posted="2025-07-01T12:00", loaded="2025-07-02"):
    return [
        message(n, channel, posted, message_text=f"post {n}", loaded_at=at(loaded))
        for n in message_ids
    ]


def fetched(channel, message_ids, fetch_date, **overrides):
    base_fetch_id = 100 * int(fetch_date[-2:])
    return [
        fetch(
            base_fetch_id + n, n, channel, fetched=fetch_date, message_text=f"post {n}"
        )
        | overrides
        for n in message_ids
    ]


def collect_channel_history(spark, raw_messages, fetches):
    observations_df = channel_identity.extract_name_observations(
        make_df(spark, "raw_messages", raw_messages),
        make_df(spark, "channel_posts", fetches),
    )
    return values(channel_identity.channel_history(observations_df))


def key(channel_name):
    return md5(channel_name.encode()).hexdigest()


def test_reverting_a_rename_creates_a_third_version(spark):
    names_by_date = {"2025-07-09": "b", "2025-07-10": "b", "2025-07-15": "a"}
    fetches = [
        row
        for day, name in names_by_date.items()
        for row in 2 * fetched(name, [1, 2, 3], day)
    ]
    assert collect_channel_history(spark, stored("a", [1, 2, 3]), fetches) == [
        (key("a"), 1, "a", at("2025-07-02"), at("2025-07-09"), False),
        (key("a"), 2, "b", at("2025-07-09"), at("2025-07-15"), False),
        (key("a"), 3, "a", at("2025-07-15"), None, True),
    ]


def test_chained_renames_share_a_channel_key_but_reposts_and_weak_matches_do_not(spark):
    raw_messages = stored("old", [1, 2, 3]) + stored(
        "copier", [1, 2, 3], "2025-07-01T13:00"
    )
    raw_messages += stored("unseen", [1], loaded=None)
    fetches = fetched("middle", range(1, 8), "2025-07-09") + fetched(
        "new", [5, 6, 7], "2025-07-15"
    )
    fetches += fetched("two posts", [1, 2], "2025-07-16")
    fetches += [
        row
        for name in ("mute", "silent")
        for row in fetched(name, [1, 2, 3], "2025-07-17", message_text="")
    ]
    assert {
        (name, channel_key, version)
        for channel_key, version, name, *_ in collect_channel_history(
            spark, raw_messages, fetches
        )
    } == {
        *[
            (name, key("old"), version)
            for version, name in enumerate(["old", "middle", "new"], start=1)
        ],
        *[(name, key(name), 1) for name in ("copier", "two posts", "mute", "silent")],
    }


def test_rerun_produces_same_merged_fact_after_upsert_overwrites_matching_posts(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in",
        raw_messages=stored("a", [1, 2, 3, 4]) + stored("other", [1], loaded=None),
        channel_posts=fetched("b", [1, 2, 3], "2025-07-09", views=5)
        + fetched("b", [5], "2025-07-30", views=5),
        recrawl_posts=[
            *fetched("a", [1, 2], "2025-07-20", message_text="edited"),
            *fetched("b", [3], "2025-07-21", posted_at=None),
            *fetched("b", [5], "2025-07-22", views=9),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            Table,
            "commit",
            inject_failure(
                Table.commit, lambda table, *_: table.location.endswith("history")
            ),
        )
        warehouse.merge_renamed_channels(spark, data_dir, f"{tmp_path}/out")
    merged_df = warehouse.merge_renamed_channels(spark, data_dir, f"{tmp_path}/out")
    assert values(
        merged_df,
        "channel_name",
        "message_id",
        "channel_key",
        "message_text",
        "views",
        "names_seen",
    ) == [
        ("b", 1, key("a"), "edited", 0, 2),
        ("b", 2, key("a"), "edited", 0, 2),
        ("b", 4, key("a"), "post 4", 0, 1),
        ("b", 5, key("a"), "post 5", 9, 1),
        ("other", 1, key("other"), "post 1", 0, 1),
    ]
    assert_matches_sql(merged_df, warehouse.MERGE_RENAMED_CHANNELS_SQL, data_dir)
