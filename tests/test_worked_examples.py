"""Test analytics on small synthetic datasets against hand-computed results, covering both sides of each threshold."""

import json
import math
from datetime import date

import pytest

from channelmart.operators import (
    channels,
    fetches,
    lake_records,
    search,
    terms,
    trends,
    visual,
)
from channelmart.queries import collection, pictures
from channelmart.sources.datasets import create_local_df
from tests import builders
from tests.builders import (
    at,
    make_bitmap,
    fetch,
    make_df,
    make_lake_file,
    message,
    make_image_file,
    posts,
    record,
    values,
)

PHOTO = ("photo", None)


def create_posts_df(spark, *rows):
    """Create a posts DataFrame from (channel, timestamp, field overrides) tuples."""
    return posts(
        spark,
        [
            message(i, channel, timestamp, **overrides)
            for i, (channel, timestamp, overrides) in enumerate(rows)
        ],
    )


def test_volume_spike_requires_four_weeks_of_history_and_min_score_of_three(spark):
    february_rows = [
        (channel, f"2025-02-{day:02}", {}) for channel in "ab" for day in range(1, 29)
    ]
    march_rows = (
        [("a", "2025-03-01", {})] * 4
        + [("b", "2025-03-01", {})] * 3
        + [("b", "2025-03-30", {})]
    )
    assert values(
        trends.volume_spikes(create_posts_df(spark, *february_rows, *march_rows))
    ) == [
        ("a", date(2025, 3, 1), 4, 1.0, 3.0, True),
        ("b", date(2025, 3, 1), 3, 1.0, 2.0, False),
        ("b", date(2025, 3, 30), 1, 0.0, 1.0, False),
    ]


def test_people_lift_requires_two_images_per_group(spark):
    rows = [
        ("a", "promotional", 10, 1),
        ("a", "lifestyle", 16, 3),
        ("a", "other", 999, 9),
        ("b", "lifestyle", 1, 1),
    ]
    rows += [
        (channel, "product_display", views, 0) for channel in "ab" for views in (0, 8)
    ]
    images_df = create_local_df(
        spark,
        rows,
        "channel_name STRING, image_category STRING, views INT, forwards INT",
    )
    # The variances are 18 and 32, so the standard error is 5.
    assert values(visual.people_lift(images_df)) == [
        ("a", 2, 2, 13.0, 4.0, 3.25, None, pytest.approx(9 / 5))
    ]


def test_monthly_engagement_includes_months_without_posts(spark):
    december_rows = [
        ("a", "2024-12-31T23:59:59", {"views": 10, "forwards": 2}),
        ("a", "2024-12-01", {}),
    ]
    assert values(
        trends.monthly_engagement(
            create_posts_df(spark, *december_rows, ("a", "2025-02-01", {"views": 5}))
        )
    ) == [
        ("a", date(2024, 12, 1), 2, 12, 5.0, None, 12),
        ("a", date(2025, 1, 1), 0, 0, None, -12, 12),
        ("a", date(2025, 2, 1), 1, 5, 5.0, 5, 17),
    ]


def test_reverted_text_creates_new_version(spark):
    snapshots = [
        (1, "2025-07-09", None),
        (2, "2025-07-10", ""),
        (4, "2025-07-11", ""),
        (3, "2025-07-11", "edit"),
    ]
    rows = [
        fetch(fetch_id, 1, fetched=day, message_text=text)
        for fetch_id, day, text in [*snapshots, snapshots[0]]
    ]
    assert values(fetches.text_versions(make_df(spark, "channel_posts", rows))) == [
        (1, "alpha", 1, "", at("2025-07-09"), at("2025-07-11"), False, 2),
        (1, "alpha", 2, "edit", at("2025-07-11"), at("2025-07-11"), False, 1),
        (1, "alpha", 3, "", at("2025-07-11"), None, True, 1),
    ]


def test_view_growth_is_grouped_by_post_age_at_previous_fetch(spark):
    snapshots = [
        ("01T11:59", 7),
        ("02T11:00", 10),
        ("02T12:00", 1),
        ("02T12:00", 30),
        ("02T13:00", None),
        ("02T16:00", 22),
    ]
    rows = [
        fetch(fetch_id, 1, fetched=f"2025-07-{time}", views=views)
        for fetch_id, (time, views) in enumerate(snapshots)
    ]
    assert values(fetches.view_growth(make_df(spark, "channel_posts", rows))) == [
        (0, 1, 20, 0, 20),
        (1, 1, -8, 1, -2),
    ]


def test_search_ranks_rare_terms_above_repeated_terms(spark):
    texts = ["syrup syrup", "cough drops", "syrup cheap", "other things"]
    posts_df = create_posts_df(
        spark, *[("a", "2025-01-01", {"message_text": text}) for text in texts]
    )
    ranked = values(
        search.rank_by_relevance(posts_df, "Cough syrup"),
        "hit_rank",
        "message_id",
        "score",
    )
    # All posts are of average length, so the BM25 score is IDF for one occurrence and IDF * 4.4 / 3.2 for two.
    expected_scores = [math.log(1 + 3.5 / 1.5), math.log(2) * 4.4 / 3.2, math.log(2)]
    assert ranked == list(
        zip([1, 2, 3], [1, 0, 2], map(pytest.approx, expected_scores), strict=True)
    )


def test_trending_term_requires_three_posts_and_weekly_growth(spark):
    sunday_rows = [
        ("a", "2025-06-01T23:59", {"message_text": text})
        for text in ("flat rising", "flat", "flat")
    ]
    monday_rows = [
        ("a", "2025-06-02", {"message_text": f"flat rising new {suffix}"})
        for suffix in ("rare rare", "rare", "")
    ]
    assert values(
        terms.trending(create_posts_df(spark, *sunday_rows, *monday_rows))
    ) == [
        (date(2025, 5, 26), 1, "flat", 3, 0, 4.0),
        (date(2025, 6, 2), 1, "new", 3, 0, 4.0),
        (date(2025, 6, 2), 2, "rising", 3, 1, 2.0),
    ]


def test_view_outliers_are_more_than_ten_deviations_above_median(spark):
    views_by_channel = {
        "a": [8, 9, 9, 10, 10, 10, 11, 20, 21],
        "steady": [5, 5, 5, 900],
    }
    posts_df = create_posts_df(
        spark,
        *[
            (channel, "2025-01-01", {"views": views})
            for channel in views_by_channel
            for views in views_by_channel[channel]
        ],
    )
    assert values(channels.view_outliers(posts_df)) == [(8, "a", 21, 10.0, 1.0, 11.0)]


def test_behavior_profile_computes_channel_metrics(spark):
    posts_df = create_posts_df(
        spark,
        (
            "a",
            "2025-05-30T20:00",
            {"views": 1, "message_text": "abcd", "image_path": "p"},
        ),
        ("a", "2025-05-31T20:59", {"views": 2, "message_text": "💊💊"}),
        ("a", "2025-06-01T09:00", {"views": 5, "forwards": 4}),
        ("a", "2025-06-05T09:30", {"views": 8, "image_path": " "}),
    )
    assert values(channels.behavior_profile(posts_df)) == [
        ("a", 4, 4, 3, 3, 9, 0.5, 0.25, 1.5, 3.5, 0.25)
    ]


def test_run_summary_deduplicates_posts_and_counts_only_first_seen_as_new(spark):
    rows = [
        fetch(1, 1, media=PHOTO),
        fetch(2, 1, media=PHOTO),
        fetch(3, 1, "beta", fetched="2025-07-09T23:59"),
    ]
    rows += [
        fetch(4, 1, fetched="2025-07-10"),
        fetch(5, 2, fetched="2025-07-10", media=PHOTO),
    ]
    images_df = make_df(
        spark, "image_files", [make_image_file("data/raw/images/alpha/1.jpg", b"")]
    )
    assert values(
        fetches.run_summary(make_df(spark, "channel_posts", rows), images_df)
    ) == [
        (date(2025, 7, 9), None, 2, 2, 2, 2, 1, 0),
        (date(2025, 7, 9), "alpha", 1, 1, 1, 1, 1, 0),
        (date(2025, 7, 9), "beta", 1, 1, 1, 1, 0, 0),
        (date(2025, 7, 10), None, 1, 2, 1, 2, 1, 1),
        (date(2025, 7, 10), "alpha", 1, 2, 1, 2, 1, 1),
    ]


def test_pending_changes_lists_changed_columns(spark):
    defaults = {"date": "2025-07-01T12:00", "message_text": "", "has_media": False}
    raw_df = make_df(
        spark,
        "raw_messages",
        [message(1, views=5, **defaults), message(2, views=5, forwards=0, **defaults)],
    )
    older_file = make_lake_file("z.json", [record(1, views=99)], "2025-07-07")
    lake_df = make_df(
        spark,
        "lake_files",
        [
            older_file,
            make_lake_file(
                "a.json", [record(1, views=5), record(2, views=3), record(3)]
            ),
        ],
    )
    assert values(
        lake_records.pending_changes(
            lake_records.with_typed_fields(lake_records.parse_json_files(lake_df)),
            raw_df,
        )
    ) == [
        (1, "alpha", "a.json", "unchanged", "", 0),
        (2, "alpha", "a.json", "update", "views,forwards", -2),
        (3, "alpha", "a.json", "insert", "", None),
    ]


def test_writes_missing_and_invalid_image_reports(spark, tmp_path):
    contents = {1: make_bitmap(32, 32), 2: make_bitmap(31, 32), 3: b""}
    image_rows = [
        make_image_file(f"data/raw/images/alpha/{message_id}.jpg", content)
        for message_id, content in contents.items()
    ]
    fetch_rows = [fetch(1, 1, media=PHOTO), fetch(2, 4, media=PHOTO), fetch(3, 5)]
    input_dir = builders.write_tables(
        tmp_path / "in", image_files=image_rows, channel_posts=fetch_rows
    )
    collection.image_manifest(spark, input_dir, str(tmp_path))
    pictures.validate_image_files(spark, input_dir, str(tmp_path))

    pending_df = spark.read.parquet(f"{tmp_path}/pending_downloads/data/*")
    assert values(pending_df) == [(4, "alpha", "data/raw/images/alpha/4.jpg", False)]
    invalid_df = spark.read.parquet(f"{tmp_path}/faulty_pictures/data/*")
    assert values(invalid_df, "status", "width") == [
        ("empty", None),
        ("low_resolution", 31),
    ]
    lines = [
        line
        for file in tmp_path.glob("picture_status_counts/data/*/part-*")
        for line in file.read_text().split()
    ]
    assert {row["status"]: row["count"] for row in map(json.loads, lines)} == {
        "ok": 1,
        "low_resolution": 1,
        "empty": 1,
    }
