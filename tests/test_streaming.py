"""Tests for streaming jobs, covering restarts, late data and failures between commits."""

import itertools
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from channelmart import schemas
from channelmart.queries import streams
from channelmart.sources.tables import Table
from channelmart.sources.warehouse import RawDetections, RawMessages
from channelmart.streaming import (
    activity,
    alerts,
    batches,
    bursts,
    engagement,
    raw_tables,
)
from channelmart.vision.colour_model import build_colour_model
from tests import builders
from tests.builders import (
    NOW,
    PERSON,
    at,
    box,
    fetch,
    make_df,
    make_lake_file,
    make_image_file,
    record,
    values,
)
from tests.comparison import assert_matches_sql, connect


class LandingFolder:
    """A landing folder to which a test adds one file at a time."""

    def __init__(self, spark, folder, name):
        self._folder = folder / name
        self._name = name
        self._numbers = itertools.count()
        self.stream = batches.read_landing_stream(
            spark, str(self._folder), schemas.INPUT_TABLES[name]
        )

    def add(self, *rows):
        file = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(builders.make_arrow_table(self._name, rows), file)
        return file


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Return a helper that runs a job and fails it mid-batch, right after it commits to the named table."""

    def run(job, table_name):
        original_commit = Table.commit

        def commit_and_fail(table, *args):
            original_commit(table, *args)
            if table.location.endswith(table_name):
                raise builders.Stopped

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(Table, "commit", commit_and_fail)
            job()

    return run


def test_late_arriving_file_does_not_overwrite_newer_records(
    spark, tmp_path, stop_after_commit
):
    landing = LandingFolder(spark, tmp_path, "lake_files")
    table = RawMessages(spark, str(tmp_path / "raw"))

    def ingest():
        raw_tables.ingest_lake_files(
            landing.stream, table, str(tmp_path / "checkpoint"), NOW
        )

    landing.add(
        make_lake_file("new.json", [record(1, views=2)], "2025-07-08"),
        make_lake_file("cut.json", "["),
    )
    stop_after_commit(ingest, "quarantine")
    late_file = landing.add(
        make_lake_file(
            "old.json", [record(1, views=1), record(2, views=1)], "2025-07-01"
        )
    )
    os.utime(late_file, (0, 0))
    ingest()
    assert values(table.read(), "message_id", "views") == [(1, 2), (2, 1)]
    assert values(table.quarantine.read(), "file_path") == ["cut.json"]

    committed_version = table.version()
    ingest()
    assert table.version() == committed_version


def test_lake_stream_ingests_new_and_modified_files(spark, tmp_path):
    root = builders.write_file_tree(
        tmp_path / "lake",
        {"_a.json": [record(1, views=1)], "b.json": [record(2, views=1)]},
    )
    os.utime(f"{root}/_a.json", (0, 0))
    table = RawMessages(spark, str(tmp_path / "raw"))
    folder = str(tmp_path / "landing")
    for _ in range(2):
        raw_tables.ingest_lake_files(
            batches.read_lake_stream(spark, root, folder),
            table,
            str(tmp_path / "checkpoint"),
        )
        builders.write_file_tree(tmp_path / "lake", {"_a.json": [record(1, views=9)]})
    assert values(table.read(), "message_id", "views") == [(1, 9), (2, 1)]
    assert spark.read.parquet(folder).count() == 3


def test_processed_images_are_not_reanalysed(spark, tmp_path, stop_after_commit):
    landing = LandingFolder(spark, tmp_path, "image_files")
    table = RawDetections(spark, str(tmp_path / "raw"))
    image = builders.make_bitmap(4, 4, (PERSON, 0, 0, 2, 2))

    def detect_as(class_name):
        classes_df = make_df(
            spark,
            "object_classes",
            [{"class_id": 0, "class_name": class_name, "rgb": PERSON}],
        )
        raw_tables.ingest_image_detections(
            landing.stream,
            build_colour_model(classes_df),
            table,
            str(tmp_path / "checkpoint"),
        )

    landing.add(
        make_image_file("images/a/1.jpg", image), make_image_file("images/a/2.jpg", b"")
    )
    landing.add(make_image_file("3.jpg", image), make_image_file("3.jpg", image))
    stop_after_commit(lambda: detect_as("first"), "raw")
    landing.add(
        make_image_file("images/a/1.png", image, "2025-07-01"),
        make_image_file("images/a/4.jpg", image),
    )
    detect_as("second")
    assert values(table.read(), "message_id", "detected_class") == [
        (1, "first"),
        (2, "none"),
        (4, "second"),
    ]
    assert values(table.quarantine.read(), "file_path") == ["3.jpg", "images/a/2.jpg"]


@pytest.mark.parametrize("stopped_after", ["/activity", "/post_states"])
def test_later_fetch_updates_activity_exactly_once(
    spark, tmp_path, stop_after_commit, stopped_after
):
    landing = LandingFolder(spark, tmp_path, "channel_posts")

    def run_job():
        return activity.track_activity(landing.stream, str(tmp_path / "out"))

    landing.add(
        fetch(5, 1, views=100),
        fetch(6, 2, views=10),
        fetch(7, 3, posted="2025-06-01", views=1),
    )
    assert values(run_job(), "message_count", "total_views") == [(1, 1), (2, 110)]
    landing.add(
        fetch(8, 1, views=40),
        fetch(1, 2, views=999),
        fetch(9, 3, posted=None),
        fetch(5, 1, views=100),
    )
    stop_after_commit(run_job, stopped_after)
    assert values(run_job()) == [("alpha", at("2025-07-01").date(), 2, 50, 0, 25.0)]


def test_late_post_merges_two_bursts(spark, tmp_path, stop_after_commit):
    landing = LandingFolder(spark, tmp_path, "channel_posts")

    def make_posts_at(*minutes):
        return [
            fetch(minute, minute, posted=f"2025-07-01T12:{minute:02}")
            for minute in minutes
        ]

    def run_job():
        bursts_df = bursts.track_bursts(landing.stream, str(tmp_path / "out"))
        return [
            (start.minute, end.minute, count)
            for _, start, end, count in values(bursts_df)
        ]

    landing.add(*make_posts_at(2, 3, 4, 19, 20, 21, 36))
    assert run_job() == [(2, 4, 3), (19, 21, 3)]
    landing.add(*make_posts_at(0, 3, 10))
    stop_after_commit(run_job, "/bursts")
    assert run_job() == [(0, 21, 8)]


def test_alert_is_raised_once_and_never_retracted(spark, tmp_path, stop_after_commit):
    landing = LandingFolder(spark, tmp_path, "channel_posts")
    searches_df = make_df(
        spark, "report_requests", [{"request_id": 1, "search_text": "SALE"}]
    )

    def run_job():
        return alerts.raise_alerts(landing.stream, searches_df, str(tmp_path / "out"))

    landing.add(
        fetch(5, 1, message_text="big sale"), fetch(6, 2, message_text="nothing")
    )
    stop_after_commit(run_job, "/alerts")
    landing.add(
        fetch(1, 1, message_text="sale"),
        fetch(7, 1, message_text="over"),
        fetch(8, 2, message_text="Sale!"),
    )
    assert values(run_job()) == [(1, 1, "alpha", 5), (1, 2, "alpha", 8)]


def test_alerts_reference_a_matching_fetch_for_every_matching_post(spark, data_dir):
    matches_sql = r"""
        SELECT request_id, message_id, p.channel_name, fetch_id FROM report_requests r JOIN channel_posts p
            ON lower(coalesce(message_text, '')) LIKE '%' || lower(search_text) || '%' ESCAPE '\'
            AND coalesce(r.channel_name, '') IN ('', p.channel_name)
        WHERE endpoint = 'search' AND search_text <> ''"""
    alerts_df = streams.stream_keyword_alerts(spark, data_dir)
    assert assert_matches_sql(
        alerts_df.drop("fetch_id"),
        f"SELECT DISTINCT * EXCLUDE fetch_id FROM ({matches_sql})",
        data_dir,
    )
    assert set(values(alerts_df)) <= set(connect(data_dir).sql(matches_sql).fetchall())


def test_posts_and_detections_join_regardless_of_arrival_order(
    spark, tmp_path, stop_after_commit
):
    posts = LandingFolder(spark, tmp_path, "channel_posts")
    detections = LandingFolder(spark, tmp_path, "image_boxes")
    photo = ("photo", None)

    def make_detection(message_id):
        return {
            "file_path": f"data/raw/images/alpha/{message_id}.jpg",
            "detected_at": NOW,
            "boxes": [box(0, 0.9)],
        }

    def run_job():
        engagement_df = engagement.track_image_engagement(
            posts.stream, detections.stream, str(tmp_path / "out")
        )
        return values(engagement_df, "message_id", "image_category", "views")

    posts.add(fetch(5, 1, media=photo, views=1), fetch(6, 3, media=photo))
    detections.add(make_detection(2), make_detection(3))
    assert run_job() == [(3, "lifestyle", 0)]
    posts.add(fetch(7, 2, media=photo, views=2), fetch(8, 3), fetch(1, 1, views=99))
    detections.add(make_detection(1))
    stop_after_commit(run_job, "/image_engagement")
    assert run_job() == [(1, "lifestyle", 1), (2, "lifestyle", 2)]


def test_burst_is_detected_across_midnight_and_batches(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "channel_posts")
    for index, posted_at in enumerate(
        ["2025-07-01T23:50", "2025-07-02T00:04", "2025-07-02T00:18"]
    ):
        landing.add(fetch(index, index, posted=posted_at))
        bursts_df = bursts.track_bursts(landing.stream, str(tmp_path / "out"))
    assert values(bursts_df) == [
        ("alpha", at("2025-07-01T23:50"), at("2025-07-02T00:18"), 3)
    ]
