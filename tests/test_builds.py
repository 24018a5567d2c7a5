"""Test data quality checks, mart builds and the nightly pipeline."""

import os
from dataclasses import replace

import pytest

from channelmart.errors import ChecksFailedError, StepFailedError
from channelmart.operators import quality
from channelmart.plans import builds, detection, landing, nightly
from channelmart.sources.datasets import create_local_df
from channelmart.sources.warehouse import Warehouse
from channelmart.vision.colour_model import build_colour_model
from tests import builders
from tests.builders import (
    BOTTLE,
    NOW,
    PERSON,
    fetch,
    make_df,
    message,
    record,
    inject_failure,
    values,
    write_tables,
)


def make_warehouse(spark, tmp_path, messages, **kwargs):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), **kwargs)
    warehouse.raw_messages.adopt(
        write_tables(tmp_path / "in", raw_messages=messages) + "/raw_messages.parquet"
    )
    return warehouse


def test_generic_checks_accept_any_columns_and_ignore_null_keys(spark):
    rows = [(1, 1, "a"), (2, 1, "a"), (3, 2, "a"), (4, None, "a"), (5, None, "a")]
    child_df = create_local_df(spark, rows, "id INT, x INT, y STRING")
    parent_df = create_local_df(
        spark, [(1, "a"), (1, "a"), (2, None)], "p INT, q STRING"
    )
    assert values(quality.find_null_values(child_df, ["x", "y"], ["id"])) == [
        (4, "x"),
        (5, "x"),
    ]
    assert values(quality.find_duplicate_values(child_df, ["x", "y"])) == [(1, "a", 2)]
    assert values(
        quality.find_orphan_rows(child_df, ["x", "y"], parent_df, ["p", "q"])
    ) == [(3, 2, "a")]


def test_every_check_detects_an_injected_violation(spark):
    fact_schema = (
        "message_id INT, channel_key STRING, date_key INT, views INT, forwards INT"
    )
    models = {
        "stg_messages": (
            [(None, None, None, -1), (1, "a", builders.at("2026-01-01"), None)],
            "message_id INT, channel_name STRING, message_date TIMESTAMP_NTZ, views INT",
        ),
        "dim_channels": (
            [("k", "a")] * 3 + [(None, None)],
            "channel_key STRING, channel_name STRING",
        ),
        "dim_dates": (
            [(1, NOW.date())] * 2 + [(None, None)],
            "date_key INT, full_date DATE",
        ),
        "fct_messages": (
            [(1, "k", 1, 0, 0), (1, "lost", 2, 0, 0), (None,) * 5],
            fact_schema,
        ),
        "fct_image_detections": (
            [(1, "k", 1, 0, 0), (9, "lost", 2, 0, 0), (None,) * 5],
            fact_schema,
        ),
    }
    report = quality.run_checks(
        quality.warehouse_checks(NOW),
        lambda name: create_local_df(spark, *models[name]),
    )
    assert values(report, "failures", "passed") == [(1, False)] * 27


def test_build_publishes_views_and_failed_checks_block_image_mart(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, [message(1, views=-1), message(2), message(3, date=None)]
    )
    report = builds.build_message_marts(warehouse, now=NOW)

    assert (
        report.checks,
        report.failed_checks,
        warehouse.check_results.read().count(),
    ) == (21, 1, 21)
    assert spark.catalog.getTable("staging.stg_messages").tableType == "VIEW"
    assert values(spark.table("staging.stg_messages")) == values(
        warehouse.model("stg_messages")
    )
    assert values(spark.table("marts.fct_messages"), "views") == [-1, 0]
    with pytest.raises(ChecksFailedError, match="stg_messages"):
        builds.build_image_mart(warehouse, NOW)
    with pytest.raises(ChecksFailedError):
        builds.check_warehouse(warehouse, ["stg_messages"], NOW)
    assert warehouse.check_results.read().count() == 21 + 5


def test_clean_marts_are_not_published_if_a_check_fails(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        [message(1), message(1, "beta"), message(2, views=-1, raw_data="{}")],
    )
    builds.publish_clean_marts(warehouse, NOW)
    unpublished_df = warehouse.unpublished_messages.read()
    assert values(unpublished_df, "message_id", "raw_data", "outcome") == [
        (2, "{}", "negative_views")
    ]

    raw_df = warehouse.raw_messages.read()
    warehouse.raw_messages.replace(raw_df.union(raw_df))
    with pytest.raises(ChecksFailedError):
        builds.publish_clean_marts(warehouse, NOW)
    assert (
        warehouse.model("fct_messages").count()
        == spark.table("marts.fct_messages").count()
        == 2
    )


@pytest.fixture
def night(spark, tmp_path):
    """Return nightly run arguments with on-disk inputs. Two channels share a message ID, which fails a check."""
    exported = [
        fetch(1, 1, "*shop*", views=10, media=("photo", None)),
        fetch(2, 7, views=5, media=("photo", None)),
    ]
    image = builders.make_bitmap(8, 8, (PERSON, 0, 0, 3, 3), (BOTTLE, 4, 4, 8, 8))
    lake = {
        "2025-06-01/alpha.json": [record(1), record(None)],
        "2025-06-01/cut.json": "[",
        "loose.json": [record(2)],
    }
    paths = nightly.Locations(
        exported_posts=write_tables(tmp_path / "in", channel_posts=exported)
        + "/channel_posts.parquet",
        lake_root=builders.write_file_tree(tmp_path / "lake", lake),
        picture_root=builders.write_file_tree(
            tmp_path / "images", {"alpha/7.jpg": image, "_shop_/1.jpg": image}
        ),
        detections_csv=str(tmp_path / "csv"),
    )
    model = build_colour_model(make_df(spark, "object_classes", builders.CLASSES))
    return Warehouse(spark, str(tmp_path / "warehouse")), paths, model, NOW


def test_nightly_run_stops_retries_and_resumes(night, monkeypatch):
    warehouse = night[0]
    with pytest.raises(ChecksFailedError):
        nightly.refresh_warehouse(*night)
    assert not warehouse.raw_detections.exists()

    report_only = nightly.Options(stop_on_failed_checks=False, retry_delay_seconds=0)
    failures = iter([True] * 4)
    monkeypatch.setattr(
        landing, "land_posts", inject_failure(landing.land_posts, lambda *_, **__: True)
    )
    flaky_detect = inject_failure(
        detection.detect_to_csv, lambda *_: next(failures, False)
    )
    monkeypatch.setattr(detection, "detect_to_csv", flaky_detect)
    with pytest.raises(StepFailedError):
        nightly.refresh_warehouse(*night, report_only)

    log = nightly.refresh_warehouse(*night, report_only)
    assert [(entry["step"], entry["status"]) for entry in log] == [
        ("land_posts", "finished"),
        ("load_messages", "finished"),
        ("build_message_marts", "checks_failed"),
        *[("detect_objects", "failed")] * 4,
        ("detect_objects", "finished"),
        ("load_detections", "finished"),
        ("build_image_mart", "finished"),
    ]
    assert log[1]["counts"] == {"messages_loaded": 4, "errors": 2, "rows_changed": 4}
    reasons = values(warehouse.raw_messages.quarantine.read(), "reject_reason")
    assert reasons == ["invalid_json", "missing_key"]
    assert all(
        map(os.path.exists, values(warehouse.posts().filter("has_image"), "image_path"))
    )
    assert values(warehouse.images(), "channel_name", "image_category", "views") == [
        ("alpha", "promotional", 5)
    ]
    assert nightly.refresh_warehouse(*night, report_only) == log
