"""Tests for the star schema and its reports, using seven synthetic posts and hand-computed expected values."""

import json
from datetime import date
from decimal import Decimal

import pytest

from channelmart.errors import UnknownChannelError
from channelmart.operators import reports as documents
from channelmart.operators import requests, search, skew
from channelmart.queries import (
    analyses,
    collection,
    inputs,
    quality,
    reports,
    warehouse,
)
from channelmart.sources.datasets import read_table
from tests.builders import at, fetch, make_df, message, values, write_tables

TODAY = date(2024, 1, 30)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def make_post(
        message_id, channel, posted_at, text, views, forwards, image_path=None
    ):
        return message(
            message_id,
            channel,
            posted_at,
            message_text=text,
            views=views,
            forwards=forwards,
            image_path=image_path,
        )

    def make_detection(message_id, channel, class_name, score, category, count):
        detection_fields = {
            "detected_class": class_name,
            "confidence_score": Decimal(score),
            "num_detections": count,
        }
        return {
            "message_id": message_id,
            "channel_name": channel,
            "image_category": category,
            **detection_fields,
        }

    return write_tables(
        tmp_path_factory.mktemp("seven_posts"),
        raw_messages=[
            make_post(
                1,
                "alpha",
                "2024-01-14T23:59:59",
                "Aspirin aspirin 500 mg",
                100,
                5,
                "images/alpha/1.jpg",
            ),
            make_post(
                2, "alpha", "2024-01-15T00:00:00", "aspirin, 50% off", None, None, "  "
            ),
            make_post(
                1,
                "beta shop",
                "2024-01-15T10:30:00",
                "ASPIRIN  cream\nnew",
                40,
                2,
                "images/beta shop/1.jpg",
            ),
            make_post(
                3,
                "beta shop",
                "2024-01-16T08:00:00",
                None,
                -1,
                0,
                "images/beta shop/3.jpg",
            ),
            make_post(4, "alpha", None, "undated", 9, 9),
            make_post(5, "alpha", "2019-12-31T12:00:00", "old aspirin", 7, 1),
            make_post(6, "beta shop", "2031-01-01T00:00:00", "future", 3, 0),
        ],
        raw_detections=[
            make_detection(1, "alpha", "person", "0.9", "promotional", 2),
            make_detection(1, "beta shop", "bottle", "0.7", "product_display", 1),
            make_detection(3, "beta shop", "none", "0", "other", 0),
            make_detection(2, "alpha", "person", "0.8", "lifestyle", 1),
            make_detection(99, "alpha", "cup", "0.5", "product_display", 1),
        ],
        channel_posts=[
            fetch(1, 5),
            fetch(2, 9, views=1),
            fetch(3, 9, views=2),
            fetch(4, 7),
            fetch(5, 8, "beta shop"),
        ],
    )


def test_posts_outside_date_dimension_count_in_dim_channels_but_not_in_facts(
    spark, tables
):
    assert values(warehouse.dim_channels(spark, tables).drop("channel_key")) == [
        ("alpha", date(2019, 12, 31), date(2024, 1, 15), 3),
        ("beta shop", date(2024, 1, 15), date(2031, 1, 1), 3),
    ]
    assert values(warehouse.fct_messages(spark, tables), "message_id") == [1, 1, 2, 3]
    assert values(warehouse.fct_image_detections(spark, tables), "detected_class") == [
        "bottle",
        "none",
        "person",
    ]


def test_top_terms_sums_views_per_occurrence_and_counts_distinct_message_ids(
    spark, tables
):
    assert values(reports.top_terms_report(spark, tables)) == [
        (1, "aspirin", 1, 240, 12, "alpha;beta shop", 5),
        (2, "cream\nnew", 1, 40, 2, "beta shop", 5),
        (3, "50%", 1, 0, 0, "alpha", 5),
        (4, "aspirin,", 1, 0, 0, "alpha", 5),
        (5, "off", 1, 0, 0, "alpha", 5),
    ]


def test_mentions_can_be_counted_per_post(spark, tables):
    posts_df = inputs.posts(spark, tables)
    report = documents.top_terms(
        posts_df, min_mentions=2, identity=("message_id", "channel_name")
    ).first()
    assert [(item.term, item.mention_count) for item in report.products] == [
        ("aspirin", 2)
    ]
    assert (report.limit, report.min_mentions, report.total_found) == (10, 2, 5)


def test_weekly_periods_start_on_monday(spark, tables):
    weekly_df = reports.channel_activity_report(
        spark, tables, "alpha", "weekly", today=TODAY
    )
    assert values(weekly_df, "period", "total_views", "total_messages") == [
        ("2024-01-08", 100, 2),
        ("2024-01-15", 0, 2),
    ]


def test_known_channel_without_recent_posts_returns_empty_report(
    spark, tables, tmp_path
):
    assert reports.channel_activity_report(
        spark, tables, "alpha", output_dir=str(tmp_path)
    ).isEmpty()
    (file,) = tmp_path.rglob("part-*")
    assert (
        json.loads(file.read_text()).items()
        >= {"total_messages": 0, "activity": [], "days_back": 30}.items()
    )


@pytest.mark.parametrize(
    ("query", "channel", "expected"),
    [
        ("aspirin", None, [(1, "beta shop"), (2, "alpha"), (1, "alpha")]),
        ("ASPIRIN", "alpha", [(2, "alpha"), (1, "alpha")]),
        ("50%", "", [(2, "alpha"), (1, "alpha")]),
        ("50\\%", None, [(2, "alpha")]),
    ],
)
def test_search_lists_the_newest_matches_first(spark, tables, query, channel, expected):
    hits_df = reports.message_search_report(
        spark, tables, query, limit=2, channel_name=channel
    )
    expected_rows = [
        (rank, *post, len(expected)) for rank, post in enumerate(expected[:2], 1)
    ]
    assert (
        values(hits_df, "hit_rank", "message_id", "channel_name", "total_found")
        == expected_rows
    )


def test_visual_content_report_contains_all_nested_stats(spark, tables):
    stats = documents.visual_content(inputs.images(spark, tables)).first().stats
    assert (
        stats.total_images,
        stats.total_detections,
        stats.avg_detections_per_image,
    ) == (2, 3, 1.0)
    assert stats.image_categories == {
        "other": 1,
        "product_display": 1,
        "promotional": 1,
    }
    assert stats.top_detected_classes == [("bottle", 1), ("none", 1), ("person", 1)]
    assert stats.engagement_by_category["promotional"] == (100.0, 5.0)


def test_confidence_threshold_is_inclusive(spark, tables):
    pairs = values(
        analyses.high_confidence_detections(spark, tables),
        "channel_name",
        "detected_class",
    )
    assert pairs == [("alpha", "person"), ("beta shop", "bottle")]


def test_quality_report_flags_three_failed_checks(spark, tables):
    report_df = quality.quality_report(spark, tables, now=at("2024-01-30"))
    assert report_df.count() == 27
    failed_checks = values(report_df.filter("NOT passed"), "check_name", "failures")
    assert failed_checks == [
        ("no_future_dates", 1),
        ("no_negative_views", 1),
        ("unique", 1),
    ]


def test_latest_per_channel_applies_limit_and_channel_filter(spark, tables):
    latest_df = collection.latest_per_channel(
        spark, tables, limit=2, channels=["alpha"]
    )
    assert values(latest_df, "recency_rank", "message_id", "views") == [
        (1, 9, 2),
        (2, 7, None),
    ]


@pytest.mark.parametrize(
    ("report", "parameters"),
    [
        (reports.top_terms_report, {"limit": 0}),
        (reports.top_terms_report, {"limit": 101}),
        (reports.top_terms_report, {"min_mentions": 0}),
        (reports.channel_activity_report, {"channel_name": "alpha", "days_back": 366}),
        (reports.channel_activity_report, {"channel_name": "alpha", "period": "Daily"}),
        (reports.message_search_report, {"query": ""}),
        (reports.message_search_report, {"limit": 101}),
    ],
)
def test_invalid_parameters_raise_value_error(spark, tables, report, parameters):
    with pytest.raises(ValueError):
        report(spark, tables, **parameters)


@pytest.mark.parametrize(
    "report", [reports.channel_activity_report, reports.message_search_report]
)
def test_unknown_channel_raises_error(spark, tables, report):
    with pytest.raises(UnknownChannelError):
        report(spark, tables, channel_name="Alpha")


def test_report_documents_match_flat_queries(spark, sample_dir):
    json_by_report = dict(values(reports.report_documents(spark, sample_dir)))
    terms, activity, search_results, visual = (
        json.loads(json_by_report[name])
        for name in (
            "top_terms",
            "channel_activity",
            "message_search",
            "visual_content",
        )
    )
    assert (len(terms["products"]), terms["total_found"]) == (
        10,
        reports.term_count(spark, sample_dir).first()[0],
    )
    assert (
        activity["total_messages"]
        == sum(period["message_count"] for period in activity["activity"])
        > 0
    )
    assert (len(search_results["messages"]), search_results["total_found"]) == (
        20,
        reports.search_count(spark, sample_dir).first()[0],
    )
    assert visual["stats"]["image_categories"] == dict(
        values(reports.image_category_counts(spark, sample_dir))
    )


def test_search_results_are_independent_of_broadcast_block_count(
    spark, awkward_dir, monkeypatch
):
    posts_df = inputs.posts(spark, awkward_dir)
    searches_df = requests.saved_searches(
        read_table(spark, awkward_dir, "report_requests")
    )

    def collect_results():
        matches_df = search.match_searches(
            posts_df, searches_df, ["message_id", "channel_name"]
        )
        return values(matches_df), values(
            reports.answer_search_requests(spark, awkward_dir)
        )

    single_block_results = collect_results()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2000)
    assert collect_results() == single_block_results and all(single_block_results)


def test_match_all_search_materializes_at_most_max_limit_rows(
    spark, sample_dir, monkeypatch
):
    posts_df = inputs.posts(spark, sample_dir)
    materialized_dfs = []
    materialize = skew.materialize
    monkeypatch.setattr(
        skew,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    match_all_df = make_df(
        spark,
        "report_requests",
        [{"request_id": 1, "search_text": "%", "row_limit": 3}],
    )
    assert (
        values(search.run_searches(posts_df, match_all_df), "total_found")
        == [posts_df.count()] * 3
    )
    assert max(df.count() for df in materialized_dfs) == search.MAX_LIMIT
