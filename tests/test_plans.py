"""Check physical plans for column pruning, predicate pushdown and shuffle-free row-level jobs."""

import re

import pytest

from channelmart.operators.channels import behavior_profile
from channelmart.operators.reports import message_search
from channelmart.queries import (
    analyses,
    collection,
    inputs,
    lake,
    pictures,
    quality,
    reports,
    warehouse,
)
from tests.comparison import physical_plan


def scan_details(df, field):
    return " ".join(re.findall(rf"^{field}: .*", physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "unneeded"),
    [
        (warehouse.fct_messages, "raw_data"),
        (warehouse.dim_channels, "message_text"),
        (warehouse.fct_image_detections, "message_text"),
        (analyses.channel_engagement, "message_text"),
        (analyses.volume_spikes, "views"),
        (collection.latest_per_channel, "entities"),
        (collection.view_growth, "message_text"),
        (pictures.link_images, "content"),
        (pictures.summarize_detections, "bbox"),
        (pictures.confidence_threshold_sweep, "bbox"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, query, unneeded):
    read_schema = scan_details(query(spark, sample_dir), "ReadSchema")
    assert read_schema and unneeded not in read_schema


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (
            reports.channel_activity_daily,
            "GreaterThanOrEqual(message_date,2025-05-31T00:00)",
        ),
        (analyses.daily_volume, "GreaterThanOrEqual(message_date,2025-05-31T00:00)"),
        (quality.check_no_future_dates, "GreaterThan(message_date,2025-07-19T02:00)"),
        (
            analyses.high_confidence_detections,
            "GreaterThanOrEqual(confidence_score,0.7",
        ),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, query, pushed):
    assert pushed in scan_details(query(spark, sample_dir), "PushedFilters")


@pytest.mark.parametrize(
    "query",
    [
        warehouse.stg_messages,
        warehouse.fct_messages,
        pictures.summarize_detections,
        reports.search_messages,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query", [lake.read_message_lake, lake.parse_raw_messages, lake.merge_message_lake]
)
def test_lake_parsing_uses_no_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Python|MapInArrow|MapInPandas", physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "report", [behavior_profile, lambda posts: message_search(posts, posts, "zelvarin")]
)
def test_report_reads_each_post_once(spark, sample_dir, report):
    posts = inputs.posts(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert report(posts.mapInArrow(count_reads, posts.schema)).collect()
    assert rows_read.value == posts.count()
