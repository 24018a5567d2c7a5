"""Compare each query with its reference SQL, where one exists, on the sample and edge-case datasets."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from channelmart import queries
from channelmart.operators import skew
from channelmart.queries import warehouse
from channelmart.sources import keyed
from tests.builders import write_tables
from tests.comparison import assert_matches_sql, physical_plan

SHARED_SQL = {
    "fct_messages": warehouse.MESSAGE_FACT_SQL,
    "build_message_marts": warehouse.MESSAGE_FACT_SQL,
    "fct_image_detections": warehouse.IMAGE_FACT_SQL,
    "build_image_mart": warehouse.IMAGE_FACT_SQL,
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _queries_with_sql() -> dict:
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if sql := SHARED_SQL.get(name) or getattr(
                module, f"{name.upper()}_SQL", None
            ):
                queries_by_name[name] = query, sql
    return queries_by_name


QUERIES = _queries_with_sql()


def _compare(spark, data_dir, name):
    query, sql = QUERIES[name]
    result = query(spark, data_dir)
    return assert_matches_sql(result, sql, data_dir), physical_plan(result)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Run the selected query comparisons in a thread pool, since a single query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(_compare, spark, data_dir, name)
        for name in QUERIES
        if name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(comparisons, name):
    row_count, plan = comparisons[name].result()
    assert row_count > 0
    assert not any(operator in plan for operator in SLOW_OPERATORS)


@pytest.mark.parametrize(
    "name",
    [
        "raw_table_stats",
        "load_summary",
        "layer_row_counts",
        "quality_report",
        "dim_dates",
        "confidence_threshold_sweep",
        "top_terms_report",
        "message_search_report",
        "visual_content_report",
        "copy_rings",
        "refresh_warehouse",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, tmp_path, name):
    query, sql = QUERIES[name]
    empty_dir = write_tables(tmp_path)
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "merge_message_lake",
        "link_images",
        "check_relationships",
        "image_coverage_audit",
        "visual_reliance_outliers",
        "engagement_outliers",
        "copy_rings",
    ],
)
def test_query_matches_sql_when_lookups_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    query, sql = QUERIES[name]
    assert assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir) > 0


@pytest.mark.parametrize(
    ("name", "slice_rows"),
    [
        ("catch_up_nightly_runs", 10**6),
        ("incremental_ingest", 1),
        ("stream_channel_activity", 1),
        ("stream_posting_bursts", 10**6),
        ("stream_posting_bursts", 1),
        ("stream_image_engagement", 1),
    ],
)
def test_query_matches_sql_with_extreme_slice_sizes(
    spark, awkward_dir, monkeypatch, name, slice_rows
):
    monkeypatch.setattr(keyed, "MIN_SLICE_ROWS", slice_rows)
    query, sql = QUERIES[name]
    assert assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir) > 0


def test_refresh_warehouse_matches_sql_when_rows_are_filtered_in_place(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(keyed, "FEW_KEYS", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    query, sql = QUERIES["refresh_warehouse"]
    assert assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir) > 0


def test_tables_store_only_live_rows_after_reclaiming_storage(spark, awkward_dir):
    report = warehouse.reclaim_warehouse_storage(spark, awkward_dir)
    assert (
        assert_matches_sql(
            report.drop("bytes_freed"), warehouse.RECLAIMED_TABLES_SQL, awkward_dir
        )
        == 6
    )
    assert report.filter("bytes_freed > 0").count() == 4
