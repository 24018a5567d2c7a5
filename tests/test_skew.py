"""Tests that skew-safe operations return exact results and split hot keys."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from channelmart.operators import skew
from channelmart.sources.datasets import create_local_df
from tests.builders import values


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with half its rows on one hot key and positions too sparse for fixed-width blocks."""
    key = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        (F.col("id") % 501).cast("string")
    )
    return spark.range(6000).select(
        key.alias("key"),
        (F.col("id") * 10**12).alias("position"),
        (F.col("id") % 7).alias("amount"),
    )


def test_lag_and_running_sum_match_native_window(rows):
    window = Window.partitionBy("key").orderBy("position")
    expected_df = rows.select(
        "key", "position", F.lag("position").over(window), F.sum("amount").over(window)
    )
    lagged_df = skew.with_previous(rows, ["key"], ["position"], ["position"])
    running_sum_df = skew.with_running_sum(lagged_df, ["key"], ["position"], "amount")
    assert values(
        running_sum_df, "key", "position", "previous.position", "running"
    ) == values(expected_df)


def test_hot_key_is_split_into_small_blocks(rows):
    block_sizes_df = (
        skew.with_previous(rows, ["key"], ["position"], ["position"])
        .groupBy("key", "block")
        .count()
    )
    assert max(values(block_sizes_df, "count")) < 3000 / 4


@pytest.mark.parametrize("limit", [3, 2000])
def test_top_per_group_matches_native_window(rows, limit):
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("position")))
    expected_df = rows.withColumn("rank", rank).filter(F.col("rank") <= limit)
    assert values(
        skew.top_per_group(rows, ["key"], [F.desc("position")], limit, "rank")
    ) == values(expected_df)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    history = [("a", 1, "old"), ("a", 2, None), ("b", 1, "only")]
    versions_df = create_local_df(spark, history, "key STRING, no INT, text STRING")
    assert values(skew.latest_per_key(versions_df, ["key"], ["no"])) == [
        ("a", 2, None),
        ("b", 1, "only"),
    ]


def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = defaultdict(list)
    for _ in range(400):
        groups[rng.randrange(60)].append(
            rng.choice([0, 1, 65535, 65536, -1, 2**31 - 1, -(2**31)])
        )
    counts = [
        (key, value, count)
        for key, group in groups.items()
        for value, count in Counter(group).items()
    ]
    medians_df = skew.exact_median(
        create_local_df(spark, counts, "key INT, value INT, n BIGINT"),
        ["key"],
        "value",
        "n",
    )
    assert dict(values(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_broadcast_and_salted_lookups_match_native_join(
    rows, monkeypatch, how, max_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_bytes)
    fact_df = rows.withColumn("key", F.nullif("key", F.lit("7")))
    dim_df = (
        rows.select("key")
        .distinct()
        .filter(~F.col("key").endswith("3"))
        .withColumn("name", F.upper("key"))
    )
    lookup = skew.SkewAwareLookup(dim_df, ["key"])
    assert lookup.is_small == (max_bytes > 0)
    assert values(lookup.join_to(fact_df, how)) == values(
        fact_df.join(dim_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("max_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_filter_scan_by_keys_matches_join_with_null_and_duplicate_keys(
    spark, rows, tmp_path, monkeypatch, how, max_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_bytes)
    rows.withColumn("key", F.nullif("key", F.lit("7"))).coalesce(2).write.parquet(
        f"{tmp_path}/t", partitionBy="amount"
    )
    scan_df = spark.read.parquet(f"{tmp_path}/t")
    keys_df = scan_df.select("key").filter("key IS NULL OR key NOT LIKE '%3'")
    assert values(skew.filter_scan_by_keys(scan_df, keys_df, how)) == values(
        scan_df.join(keys_df, "key", how)
    )


def test_large_table_is_not_broadcast_regardless_of_compression(spark):
    many_rows_df = spark.range(2_000_000).withColumn("channel", F.lit("same"))
    wide_rows_df = spark.range(100).withColumn("text", F.repeat(F.lit("a"), 1 << 20))
    assert [
        skew.SkewAwareLookup(df, ["id"]).is_small
        for df in (many_rows_df, wide_rows_df, many_rows_df.limit(1000))
    ] == [0, 0, 1]
