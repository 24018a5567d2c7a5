"""Test that upserts follow dict update semantics and keep write amplification low."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from channelmart.plans.catch_up import catch_up
from channelmart.sources import keyed
from channelmart.sources.datasets import create_local_df, table_path
from channelmart.sources.keyed import KeyedTable, KeyRanges
from channelmart.sources.warehouse import RawDetections, RawMessages
from channelmart.streaming.activity import state_table
from tests.builders import fetch, make_df, message, values, write_tables
from tests.comparison import physical_plan, count_scans, shuffled_columns

KEY_VALUE_SCHEMA = "id INT, text STRING"
ID_KEY_RANGES = KeyRanges("id % 2", "id", age="id")


def upsert_and_count_written(table, batch):
    """Upsert a batch and return the number of rows in the newly written files."""
    count_before = table.stored_rows().count()
    table.upsert(batch)
    return table.stored_rows().count() - count_before


@pytest.mark.parametrize("slice_rows", [1, 100])
def test_upserts_match_dict_updates_when_age_column_changes(
    spark, tmp_path, monkeypatch, slice_rows
):
    monkeypatch.setattr(keyed, "MIN_SLICE_ROWS", slice_rows)
    ranges = KeyRanges("id % 2", "id", age="text")
    table, expected = (
        KeyedTable(
            spark,
            str(tmp_path),
            KEY_VALUE_SCHEMA,
            ["id"],
            ranges,
            live="NOT text <=> 'deleted'",
        ),
        {},
    )
    for batch in [
        {1: "a", 2: "b", 3: "c"},
        {1: None},
        {2: "deleted", 4: "d"},
        {4: "e"},
        {3: "deleted"},
        {2: "back"},
    ]:
        table.upsert(create_local_df(spark, batch.items(), KEY_VALUE_SCHEMA))
        expected = {
            key: text for key, text in (expected | batch).items() if text != "deleted"
        }
        assert values(table.read()) == sorted(expected.items())
    assert values(table.read_since(3), "id") == [2, 4]
    assert table.free_unused() > 0 and not table.unused_parts()
    assert (
        values(spark.sql(table.view_sql()))
        == values(table.stored_rows())
        == sorted(expected.items())
    )
    assert values(
        table.lookup(create_local_df(spark, [(1,), (1,), (3,), (9,)], "id BIGINT"))
    ) == [(1, None)]


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_large_upsert_shuffles_only_keys_to_find_replaced_rows(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA, ["id"], ID_KEY_RANGES
    )
    shuffled = []
    original_rewrite = KeyedTable._rewrite

    def spy_rewrite(self, after, replaced, rows, *args):
        shuffled.append(shuffled_columns(rows))
        original_rewrite(self, after, replaced, rows, *args)

    monkeypatch.setattr(KeyedTable, "_rewrite", spy_rewrite)
    spark.range(0, 3000, 1, 3).selectExpr(
        "int(id) AS id", "'old' AS text"
    ).write.parquet(f"{tmp_path}/given")
    table.adopt(f"{tmp_path}/given")
    table.upsert(
        spark.range(250_000).selectExpr("int(id * 3) AS id", "'third' AS text")
    )
    table.upsert(spark.range(250_000).selectExpr("int(id * 2) AS id", "'even' AS text"))

    expected = [
        (n, "even" if n % 2 == 0 else "third" if n % 3 == 0 else "old")
        for n in range(3000)
    ]
    assert values(table.read().filter("id < 3000")) == expected
    assert table.read().count() == len(
        {*range(3000), *range(0, 750_000, 3), *range(0, 500_000, 2)}
    )
    assert ["text" in columns for columns in shuffled] == [False, False]


def test_read_uses_single_scan_and_lookup_prunes_files_by_key_range(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["id"], ID_KEY_RANGES)
    table.upsert(spark.range(6000).selectExpr("int(id)", "'old' AS text"))
    initial_part_count = len(table.version().parts)
    for new_id in range(6000, 6004):
        table.upsert(create_local_df(spark, [(new_id, "new")], KEY_VALUE_SCHEMA))
    assert (
        len(table.version().parts) == initial_part_count + 1
        and table.read().count() == 6004
    )
    assert count_scans(table.read()) == 1 and "Exchange" not in physical_plan(
        table.read()
    )
    result = table.lookup(create_local_df(spark, [(1,), (2,)], "id INT"))
    assert values(result, "id") == [1, 2] and len(result.inputFiles()) == 1


def test_single_day_multi_channel_upsert_rewrites_under_10_percent_of_raw_and_state_tables(
    spark, sample_dir, tmp_path
):
    raw = RawMessages(spark, f"{tmp_path}/raw")
    states = state_table(spark, str(tmp_path))
    raw.adopt(table_path(sample_dir, "raw_messages"))
    posts, day = raw.read(), F.to_date("message_date")
    state = F.struct("loaded_at", "message_id", day, "views", "forwards").cast(
        states.schema["state"].dataType
    )
    for table, df in ((raw, posts), (states, posts.withColumn("state", state))):
        table.upsert(df)
        for batch in (
            df.filter(day == post_date)
            for post_date in (date(2025, 6, 29), date(2024, 11, 5))
        ):
            assert batch.select("channel_name").distinct().count() > 3
            assert (
                batch.count()
                <= upsert_and_count_written(table, batch)
                < posts.count() / 10
            )
        assert table.read().count() == posts.count()


def test_inserting_new_keys_in_every_channel_writes_only_new_rows(
    spark, sample_dir, tmp_path
):
    table = RawDetections(spark, str(tmp_path))
    table.adopt(table_path(sample_dir, "raw_detections"))
    existing = table.read()
    table.replace(existing)
    new_keys = existing.groupBy("channel_name").agg(
        (F.max("message_id") + 1).alias("message_id")
    )
    assert (
        upsert_and_count_written(
            table, existing.limit(0).unionByName(new_keys, allowMissingColumns=True)
        )
        == new_keys.count()
    )


def test_catch_up_with_scattered_updates_rewrites_table_once(spark, tmp_path):
    table = RawMessages(spark, str(tmp_path / "raw"))
    input_dir = write_tables(
        tmp_path / "in", raw_messages=[message(n, views=0) for n in range(2000)]
    )
    table.adopt(table_path(input_dir, "raw_messages"))
    updates = [
        (n, night) for night in range(1, 5) for n in (0, *range(night, 2000, 50))
    ]
    fetches = [
        fetch(i, n, views=night, fetched=f"2025-07-1{night}")
        for i, (n, night) in enumerate(updates)
    ]

    run_log = catch_up(make_df(spark, "channel_posts", fetches), table)
    assert values(run_log, "inserted", "replaced", "table_rows") == [(0, 41, 2000)] * 4
    assert values(table.read(), "message_id", "views") == sorted(
        (dict.fromkeys(range(2000), 0) | dict(updates)).items()
    )
    assert table.stored_rows().count() < 1.5 * 2000
