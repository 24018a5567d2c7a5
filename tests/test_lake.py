"""Test data lake landing, loading and compaction using files on disk. Malformed files are synthetic."""

import glob
import hashlib
import json
import shutil
import time
from datetime import date

import pytest
from pyspark.sql import functions as F

from channelmart.operators import lake_records, skew
from channelmart.plans import catch_up, compaction, landing
from channelmart.queries import lake as lake_queries
from channelmart.sources import storage
from channelmart.sources.files import read_lines, write_lines
from channelmart.sources.tables import Table
from channelmart.sources.warehouse import RawMessages
from channelmart.streaming import batches, raw_tables
from tests.builders import (
    NOW,
    Stopped,
    at,
    fetch,
    make_df,
    record,
    inject_failure,
    values,
    write_file_tree,
)
from tests.comparison import connect


def read_stored_json(table_dir):
    """Read the rows of a JSON table's current version without Spark."""
    (part,) = json.loads(max((table_dir / "log").glob("*.json")).read_text())["parts"]
    return [
        json.loads(line)
        for file in (table_dir / part).rglob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_failed_write_task_commits_no_partial_output(spark, tmp_path):
    failing_expr = "if(id < 25000, 'made up', raise_error('lost')) AS line"
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "0 AS task", "id DIV 1000 AS day", failing_expr
    )
    with pytest.raises(Exception, match="lost"):
        write_lines(
            df, ["task", "day"], storage.ManagedFolder(spark, str(tmp_path)), 1000
        )
    assert not list(tmp_path.glob("*/task=*"))


def test_partitions_spanning_batches_round_trip(spark, tmp_path):
    partition_exprs = ["0 AS task", "id DIV 12000 AS day", "id DIV 7000 AS channel"]
    df = spark.range(0, 25_000, 1, 1)
    target = storage.ManagedFolder(spark, str(tmp_path))
    write_lines(
        df.selectExpr(*partition_exprs, "string(id) AS line"),
        ["task", "day", "channel"],
        target,
        4000,
    )

    files = sorted(tmp_path.glob("*/task=0/day=*/channel=*/part-*"))
    assert [len(file.read_text().splitlines()) for file in files] == [
        n * 1000 for n in (4, 3, 4, 1, 2, 4, 3, 3, 1)
    ]
    assert not any(file.stat().st_mode & 0o111 for file in files)
    (files[0].parent / "notes.txt").write_text("no record")
    partition_dirs = {(str(file.parent), file.parent.name) for file in files}
    lines = read_lines(
        spark.createDataFrame(list(partition_dirs), "file_path STRING, name STRING"),
        target.path,
    )
    assert values(lines.selectExpr("int(value)", "name")) == [
        (n, f"channel={n // 7000}") for n in range(25_000)
    ]


def test_landing_summary_parses_only_preexisting_records(spark, tmp_path, monkeypatch):
    root = write_file_tree(
        tmp_path,
        {"2025-07-01/alpha.json": [record(9, "former name", image_path="9.jpg")]},
    )
    reparse_guard = F.when(
        F.col("record_text").contains("just fetched"),
        F.raise_error(F.lit("parsed again")),
    )
    parsed = reparse_guard.otherwise(lake_records.parsed_record())
    monkeypatch.setattr(lake_records, "parsed_record", lambda: parsed)
    fetches = [
        fetch(n, n, message_text="just fetched", media=(kind, None))
        for n, kind in enumerate(["photo", "poll"])
    ]
    landing.land_posts(make_df(spark, "channel_posts", fetches), root)

    summary = read_stored_json(tmp_path / "landed/summary")
    counts = {
        row["channel_name"]: (row["total_messages"], row["images"]) for row in summary
    }
    assert counts == {"alpha": (2, 1), "former name": (1, 0), None: (3, 1)}


def test_landing_fails_when_previously_landed_file_is_missing(spark, tmp_path):
    landing.land_posts(
        make_df(spark, "channel_posts", [fetch(1, 1)]), str(tmp_path / "lake")
    )
    shutil.copytree(
        tmp_path / "lake", tmp_path / "damaged", ignore=shutil.ignore_patterns("*.txt")
    )
    with pytest.raises(FileNotFoundError):
        landing.land_posts(
            make_df(spark, "channel_posts", [fetch(2, 2)]), str(tmp_path / "damaged")
        )


def test_file_over_variant_size_limit_loads_fully_unless_it_has_trailing_garbage(spark):
    element = json.dumps(record(1, message_text="x" * 4000))
    json_array = F.concat(
        F.lit("["),
        F.repeat(F.lit(f"{element},"), F.col("id") + 34_999),
        F.lit(f"{element}]"),
    )
    files = spark.range(0, 2, 1, 1).select(
        F.format_string("%d.json", "id").alias("file_path"),
        F.localtimestamp().alias("modified_at"),
        F.concat(json_array, F.repeat(F.lit(" junk"), "id")).alias("content"),
    )
    summary = lake_records.file_summary(
        lake_records.with_typed_fields(lake_records.parse_json_files(files))
    )
    assert 35_000 * len(element) > 128 << 20
    assert values(summary, "status", "messages_loaded") == [
        ("invalid_json", 0),
        ("loaded", 35_000),
        ("total", 35_000),
    ]


def test_limit_keeps_highest_message_ids_per_run(spark):
    fetches = [fetch(1, 10), fetch(2, 30), fetch(3, 30), fetch(4, 20)]
    fetches += [fetch(5, 5, fetched="2025-07-10"), fetch(6, 1, "b")]
    result = landing.fetched_records(make_df(spark, "channel_posts", fetches), limit=2)
    assert values(result, "origin.fetch_id") == [2, 3, 4, 5, 6]


def test_only_runs_exceeding_limit_are_ranked(spark, monkeypatch):
    ranked_keys = []

    def spy_top_per_group(ids, *args):
        ranked_keys.extend(values(ids, "channel_name", "message_id"))
        return skew.top_per_group(ids, *args)

    monkeypatch.setattr(
        "channelmart.operators.fetches.top_per_group", spy_top_per_group
    )
    fetches = [fetch(n, n, channel) for n, channel in enumerate("aaabbc")]
    result = landing.fetched_records(make_df(spark, "channel_posts", fetches), limit=2)
    assert values(result, "message_id") == [1, 2, 3, 4, 5]
    assert ranked_keys == [("a", 0), ("a", 1), ("a", 2)]


def test_stream_can_start_before_lake_directory_exists(spark, tmp_path):
    table = RawMessages(spark, str(tmp_path / "raw"))
    for expected in ([], [1]):
        stream = batches.read_lake_stream(
            spark, f"{tmp_path}/lake", f"{tmp_path}/noted"
        )
        raw_tables.ingest_lake_files(stream, table, f"{tmp_path}/checkpoint")
        assert values(table.read(), "message_id") == expected
        write_file_tree(tmp_path / "lake", {"a.json": [record(1)]})


def test_compaction_preserves_records_and_reports_skipped_inputs(spark, tmp_path):
    records = [
        record(1, views=12.0, note="💊"),
        record(1, views=12.0, note="💊"),
        {},
        record("x", views=2**70),
    ]
    sources = {
        "2025-07-01/a.json": [*records, 17],
        "2025-07-01/b.json": "[",
        "loose.json": [record(2)],
        "c.txt": "",
    }
    root = write_file_tree(tmp_path / "lake", sources)
    compaction.compact_lake(spark, root, str(tmp_path / "out"))

    lines = sorted(
        read_stored_json(tmp_path / "out"), key=lambda line: line["element_no"]
    )
    assert [json.dumps(line["record"]) for line in lines] == [
        json.dumps(entry) for entry in records
    ]
    assert {line["source_path"] for line in lines} == {f"{root}/2025-07-01/a.json"}
    reasons = sorted(
        row["reason"] for row in read_stored_json(tmp_path / "out/left_out")
    )
    assert reasons == ["invalid_json", "no_day_folder", "not_json_file", "not_object"]


def test_read_message_lake_matches_python_parser(spark, data_dir):
    expected = {}
    for path, content in (
        connect(data_dir).sql("SELECT file_path, content FROM lake_files").fetchall()
    ):
        try:
            document = json.loads(content)
        except ValueError:
            continue
        if path.endswith(".json") and isinstance(document, list):
            expected |= {
                (path, element_no): element
                for element_no, element in enumerate(document)
            }
    rows = lake_queries.read_message_lake(spark, data_dir).collect()
    assert {
        (row.file_path, row.element_no): json.loads(row.record_text) for row in rows
    } == expected


@pytest.mark.parametrize("stopped_file", ["0000000002.json", "2025-07-10.json"])
def test_interrupted_catch_up_counts_each_run_exactly_once(
    spark, tmp_path, monkeypatch, stopped_file
):
    nightly_fetches = [
        fetch(1, 1, views=10),
        fetch(2, 1, views=None, fetched="2025-07-10"),
        fetch(3, 2, views=5, fetched="2025-07-10"),
        fetch(4, 1, views=7, fetched="2025-07-11"),
        fetch(5, 3, views=1, fetched="2025-07-12"),
    ]
    fetches = make_df(spark, "channel_posts", nightly_fetches)
    table = RawMessages(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            storage,
            "create_json",
            inject_failure(storage.create_json, lambda *args: args[2] == stopped_file),
        )
        catch_up.catch_up(fetches, table)

    run_log = catch_up.catch_up(fetches, table, last_run=date(2025, 7, 11))
    assert values(run_log) == [
        (date(2025, 7, 9), 1, 0, 1, 10),
        (date(2025, 7, 10), 1, 1, 2, 5),
        (date(2025, 7, 11), 0, 1, 2, 12),
    ]
    assert values(table.read(), "message_id", "views") == [(1, 7), (2, 5)]
    assert table.version().number == 3
