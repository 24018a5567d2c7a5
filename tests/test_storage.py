"""Tests for versioned tables, scratch storage and file discovery."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from channelmart.sources import files, scratch, tables
from channelmart.sources.datasets import create_local_df
from channelmart.sources.tables import PartitionLayout, PartitionedTable, Table, publish
from tests.builders import read_file_tree, values, write_file_tree

KEY_VALUE_SCHEMA = "id INT, text STRING"
FACT_SCHEMA = "id INT, date_key INT"


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert values(table.read()) == []
    table.replace(create_local_df(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    failing_df = spark.range(9).withColumn(
        "text", F.when(F.col("id") == 8, F.raise_error("lost")).otherwise("new")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert values(table.read()) == [(1, "old")]


def test_reads_are_snapshot_isolated_and_replaced_parts_are_listed_as_unused(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(create_local_df(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    old_part = table.part_path(table.version().parts[0])
    table.replace(create_local_df(spark, [(2, "new")], KEY_VALUE_SCHEMA))
    assert (values(snapshot_df), values(table.read())) == ([(1, "old")], [(2, "new")])
    assert table.unused_parts() == [old_part]


def test_commit_on_stale_version_fails(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    stale_version = table.version()
    table.create_if_absent()
    with pytest.raises(FileExistsError):
        table.commit(stale_version, [])


def test_unused_parts_from_other_runs_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(create_local_df(spark, [(1, "earlier run")], KEY_VALUE_SCHEMA))
    write_file_tree(tmp_path, {"data/foreign/notes.txt": "not the library's"})
    monkeypatch.setattr(tables, "_OWN_PARTS", {})
    table.replace(create_local_df(spark, [(2, "this run")], KEY_VALUE_SCHEMA))
    assert table.free_unused() == 0 and len(table.unused_parts()) == 2


def test_table_location_can_contain_glob_characters(spark, tmp_path):
    location = str(tmp_path / "out[1] {a,b}*?")
    assert values(
        publish(create_local_df(spark, [(1, "found")], KEY_VALUE_SCHEMA), location)
    ) == [(1, "found")]
    assert values(spark.sql(Table(spark, location, KEY_VALUE_SCHEMA).view_sql())) == [
        (1, "found")
    ]


def test_partition_overwrite_leaves_existing_files_unchanged(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), FACT_SCHEMA, PartitionLayout("date_key")
    )
    table.replace(
        create_local_df(
            spark, [(1, 20250101), (2, 20250102), (3, 20250103)], FACT_SCHEMA
        )
    )
    files_before = read_file_tree(tmp_path)
    updates_df = create_local_df(spark, [(4, 20250102), (5, 20250104)], FACT_SCHEMA)
    table.replace_folders(table.version(), updates_df, [20250102, 20250103, 20250104])
    table.replace_folders(
        table.version(), create_local_df(spark, [], FACT_SCHEMA), [20250104]
    )
    assert values(table.read()) == [(1, 20250101), (4, 20250102)]
    assert files_before.items() <= read_file_tree(tmp_path).items()


def test_new_partition_layout_takes_effect_on_next_full_overwrite(spark, tmp_path):
    PartitionedTable(
        spark, str(tmp_path), FACT_SCHEMA, PartitionLayout("date_key")
    ).replace(create_local_df(spark, [(1, 7)], FACT_SCHEMA))
    table = PartitionedTable(
        spark, str(tmp_path), FACT_SCHEMA, PartitionLayout("date_key"), folders_by="id"
    )
    table.replace_folders(
        table.version(), create_local_df(spark, [(2, 8)], FACT_SCHEMA), [8]
    )
    assert list(table.folders(table.version())) == [7, 8]
    table.replace(table.read())
    assert list(table.folders(table.version())) == [1, 2] and values(table.read()) == [
        (1, 7),
        (2, 8),
    ]


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    folder = Path(first_df.inputFiles()[0].removeprefix("file://")).parent
    assert (
        checkpointer.store(first_df.filter("id > 0")).count() == 2
        and not folder.exists()
    )


def test_temporary_table_uses_scratch_folder_and_is_deleted_on_exit(spark):
    with scratch.temporary_table(spark.range(3)) as df:
        folder = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert folder.parent == Path(
            scratch.get_scratch_folder(spark).removeprefix("file:")
        )
        assert df.count() == 3
    assert not folder.exists() and folder.parent.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_folder(cluster_session)


def test_read_images_handles_nested_paths_and_special_characters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "ENTRIES_PER_BATCH", 2)
    expected_files = {
        "top.png": b"top",
        "_Deals_/1.JPG": b"underscore",
        "100% a, b/2.webp": b"",
        "ሞቀሊ/a/b/c/d/.3.gif": b"deep",
    }
    root = write_file_tree(
        tmp_path / "my images",
        expected_files | {"shop/notes.txt": b"text", "shop/.jpg": b"no name"},
    )
    os.utime(f"{root}/top.png", (0, 86400))
    images_df = files.read_images(spark, root)
    assert dict(values(images_df, "file_path", "content")) == {
        f"{root}/{name}": data for name, data in expected_files.items()
    }
    assert str(min(values(images_df, "modified_at"))) == "1970-01-02 00:00:00"


@pytest.mark.parametrize("name", ["missing", "missing.parquet"])
def test_missing_root_returns_no_files(spark, tmp_path, name):
    assert files.read_json_files(spark, str(tmp_path / name)).isEmpty()
