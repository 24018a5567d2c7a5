"""Test that incremental discovery finds new files without relisting completed directories."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from channelmart.sources import files
from channelmart.sources.tables import Table
from channelmart.streaming import discovery
from tests.builders import Stopped, inject_failure, values, write_file_tree


@pytest.fixture
def look(spark, tmp_path, monkeypatch):
    """Provide a function that runs discovery and returns the listed directories and new manifest entries."""
    root = f"{tmp_path}/tree"
    listed_dirs = []
    list_children = files.list_children
    seen_files = []

    def spy_list_children(dirs_df, base):
        listed_dirs.extend(
            path.removeprefix(root) for path in values(dirs_df, "file_path")
        )
        return list_children(dirs_df, base)

    def run_discovery(**kwargs):
        listed_dirs.clear()
        discovery.update_file_manifest(
            spark,
            root,
            f"{tmp_path}/notes",
            F.col("file_path").endswith(".json"),
            **kwargs,
        )
        new_files = [
            path.removeprefix(root)
            for path in values(spark.read.parquet(f"{tmp_path}/notes"), "file_path")
        ]
        for path in seen_files:
            new_files.remove(path)
        seen_files.extend(new_files)
        return sorted(listed_dirs), new_files

    monkeypatch.setattr(files, "list_children", spy_list_children)
    return run_discovery


def test_discovers_new_files_without_listing_completed_directories(tmp_path, look):
    names = [
        "a/day1/_x.json",
        "a/day2/x.json",
        "a/day3/x.json",
        "sealed/_SUCCESS",
        "sealed/day1/x.json",
        "skip/x.json",
    ]
    root = write_file_tree(tmp_path / "tree", dict.fromkeys(names, "[]"))
    for path in (tmp_path / "tree").rglob("*"):
        os.utime(path, (86400, 86400))
    assert look(skip="skip")[1] == [
        "/a/day1/_x.json",
        "/a/day2/x.json",
        "/a/day3/x.json",
        "/sealed/day1/x.json",
    ]

    write_file_tree(tmp_path / "tree", {"a/day4/x.json": "[]"})
    os.utime(f"{root}/a/day4", (86400, 86400))
    assert look(skip="skip") == (["", "/a", "/a/day4"], ["/a/day4/x.json"])

    # A late-arriving file or a replacement via rename causes its directory to be relisted. An in-place edit does not.
    write_file_tree(
        tmp_path / "tree",
        {"a/day1/late.json": "[]", "a/day2/x.tmp": "[1]", "a/day3/x.json": "[1]"},
    )
    os.replace(f"{root}/a/day2/x.tmp", f"{root}/a/day2/x.json")
    assert look(skip="skip") == (
        ["", "/a", "/a/day1", "/a/day2"],
        ["/a/day1/late.json", "/a/day2/x.json"],
    )
    assert look(skip="skip", rescan=True)[1] == ["/a/day3/x.json"]


def test_recently_modified_directory_is_relisted_and_failed_commit_loses_no_files(
    tmp_path, look, monkeypatch
):
    monkeypatch.setattr(discovery, "SETTLING_TIME", timedelta(hours=1))
    write_file_tree(tmp_path / "tree", {"day/x.json": "[]"})
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "commit", inject_failure(Table.commit, lambda *_: True))
        look()
    assert set(look()[1]) == {"/day/x.json"}
    assert look() == (["", "/day"], [])
