"""Incrementally discover new files in a directory tree without listing completed folders.

Once its files are recorded in the manifest, a folder is *complete* in either of two cases:

* A leaf folder is complete as long as its modification time is unchanged. Adding a file, or renaming one over
  another, updates that time and causes the folder to be listed again.
* A folder with a ``_SUCCESS`` marker from the producer is permanently complete, including its subfolders. Object
  stores have no folder modification times, so only this rule applies to them.

The tree is traversed breadth-first, and entries are compared only with the stored history of their parent folders.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.dates import timestamp_literal, utc_now
from channelmart.functions.paths import PARENT_FOLDER
from channelmart.sources import files
from channelmart.sources.datasets import create_local_df
from channelmart.sources.keyed import KeyedTable, KeyRanges
from channelmart.sources.scratch import materialize

SEAL = "_SUCCESS"
FILES_PER_NOTE = 20_000
# Some file systems have timestamps this coarse, so a further change within this interval may not update the mtime.
SETTLING_TIME = timedelta(seconds=2)

NOTES = "file_path STRING, modified_at TIMESTAMP_NTZ, byte_count BIGINT"


def update_file_manifest(
    spark: SparkSession,
    root: str,
    manifest_dir: str,
    file_filter: Column,
    skip: str | None = None,
    rescan: bool = False,
) -> None:
    """Append new or changed (by mtime or size) files matching ``file_filter`` to the Parquet manifest.

    ``skip`` names a folder directly under the root to exclude. With ``rescan``, completed folders are listed too,
    which detects files modified in place. The history is committed after the manifest, so an interrupted run may
    record a file twice but never loses one (at-least-once).
    """
    key_ranges = KeyRanges(PARENT_FOLDER, "file_path")
    history = KeyedTable(
        spark,
        f"{manifest_dir}/_history",
        f"{NOTES}, is_sealed BOOLEAN",
        ["file_path"],
        key_ranges,
    )
    mtime_cutoff = utc_now() - SETTLING_TIME
    is_folder = F.col("is_folder")
    is_relevant = F.when(
        is_folder, F.col("file_path") != f"{root.rstrip('/')}/{skip or ''}"
    ).otherwise(file_filter)

    file_dfs, completed_dfs = [], []
    if files.is_table_source(spark, root):
        file_dfs.append(
            materialize(
                _filter_new_or_changed(
                    files.list_files(spark, root).filter(file_filter),
                    history,
                    F.lit(False),
                )
            )
        )
    else:
        pending_folders = create_local_df(spark, [(root.rstrip("/"), None, 0)], NOTES)
        while not pending_folders.isEmpty():
            entries = materialize(files.list_children(pending_folders, root))
            changed = materialize(
                _filter_new_or_changed(
                    entries.filter(is_relevant), history, is_folder & F.lit(rescan)
                )
            )
            file_dfs.append(changed.filter(~is_folder).drop("is_folder"))
            completed_dfs.append(
                _find_completed_folders(pending_folders, entries, mtime_cutoff)
            )
            pending_folders = changed.filter(is_folder).drop("is_folder")

    new_files = reduce(DataFrame.unionByName, file_dfs)
    if not new_files.isEmpty():
        new_files.write.mode("append").option(
            "maxRecordsPerFile", FILES_PER_NOTE
        ).parquet(manifest_dir)
    history.upsert(
        reduce(
            DataFrame.unionByName,
            completed_dfs,
            new_files.withColumn("is_sealed", F.lit(False)),
        )
    )


def _filter_new_or_changed(
    entries: DataFrame, history: KeyedTable, force_include: Column
) -> DataFrame:
    """Return entries that are missing from the history or whose mtime or size has changed."""
    state = F.struct("modified_at", "byte_count")
    existing = history.lookup(entries).select(
        "file_path", state.alias("known"), "is_sealed"
    )
    is_processed = F.coalesce(
        F.col("is_sealed") | (F.col("known") == state), F.lit(False)
    )
    return (
        entries.join(existing, "file_path", "left")
        .filter(force_include | ~is_processed)
        .select(*entries.columns)
    )


def _find_completed_folders(
    folders: DataFrame, entries: DataFrame, mtime_cutoff: datetime
) -> DataFrame:
    """Return the listed folders that are complete, based on their child entries."""
    is_stable = F.col("modified_at") <= timestamp_literal(mtime_cutoff)
    folder_flags = entries.groupBy(F.expr(PARENT_FOLDER).alias("folder")).agg(
        F.bool_or("is_folder").alias("has_folders"),
        F.bool_or(F.col("file_path").endswith(f"/{SEAL}") & is_stable).alias(
            "is_sealed"
        ),
    )
    joined = folders.join(
        folder_flags.withColumnRenamed("folder", "file_path"), "file_path", "left"
    ).fillna(False)
    return joined.filter(F.col("is_sealed") | (is_stable & ~F.col("has_folders"))).drop(
        "has_folders"
    )
