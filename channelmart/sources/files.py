"""Distributed listing, reading and writing of directory trees with many small files.

Spark's built-in file sources are unsuitable for collector output. They skip empty files and names that start
with ``_``, which channel folders can have, and they keep the entire file listing on the driver.

A root that ends in ``.parquet`` is a *packed* tree: a Parquet table with one row per file.
"""

import io
import os
import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart import schemas
from channelmart.functions.paths import is_json_file, is_image_file
from channelmart.operators.skew import SkewAwareLookup, filter_scan_by_keys
from channelmart.session import shuffle_partitions
from channelmart.sources import storage
from channelmart.sources.datasets import (
    create_local_df,
    read_parquet,
    repartition_small_input,
)
from channelmart.sources.scratch import materialize

FAN_OUT_LEVELS = 2
ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 16 << 20
BYTES_PER_TASK = 128 << 20
# Opening a file takes about as long as reading this many bytes.
OPENING_COST = 64 << 10

_ENTRIES = (
    "name STRING, is_folder BOOLEAN, modified_at TIMESTAMP_NTZ, byte_count BIGINT"
)
_DRAFTS = "_temporary"

# Escape sequences that Spark and Hive use for partition values in folder names.
_ESCAPES = {code: f"%{code:02X}" for code in (*range(1, 32), *b"\"#%'*/:=?\\\x7f{[]^")}

# Maps PyArrow S3 options to the equivalent Hadoop configuration keys.
_S3_SETTINGS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


class _FileEntry(NamedTuple):
    """A file or folder; ``name`` is its path relative to the root, with a leading slash."""

    name: str
    is_folder: bool
    modified_at: datetime | None
    byte_count: int


class _Root(NamedTuple):
    """Connection settings for a root path. Tasks use the session's object store endpoint and executor credentials."""

    uri: str
    s3_options: dict[str, str]

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "_Root":
        uri = storage.uri(spark, root)
        hadoop_conf = spark._jsc.hadoopConfiguration()
        options = {
            option: hadoop_conf.get(key)
            for option, key in _S3_SETTINGS.items()
            if uri.startswith("s3a:")
        }
        return cls(uri, {option: value for option, value in options.items() if value})

    def connect(self) -> tuple[fs.FileSystem, str]:
        if self.s3_options:
            return fs.S3FileSystem(**self.s3_options), unquote(
                self.uri.removeprefix("s3a://")
            )
        return fs.FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))


def is_parquet_path(root: str) -> bool:
    return root.rstrip("/").endswith(".parquet")


def list_files(spark: SparkSession, root: str, skip: str | None = None) -> DataFrame:
    """Recursively list files with their ``file_path``, ``modified_at`` and ``byte_count``.

    The result is empty if the root is missing. ``skip`` names a folder directly under the root to exclude.
    """
    if is_table_source(spark, root):
        return _read_table(spark, root, schemas.IMAGE_FILES).drop("content")
    entries = create_local_df(spark, [("", True, None, 0)], _ENTRIES)
    for level in range(FAN_OUT_LEVELS + 1):
        if level:
            entries = entries.repartition(spark.sparkContext.defaultParallelism, "name")
        expand_folders = partial(
            _expand_folders, _Root.of(spark, root), level == FAN_OUT_LEVELS
        )
        entries = entries.mapInPandas(expand_folders, _ENTRIES).where(
            F.col("name") != f"/{skip or ''}"
        )
    file_path = F.concat(F.lit(root.rstrip("/")), "name").alias("file_path")
    return materialize(entries.select(file_path, "modified_at", "byte_count"))


def list_children(folders: DataFrame, root: str) -> DataFrame:
    """List the direct children of ``folders`` under a root, with the ``list_files`` columns plus ``is_folder``."""
    spark = folders.sparkSession
    base = root.rstrip("/")
    relative_path = F.substr("file_path", F.lit(len(base) + 1)).alias("name")
    parents = folders.select(
        relative_path, F.lit(True).alias("is_folder"), "modified_at", "byte_count"
    )
    parents = parents.repartition(spark.sparkContext.defaultParallelism, "name")
    entries = parents.mapInPandas(
        partial(_expand_folders, _Root.of(spark, root), False), _ENTRIES
    )
    return entries.select(
        F.concat(F.lit(base), "name").alias("file_path"),
        "modified_at",
        "byte_count",
        "is_folder",
    )


def list_images(spark: SparkSession, root: str) -> DataFrame:
    return list_files(spark, root).where(is_image_file(F.col("file_path")))


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """Read the image files under a root, including empty ones, with schema ``schemas.IMAGE_FILES``."""
    if is_table_source(spark, root):
        return _read_table(spark, root, schemas.IMAGE_FILES, spread=True).where(
            is_image_file(F.col("file_path"))
        )
    return load_contents(list_images(spark, root), root)


def read_listed_images(listing: DataFrame, root: str) -> DataFrame:
    """Add the ``content`` column to a subset of the rows returned by ``list_images``."""
    spark = listing.sparkSession
    if not is_table_source(spark, root):
        return load_contents(listing, root)
    path_lookup = SkewAwareLookup(listing.select("file_path"), ["file_path"])
    if path_lookup.is_small:
        matched_df = path_lookup.join_to(read_images(spark, root), "left_semi")
    else:
        images_df = read_parquet(spark, root, schemas.IMAGE_FILES)
        matched_df = repartition_small_input(
            filter_scan_by_keys(images_df, path_lookup.rows, "left_semi")
        )
    return matched_df.select(*listing.columns, "content")


def read_json_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``.json`` files under a root with schema ``schemas.LAKE_FILES``."""
    is_json = is_json_file(F.col("file_path"))
    if is_table_source(spark, root):
        return decode_text_files(
            _read_table(spark, root, schemas.LAKE_FILES, spread=True).where(is_json)
        )
    return decode_text_files(
        load_contents(list_files(spark, root).where(is_json), root)
    )


def decode_text_files(files: DataFrame) -> DataFrame:
    """Decode file contents as UTF-8. Invalid content becomes an empty string, which downstream parsers reject."""
    content = F.coalesce(
        F.try_validate_utf8(F.col("content").cast("string")), F.lit("")
    )
    return files.select("file_path", "modified_at", content.alias("content"))


def load_contents(listing: DataFrame, root: str) -> DataFrame:
    """Add a binary ``content`` column to a listing with ``file_path`` (under the root) and ``byte_count`` columns.

    Files deleted since the listing are skipped. Streaming micro-batches are bounded in size, so they use the
    session's shuffle partition count as the number of tasks.
    """
    spark = listing.sparkSession
    if listing.isStreaming:
        num_tasks = shuffle_partitions(spark)
    else:
        cost = listing.agg(F.sum(F.col("byte_count") + OPENING_COST)).first()[0] or 0
        num_tasks = max(
            min(spark.sparkContext.defaultParallelism, cost // OPENING_COST),
            cost // BYTES_PER_TASK,
            1,
        )
    read = partial(_read_files, _Root.of(spark, root), len(root.rstrip("/")))
    return listing.repartition(num_tasks, "file_path").mapInPandas(
        read, f"{listing.schema.toDDL()}, content BINARY"
    )


def read_lines(folders: DataFrame, root: str) -> DataFrame:
    """Return one row per line of the ``part-`` files in ``folders``, replacing ``file_path`` with ``value``."""
    read = partial(
        _read_lines, _Root.of(folders.sparkSession, root), len(root.rstrip("/"))
    )
    lines = folders.mapInArrow(
        read, f"{folders.drop('file_path').schema.toDDL()}, value BINARY"
    )
    return lines.withColumn("value", F.col("value").cast("string"))


def write_lines(
    rows: DataFrame,
    place: list[str],
    target: storage.ManagedFolder,
    lines_per_file: int,
) -> None:
    """Write the ``line`` column in the ``partitionBy(*place).text`` layout to a mounted folder (see ``is_mounted``).

    On mounted file systems, Hadoop may spawn a process per folder and file to set permissions, which costs far more
    than writing a small file. Each task's rows must be sorted by the partition columns in ``place``: the task number
    and at least one more column, whose values must be non-empty. Each task attempt writes to its own temporary
    folder, and the output of attempts that Spark accepts is committed by moving it into ``target``.
    """
    spark = rows.sparkSession
    line = F.concat("line", F.lit("\n")).cast("binary").alias("line")
    storage.make_folder(spark, target.path)
    write = partial(
        _write_partitioned_lines, _Root.of(spark, target.path), place, lines_per_file
    )
    try:
        for (task_dir,) in (
            rows.select(*place, line).mapInArrow(write, "tree STRING").collect()
        ):
            storage.move(
                spark,
                f"{target.path}/{task_dir}",
                f"{target.path}/{posixpath.basename(task_dir)}",
            )
    except Exception:
        target.remove()
        raise
    target.remove(_DRAFTS)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on an OS-mounted file system, either a local disk or a network mount."""
    return storage.qualify_path(spark, path).startswith("file:")


def is_table_source(spark: SparkSession, root: str) -> bool:
    """Return whether to read the root as a Parquet table. A missing root is treated as an empty table."""
    return is_parquet_path(root) or not storage.exists(spark, root)


def _read_table(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    return (
        read_parquet(spark, path, schema, spread)
        if storage.exists(spark, path)
        else create_local_df(spark, [], schema)
    )


def _expand_folders(
    root: _Root, recursive: bool, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Replace each folder with its direct children, or with all descendant files if ``recursive``."""
    file_system, base = root.connect()

    def list_folder(folder: str) -> Iterator[_FileEntry]:
        for info in _iter_entries(file_system, base + folder):
            name = (
                folder
                if info.path == base + folder
                else f"{folder}/{posixpath.basename(info.path)}"
            )
            modified_at = info.mtime and info.mtime.astimezone(UTC).replace(tzinfo=None)
            if info.is_file:
                yield _FileEntry(name, False, modified_at, info.size)
            elif info.type == fs.FileType.Directory:
                yield from (
                    list_folder(name)
                    if recursive
                    else [_FileEntry(name, True, modified_at, 0)]
                )

    for batch in batches:
        yield batch[~batch["is_folder"]]
        children = chain.from_iterable(
            map(list_folder, batch["name"][batch["is_folder"]])
        )
        for entries in batched(children, ENTRIES_PER_BATCH):
            yield pd.DataFrame(entries).astype({"modified_at": "datetime64[us]"})


def _iter_entries(file_system: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries, or a file's own entry. Listings on mounted file systems are paged to bound memory."""
    path_info = file_system.get_file_info(path)
    if path_info.type != fs.FileType.Directory:
        yield path_info
    elif isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            for page in batched(entries, ENTRIES_PER_BATCH):
                yield from file_system.get_file_info([entry.path for entry in page])
    else:
        yield from file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )


def _read_files(
    root: _Root, root_length: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    file_system, base = root.connect()

    def read_content(file_path: str) -> bytes | None:
        try:
            with file_system.open_input_file(base + file_path[root_length:]) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    for batch in batches:
        for _, files in batch.groupby(batch["byte_count"].cumsum() // BYTES_PER_BATCH):
            yield files.assign(content=files["file_path"].map(read_content)).dropna(
                subset="content"
            )


def _read_lines(
    root: _Root, root_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = root.connect()
    iter_lines = (
        _read_mounted_lines
        if isinstance(file_system, fs.LocalFileSystem)
        else partial(_read_remote_lines, file_system)
    )

    def read_chunks(folders: list[str]) -> Iterator[tuple[list[int], list[bytes]]]:
        row_indices, lines, chunk_bytes = [], [], 0
        for row_index, folder in enumerate(folders):
            for line in iter_lines(base + folder[root_length:]):
                if chunk_bytes >= BYTES_PER_BATCH:
                    yield row_indices, lines
                    row_indices, lines, chunk_bytes = [], [], 0
                row_indices.append(row_index)
                lines.append(line.removesuffix(b"\n"))
                chunk_bytes += len(line)
        yield row_indices, lines

    for batch in batches:
        for row_indices, lines in read_chunks(batch["file_path"].to_pylist()):
            repeated_rows = batch.drop_columns("file_path").take(
                pa.array(row_indices, pa.int32())
            )
            yield repeated_rows.append_column("value", pa.array(lines, pa.binary()))


def _read_remote_lines(file_system: fs.FileSystem, folder: str) -> Iterator[bytes]:
    for info in file_system.get_file_info(fs.FileSelector(folder)):
        if info.base_name.startswith("part-"):
            with io.BufferedReader(
                file_system.open_input_file(info.path), OPENING_COST
            ) as stream:
                yield from stream


def _read_mounted_lines(folder: str) -> Iterator[bytes]:
    """Like ``_read_remote_lines``, but avoids stat calls and Arrow streams, which cost more than a small file read."""
    path = f"{folder}/".encode()
    for name in os.listdir(path):
        if name.startswith(b"part-"):
            with open(path + name, "rb", OPENING_COST) as file:
                yield from file


def _write_partitioned_lines(
    root: _Root,
    place: list[str],
    lines_per_file: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a task's lines and yield its output folder relative to the root, if it wrote any."""
    (_, base), context, task_dir = root.connect(), TaskContext.get(), None
    attempt_dir = f"{_DRAFTS}/{context.taskAttemptId()}"
    file_prefix = f"part-{context.partitionId():05}"
    rows = chain.from_iterable(map(_batch_to_tuples, batches))
    for parent_values, parent_rows in groupby(rows, itemgetter(slice(-2))):
        top_dir, *subdirs = map(_partition_folder_name, place, parent_values)
        task_dir = f"{attempt_dir}/{top_dir}"
        with _create_and_open_folder(
            posixpath.join(base, task_dir, *subdirs)
        ) as parent_fd:
            open_in_parent = partial(os.open, mode=0o666, dir_fd=parent_fd)
            for value, partition_rows in groupby(parent_rows, itemgetter(-2)):
                folder, lines = _partition_folder_name(place[-1], value), map(
                    itemgetter(-1), partition_rows
                )
                os.mkdir(folder.encode(), dir_fd=parent_fd)
                for file_index, first_line in enumerate(lines):
                    file_path = f"{folder}/{file_prefix}-{file_index:03}.txt"
                    with open(
                        file_path.encode(), "xb", OPENING_COST, opener=open_in_parent
                    ) as file:
                        file.write(first_line)
                        file.writelines(islice(lines, lines_per_file - 1))
    if task_dir:
        yield pa.record_batch({"tree": [task_dir]})


def _batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Convert a batch to row tuples. NumPy converts whole columns, avoiding an Arrow scalar object per value."""
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns),
        strict=True,
    )


def _partition_folder_name(column: str, value: object) -> str:
    return f"{column}={str(value).translate(_ESCAPES)}"


@contextmanager
def _create_and_open_folder(path: str) -> Iterator[int]:
    """Create a folder and yield its file descriptor, to avoid resolving its path for every entry created in it."""
    os.makedirs(path.encode())
    descriptor = os.open(path.encode(), os.O_RDONLY)
    try:
        yield descriptor
    finally:
        os.close(descriptor)
