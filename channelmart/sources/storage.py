"""Utilities for small metadata files on any file system accessible to the Spark session."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Writer options for a directory not yet visible to readers. Each task commits its own files and cleans up its
# temporary output, avoiding per-directory renames at job commit. A retried task overwrites its own files.
TASK_SIDE_COMMIT = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.task.cleanup.enabled": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Writer options for output whose first partition column is the task id. Each task's directory tree is committed in a
# single rename, however many subdirectories it has, and a failed attempt leaves no partial output.
WHOLE_TASK_COMMIT = {
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve(spark, path)
    return file_system.getFileStatus(target).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, target = _resolve(spark, path)
    return file_system.makeQualified(target).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount points and return it as a percent-encoded URI."""
    file_system, target = _resolve(spark, path)
    return file_system.resolvePath(target).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, target = _resolve(spark, path)
    return file_system.getContentSummary(target).getLength()


def list_child_names(
    spark: SparkSession, folder: str, last: int | None = None
) -> list[str]:
    """Return the sorted names of non-hidden entries, or only the ``last`` N. Empty if the directory is missing."""
    file_system, pattern = _resolve(spark, f"{literal(folder)}/[^._]*")
    entries = file_system.globStatus(pattern) or []
    indices = range(len(entries))[-last:] if last else range(len(entries))
    return [entries[index].getPath().getName() for index in indices]


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, target = _resolve(spark, folder)
    file_system.mkdirs(target)


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, target = _resolve(spark, path)
    stream = file_system.open(target)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, target = _resolve(spark, path)
    stream = file_system.create(target, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_json(spark: SparkSession, folder: str, name: str, document: Any) -> None:
    """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    write_text(spark, temp_path, json.dumps(document, default=str))
    file_system, target = _resolve(spark, f"{folder}/{name}")
    if file_system.exists(target) or not file_system.rename(
        _resolve(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"{folder}/{name} was written by another job")


def move(spark: SparkSession, source_path: str, path: str) -> None:
    """Move a fully written file or directory to ``path``, which must not exist."""
    file_system, target = _resolve(spark, path)
    if file_system.exists(target) or not file_system.rename(
        _resolve(spark, source_path)[1], target
    ):
        raise OSError(f"{source_path} could not be moved to {path}")


def replace_file(spark: SparkSession, source_path: str, path: str) -> None:
    """Move a fully written file to ``path``, overwriting any existing file."""
    hadoop, (file_system, target) = spark._jvm.org.apache.hadoop.fs, _resolve(
        spark, path
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(
        *map(file_system.makeQualified, (_resolve(spark, source_path)[1], target)),
        options,
    )


class ManagedFolder:
    """A new, uniquely named directory. This is the only kind of path the library ever deletes."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "channelmart-scratch-"
    ):
        self.parent = parent
        self.name = prefix + uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        self._file_system, self._target = _resolve(spark, self.path)

    def remove(self, subfolder: str = "") -> int:
        """Delete the directory, or one of its subdirectories, and return the number of bytes freed."""
        target = self._target.suffix(f"/{subfolder}") if subfolder else self._target
        if not self._file_system.exists(target):
            return 0
        size = self._file_system.getContentSummary(target).getLength()
        self._file_system.delete(target, True)
        return size

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._target)


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    target = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target
