"""File-based tables with atomic commits, so readers never see partial writes.

Spark's overwrite mode deletes existing data before writing. Instead, each write here goes to a new directory and is
committed by a small numbered file in ``log`` that lists the directory, or its subdirectories, as *parts* of the table.
A job that fails before committing leaves the previous data intact. A read is always a single file scan. Each table
supports one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelmart.sources import storage
from channelmart.sources.datasets import create_local_df

ProgressMarkers = Mapping[str, Any]
# Callback that receives the DataFrame just before it is written and returns its rows unchanged.
WriteObserver = Callable[[DataFrame], DataFrame]

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Directories written by this process, which are the only ones it may delete.
_OWN_PARTS: dict[str, storage.ManagedFolder] = {}


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot after a commit. Jobs record their progress in ``marks``, committed together with the data."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)


class Table:
    """A table that supports full overwrites and appends. It reads as empty until first written."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        folders_by: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.after_commit: Callable[[], None] = lambda: None
        self._declared_schema = schema
        self._file_format = file_format
        self._options = options or {}
        self._folders_by = folders_by
        self._listed: dict[tuple[str, ...], DataFrame] = {}

    @cached_property
    def schema(self) -> StructType:
        declared = self._declared_schema
        return StructType.fromDDL(declared) if isinstance(declared, str) else declared

    @cached_property
    def _file_schema(self) -> StructType:
        return self.schema

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. Version 0 is the table before its first commit."""
        if number is None:
            log_files = storage.list_child_names(
                self.spark, f"{self.location}/log", last=1
            )
            number = int(log_files[0].removesuffix(".json")) if log_files else 0
        if not number:
            return TableVersion()
        return TableVersion(
            **storage.read_json(self.spark, f"{self.location}/log/{number:010}.json")
        )

    def exists(self) -> bool:
        return bool(
            storage.list_child_names(self.spark, f"{self.location}/log", last=1)
        )

    def create_if_absent(self) -> None:
        if not self.exists():
            self.commit(TableVersion(), [])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_parts(self.version().parts).select(*self.schema.names)

    def replace(self, rows: DataFrame, marks: ProgressMarkers | None = None) -> None:
        self.commit(self.version(), self.write_parts(rows), marks)

    def append(self, rows: DataFrame, marks: ProgressMarkers | None = None) -> None:
        current = self.version()
        self.commit(current, [*current.parts, *self.write_parts(rows)], marks)

    def new_part(self) -> str:
        folder = storage.ManagedFolder(
            self.spark, f"{self.location}/data", prefix="write=w"
        )
        _OWN_PARTS[f"data/{folder.name}"] = folder
        return f"data/{folder.name}"

    def part_path(self, part: str) -> str:
        return f"{self.location}/{part}" if part.startswith("data/") else part

    def write_parts(
        self, rows: DataFrame, observer: WriteObserver = lambda rows: rows
    ) -> list[str]:
        """Stage rows without exposing them to readers, so they can be validated before ``commit``.

        If ``folders_by`` is set, output is partitioned by that column and skewed partitions are split across tasks.
        """
        part = self.new_part()
        column = self._folders_by
        rows = rows.select(*self.schema.names)
        writer = (
            observer(rows.hint("rebalance", column)).write.partitionBy(column)
            if column
            else observer(rows).write
        )
        writer.save(
            self.part_path(part),
            self._file_format,
            **self._options,
            **storage.TASK_SIDE_COMMIT,
        )
        return [part]

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the given parts, including internal storage columns. Parts never grow, so file listings are cached."""
        if not parts:
            return create_local_df(self.spark, [], self._file_schema)
        if (df := self._listed.get(tuple(parts))) is None:
            paths = [storage.literal(self.part_path(part)) for part in parts]
            # With a common basePath, Spark treats directories from different writes as partitions of one table.
            path_options = (
                {"basePath": f"{self.location}/data"}
                if re.fullmatch("data/.+/.+", parts[0])
                else {}
            )
            df = self.spark.read.load(
                paths,
                self._file_format,
                self._file_schema,
                **self._options,
                **path_options,
            )
            self._listed[tuple(parts)] = df
        return df

    def commit(
        self,
        base_version: TableVersion,
        parts: Sequence[str],
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Commit ``parts`` as the table's contents. Fails if there has been another commit since ``base_version``."""
        version = TableVersion(
            base_version.number + 1,
            list(parts),
            {**base_version.marks, **(marks or {})},
        )
        storage.create_json(
            self.spark,
            f"{self.location}/log",
            f"{version.number:010}.json",
            asdict(version),
        )
        self._listed = {
            cache_key: df
            for cache_key, df in self._listed.items()
            if set(cache_key) <= set(parts)
        }
        self.after_commit()

    def unused_parts(self) -> list[str]:
        """Return directories not referenced by the current version: replaced data and uncommitted writes."""
        return [
            f"{self.part_path(part)}/{subdir}".rstrip("/")
            for part, subdir in self._unused()
        ]

    def free_unused(self) -> int:
        """Delete the ``unused_parts`` written by this process and return the number of bytes freed.

        This invalidates DataFrames read from earlier versions. Data from other runs is never deleted, since another
        job may be reading it or be about to commit it.
        """
        self._listed = {}
        owned_parts = [
            (_OWN_PARTS[part], subdir)
            for part, subdir in self._unused()
            if part in _OWN_PARTS
        ]
        return sum(
            part.remove(subdir)
            for part, subdir in owned_parts
            if part.parent == f"{self.location}/data"
        )

    def stored_rows(self) -> DataFrame:
        """Read all data files under the table's location, regardless of version."""
        storage.make_folder(self.spark, f"{self.location}/data")
        reader = self.spark.read.options(recursiveFileLookup=True, **self._options)
        return reader.load(
            storage.literal(f"{self.location}/data"), self._file_format, self.schema
        )

    def view_sql(self, columns: Sequence[str] | None = None) -> str:
        """Build a query over the current snapshot for use as a catalog view definition."""
        parts, columns = self.version().parts, columns or self.schema.names
        if not parts:
            nulls = (
                f"CAST(NULL AS {self.schema[name].dataType.simpleString()}) AS {name}"
                for name in columns
            )
            return f"SELECT {', '.join(nulls)} WHERE false"
        root = storage.literal(storage.qualify_path(self.spark, self.location))
        pattern = (
            f"{root}/{{{','.join(parts)}}}"
            if parts[0].startswith("data/")
            else storage.literal(parts[0])
        )
        return f"SELECT {', '.join(columns)} FROM {self._file_format}.`{pattern.replace('`', '``')}`"

    def _unused(self) -> list[tuple[str, str]]:
        """Return unreferenced (write directory, subdirectory name) pairs. An empty name means the whole directory."""
        parts, unused = set(self.version().parts), []
        parent_dirs = {part.rpartition("/")[0] for part in parts}
        for data_dir in (
            f"data/{name}"
            for name in storage.list_child_names(self.spark, f"{self.location}/data")
        ):
            names = (
                storage.list_child_names(self.spark, self.part_path(data_dir))
                if data_dir in parent_dirs
                else [""]
            )
            unused += [
                (data_dir, name)
                for name in names
                if f"{data_dir}/{name}".rstrip("/") not in parts
            ]
        return unused


class PartitionLayout(NamedTuple):
    """An integer partition column (``folders_by``) and a bucket count (``buckets``, 0 to disable bucketing)."""

    folders_by: str
    buckets: int = 0


class PartitionedTable(Table):
    """A Parquet table with one part per partition of its ``PartitionLayout``, so each can be overwritten separately.

    The layout is persisted with the table. A new table uses ``default``, and ``layout_overrides`` take effect on the
    next full write. Rows are bucketed by a hash of the ``bucket_by`` columns. ``derived`` provides SQL expressions for
    partition or bucket columns that are not in the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | StructType,
        default: PartitionLayout,
        bucket_by: Sequence[str] = (),
        derived: Mapping[str, str] | None = None,
        **layout_overrides: str | int | None,
    ):
        super().__init__(spark, location, schema)
        self.bucket_by = list(bucket_by)
        self._default = default
        self._derived = derived or {}
        self._wanted = {
            name: value for name, value in layout_overrides.items() if value is not None
        }

    def layout(self, version: TableVersion) -> PartitionLayout:
        return PartitionLayout(*version.marks.get("layout", self._default))

    def has_wanted_layout(self, version: TableVersion) -> bool:
        return self.layout(version) == self._next_layout(version)

    def folders(self, version: TableVersion) -> dict[int, str]:
        """Map each partition value to its part."""
        return {int(part.rpartition("=")[2]): part for part in version.parts}

    def as_stored(self, rows: DataFrame, layout: PartitionLayout) -> DataFrame:
        """Project rows to the layout's storage columns, with the partition column last."""
        required_cols = [
            *self._file_schema.names,
            *(self.bucket_by if layout.buckets else []),
        ]
        columns = [
            *dict.fromkeys(name for name in required_cols if name != layout.folders_by),
            layout.folders_by,
        ]
        return rows.selectExpr(
            *[f"{self._derived.get(name, name)} AS {name}" for name in columns]
        )

    def write_parts(
        self, rows: DataFrame, observer: WriteObserver = lambda rows: rows
    ) -> list[str]:
        return self._write_folders(rows, self._next_layout(self.version()), observer)

    def commit(
        self,
        base_version: TableVersion,
        parts: Sequence[str],
        marks: ProgressMarkers | None = None,
    ) -> None:
        super().commit(
            base_version,
            parts,
            {**(marks or {}), "layout": self._next_layout(base_version)},
        )

    def replace_folders(
        self,
        base_version: TableVersion,
        rows: DataFrame,
        values: Collection[int],
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, preserving the table's current layout.

        A listed partition with no input rows is emptied.
        """
        retained_parts = [
            part
            for value, part in self.folders(base_version).items()
            if value not in values
        ]
        layout = self.layout(base_version)
        new_parts = self._write_folders(rows, layout) if values else []
        super().commit(
            base_version,
            [*retained_parts, *new_parts],
            {**(marks or {}), "layout": layout},
        )

    def _write_folders(
        self,
        rows: DataFrame,
        layout: PartitionLayout,
        observer: WriteObserver = lambda rows: rows,
    ) -> list[str]:
        data_dir = self.new_part()
        rows = self.as_stored(rows, layout)
        path = storage.qualify_path(self.spark, self.part_path(data_dir))
        if layout.buckets:
            partitioned_df = rows.repartition(
                layout.folders_by,
                F.pmod(F.hash(*self.bucket_by), F.lit(layout.buckets)),
            )
            writer = (
                observer(partitioned_df)
                .write.bucketBy(layout.buckets, *self.bucket_by)
                .sortBy(*self.bucket_by)
            )
            # Bucketed writes require saveAsTable. The table is external, so dropping it keeps its files.
            name = f"channelmart_{uuid.uuid4().hex}"
            writer.saveAsTable(
                name,
                "parquet",
                partitionBy=layout.folders_by,
                path=path,
                **storage.TASK_SIDE_COMMIT,
            )
            self.spark.sql(f"DROP TABLE {name}")
        else:
            writer = observer(self._arrange(rows, layout)).write
            writer.save(
                path,
                "parquet",
                partitionBy=layout.folders_by,
                **storage.TASK_SIDE_COMMIT,
            )
        return [
            f"{data_dir}/{name}" for name in storage.list_child_names(self.spark, path)
        ]

    def _next_layout(self, version: TableVersion) -> PartitionLayout:
        return self.layout(version)._replace(**self._wanted)

    def _arrange(self, rows: DataFrame, layout: PartitionLayout) -> DataFrame:
        """Rebalance rows by the partition column, splitting skewed partitions across tasks."""
        return rows.hint("rebalance", layout.folders_by)


def publish(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at ``location`` and read it back."""
    table = Table(rows.sparkSession, location, rows.schema)
    table.replace(rows)
    return table.read()


def publish_json(
    rows: DataFrame, location: str, folders_by: str | None = None
) -> DataFrame:
    """Overwrite the JSON table at ``location`` with one document per row and read it back."""
    table = Table(
        rows.sparkSession, location, rows.schema, "json", JSON_OPTIONS, folders_by
    )
    table.replace(rows)
    return table.read()
