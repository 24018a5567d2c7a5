"""Tables with one row per key, where an upsert's write volume is roughly the size of its batch.

Rows are range-partitioned by age into *slices*, which separates old posts from new ones. Since ids increase within a
channel, each slice covers one id range per channel, and these min/max statistics are stored alongside it. An upsert

1. joins the batch's key ranges to the statistics, which prunes most slices without scanning them;
2. scans the key columns of the remaining slices to find those that contain a batch key;
3. rewrites those slices, merged with the batch.

Inserts therefore rewrite at most an undersized last slice, and updates to one day's posts rewrite only that day's
slices. Key lookups do not depend on age, so an upsert may change a row's age.

Updates spread across the full history affect every slice. Before a series of such batches, the rows with pending
updates (``due``) can be isolated in separate slices, so the other rows are copied once rather than once per batch.
"""

from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelmart.operators.skew import filter_scan_by_keys
from channelmart.session import run_concurrently
from channelmart.sources import storage
from channelmart.sources.scratch import temporary_table
from channelmart.sources.tables import (
    JSON_OPTIONS,
    PartitionLayout,
    ProgressMarkers,
    PartitionedTable,
    TableVersion,
)

# Target slice size as a fraction of the table, clamped to keep file sizes reasonable.
SLICE_SHARE = 1 / 30
MIN_SLICE_ROWS, MAX_ROWS_PER_FILE = 128, 2_000_000
# A batch with more keys might not be broadcast, in which case the join would shuffle all columns of the stored rows.
FEW_KEYS = 200_000


class KeyRanges(NamedTuple):
    """Key range config: track the min/max of the key column ``position``, grouped by the SQL expression ``series``.

    ``age`` is the SQL expression used to partition rows into slices. It may reference any column and defaults to the
    version in which the row was last written.
    """

    series: str
    position: str
    age: str = "written_in"


def post_key_ranges(age: str = "written_in") -> KeyRanges:
    return KeyRanges("channel_name", "message_id", age)


class RewrittenRows(NamedTuple):
    """Rows of the slices ``retired`` and ``added`` between two versions. Rows copied unchanged appear in both."""

    retired: DataFrame
    added: DataFrame


class _AffectedParts(NamedTuple):
    """The ``parts`` a batch must rewrite, their row count (``rows``), and how many of those rows it ``replaces``."""

    parts: list[str]
    rows: int
    replaces: int


class KeyedTable(PartitionedTable):
    """A table with one row per ``key``. To delete a row, upsert one that fails the SQL predicate ``live``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | StructType,
        key: Sequence[str],
        ranges: KeyRanges,
        live: str = "true",
        **bucketing: Any,
    ):
        super().__init__(spark, location, schema, PartitionLayout("slice"), **bucketing)
        self.key = list(key)
        self._ranges, self._live = ranges, live

    @cached_property
    def _file_schema(self) -> StructType:
        return StructType([*self.schema]).add("written_in", "long").add("slice", "long")

    def adopt(self, path: str) -> None:
        """Initialize the table, if absent, from existing Parquet data. The first upsert copies it into slices."""
        if not self.exists():
            self.commit(TableVersion(), [storage.qualify_path(self.spark, path)])

    def is_sliced(self, version: TableVersion) -> bool:
        """Return whether a version is stored as slices in the target layout. False for adopted data."""
        return "rows" in version.marks and self.has_wanted_layout(version)

    def read_since(self, version_number: int) -> DataFrame:
        """Return the rows written after a version, without scanning the slices it already contained."""
        previous_parts = set(self.version(version_number).parts)
        df = self.read_parts(
            [part for part in self.version().parts if part not in previous_parts]
        )
        return df.filter(F.coalesce("written_in", F.lit(1)) > version_number).select(
            *self.schema.names
        )

    def rewritten_between(
        self, start: TableVersion, end: TableVersion
    ) -> RewrittenRows | None:
        """Return the rows of the slices that differ between two versions, without scanning shared slices.

        Return None if the diff is unavailable: ``start`` holds adopted data, or some of its files have been deleted.
        """
        removed = sorted(set(start.parts) - set(end.parts))
        added = sorted(set(end.parts) - set(start.parts))
        if "rows" not in start.marks or not all(
            storage.exists(self.spark, self.part_path(part)) for part in removed
        ):
            return None
        rewritten = RewrittenRows(self.read_parts(removed), self.read_parts(added))
        removed_count, added_count = run_concurrently(
            self.spark, rewritten.retired.count, rewritten.added.count
        )
        return (
            rewritten
            if added_count - removed_count == end.marks["rows"] - start.marks["rows"]
            else None
        )

    def lookup(self, keys: DataFrame, version: TableVersion | None = None) -> DataFrame:
        """Return the stored rows matching ``keys`` on the key columns it contains, pruning slices by key range."""
        current = version or self.version()
        join_keys = [name for name in self.key if name in keys.columns]
        stored_df = self.read_parts(
            self._parts_in_range(current, keys)
            if self.is_sliced(current)
            else current.parts
        )
        return stored_df.select(*self.schema.names).join(
            keys.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def without_stored(
        self, rows: DataFrame, ignoring: Collection[str] = ()
    ) -> DataFrame:
        """Filter out rows that match a stored row on every column except those in ``ignoring``.

        Upserting the result avoids rewriting unchanged slices. Only the keys and fingerprints of stored rows are
        shuffled. Filtering is skipped if the next upsert must rewrite the whole table anyway; see ``is_sliced``.
        """
        if not self.is_sliced(current := self.version()):
            return rows
        hash_cols = [
            F.col(field.name).cast(field.dataType)
            for field in self.schema
            if field.name not in ignoring
        ]
        fingerprint = F.unhex(
            F.sha2(F.to_json(F.struct(*hash_cols), JSON_OPTIONS), 256)
        ).alias("fingerprint")
        stored_df = self.read_parts(self._parts_in_range(current, rows)).select(
            *self.key, fingerprint
        )
        return (
            rows.select("*", fingerprint)
            .join(stored_df, stored_df.columns, "left_anti")
            .select(*rows.columns)
        )

    def only_upserted_since(self, version_number: int) -> bool:
        """Return whether all writes after a version were upserts rather than full overwrites."""
        return self.version().marks.get("replaced_in", 0) <= version_number

    def replace(self, rows: DataFrame, marks: ProgressMarkers | None = None) -> None:
        current, row_count = self.version(), rows.count()
        marks = {**(marks or {}), "replaced_in": current.number + 1}
        self._rewrite(
            current,
            current.parts,
            self._stamped(rows, current),
            row_count,
            row_count,
            marks,
        )

    def upsert(
        self,
        rows: DataFrame,
        marks: ProgressMarkers | None = None,
        only_if: Callable[[Column], Column] | None = None,
        due: DataFrame | None = None,
    ) -> int:
        """Insert or fully replace rows by key and return the input row count. Keys must be unique and non-null.

        ``only_if`` builds the predicate a row must satisfy. It receives the stored row as a struct, null for a new key.
        ``due`` contains the keys expected in later upserts. It only affects how rows are partitioned into slices.
        """
        current = self.version()
        with temporary_table(rows.select(*self.schema.names)) as batch:
            batch_size, affected = run_concurrently(
                self.spark, batch.count, lambda: self._touched_by(current, batch)
            )
            if self.is_sliced(current) and not batch_size:
                if marks:
                    self.commit(current, current.parts, marks)
                return 0
            scan_df = self.read_parts(affected.parts)
            stored_df = scan_df.select(*self.schema.names, "written_in")
            if only_if:
                lookup_df = stored_df.select(*self.key, F.struct("*").alias("stored"))
                batch = batch.join(lookup_df, self.key, "left").filter(
                    only_if(F.col("stored"))
                )
            if affected.rows and batch_size > FEW_KEYS:
                unchanged_df = filter_scan_by_keys(
                    scan_df, batch.select(*self.key), "left_anti"
                ).select(*stored_df.columns)
            else:
                unchanged_df = stored_df.join(batch, self.key, "left_anti")
            merged_df = self._stamped(batch, current).unionByName(unchanged_df)
            insert_count = batch_size - affected.replaces
            table_rows = current.marks.get("rows", affected.rows) + insert_count
            self._rewrite(
                current,
                affected.parts,
                merged_df,
                affected.rows + insert_count,
                table_rows,
                marks,
                due,
            )
        return batch_size

    def _touched_by(self, version: TableVersion, batch: DataFrame) -> _AffectedParts:
        """Find the slices containing a batch key, plus the last slice if undersized, to compact small slices."""
        if not version.parts:
            return _AffectedParts([], 0, 0)
        if not self.is_sliced(version):
            return _AffectedParts(
                version.parts, self.read_parts(version.parts).count(), 0
            )
        parts = self.folders(version)
        last_slice = max(parts)
        target_rows = self._slice_rows(version, version.marks["rows"])
        candidates = {*self._parts_in_range(version, batch), parts[last_slice]}
        stored_df = self.read_parts(
            [part for part in version.parts if part in candidates]
        )
        flagged_df = stored_df.join(
            batch.select(*self.key, F.lit(True).alias("is_replaced")), self.key, "left"
        )
        stats = (
            flagged_df.groupBy("slice")
            .agg(F.count("*").alias("rows"), F.count("is_replaced").alias("hits"))
            .collect()
        )
        affected = [
            row
            for row in stats
            if row.hits or (row.slice == last_slice and 2 * row.rows < target_rows)
        ]
        totals = (sum(row[name] for row in affected) for name in ("rows", "hits"))
        return _AffectedParts([parts[row.slice] for row in affected], *totals)

    def _parts_in_range(self, version: TableVersion, keys: DataFrame) -> list[str]:
        """Return the slices whose key ranges overlap ``keys``, which is first aggregated to one row per series."""
        if len(version.parts) < 2:
            return version.parts
        position_type = self.schema[self._ranges.position].dataType.simpleString()
        reader = self.spark.read.schema(
            f"slice LONG, series LONG, low {position_type}, high {position_type}"
        )
        stored_ranges = reader.parquet(
            *{storage.literal(self._ranges_path(part)) for part in version.parts}
        )
        if self._ranges.position in keys.columns:
            lookup_ranges = self._ranges_of(keys).toDF("series", "first", "last")
            overlapping = stored_ranges.join(lookup_ranges, "series").filter(
                "first <= high AND last >= low"
            )
        else:
            overlapping = stored_ranges.join(
                keys.select(self._series()).distinct(), "series"
            )
        slice_ids = {
            slice_id for (slice_id,) in overlapping.select("slice").distinct().collect()
        }
        return [
            part
            for slice_id, part in self.folders(version).items()
            if slice_id in slice_ids
        ]

    def _rewrite(
        self,
        base_version: TableVersion,
        replaced: list[str],
        rows: DataFrame,
        row_count: int,
        table_rows: int,
        marks: ProgressMarkers | None,
        due: DataFrame | None = None,
    ) -> None:
        """Write approximately ``row_count`` rows to new slices and commit them in place of the ``replaced`` parts."""
        retained_parts = sorted(set(base_version.parts) - set(replaced))
        first_slice_id = max(self.folders(base_version)) + 1 if retained_parts else 0
        sort_cols = [
            F.expr(self._ranges.series),
            F.col(self._ranges.position),
            *self.key,
        ]
        num_slices = max(
            round(row_count / self._slice_rows(base_version, table_rows)), 1
        )
        range_cols = [F.expr(self._ranges.age)]
        slice_id = F.spark_partition_id().cast("long") + first_slice_id
        if due is not None:
            rows = rows.join(
                due.select(*self.key, F.lit(True).alias("is_due")).distinct(),
                self.key,
                "left",
            )
            # Rows with pending updates sort first. Adding 1 to the other rows' slice ids splits the mixed partition.
            no_pending_update = F.isnull("is_due")
            range_cols = [no_pending_update, *range_cols]
            slice_id = slice_id + no_pending_update.cast("long")
        partitioned_df = rows.repartitionByRange(
            num_slices, *range_cols, *sort_cols
        ).withColumn("slice", slice_id)
        if new_parts := self.write_parts(
            partitioned_df.sortWithinPartitions("slice", *sort_cols)
        ):
            self._ranges_of(self.read_parts(new_parts), "slice").write.parquet(
                self._ranges_path(new_parts[0])
            )
        self.commit(
            base_version,
            [*retained_parts, *new_parts],
            {**(marks or {}), "rows": table_rows},
        )

    def _arrange(self, rows: DataFrame, layout: PartitionLayout) -> DataFrame:
        return rows

    def _slice_rows(self, version: TableVersion, table_rows: int) -> float:
        files_per_slice = self._next_layout(version).buckets or 1
        return min(
            max(table_rows * SLICE_SHARE, MIN_SLICE_ROWS),
            files_per_slice * MAX_ROWS_PER_FILE,
        )

    def _stamped(self, rows: DataFrame, base_version: TableVersion) -> DataFrame:
        written_in = F.lit(base_version.number + 1).cast("long").alias("written_in")
        return rows.select(*self.schema.names, written_in).filter(self._live)

    def _series(self) -> Column:
        return F.xxhash64(F.expr(self._ranges.series).cast("string")).alias("series")

    def _ranges_of(self, rows: DataFrame, *per: str) -> DataFrame:
        position = self._ranges.position
        return rows.groupBy(*per, self._series()).agg(
            F.min(position).alias("low"), F.max(position).alias("high")
        )

    def _ranges_path(self, part: str) -> str:
        """Return the path of the key range statistics for all slices from the same write as ``part``."""
        return f"{self.part_path(part).rpartition('/')[0]}/_keys/ranges"
