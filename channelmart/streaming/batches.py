"""Streaming sources for landing folders, and exactly-once micro-batch processing."""

import math
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.paths import is_json_file, is_image_file
from channelmart.sources import files, storage
from channelmart.sources.keyed import KeyedTable
from channelmart.sources.lake import LANDED
from channelmart.sources.tables import Table
from channelmart.streaming.discovery import NOTES, update_file_manifest

# Process a backlog in size-limited micro-batches, each committed independently.
BYTES_PER_BATCH = 64 << 30
MANIFESTS_PER_BATCH = 100


def read_landing_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from an append-only folder. Batches are limited to ``BYTES_PER_BATCH`` by default."""
    storage.make_folder(spark, folder)
    # By default, Spark ignores files with a modification time more than a week older than the newest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return reader.options(**limit).parquet(storage.literal(folder))


def read_lake_stream(
    spark: SparkSession, root: str, manifest_dir: str, rescan: bool = False
) -> DataFrame:
    """Stream the collectors' JSON files under ``root``. Each call records new files in ``manifest_dir``."""
    update_file_manifest(
        spark, root, manifest_dir, is_json_file(F.col("file_path")), LANDED, rescan
    )
    return files.decode_text_files(_read_manifest_stream(spark, root, manifest_dir))


def read_image_stream(
    spark: SparkSession, root: str, manifest_dir: str, rescan: bool = False
) -> DataFrame:
    """Stream the images under ``root``. Each call records new files in ``manifest_dir``."""
    update_file_manifest(
        spark, root, manifest_dir, is_image_file(F.col("file_path")), rescan=rescan
    )
    return _read_manifest_stream(spark, root, manifest_dir)


def _read_manifest_stream(
    spark: SparkSession, root: str, manifest_dir: str
) -> DataFrame:
    """Stream files via the manifest, as Spark's file source lists the whole tree and misses overwritten files."""
    manifest = read_landing_stream(spark, manifest_dir, NOTES, MANIFESTS_PER_BATCH)
    # The root need not exist while the manifest is empty. After that, a missing root fails the job to avoid data loss.
    if not storage.list_child_names(spark, manifest_dir, last=1):
        return manifest.withColumn("content", F.lit(b""))
    return files.load_contents(manifest, root)


def replay_as_stream(df: DataFrame, folder: str, num_batches: int) -> DataFrame:
    """Backfill a stream from a stored table by repartitioning it into a landing folder read in micro-batches.

    An already populated folder is not overwritten, so a replay can be resumed.
    """
    spark = df.sparkSession
    landing = Table(spark, folder, df.schema)
    if not landing.exists():
        landing.replace(df.repartition(num_batches * max(df.rdd.getNumPartitions(), 1)))
    data_path = landing.part_path(landing.version().parts[0])
    files_per_batch = math.ceil(
        len(storage.list_child_names(spark, data_path)) / num_batches
    )
    return read_landing_stream(spark, data_path, df.schema.toDDL(), files_per_batch)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a stream. Spark redelivers it if the job stops before the batch completes."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> dict[str, int]:
        """Idempotency markers to commit with this batch's rows so that a retry can be detected."""
        return {self.stream_id: self.number}

    def is_in(self, table: KeyedTable) -> bool:
        return table.version().marks.get(self.stream_id, -1) >= self.number

    def upsert_once(self, table: KeyedTable, df: DataFrame) -> None:
        if not self.is_in(table):
            table.upsert(df, self.marks)


def process_available(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[MicroBatch], None]
) -> None:
    """Call ``process_batch`` for each micro-batch available since the checkpoint, then return."""
    # The query ID is stable across restarts from the same checkpoint, but is only known once the query has started.
    stream_id: Future[str] = Future()

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(MicroBatch(batch_df, stream_id.result(), batch_id))

    writer = stream.writeStream.foreachBatch(dispatch_batch).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(availableNow=True).start()
    stream_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()
