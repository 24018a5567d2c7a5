"""Compact the collectors' many small JSON array files into a few splittable files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.evaluation import evaluate_once
from channelmart.functions.json_values import record_context, unwrap_record, wrap_record
from channelmart.functions.paths import is_json_file
from channelmart.operators import lake_records
from channelmart.session import run_concurrently
from channelmart.sources import files, storage
from channelmart.sources.lake import LANDED, MessageLake
from channelmart.sources.scratch import temporary_table
from channelmart.sources.tables import Table, publish_json


def compacted_lake(spark: SparkSession, location: str) -> Table:
    """Return the date-partitioned JSON Lines table (``record``, ``source_path``, ``element_no``), read as raw text."""
    return Table(spark, location, "line STRING, lake_date STRING", "text")


def compact_lake(spark: SparkSession, lake_root: str, output_path: str) -> DataFrame:
    """Compact all collector records, keeping duplicates and fields of the wrong type, and return daily statistics.

    Source files are not modified. Files and array elements that yield no record are listed under ``left_out`` in the
    output, with a reason.
    """
    path = F.col("file_path")
    non_json_files = files.list_files(spark, lake_root, skip=LANDED).filter(
        ~is_json_file(path)
    )
    # Records with a missing key are still copied, so do not treat that as a rejection reason.
    reason = F.coalesce(
        F.nullif("left_out", F.lit("missing_key")),
        F.when(F.col("element_no").isNull(), "no_elements"),
    )
    entries = (
        MessageLake(spark, lake_root).collector_entries().withColumn("reason", reason)
    )

    table = compacted_lake(spark, output_path)
    part = table.new_part()
    projected = entries.select(path, "element_no", "lake_date", "record_text", "reason")
    with temporary_table(projected) as staged:
        line = wrap_record(
            F.col("record_text"), path.alias("source_path"), "element_no"
        )
        lines = staged.filter(F.col("reason").isNull()).select(
            "lake_date", line.alias("line")
        )
        rejected = staged.dropna(subset="reason").drop("lake_date")
        rejected = rejected.unionByName(
            non_json_files.select(path, F.lit("not_json_file").alias("reason")), True
        )
        writer = (
            lines.hint("rebalance", "lake_date")
            .write.partitionBy("lake_date")
            .options(**storage.TASK_SIDE_COMMIT)
        )
        run_concurrently(
            spark,
            lambda: writer.text(table.part_path(part)),
            lambda: publish_json(rejected, f"{output_path}/left_out"),
        )
    table.commit(table.version(), [part])

    compacted = table.read().select(
        "lake_date",
        F.get_json_object(
            record_context(F.col("line"), "source_path"), "$.source_path"
        ).alias("source_path"),
        unwrap_record(F.col("line"), "source_path").alias("record_text"),
    )
    parsed = compacted.withColumn(
        "element", evaluate_once(lake_records.parsed_record())
    )
    return parsed.groupBy("lake_date").agg(
        F.count_distinct("source_path").alias("source_files"),
        F.count("*").alias("records"),
        F.count_distinct(lake_records.field("channel_name")).alias("channels"),
        F.coalesce(F.sum(F.length(lake_records.field("message_text"))), F.lit(0)).alias(
            "text_characters"
        ),
    )
