"""Ingest exported posts into the message lake."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.functions import dates
from channelmart.functions.evaluation import evaluate_once
from channelmart.functions.origins import fetch_origin
from channelmart.functions.paths import IMAGE_ROOT, channel_folder
from channelmart.operators import fetches as fetch_operators
from channelmart.operators import lake_records
from channelmart.operators.fetches import POSTS_PER_CHANNEL
from channelmart.operators.skew import SkewAwareLookup
from channelmart.session import run_concurrently
from channelmart.sources.lake import FOLDER_KEY, RECORD_COLUMNS, RECORD_KEY, MessageLake
from channelmart.sources.scratch import temporary_table
from channelmart.sources.tables import publish_json


def land_posts(
    fetches: DataFrame,
    lake_root: str,
    channels: Sequence[str] | None = None,
    limit: int = POSTS_PER_CHANNEL,
    collector_files: str | None = None,
    picture_root: str = IMAGE_ROOT,
    inspect_whole_lake: bool = True,
) -> dict[str, int]:
    """Merge each run's latest posts per channel into the lake and return the overall counts.

    Only changed partitions are overwritten. Unreadable files and records without a key are left in place and
    reported in ``landed/left_out``. If ``inspect_whole_lake`` is false, only partitions with incoming posts are read.
    Per-channel and overall counts are written to ``landed/summary``. Records store their precedence, so the merge
    is idempotent. See ``MessageLake`` for ``collector_files``.
    """
    spark = fetches.sparkSession
    lake = MessageLake(spark, lake_root, collector_files)
    selected_fetches = fetch_operators.filter_channels(fetches, channels)
    incoming = fetched_records(
        selected_fetches, limit, picture_root, lake.last_collected_at()
    )
    folders = incoming.groupBy(*FOLDER_KEY).agg(
        F.min("channel_name").alias("channel_name")
    )
    with (
        temporary_table(folders) as affected_folders,
        temporary_table(
            _read_affected_or_rejected_entries(
                lake, affected_folders, inspect_whole_lake
            )
        ) as entries,
    ):
        existing = entries, lake.landed_records(affected_folders, verify=True)
        rejected = entries.filter(F.col("left_out").isNotNull())
        error_report = rejected.select(
            "file_path", "element_no", F.col("left_out").alias("reason"), "record_text"
        )
        with temporary_table(merge_records(incoming, *existing)) as merged:
            # Landed records have the highest source index, so a record from any other source is a change.
            is_changed = F.col("won_from") < len(existing)
            lake.replace_folders(
                _filter_to_matching_folders(merged, is_changed)
                if lake.has_landings()
                else merged
            )
            _, summary = run_concurrently(
                spark,
                lambda: publish_json(error_report, f"{lake.landed_folder}/left_out"),
                lambda: publish_json(
                    _summarize_landing(merged, rejected, affected_folders),
                    f"{lake.landed_folder}/summary",
                ),
            )
    return (
        summary.filter("is_overall").drop("channel_name", "is_overall").first().asDict()
    )


def _filter_to_matching_folders(records: DataFrame, condition: Column) -> DataFrame:
    folder_lookup = SkewAwareLookup(
        records.filter(condition).select(*FOLDER_KEY).distinct(), FOLDER_KEY
    )
    return folder_lookup.join_to(records, "left_semi")


def _read_affected_or_rejected_entries(
    lake: MessageLake, affected_folders: DataFrame, inspect_whole_lake: bool
) -> DataFrame:
    """Read collector entries in affected partitions, plus all rejected entries if ``inspect_whole_lake`` is set."""
    if not inspect_whole_lake:
        return lake.collector_entries(affected_folders).drop("element")
    folder_lookup = SkewAwareLookup(
        affected_folders.select(*FOLDER_KEY, F.lit(True).alias("is_touched")),
        FOLDER_KEY,
    )
    flagged_entries = folder_lookup.join_to(
        lake.collector_entries().drop("element"), "left"
    )
    return flagged_entries.filter(F.col("is_touched") | F.col("left_out").isNotNull())


def fetched_records(
    fetches: DataFrame,
    limit: int = POSTS_PER_CHANNEL,
    picture_root: str = IMAGE_ROOT,
    supersedes_files_until: datetime | None = None,
) -> DataFrame:
    """Convert fetches within the per-run limit to lake records. Undated posts are partitioned by fetch date."""
    record = fetch_operators.lake_record(picture_root)
    return fetch_operators.apply_run_limit(fetches, limit).select(
        dates.day_of(F.coalesce("posted_at", "fetched_at"))
        .cast("string")
        .alias("lake_date"),
        channel_folder(F.col("channel_name")).alias("folder"),
        "message_id",
        fetch_origin(supersedes_files_until).alias("origin"),
        fetch_operators.record_json(record).alias("record_text"),
        "channel_name",
        record["image_path"].isNotNull().alias("has_image"),
    )


def merge_records(incoming: DataFrame, *existing: DataFrame) -> DataFrame:
    """Deduplicate records by date, folder and message ID, keeping the one with the highest precedence.

    ``was_fetched`` and ``was_present`` flag keys found in ``incoming`` and ``existing``, respectively. ``won_from`` is
    the selected record's source index, starting at 0 for ``incoming``. Existing records are kept on ties, so replaying
    a fetch does not undo a later correction. ``channel_name`` and ``has_image`` are only set for incoming records.
    """
    source_index = F.col("won_from")
    metadata_columns = ("channel_name", "has_image")
    candidates = incoming.select(
        *RECORD_COLUMNS, F.lit(0).alias("won_from"), *metadata_columns
    )
    for index, records in enumerate(existing, start=1):
        valid_records = records.dropna(subset=list(RECORD_KEY)).select(
            *RECORD_COLUMNS, F.lit(index).alias("won_from")
        )
        candidates = candidates.unionByName(valid_records, allowMissingColumns=True)
    precedence = F.col("origin").dropFields("beats_files_until").alias("precedence")
    merged = candidates.groupBy(*RECORD_KEY).agg(
        F.max(
            F.struct(
                precedence, source_index, "origin", "record_text", *metadata_columns
            )
        ).alias("winner"),
        F.max(source_index == 0).alias("was_fetched"),
        F.max(source_index > 0).alias("was_present"),
    )
    return merged.select(*RECORD_KEY, "winner.*", "was_fetched", "was_present").drop(
        "precedence"
    )


def _summarize_landing(
    merged: DataFrame, rejected: DataFrame, affected_folders: DataFrame
) -> DataFrame:
    """Return per-channel counts for affected partitions, plus a total row that includes other partitions' errors."""
    is_incoming = F.col("won_from") == 0
    existing = merged.filter(~is_incoming).withColumn(
        "element", evaluate_once(lake_records.parsed_record())
    )
    channel_name, image_path = map(lake_records.field, ("channel_name", "image_path"))
    parsed = existing.withColumns(
        {"channel_name": channel_name, "has_image": image_path.isNotNull()}
    ).drop("element")
    enriched = merged.filter(is_incoming).unionByName(parsed)
    record_counts = enriched.select(
        "channel_name",
        F.col("was_fetched").cast("int").alias("fetched_messages"),
        (~F.col("was_present")).cast("int").alias("new_messages"),
        F.lit(1).alias("total_messages"),
        (F.col("was_fetched") & F.col("has_image")).cast("int").alias("images"),
    )
    errors = (
        rejected.groupBy(*FOLDER_KEY)
        .agg(F.count("*").alias("errors"))
        .join(affected_folders, list(FOLDER_KEY), "left")
    )
    # Add a placeholder so the rollup produces a total row even when there are no incoming posts.
    placeholder = merged.sparkSession.range(0, 1, 1, 1).select(F.lit(0).alias("errors"))
    counts = record_counts.unionByName(errors.drop(*FOLDER_KEY), True).unionByName(
        placeholder, True
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns[1:]
    ]
    summary = counts.rollup("channel_name").agg(
        (F.grouping("channel_name") == 1).alias("is_overall"), *sums
    )
    return summary.filter(F.col("is_overall") | F.col("channel_name").isNotNull())
