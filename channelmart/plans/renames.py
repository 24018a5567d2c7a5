"""Load additional crawls and merge each renamed channel's posts under a single channel identity.

Recrawling a renamed channel returns its old posts under the new name, creating duplicates in the raw table. The raw
table keeps them as observed. The merged fact table is deduplicated, and its keys are stable across renames.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.operators import channel_identity, fetches
from channelmart.operators.skew import latest_per_key
from channelmart.schemas import POST_KEY
from channelmart.session import run_concurrently
from channelmart.sources.keyed import KeyedTable, post_key_ranges
from channelmart.sources.scratch import temporary_table
from channelmart.sources.tables import publish
from channelmart.sources.warehouse import Warehouse


def merge_renamed_channels(
    warehouse: Warehouse, crawls: Sequence[DataFrame], loaded_at: datetime
) -> DataFrame:
    """Upsert the crawls, publish the channel history, name mapping and merged fact table, and return the fact table.

    Later crawls in the list take precedence over earlier ones, and all take precedence over existing rows. Writes
    ``dim_channels_history``, ``channel_names`` and ``fct_merged_messages`` to the warehouse's ``marts`` folder. Every
    step is atomic and idempotent, so repeating the call completes an interrupted run.
    """
    if not crawls:
        raise ValueError("there must be at least one crawl")
    raw = warehouse.raw_messages
    marts_dir = f"{warehouse.location}/marts"
    fetched = reduce(
        DataFrame.unionByName,
        [crawl.withColumn("crawl_no", F.lit(n)) for n, crawl in enumerate(crawls)],
    )
    observations = _record_name_observations(warehouse, fetched)
    latest_fetches = latest_per_key(
        fetched, POST_KEY, ["crawl_no", *fetches.FETCH_ORDER]
    )
    history, _ = run_concurrently(
        warehouse.spark,
        lambda: publish(
            channel_identity.channel_history(observations),
            f"{marts_dir}/dim_channels_history",
        ),
        lambda: raw.upsert(fetches.to_raw_messages(latest_fetches, loaded_at)),
    )
    name_mapping = publish(
        channel_identity.resolve_current_names(history, raw.read()),
        f"{marts_dir}/channel_names",
    )
    latest_crawls = fetched.groupBy(*POST_KEY).agg(F.max("crawl_no").alias("crawl_no"))
    merged = channel_identity.merge_channel_posts(
        raw.read().join(latest_crawls, list(POST_KEY), "left"), name_mapping
    )
    return publish(
        merged.filter(warehouse.calendar.holds("message_timestamp")),
        f"{marts_dir}/fct_merged_messages",
    )


def _record_name_observations(warehouse: Warehouse, fetched: DataFrame) -> DataFrame:
    """Persist new channel name observations and return the full history, which raw upserts would otherwise lose."""
    raw = warehouse.raw_messages
    key = [*POST_KEY, "seen_at", "post"]
    location = f"{warehouse.location}/staging/sightings"
    table = KeyedTable(
        warehouse.spark,
        location,
        channel_identity.OBSERVATION_SCHEMA,
        key,
        post_key_ranges(age="date(seen_at)"),
    )
    watermarks = {"messages_version": raw.version().number}
    raw_changes = raw.read_since(table.version().marks.get("messages_version", 0))
    # For rows that came from a fetch, the observation time is the fetch time rather than the load time.
    seen_at = F.when(F.col("origin.is_fetch"), F.col("origin.seen_at")).otherwise(
        F.col("loaded_at")
    )
    with temporary_table(
        channel_identity.extract_name_observations(
            raw_changes.withColumn("loaded_at", seen_at), fetched
        )
    ) as incoming:
        table.upsert(
            incoming.join(table.lookup(incoming), key, "left_anti"), watermarks
        )
    return table.read()
