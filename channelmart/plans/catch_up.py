"""Backfill missed collection runs directly into the raw message table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmart.functions.dates import utc_now
from channelmart.operators import fetches as fetch_operators
from channelmart.schemas import POST_KEY
from channelmart.session import run_concurrently
from channelmart.sources import storage
from channelmart.sources.scratch import temporary_table
from channelmart.sources.warehouse import RawMessages

RUN_LOG_SCHEMA = "run_date DATE, inserted BIGINT, replaced BIGINT, table_rows BIGINT, table_views BIGINT"


def catch_up(
    fetches: DataFrame,
    table: RawMessages,
    first_run: date | None = None,
    last_run: date | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert each day's fetches exactly once, in date order, and return the full run log.

    All pending runs are staged and their metrics computed in one pass, so this step scans the table once regardless
    of the number of runs. They are then upserted sequentially. Each run's log entry is stored in its commit and then
    copied to the log, so a run interrupted between the two is neither lost nor double-counted. A run always overwrites
    matching rows, so separate calls should also be made in date order.

    Rows that a later run will overwrite are stored separately to avoid rewriting the rest of the table on every run.
    """
    spark = table.spark
    log_dir = f"{table.location}/runs"
    storage.make_folder(spark, log_dir)
    _log_last_run(table, log_dir)
    completed = [
        date.fromisoformat(name.removesuffix(".json"))
        for name in storage.list_child_names(spark, log_dir)
    ]

    run_date = F.col("run_date")
    is_pending = run_date.between(
        first_run or run_date, last_run or run_date
    ) & ~run_date.isin(completed)
    pending = fetches.select("*", fetch_operators.run_date()).filter(is_pending)
    latest = fetch_operators.latest_fetches(pending, per=["run_date"])
    messages = fetch_operators.to_raw_messages(latest, loaded_at or utc_now()).select(
        *table.schema.names, run_date
    )
    with temporary_table(messages.sortWithinPartitions("run_date")) as staged:
        _apply_runs(staged, table, log_dir)
    return spark.read.schema(RUN_LOG_SCHEMA).json(storage.literal(log_dir))


def _apply_runs(staged: DataFrame, table: RawMessages, log_dir: str) -> None:
    existing = table.read()
    run_date = F.col("run_date")
    run_stats, (table_rows, table_views) = run_concurrently(
        table.spark,
        _changes_per_run(staged, existing).collect,
        existing.agg(F.count("*"), F.coalesce(F.sum("views"), F.lit(0))).first,
    )
    for stats in sorted(run_stats):
        table_rows = table_rows + stats.inserted
        table_views = table_views + stats.added_views
        log_entry = {
            "run_date": stats.run_date.isoformat(),
            "inserted": stats.inserted,
            "replaced": stats.replaced,
            "table_rows": table_rows,
            "table_views": table_views,
        }
        batch = staged.filter(run_date == stats.run_date)
        later_batches = staged.filter(run_date > stats.run_date)
        table.upsert(batch, {"last_run": log_entry}, due=later_batches)
        _log_last_run(table, log_dir)


def _changes_per_run(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute inserts, updates and view delta per run. A post's window is any existing row, then one row per run."""
    views = F.coalesce("views", F.lit(0)).cast("bigint").alias("views")
    post_history = staged.select(*POST_KEY, views, "run_date").unionByName(
        existing.select(*POST_KEY, views), True
    )
    previous_views = F.lag("views").over(
        Window.partitionBy(*POST_KEY).orderBy(F.asc_nulls_first("run_date"))
    )
    return (
        post_history.join(staged, list(POST_KEY), "left_semi")
        .withColumn("earlier_views", previous_views)
        .filter(F.col("run_date").isNotNull())
        .groupBy("run_date")
        .agg(
            F.count_if(F.col("earlier_views").isNull()).alias("inserted"),
            F.count("earlier_views").alias("replaced"),
            F.sum(F.col("views") - F.coalesce("earlier_views", F.lit(0))).alias(
                "added_views"
            ),
        )
    )


def _log_last_run(table: RawMessages, log_dir: str) -> None:
    log_entry = table.version().marks.get("last_run")
    if log_entry and not storage.exists(
        table.spark, f"{log_dir}/{log_entry['run_date']}.json"
    ):
        storage.create_json(
            table.spark, log_dir, f"{log_entry['run_date']}.json", log_entry
        )
