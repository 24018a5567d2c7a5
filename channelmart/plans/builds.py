"""Build, validate and publish the marts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.functions.dates import utc_now
from channelmart.functions.keys import surrogate_key
from channelmart.operators import audits, marts, quality
from channelmart.operators.quality import (
    ALL_MODELS,
    IMAGE_MODELS,
    MESSAGE_MODELS,
    Check,
    RowViolationCounter,
)
from channelmart.schemas import POST_KEY
from channelmart.session import run_concurrently
from channelmart.sources.keyed import KeyedTable, RewrittenRows
from channelmart.sources.scratch import temporary_table
from channelmart.sources.tables import (
    ProgressMarkers,
    PartitionedTable,
    Table,
    TableVersion,
)
from channelmart.sources.warehouse import FACT_KEY, Warehouse

GLOBAL_MESSAGE_KEY = ("message_id",)
CHANNEL_MESSAGE_KEY = FACT_KEY


@dataclass(frozen=True)
class CheckReport:
    """Data quality results: one row per check, plus the total and failed check counts."""

    rows: DataFrame
    checks: int
    failed_checks: int

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0


def rebuild_marts(
    warehouse: Warehouse, models: Sequence[str], checks: Sequence[Check] = ()
) -> dict[Check, int]:
    """Fully rebuild the marts in ``models``, overwriting their previous builds.

    The message marts are written concurrently. The image fact is built afterwards because it reads the message fact.
    Returns violation counts for the row-level ``checks``, collected during the writes.
    """
    warehouse.raw_messages.create_if_absent()
    # Pin the raw version: incremental updates require these marts to match exactly the version that they record.
    current = warehouse.raw_messages.version()
    counter = RowViolationCounter(checks)
    markers = {
        "messages_version": current.number,
        "calendar": _calendar_bounds(warehouse),
    }
    mart_names = [
        name for name in MESSAGE_MODELS if name in models and name in warehouse.marts
    ]
    mart_dfs = {
        name: warehouse.derive(name, warehouse.raw_messages.read_parts(current.parts))
        for name in mart_names
    }
    _commit_marts(warehouse, _write_marts(warehouse, mart_dfs, counter), markers)
    for name in set(IMAGE_MODELS) & set(models):
        warehouse.raw_detections.create_if_absent()
        markers |= warehouse.marts["fct_messages"].version().marks
        markers["detections_version"] = warehouse.raw_detections.version().number
        with warehouse.image_fact_to_store() as image_fact_df:
            _commit_marts(
                warehouse,
                _write_marts(warehouse, {name: image_fact_df}, counter),
                markers,
            )
    return counter.failures()


def publish_models(
    warehouse: Warehouse, models: Sequence[str], column_statistics: bool = False
) -> None:
    """Rebuild the models and publish them to the catalog without running data quality checks."""
    rebuild_marts(warehouse, models)
    warehouse.publish(models, column_statistics)


def publish_catalog(
    warehouse: Warehouse,
    now: datetime | None = None,
    message_identity: Sequence[str] = GLOBAL_MESSAGE_KEY,
) -> DataFrame:
    """Rebuild all marts, publish them with column statistics and return the catalog's data dictionary.

    Checks are run and their results recorded, but failures do not block publishing.
    """
    _build_and_check(
        warehouse, ALL_MODELS, now, message_identity, column_statistics=True
    )
    return warehouse.data_dictionary()


def build_message_marts(
    warehouse: Warehouse,
    models: Sequence[str] = MESSAGE_MODELS,
    now: datetime | None = None,
    message_identity: Sequence[str] = GLOBAL_MESSAGE_KEY,
) -> CheckReport:
    """Rebuild the selected models from the raw messages, then publish and validate them.

    Failed checks do not drop rows. They are recorded and mark their model as failed for downstream jobs.
    """
    if unknown := set(models) - set(MESSAGE_MODELS):
        raise ValueError(f"not message models: {sorted(unknown)}")
    return _build_and_check(warehouse, models, now, message_identity)


def build_image_mart(
    warehouse: Warehouse,
    now: datetime | None = None,
    message_identity: Sequence[str] = GLOBAL_MESSAGE_KEY,
    ignore_failed_checks: bool = False,
) -> CheckReport:
    """Rebuild, publish and validate the image fact. By default, raises if the message marts failed their checks."""
    if not ignore_failed_checks:
        warehouse.require_passed(MESSAGE_MODELS)
    return _build_and_check(warehouse, IMAGE_MODELS, now, message_identity)


def check_warehouse(
    warehouse: Warehouse,
    models: Sequence[str] = ALL_MODELS,
    now: datetime | None = None,
    message_identity: Sequence[str] = GLOBAL_MESSAGE_KEY,
    raise_on_failure: bool = True,
) -> CheckReport:
    """Run all checks for the models. The report is saved before any ``ChecksFailedError`` is raised."""
    now = now or utc_now()
    report = _run_checks(
        warehouse,
        warehouse.model,
        quality.warehouse_checks(now, models, message_identity),
        now,
    )
    if raise_on_failure:
        warehouse.require_passed(models)
    return report


def publish_clean_marts(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Publish message marts from valid rows only and return row counts by channel and outcome.

    Rejected rows are quarantined in ``unpublished_messages``. This follows write-audit-publish: the new marts are
    validated before any commit, so a failed check raises ``ChecksFailedError`` and the previous marts stay visible.
    """
    now = now or utc_now()
    warehouse.raw_messages.create_if_absent()
    classified_df = marts.with_outcome(
        warehouse.raw_messages.read(), now, warehouse.calendar
    )
    is_valid = F.col("outcome") == "published"
    model_dfs = {
        name: warehouse.derive(name, classified_df.filter(is_valid))
        for name in MESSAGE_MODELS
    }
    mart_dfs = {name: df for name, df in model_dfs.items() if name in warehouse.marts}
    checks = quality.warehouse_checks(now, MESSAGE_MODELS, CHANNEL_MESSAGE_KEY)
    quarantine = warehouse.unpublished_messages
    counter = RowViolationCounter(checks)
    mart_parts, quarantine_parts = run_concurrently(
        warehouse.spark,
        lambda: _write_marts(warehouse, mart_dfs, counter),
        lambda: quarantine.write_parts(classified_df.filter(~is_valid)),
    )
    model_dfs |= {
        name: warehouse.marts[name].read_parts(mart_parts[name]) for name in mart_dfs
    }
    _run_checks(warehouse, model_dfs.get, checks, now, counter.failures())
    warehouse.require_passed(MESSAGE_MODELS)

    quarantine.commit(quarantine.version(), quarantine_parts)
    _commit_marts(warehouse, mart_parts, {"messages_version": None})
    warehouse.publish(mart_parts)
    return audits.publication_outcomes(
        quarantine.read(), model_dfs["fct_messages"], model_dfs["dim_channels"]
    )


def update_message_fact(warehouse: Warehouse) -> DataFrame:
    """Incrementally apply loads since the last build to the message fact, overwriting only affected partitions.

    A post affects both its current and its previous date. Those dates and the channel dimension changes are derived
    from the raw slices that the loads rewrote, which avoids a full scan. If the previous files no longer exist, the
    fact's keys are scanned and the dimension is rebuilt. Returns before and after row and view totals per affected date.
    """
    fact = warehouse.marts["fct_messages"]
    old_parts = set(fact.version().parts)
    is_affected = _apply_loads_to_message_marts(warehouse)
    warehouse.publish(["dim_channels", "fct_messages"])

    def sum_by_day(parts: set[str], suffix: str) -> DataFrame:
        totals = F.count("*").alias(f"rows_{suffix}"), F.sum("views").alias(
            f"views_{suffix}"
        )
        return (
            fact.read_parts(sorted(parts))
            .filter(is_affected)
            .groupBy("date_key")
            .agg(*totals)
        )

    new_parts = set(fact.version().parts)
    return (
        sum_by_day(old_parts - new_parts, "before")
        .join(sum_by_day(new_parts - old_parts, "after"), "date_key", "full")
        .fillna(0)
    )


def update_image_fact(
    warehouse: Warehouse,
    now: datetime | None = None,
    message_identity: Sequence[str] = GLOBAL_MESSAGE_KEY,
) -> CheckReport:
    """Merge the posts and detections loaded since the last build into the image fact, then publish and validate it.

    A row is updated when its post's counts or date change, and deleted when the post no longer has a date or image.
    Only the old and new partitions of those rows are overwritten.
    """
    _apply_loads_to_image_fact(warehouse)
    warehouse.publish(IMAGE_MODELS)
    return check_warehouse(
        warehouse, IMAGE_MODELS, now, message_identity, raise_on_failure=False
    )


def refresh_marts(
    warehouse: Warehouse,
    models: Sequence[str],
    now: datetime,
    message_identity: Sequence[str] = GLOBAL_MESSAGE_KEY,
    full_refresh: bool = False,
) -> CheckReport:
    """Refresh ``MESSAGE_MODELS`` or ``IMAGE_MODELS``, incrementally where possible, then publish and validate them.

    The result matches a full rebuild. Each mart records the raw versions and calendar that it was built from. If these
    are unchanged, no data is written; after new loads, only affected partitions are. Marts are fully rebuilt if
    ``full_refresh`` is set, or if they are missing, hold filtered rows, need a different calendar or layout, or depend
    on a raw table that has been overwritten. Checks always cover all rows because their results are time-dependent.
    """
    apply_loads = {
        MESSAGE_MODELS: _apply_loads_to_message_marts,
        IMAGE_MODELS: _apply_loads_to_image_fact,
    }[tuple(models)]
    mart_tables = {
        name: table for name, table in warehouse.marts.items() if name in models
    }
    if full_refresh or not all(
        _can_update_incrementally(warehouse, table) for table in mart_tables.values()
    ):
        return _build_and_check(warehouse, models, now, message_identity)
    if any(
        _has_pending_loads(warehouse, table)
        for name, table in mart_tables.items()
        if name != "dim_dates"
    ):
        apply_loads(warehouse)
    validate = partial(
        check_warehouse,
        warehouse,
        models,
        now,
        message_identity,
        raise_on_failure=False,
    )
    return run_concurrently(
        warehouse.spark, validate, partial(warehouse.publish, models)
    )[0]


def measure_freshness(warehouse: Warehouse) -> DataFrame:
    """Measure how far each channel's published message facts lag behind the published raw table. Read-only."""
    table_names = "raw.messages", "staging.stg_messages", "marts.fct_messages"
    raw, staged, fact = (
        warehouse.spark.table(warehouse.namespace_prefix + name) for name in table_names
    )
    expected_fact = marts.message_fact(staged, warehouse.calendar)
    return audits.fact_freshness(
        raw, staged, fact.select(*expected_fact.columns), expected_fact
    )


def _get_source_version(fact: PartitionedTable, marker: str) -> int:
    """Return the raw table version that the fact was built from."""
    if (version := fact.version().marks.get(marker)) is None:
        raise ValueError("the facts must first be built in full from the raw tables")
    return version


def _source_tables(warehouse: Warehouse) -> dict[str, KeyedTable]:
    """Return the raw tables, keyed by the progress marker that records their version in a mart."""
    return {
        "messages_version": warehouse.raw_messages,
        "detections_version": warehouse.raw_detections,
    }


def _calendar_bounds(warehouse: Warehouse) -> list[str]:
    return [str(day) for day in astuple(warehouse.calendar)]


def _can_update_incrementally(warehouse: Warehouse, mart: Table) -> bool:
    """Return whether applying the upserts since the mart's last write would match a full rebuild."""
    version = mart.version()
    if isinstance(mart, PartitionedTable) and not mart.has_wanted_layout(version):
        return False
    sources = [
        (raw, version.marks[marker])
        for marker, raw in _source_tables(warehouse).items()
        if marker in version.marks
    ]
    has_only_upserts = all(
        number is not None and raw.only_upserted_since(number)
        for raw, number in sources
    )
    return has_only_upserts and version.marks.get("calendar") == _calendar_bounds(
        warehouse
    )


def _has_pending_loads(warehouse: Warehouse, mart: Table) -> bool:
    markers = mart.version().marks
    return any(
        markers[key] != raw.version().number
        for key, raw in _source_tables(warehouse).items()
        if key in markers
    )


def _apply_loads_to_message_marts(warehouse: Warehouse) -> Column:
    """Incrementally update the channel dimension and message fact, and return a predicate for the affected dates."""
    fact = warehouse.marts["fct_messages"]
    raw = warehouse.raw_messages
    fact_watermark = _get_source_version(fact, "messages_version")
    current = raw.version()
    get_rewrites = cache(
        lambda number: raw.rewritten_between(raw.version(number), current)
    )
    changed_posts = raw.read_since(fact_watermark)
    # After an interrupted run, the dimension may be ahead of the fact.
    dim_watermark = (
        warehouse.marts["dim_channels"].version().marks.get("messages_version") or 0
    )
    _update_channels(warehouse, current, get_rewrites(dim_watermark))
    updates = warehouse.derive("fct_messages", changed_posts)
    previous = _get_previous_posts(warehouse, get_rewrites(fact_watermark))
    return _replace_posts(
        fact, changed_posts, updates, previous, {"messages_version": current.number}
    )


def _apply_loads_to_image_fact(warehouse: Warehouse) -> None:
    fact = warehouse.marts["fct_image_detections"]
    sources = _source_tables(warehouse)
    messages = warehouse.raw_messages
    detections = warehouse.raw_detections
    markers = {marker: table.version().number for marker, table in sources.items()}
    post_keys, image_keys = (
        table.read_since(_get_source_version(fact, marker)).select(*POST_KEY)
        for marker, table in sources.items()
    )
    with temporary_table(post_keys.union(image_keys).distinct()) as changed_keys:
        updates = marts.image_fact(
            detections.lookup(changed_keys),
            warehouse.derive("fct_messages", messages.lookup(changed_keys)),
        )
        previous_version = messages.version(
            _get_source_version(fact, "messages_version")
        )
        previous = _get_previous_posts(
            warehouse, messages.rewritten_between(previous_version, messages.version())
        )
        _replace_posts(fact, changed_keys, updates, previous, markers)


def _update_channels(
    warehouse: Warehouse, raw_version: TableVersion, rewritten: RewrittenRows | None
) -> None:
    """Update the channel dimension to ``raw_version`` using ``rewritten``, or rebuild it if that is ``None``."""
    dimension = warehouse.marts["dim_channels"]
    raw = warehouse.raw_messages
    markers = {"messages_version": raw_version.number}
    if rewritten is None:
        dimension.replace(
            warehouse.derive("dim_channels", raw.read_parts(raw_version.parts)), markers
        )
        return
    with temporary_table(
        marts.apply_channel_changes(
            dimension.read(), *map(marts.stage_messages, rewritten)
        )
    ) as updated:
        up_to_date = updated.filter(~F.col("needs_recount")).drop("needs_recount")
        recomputed = warehouse.derive(
            "dim_channels", raw.lookup(updated.filter("needs_recount"), raw_version)
        )
        dimension.replace(up_to_date.unionByName(recomputed), markers)


def _get_previous_posts(
    warehouse: Warehouse, rewritten: RewrittenRows | None
) -> DataFrame | None:
    return (
        None
        if rewritten is None
        else warehouse.derive("fct_messages", rewritten.retired)
    )


def _replace_posts(
    fact: PartitionedTable,
    posts: DataFrame,
    updates: DataFrame,
    previous: DataFrame | None,
    markers: ProgressMarkers,
) -> Column:
    """Replace the fact rows for ``posts`` with ``updates`` and return a predicate for the affected dates.

    ``previous`` holds the old date of every post whose date may have changed. If ``None``, the fact is scanned instead.
    """
    current = fact.version()
    layout = fact.layout(current)
    keys = posts.select(
        "message_id", surrogate_key("channel_name").alias("channel_key")
    )
    updates = fact.as_stored(updates, layout)
    existing = (
        fact.read_parts(current.parts).select(*updates.columns)
        if current.parts
        else updates.limit(0)
    )
    old_dates = (
        (existing if previous is None else previous)
        .join(keys, list(FACT_KEY), "left_semi")
        .select("date_key")
    )
    affected = fact.as_stored(
        updates.unionByName(old_dates, allowMissingColumns=True), layout
    )
    # Safe to collect: at most one row per calendar day.
    partitions = dict(
        affected.select("date_key", F.col(layout.folders_by).alias("folder"))
        .distinct()
        .collect()
    )
    unchanged = existing.filter(
        F.col(layout.folders_by).isin(set(partitions.values()))
    ).join(keys, list(FACT_KEY), "left_anti")
    fact.replace_folders(
        current, unchanged.unionByName(updates), set(partitions.values()), markers
    )
    return F.col("date_key").isin(list(partitions))


def _write_marts(
    warehouse: Warehouse, mart_dfs: dict[str, DataFrame], counter: RowViolationCounter
) -> dict[str, list[str]]:
    def write(name: str) -> list[str]:
        return warehouse.marts[name].write_parts(
            mart_dfs[name], partial(counter.watch, name)
        )

    return dict(
        zip(
            mart_dfs,
            run_concurrently(
                warehouse.spark, *[partial(write, name) for name in mart_dfs]
            ),
            strict=True,
        )
    )


def _commit_marts(
    warehouse: Warehouse, mart_parts: dict[str, list[str]], markers: ProgressMarkers
) -> None:
    """Commit dimensions before facts so that an interruption cannot leave new facts with orphaned foreign keys."""
    for name, table in warehouse.marts.items():
        if name in mart_parts:
            table.commit(table.version(), mart_parts[name], markers)


def _build_and_check(
    warehouse: Warehouse,
    models: Sequence[str],
    now: datetime | None,
    message_identity: Sequence[str],
    column_statistics: bool = False,
) -> CheckReport:
    now = now or utc_now()
    checks = quality.warehouse_checks(now, models, message_identity)
    validate = partial(
        _run_checks,
        warehouse,
        warehouse.model,
        checks,
        now,
        rebuild_marts(warehouse, models, checks),
    )
    return run_concurrently(
        warehouse.spark, validate, partial(warehouse.publish, models, column_statistics)
    )[0]


def _run_checks(
    warehouse: Warehouse,
    read_model: Callable[[str], DataFrame],
    checks: Sequence[Check],
    now: datetime,
    violation_counts: Mapping[Check, int] | None = None,
) -> CheckReport:
    report = quality.run_checks(checks, read_model, violation_counts)
    failed_models = [result.model for result in report.collect() if not result.passed]
    warehouse.record_checks(
        report, {check.model: check.model not in failed_models for check in checks}, now
    )
    return CheckReport(report, len(checks), len(failed_models))
