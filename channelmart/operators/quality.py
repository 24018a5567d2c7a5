"""Data-quality checks. Each returns its violations, and passes when there are none."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.dates import timestamp_literal
from channelmart.operators.skew import SkewAwareLookup
from channelmart.schemas import CHECK_RESULTS, POST_KEY
from channelmart.sources.datasets import create_local_df

MESSAGE_MODELS = ("stg_messages", "dim_channels", "dim_dates", "fct_messages")
IMAGE_MODELS = ("fct_image_detections",)
ALL_MODELS = MESSAGE_MODELS + IMAGE_MODELS

_REQUIRED_COLUMNS = {
    "stg_messages": ("message_id", "channel_name", "message_date"),
    "dim_channels": ("channel_key", "channel_name"),
    "dim_dates": ("date_key", "full_date"),
    "fct_messages": ("message_id", "channel_key", "date_key", "views", "forwards"),
    "fct_image_detections": ("message_id", "channel_key", "date_key"),
}


def find_null_values(
    rows: DataFrame, columns: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Return one row with the ``identity`` columns and ``column_name`` for each null in ``columns``."""
    null_column_names = F.array(
        *[F.when(F.col(name).isNull(), name) for name in columns]
    )
    invalid = rows.filter(~_all_not_null(columns))
    return invalid.select(
        *identity, F.explode(null_column_names).alias("column_name")
    ).dropna(subset="column_name")


def find_duplicate_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain nulls."""
    counts = (
        rows.filter(_all_not_null(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter(F.col("occurrences") > 1)


def find_orphan_rows(
    child: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return child rows whose foreign key has no nulls and no parent row. Compares distinct keys to avoid skew."""
    child_keys = child.filter(_all_not_null(columns)).select(*columns).distinct()
    parent_keys = parent.select(*(parent_columns or columns)).toDF(*columns).distinct()
    orphan_keys = child_keys.join(parent_keys, list(columns), "left_anti")
    return (
        SkewAwareLookup(orphan_keys, columns)
        .join_to(child, "left_semi")
        .select(*child.columns)
    )


def future_dated(staged: DataFrame, now: datetime) -> DataFrame:
    """Return staged posts dated strictly after ``now``."""
    return staged.filter(_is_future(now)).select(*POST_KEY, "message_date")


def negative_views(staged: DataFrame) -> DataFrame:
    """Return staged posts with a negative view count."""
    return staged.filter(_has_negative_views()).select(*POST_KEY, "views")


@dataclass(frozen=True, eq=False)
class Check:
    """A data-quality check on one or more columns of a model.

    A row-level check sets ``violation`` to a predicate that matches invalid rows. A referential integrity check
    sets ``parent`` to the model that must contain every key in columns of the same names. If neither is set,
    this is a uniqueness check.
    """

    model: str
    name: str
    columns: tuple[str, ...]
    violation: Column | None = None
    parent: str | None = None


def warehouse_checks(
    now: datetime,
    models: Iterable[str] = ALL_MODELS,
    message_identity: Sequence[str] = ("message_id",),
) -> list[Check]:
    """Return the checks configured for the given models: 21 for messages and 6 for the image fact table.

    By default ``message_id`` must be globally unique, which fails when channels share ids. Add
    ``channel_key`` to ``message_identity`` to require uniqueness only within a channel.
    """
    selected_models = set(models)
    if unknown := selected_models - set(ALL_MODELS):
        raise ValueError(f"unknown models: {sorted(unknown)}")
    identity = tuple(message_identity)
    checks = [
        Check(model, "not_null", (column,), violation=F.col(column).isNull())
        for model, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ]
    for dimension in ("dim_channels", "dim_dates"):
        checks += [
            Check(dimension, "unique", (column,))
            for column in _REQUIRED_COLUMNS[dimension]
        ]
    for fact in ("fct_messages", "fct_image_detections"):
        checks.append(
            Check(fact, "relationships", ("channel_key",), parent="dim_channels")
        )
        checks.append(Check(fact, "relationships", ("date_key",), parent="dim_dates"))
    checks += [
        Check("fct_messages", "unique", identity),
        Check("fct_image_detections", "relationships", identity, parent="fct_messages"),
        Check(
            "stg_messages",
            "no_future_dates",
            ("message_date",),
            violation=_is_future(now),
        ),
        Check(
            "stg_messages",
            "no_negative_views",
            ("views",),
            violation=_has_negative_views(),
        ),
    ]
    return [check for check in checks if check.model in selected_models]


class RowViolationCounter:
    """Counts violations of the row-level ``checks`` as their models are written, avoiding an extra scan."""

    def __init__(self, checks: Iterable[Check]):
        self._rules = [check for check in checks if check.violation is not None]
        self._watched: list[tuple[list[Check], Observation]] = []

    def watch(self, model: str, rows: DataFrame) -> DataFrame:
        """Attach violation metrics to ``rows``. Call after the last shuffle so task retries are not double-counted."""
        if not (rules := [rule for rule in self._rules if rule.model == model]):
            return rows
        self._watched.append((rules, observation := Observation()))
        counts = [
            F.count_if(rule.violation).alias(f"rule_{i}")
            for i, rule in enumerate(rules)
        ]
        return rows.observe(observation, *counts)

    def failures(self) -> dict[Check, int]:
        """Return the failure count per check. Every watched model must have been written first."""
        return {
            rule: obs.get[f"rule_{i}"]
            for rules, obs in self._watched
            for i, rule in enumerate(rules)
        }


def run_checks(
    checks: Sequence[Check],
    model: Callable[[str], DataFrame],
    precomputed: Mapping[Check, int] | None = None,
) -> DataFrame:
    """Count each check's failures: invalid rows, or duplicate keys for a uniqueness check.

    ``model`` returns a model's DataFrame by name. Each model is scanned once with no joins, regardless of the
    number of checks: rows are expanded into (check, value) pairs and evaluated in one aggregation. Checks with
    a count in ``precomputed`` are not re-evaluated.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    failures = dict(precomputed or {})
    if pending := [check for check in checks if check not in failures]:
        failures |= dict.fromkeys(pending, 0)
        failures |= {
            pending[i]: count for i, count in _count_failures(pending, model).collect()
        }
    results = [
        (check.model, check.name, ",".join(check.columns), failures[check])
        for check in checks
    ]
    return create_local_df(
        SparkSession.active(),
        [(*result, result[-1] == 0) for result in results],
        CHECK_RESULTS,
    )


def _count_failures(
    checks: Sequence[Check], model: Callable[[str], DataFrame]
) -> DataFrame:
    model_names = sorted(
        {name for check in checks for name in (check.model, check.parent) if name}
    )
    check_inputs = reduce(
        DataFrame.union,
        [_build_check_inputs(model(name), name, checks) for name in model_names],
    )
    value_counts = check_inputs.groupBy("check_no", "value").agg(
        F.count_if(~F.col("is_parent")).alias("rows"),
        F.max("is_parent").alias("has_parent"),
    )
    uniqueness_indices = [
        i
        for i, check in enumerate(checks)
        if check.violation is None and not check.parent
    ]
    failures = (
        F.when(
            F.col("check_no").isin(uniqueness_indices),
            (F.col("rows") > 1).cast("bigint"),
        )
        .when(~F.col("has_parent"), F.col("rows"))
        .otherwise(0)
    )
    return value_counts.groupBy("check_no").agg(F.sum(failures).alias("failures"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    counts = [
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def _build_check_inputs(
    rows: DataFrame, model: str, checks: Sequence[Check]
) -> DataFrame:
    """Expand a model's rows into ``check_no``, ``value`` and ``is_parent`` for each check that involves it."""

    def build_entry(check_index: int, value: Column, is_parent: bool) -> Column:
        return F.struct(
            F.lit(check_index).alias("check_no"),
            value.alias("value"),
            F.lit(is_parent).alias("is_parent"),
        )

    entries = []
    for i, check in enumerate(checks):
        if check.model == model:
            value = (
                _serialize_key(check.columns)
                if check.violation is None
                else F.when(check.violation, "")
            )
            entries.append(build_entry(i, value, is_parent=False))
        if check.parent == model:
            entries.append(
                build_entry(i, _serialize_key(check.columns), is_parent=True)
            )
    return rows.select(F.inline(F.array(*entries))).filter(F.col("value").isNotNull())


def _serialize_key(columns: Sequence[str]) -> Column:
    """Serialize the columns to a string that uniquely identifies the key, or null if any column is null."""
    if len(columns) == 1:
        return F.col(columns[0]).cast("string")
    return F.when(_all_not_null(columns), F.to_json(F.struct(*columns)))


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, [F.col(name).isNotNull() for name in columns])


def _is_future(now: datetime) -> Column:
    return F.col("message_date") > timestamp_literal(now)


def _has_negative_views() -> Column:
    return F.col("views") < 0
