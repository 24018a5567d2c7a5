"""Warehouse table definitions and catalog registration."""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart import descriptions, schemas
from channelmart.errors import ChecksFailedError
from channelmart.functions.dates import timestamp_literal
from channelmart.operators import marts
from channelmart.operators.skew import SkewAwareLookup
from channelmart.schemas import POST_KEY
from channelmart.session import run_concurrently
from channelmart.sources import catalog, storage
from channelmart.sources.keyed import KeyedTable, KeyRanges, post_key_ranges
from channelmart.sources.tables import PartitionLayout, PartitionedTable, Table

NAMESPACES = ("raw", "staging", "marts")

# Fact table partition column for each time grain.
GRAINS = {"day": "date_key", "month": "month_key"}
FACT_KEY = ("message_id", "channel_key")

# Sentinel element number used when an entire file is rejected.
WHOLE_FILE = -1


class RawMessages(KeyedTable):
    """The most recently loaded row for each post. Rejected files and records go to ``quarantine``."""

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{schemas.RAW_MESSAGES}, origin {schemas.ORIGIN}"
        super().__init__(
            spark, location, schema, POST_KEY, post_key_ranges(age="date(message_date)")
        )
        self.quarantine = KeyedTable(
            spark,
            f"{location}/quarantine",
            "file_path STRING, modified_at TIMESTAMP_NTZ, element_no INT, reject_reason STRING, record_text STRING",
            ["file_path", "modified_at", "element_no"],
            KeyRanges("date(modified_at)", "modified_at", age="date(modified_at)"),
        )


class RawDetections(KeyedTable):
    """One row per analysed image. Rejected lines and problematic images go to ``quarantine``."""

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        schema = f"{schemas.RAW_DETECTIONS}, origin {schemas.ORIGIN}"
        bucketing = {
            "bucket_by": FACT_KEY,
            "derived": {"channel_key": "md5(channel_name)"},
            "buckets": buckets,
        }
        super().__init__(
            spark,
            location,
            schema,
            POST_KEY,
            post_key_ranges(age="date(loaded_at)"),
            **bucketing,
        )
        self.quarantine = KeyedTable(
            spark,
            f"{location}/quarantine",
            "file_path STRING, line_no BIGINT, reject_reason STRING, line_text STRING",
            ["file_path", "line_no"],
            KeyRanges("file_path", "line_no"),
        )


class Warehouse:
    """The warehouse tables under a single root location.

    Builds publish them to the ``raw``, ``staging`` and ``marts`` namespaces, each prefixed with ``namespace_prefix``.
    Marts are registered as catalog tables, and the rest as views that reflect every subsequent load.

    Fact tables are partitioned by time ``grain``, monthly by default. If ``buckets`` is set, the message fact and raw
    detections are also bucketed by post, so the image fact join shuffles neither side. Both settings are persisted with
    each table, and changes take effect on its next full write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace_prefix: str = "",
        buckets: int | None = None,
        calendar: marts.DayRange = marts.CALENDAR,
        grain: str | None = None,
    ):
        if grain and grain not in GRAINS:
            raise ValueError(f"grain must be one of {sorted(GRAINS)}, not {grain!r}")
        self.spark = spark
        self.location = location
        self.calendar = calendar
        self.namespace_prefix = namespace_prefix
        self.raw_messages = RawMessages(spark, f"{location}/raw/messages")
        self.raw_detections = RawDetections(
            spark, f"{location}/raw/detections", buckets
        )
        self._raw_tables = {
            "messages": self.raw_messages,
            "detections": self.raw_detections,
        }
        for name, table in self._raw_tables.items():
            table.after_commit = partial(self._republish, f"raw.{name}")
        self.marts: dict[str, Table] = {
            "dim_channels": Table(
                spark, f"{location}/marts/dim_channels", schemas.DIM_CHANNELS
            ),
            "dim_dates": Table(spark, f"{location}/marts/dim_dates", schemas.DIM_DATES),
        }
        for name, schema, fact_buckets in (
            ("fct_messages", schemas.FCT_MESSAGES, buckets),
            ("fct_image_detections", schemas.FCT_IMAGE_DETECTIONS, None),
        ):
            self.marts[name] = PartitionedTable(
                spark,
                f"{location}/marts/{name}",
                schema,
                PartitionLayout(GRAINS["month"]),
                bucket_by=FACT_KEY,
                derived={"month_key": "int(date_key DIV 100)"},
                folders_by=GRAINS.get(grain),
                buckets=fact_buckets,
            )
        self.unpublished_messages = Table(
            spark,
            f"{location}/staging/unpublished_messages",
            f"{schemas.RAW_MESSAGES}, outcome STRING",
        )
        self.picture_registry = f"{location}/pictures"
        self.check_results = Table(
            spark,
            f"{location}/checks",
            f"{schemas.CHECK_RESULTS}, checked_at TIMESTAMP_NTZ",
        )

    def model(self, name: str) -> DataFrame:
        """Return a model's published rows. Staging models and unbuilt marts are computed on demand."""
        is_materialized = name in self.marts and self.marts[name].exists()
        return self.marts[name].read() if is_materialized else self.derive(name)

    def derive(self, name: str, raw_messages: DataFrame | None = None) -> DataFrame:
        """Compute a model from its current inputs, optionally using ``raw_messages`` instead of the stored ones."""
        if name == "dim_dates":
            return marts.date_dimension(self.spark, self.calendar)
        if name == "fct_image_detections":
            return marts.image_fact(
                self.raw_detections.read(), self.model("fct_messages")
            )
        staged_df = marts.stage_messages(
            self.raw_messages.read() if raw_messages is None else raw_messages
        )
        if name == "dim_channels":
            return marts.channel_dimension(staged_df)
        if name == "fct_messages":
            return marts.message_fact(staged_df, self.calendar)
        if name == "stg_messages":
            return staged_df
        raise ValueError(f"unknown model {name!r}")

    @contextmanager
    def image_fact_to_store(self) -> Iterator[DataFrame]:
        """Yield the image fact as ``derive`` computes it, but without shuffling bucketed join inputs."""
        raw = self.raw_detections
        fact = self.marts["fct_messages"]
        with ExitStack() as stack:
            if raw.is_sliced(raw.version()) and raw.layout(raw.version()).buckets:
                detections = stack.enter_context(catalog.with_buckets(raw))
            else:
                detections = raw.read()
            if fact.layout(fact.version()).buckets:
                messages = stack.enter_context(catalog.with_buckets(fact))
            else:
                messages = self.model("fct_messages")
            yield marts.image_fact(detections, messages)

    def posts(self) -> DataFrame:
        """Return the published message fact joined with channel names, for use in reports."""
        return self._with_channel_names("fct_messages")

    def images(self) -> DataFrame:
        """Return the published image fact joined with channel names, for use in reports."""
        return self._with_channel_names("fct_image_detections")

    def tables(self) -> dict[str, Table]:
        """Return the raw tables and marts, keyed by catalog name."""
        raw = {f"raw.{name}": table for name, table in self._raw_tables.items()}
        return raw | {f"marts.{name}": table for name, table in self.marts.items()}

    def free_replaced(self) -> dict[str, int]:
        """Delete unreferenced data written by this process and return the bytes freed per table.

        Each catalog entry is refreshed before its old data is deleted, so it stays readable if cleanup is interrupted.
        """
        freed_bytes = {}
        for name, table in self.tables().items():
            if table.unused_parts():
                self._republish(name)
            freed_bytes[name] = table.free_unused()
        for table in self._raw_tables.values():
            table.quarantine.free_unused()
        return freed_bytes

    def record_checks(
        self, report: DataFrame, passed: dict[str, bool], checked_at: datetime
    ) -> None:
        """Append a data quality report and record whether each model passed all its checks."""
        timestamped_df = report.withColumn("checked_at", timestamp_literal(checked_at))
        self.check_results.append(timestamped_df.coalesce(1), marks=passed)

    def require_passed(self, models: Iterable[str]) -> None:
        """Raise ``ChecksFailedError`` if any of the models failed its latest checks."""
        passed = self.check_results.version().marks
        if failed := [name for name in models if not passed.get(name, True)]:
            raise ChecksFailedError(
                f"checks failed for {', '.join(failed)}; see {self.check_results.location}"
            )

    def publish(self, models: Iterable[str], column_statistics: bool = False) -> None:
        """Register the current raw tables and the given models in the catalog, creating any missing namespaces."""
        root = storage.qualify_path(self.spark, self.location)
        for namespace in NAMESPACES:
            location = catalog.quote_sql_literal(f"{root}/{namespace}")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace_prefix}{namespace} LOCATION {location}"
            )
        names = [
            f"raw.{name}" for name, table in self._raw_tables.items() if table.exists()
        ]
        names += [f"marts.{name}" for name in self.marts if name in models]
        run_concurrently(
            self.spark,
            *[partial(self._publish, name, column_statistics) for name in names],
        )
        if "stg_messages" in models:
            self._create_view(
                "staging.stg_messages",
                marts.staging_sql(f"{self.namespace_prefix}raw.messages"),
            )

    def data_dictionary(self) -> DataFrame:
        """Return the catalog's type, description and statistics for each column of the published marts."""
        names = {name: f"{self.namespace_prefix}marts.{name}" for name in self.marts}
        return catalog.data_dictionary(self.spark, names).filter(
            F.col("column_name") != GRAINS["month"]
        )

    def _publish(self, name: str, column_statistics: bool = False) -> None:
        table = self.tables()[name]
        if description := descriptions.MARTS.get(name.removeprefix("marts.")):
            catalog.publish_table(
                table, self.namespace_prefix + name, description, column_statistics
            )
        else:
            self._create_view(
                name,
                table.view_sql(
                    [column for column in table.schema.names if column != "origin"]
                ),
            )

    def _republish(self, name: str) -> None:
        if (
            self.spark.catalog.tableExists(self.namespace_prefix + name)
            and self.tables()[name].exists()
        ):
            self._publish(name)

    def _create_view(self, name: str, query: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.namespace_prefix}{name} AS {query}"
        )

    def _with_channel_names(self, name: str) -> DataFrame:
        """Join channel names to a fact. Materialized facts keep their partition column for pruning in reports."""
        fact = self.marts[name]
        channels = self.model("dim_channels").select("channel_key", "channel_name")
        fact_df = (
            fact.read_parts(fact.version().parts).drop("write")
            if fact.exists()
            else self.derive(name)
        )
        return SkewAwareLookup(channels, ["channel_key"]).join_to(fact_df)
