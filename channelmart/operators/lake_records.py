"""Parse the lake's JSON files into typed records.

Files are exploded into *entries*. An entry is either one element of a file's array or a placeholder for a file
with no elements, so a single pass accounts for every file and record. Entries have these columns:

``file_path``, ``modified_at``
    The source file's path and modification time.
``file_status``
    ``loaded``, or the reason the whole file was rejected, such as ``invalid_json`` or ``not_array``.
``element_no``
    The zero-based array index; null for a placeholder entry.
``element``, ``record_text``
    The element as a variant, and its original JSON text without line breaks and indentation.
``origin``
    Determines precedence among entries for the same post.
"""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.functions import json_text
from channelmart.functions.dates import parse_iso_timestamp
from channelmart.functions.evaluation import let, evaluate_once
from channelmart.functions.json_values import (
    has_value,
    json_type,
    parse_value,
    strict_cast,
)
from channelmart.functions.origins import file_origin, file_takes_precedence
from channelmart.functions.paths import is_json_file
from channelmart.schemas import MAX_LENGTHS, POST_KEY
from channelmart.sources.scratch import materialize

# Record fields and their required types in the JSON source.
FIELD_TYPES = {
    "message_id": "bigint",
    "channel_name": "string",
    "message_date": "string",
    "message_text": "string",
    "views": "int",
    "forwards": "int",
    "has_media": "boolean",
    "image_path": "string",
}
EXPECTED_FIELDS = (*FIELD_TYPES, "_raw")


def parse_json_files(files: DataFrame) -> DataFrame:
    """Explode the ``.json`` files into entries. Only individual elements are parsed as variants, never a whole file."""
    exploded = files.filter(is_json_file(F.col("file_path"))).select(
        "file_path", "modified_at", F.inline(_file_entries())
    )
    entries = exploded.withColumn("element", evaluate_once(parsed_record()))
    # Line breaks are safe to strip because JSON allows them only between tokens.
    single_line = F.regexp_replace("record_text", r"[\r\n][ \t\r\n]*+", "")
    return entries.withColumns(
        {"record_text": single_line, "origin": file_origin("modified_at", "element_no")}
    )


@cache
def _file_entries() -> Column:
    """Split a file's ``content`` into an array of ``file_status``, ``element_no`` and ``record_text`` structs."""

    def build_entry(status: Column, index: Column, text: Column) -> Column:
        return F.struct(
            status.alias("file_status"),
            index.alias("element_no"),
            text.alias("record_text"),
        )

    def build_entries(children: Column) -> Column:
        is_array = json_text.is_array(F.col("content"))
        status = (
            F.when(children.isNull(), "invalid_json")
            .when(is_array, "loaded")
            .otherwise("not_array")
        )
        elements = F.transform(
            children, lambda text, index: build_entry(F.lit("loaded"), index, text)
        )
        placeholder = build_entry(
            status, F.lit(None).cast("int"), F.lit(None).cast("string")
        )
        return F.when((F.array_size(children) > 0) & is_array, elements).otherwise(
            F.array(placeholder)
        )

    return let(json_text.children(F.col("content")), build_entries)


@cache
def parsed_record() -> Column:
    """Parse ``record_text`` as a variant."""
    return parse_value(F.col("record_text"))


def structure_error() -> Column:
    """Return the reason an entry's element is not a readable record, or null if it is readable."""
    return F.when(F.col("element").isNull(), "too_large").when(
        ~F.col("record_text").startswith("{"), "not_object"
    )


def is_object(element: Column) -> Column:
    return F.try_variant_get(element, "$", "struct<message_id: variant>").isNotNull()


def field(name: str) -> Column:
    """Extract a typed field from an entry's element, or null if it is missing, of the wrong type or out of range."""
    return strict_cast(
        F.try_variant_get("element", f"$.{name}", "variant"), FIELD_TYPES[name]
    )


def with_typed_fields(entries: DataFrame) -> DataFrame:
    """Add the raw table's columns and ``reject_reason``, which is null for valid entries.

    Columns are populated only for accepted elements. An unparseable date becomes null without rejecting the record,
    and an unreadable file is rejected with its status as the reason.
    """
    fields_ddl = ", ".join(f"{name}: variant" for name in FIELD_TYPES)
    raw, typed = F.col("given"), F.col("typed")
    casts = [
        strict_cast(raw[name], data_type).alias(name)
        for name, data_type in FIELD_TYPES.items()
    ]
    type_mismatches = [
        has_value(raw[name]) & typed[name].isNull()
        for name in FIELD_TYPES
        if name != "message_date"
    ]
    too_long = [
        F.length(typed[name]) > MAX_LENGTHS[name]
        for name in ("channel_name", "image_path")
    ]
    reason = (
        F.when(F.col("file_status") != "loaded", F.col("file_status"))
        .when(F.col("element_no").isNull(), None)
        .when(raw.isNull(), structure_error())
        .when(
            ~has_value(raw["message_id"]) | ~has_value(raw["channel_name"]),
            "missing_key",
        )
        .when(reduce(or_, type_mismatches), "bad_value")
        .when(reduce(or_, too_long), "too_long")
    )
    values = {name: typed[name] for name in FIELD_TYPES} | {
        "message_date": parse_iso_timestamp(typed["message_date"]),
        "message_text": F.coalesce(typed["message_text"], F.lit("")),
        "has_media": F.when(raw["has_media"].isNull(), False).otherwise(
            typed["has_media"]
        ),
    }
    is_accepted = F.col("reject_reason").isNull() & F.col("element_no").isNotNull()
    return (
        entries.withColumn(
            "given",
            evaluate_once(F.try_variant_get("element", "$", f"struct<{fields_ddl}>")),
        )
        .withColumn("typed", evaluate_once(F.struct(*casts)))
        .withColumn("reject_reason", reason)
        .withColumns(
            {name: F.when(is_accepted, value) for name, value in values.items()}
        )
        .drop("given", "typed", "element")
    )


def deduplicate_by_precedence(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each key's latest fetch or latest file record, whichever takes precedence by ``origin``."""
    is_fetch = F.col("origin.is_fetch")
    from_file = F.col("filed")
    from_fetch = F.col("fetched")
    record = F.struct("origin", *rows.drop(*keys, "origin").columns)
    latest = rows.groupBy(*keys).agg(
        F.max(F.when(is_fetch, record)).alias("fetched"),
        F.max(F.when(~is_fetch, record)).alias("filed"),
    )
    selected = F.when(
        file_takes_precedence(from_file["origin"], from_fetch["origin"]), from_file
    ).otherwise(from_fetch)
    return latest.select(*keys, F.inline(F.array(selected))).select(*rows.columns)


def deduplicate_accepted_records(typed_entries: DataFrame) -> DataFrame:
    """Keep the highest-precedence accepted entry for each post."""
    return deduplicate_by_precedence(
        typed_entries.filter(F.col("message_id").isNotNull()), POST_KEY
    )


def load_counts() -> list[Column]:
    """Return aggregates of typed entries: ``files_processed`` (collector files), ``messages_loaded`` and ``errors``."""
    is_first_in_file = ~F.col("origin.is_fetch") & (
        F.coalesce("element_no", F.lit(0)) == 0
    )
    return [
        F.count_if(is_first_in_file).alias("files_processed"),
        F.count("message_id").alias("messages_loaded"),
        F.count("reject_reason").alias("errors"),
    ]


def file_summary(typed_entries: DataFrame) -> DataFrame:
    """Summarize the load per file, plus a row with status ``total`` that is present even if there are no files."""
    per_file = typed_entries.groupBy(
        "file_path", F.col("file_status").alias("status")
    ).agg(*load_counts())
    per_file = materialize(per_file)
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in per_file.columns[2:]
    ]
    return per_file.unionByName(
        per_file.select(F.lit("total").alias("status"), *totals),
        allowMissingColumns=True,
    )


def pending_changes(typed_entries: DataFrame, raw_messages: DataFrame) -> DataFrame:
    """Preview the upsert into the raw table, classifying each lake post as ``insert``, ``update`` or ``unchanged``."""
    value_cols = [name for name in FIELD_TYPES if name not in POST_KEY]
    incoming = deduplicate_accepted_records(
        typed_entries.select(*FIELD_TYPES, "origin")
    )
    existing = F.col("stored")
    diffs = [
        F.when(~F.col(name).eqNullSafe(existing[name]), name) for name in value_cols
    ]
    changed_cols = F.when(existing.isNull(), "").otherwise(F.concat_ws(",", *diffs))
    change_type = (
        F.when(existing.isNull(), "insert")
        .when(changed_cols != "", "update")
        .otherwise("unchanged")
    )
    existing_rows = raw_messages.select(
        *POST_KEY, F.struct(*value_cols).alias("stored")
    )
    return incoming.join(existing_rows, list(POST_KEY), "left").select(
        *POST_KEY,
        "origin.file_path",
        change_type.alias("change_type"),
        changed_cols.alias("changed_columns"),
        (F.col("views").cast("bigint") - existing["views"]).alias("views_change"),
    )


def field_profile(entries: DataFrame) -> DataFrame:
    """Profile the records' top-level fields: their JSON types, their frequency and when they first appeared."""
    fields = F.try_variant_get("element", "$", "map<string, variant>")
    occurrences = entries.filter(is_object(F.col("element"))).select(
        "file_path",
        "modified_at",
        F.posexplode_outer(fields).alias("position", "field_name", "value"),
    )
    profile = materialize(
        occurrences.groupBy(
            "field_name", json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("records"),
            F.count_distinct("file_path").alias("files"),
            F.min("modified_at").alias("first_modified_at"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("first_fields"),
        )
    )
    total_records = profile.agg(F.sum("first_fields")).scalar()
    return profile.filter(F.col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "records",
        "files",
        (F.col("records") / total_records).alias("record_share"),
        "first_modified_at",
        F.col("field_name").isin(*EXPECTED_FIELDS).alias("is_expected"),
    )
