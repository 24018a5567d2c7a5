"""Strictly typed access to JSON stored as variants.

Spark's JSON reader coerces types and lets one malformed field affect other fields in the record. These expressions
distinguish a missing field from a null one and ``12`` from ``"12"`` or ``12.0``, field by field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmart.functions import json_text
from channelmart.functions.evaluation import let

# A variant is limited to 128 MiB and is at most about twice the size of its JSON text.
MAX_VALUE_BYTES = 60 << 20

# The variant type that a JSON value must have to be read as each Spark type.
_VARIANT_TYPES = {
    "bigint": "BIGINT",
    "int": "BIGINT",
    "boolean": "BOOLEAN",
    "string": "STRING",
}


def parse_value(text: Column) -> Column:
    """Parse valid JSON text into a variant. Only text larger than ``MAX_VALUE_BYTES`` can return null.

    Spark rejects objects with duplicate keys, very long strings, keys or numbers, or very deep nesting. Such objects
    are parsed member by member, keeping the last value for each key. Strings are then read in full; any other value
    that is still rejected is replaced by a placeholder of the same JSON type.
    """

    def parse_member(member: Column) -> Column:
        value = F.coalesce(
            F.try_parse_json(member["value"]), _parse_fallback(member["value"])
        )
        return F.struct(_unquote(member["name"]).alias("name"), value.alias("value"))

    def deduplicate_by_name(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: F.array_position(entries["name"], entry["name"])
            == index + 1,
        )

    entries = let(
        F.reverse(F.transform(json_text.members(text), parse_member)),
        deduplicate_by_name,
    )
    rebuilt_object = F.when(
        text.startswith("{"), F.to_variant_object(F.map_from_entries(entries))
    )
    within_size_limit = F.octet_length(text) <= MAX_VALUE_BYTES
    return F.coalesce(
        F.try_parse_json(text),
        F.when(within_size_limit, rebuilt_object.otherwise(_parse_fallback(text))),
    )


def _parse_fallback(text: Column) -> Column:
    placeholder = (
        F.when(text.startswith("{"), "{}")
        .when(text.startswith("["), "[]")
        .otherwise("0.5")
    )
    return F.when(text.startswith('"'), _unquote(text).cast("variant")).otherwise(
        F.parse_json(placeholder)
    )


def _unquote(string: Column) -> Column:
    json_array = F.concat(F.lit("["), string, F.lit("]"))
    return F.get(
        F.from_json(
            json_array, "array<string>", {"maxStringLen": str(MAX_VALUE_BYTES)}
        ),
        0,
    )


def has_value(value: Column) -> Column:
    """Check whether a field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def strict_cast(value: Column, spark_type: str) -> Column:
    """Cast a variant to ``spark_type``. Return null if its JSON type does not match or it is out of range."""
    type_matches = F.schema_of_variant(value) == _VARIANT_TYPES[spark_type]
    return F.when(type_matches, F.try_variant_get(value, "$", spark_type))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "STRING", "string")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def wrap_record(record_text: Column, *context_cols: Column | str) -> Column:
    """Build a JSON line from ``context_cols`` and a ``record`` field that embeds ``record_text`` verbatim."""
    context_json = F.to_json(
        F.struct(*context_cols), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return F.concat(
        F.lit('{"record":'), record_text, F.lit(","), F.substr(context_json, F.lit(2))
    )


def unwrap_record(line: Column, first_context_col: str) -> Column:
    """Extract the original record text from a ``wrap_record`` line, given the name of its first context column."""
    separator = f',"{first_context_col}":'
    prefix_length = len('{"record":')
    context_length = F.length(F.substring_index(line, separator, -1)) + len(separator)
    return F.substr(
        line, F.lit(prefix_length + 1), F.length(line) - prefix_length - context_length
    )


def record_context(line: Column, first_context_col: str) -> Column:
    """Extract the context columns from a ``wrap_record`` line as a JSON object, without parsing the record."""
    return F.concat(
        F.lit(f'{{"{first_context_col}":'),
        F.substring_index(line, f',"{first_context_col}":', -1),
    )
