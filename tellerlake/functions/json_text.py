"""Strict JSON parsing helpers. Invalid input yields null and never raises an error.

By default, Spark's parser accepts single quotes and trailing text, returns partial results for
truncated documents, and converts numbers to double when it returns a nested object as a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerlake.schemas import Columns, to_ddl

EMPTY_OBJECT = "{}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
_LONG_NUMBER_PATTERN = (
    r"-?(?=[\d.]{16})(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d{1,3})?(?=\s*[,}])"
)
_NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_ESCAPED_NUMBER_MARKER = "_verbatim_number"


def parse_fields(text: Column, schema: Columns) -> Column:
    """Parse fields from a well-formed JSON object. Fields with a type mismatch are null."""
    return F.from_json(text, to_ddl(schema), _STRICT_JSON_OPTIONS)


def get_integer_field(text: Column, name: str) -> Column:
    """Extract an integer field from a well-formed object, skipping the parse if it comes first."""
    leading_value = F.regexp_extract(text, rf'^\{{"{name}":(\d+)[,}}]', 1)
    return F.coalesce(
        leading_value.try_cast("bigint"), parse_fields(text, {name: "bigint"})[name]
    )


def is_non_numeric_string(text: Column, name: str) -> Column:
    """Check for a non-numeric string like ``"12,50"``, which Spark would parse as decimal 1250."""
    string_value = parse_fields(text, {name: "string"})[name]
    return text.rlike(rf'"{name}"\s*:\s*"') & ~string_value.rlike(_NUMBER_PATTERN)


def parse_with_sentinel(text: Column, schema: Columns) -> Column:
    """Parse untrusted JSON by wrapping it in a single-element array followed by a sentinel field.

    Any trailing content then causes a syntax error, adds array elements or hides the sentinel.
    """
    wrapped = F.concat(F.lit('{"items":['), text, F.lit('],"_is_closed":true}'))
    ddl = f"array<struct<{to_ddl(schema)}>>"
    return parse_fields(
        wrapped, {"items": ddl, "_is_closed": "boolean", "_malformed": "string"}
    )


def unwrap_parsed_object(column: str) -> Column:
    """Unwrap a :func:`parse_with_sentinel` result. Null unless it has exactly one valid object."""
    is_valid = f"{column}._malformed IS NULL AND {column}._is_closed AND size({column}.items) = 1"
    return F.expr(f"IF({is_valid}, {column}.items[0], NULL)")


def has_field(text: Column, name: str) -> Column:
    """Check whether a JSON object has the given top-level field, even if its value is null."""
    return text.contains(f'"{name}"') & F.array_contains(F.json_object_keys(text), name)


def get_field_types(text: Column) -> Column:
    """List ``member_name`` and ``json_type`` per distinct field name of a well-formed object."""
    # Prefix every string with "s" so that "7" and 7 stay distinguishable when parsed as strings.
    prefixed = F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')

    def infer_type(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = F.when(first_char.isNull(), "null")
        for prefixes, name in {
            "s": "string",
            "tf": "boolean",
            "{": "object",
            "[": "array",
        }.items():
            json_type = json_type.when(first_char.isin(*prefixes), name)
        name = F.substr(entry["key"], F.lit(2)).alias("member_name")
        return F.struct(name, json_type.otherwise("number").alias("json_type"))

    def append_if_absent(acc: Column, field: Column) -> Column:
        is_duplicate = F.array_contains(acc["member_name"], field["member_name"])
        return F.when(is_duplicate, acc).otherwise(F.array_append(acc, field))

    fields = F.transform(
        F.map_entries(F.from_json(prefixed, "map<string, string>")), infer_type
    )
    empty_array = F.array().cast(
        "array<struct<member_name: string, json_type: string>>"
    )
    return F.aggregate(F.coalesce(fields, empty_array), empty_array, append_if_absent)


def escape_long_number(text: Column, name: str) -> Column:
    """Escape a numeric field as a string if it has more digits than a double can represent."""
    pattern = rf'"{name}"\s*:\s*({_LONG_NUMBER_PATTERN})'
    escaped = F.regexp_replace(
        text, pattern, f'"{name}":{{"{_ESCAPED_NUMBER_MARKER}":"$1"}}'
    )
    return F.when(text.rlike(pattern), escaped).otherwise(text)


def normalize_json_object(text: Column) -> Column:
    """Normalize a field that Spark returned as a string, replacing non-objects with ``{}``.

    Numbers escaped by :func:`escape_long_number` are restored to JSON numbers.
    """
    unescaped = F.regexp_replace(
        text, rf'\{{"{_ESCAPED_NUMBER_MARKER}":"([-+.\deE]+)"\}}', "$1"
    )
    return (
        F.when(~text.startswith("{").eqNullSafe(True), EMPTY_OBJECT)
        .when(text.contains(_ESCAPED_NUMBER_MARKER), unescaped)
        .otherwise(text)
    )
