"""Strict parsing of JSON objects.

By default, ``from_json`` accepts single quotes, ignores trailing content after the first value
and cannot distinguish a malformed document from a type mismatch in one field. Here a payload
parses to null unless it is one complete object, and a type mismatch nulls only that field.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewatch.schemas import Schema, to_ddl

_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'flawed')"
)

# The payload is wrapped in a two-element array, followed by this marker. The parser reaches the
# marker only if the payload is a single value. The marker is random so payloads cannot spoof it.
_MARKER_SUFFIX = f"_{secrets.token_hex(6)}"

# Patterns for the variant types, as reported by schema_of_variant, that each field type accepts.
_COMPATIBLE_TYPE_PATTERNS = {
    "int": "^BIGINT",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "boolean": "^BOOLEAN",
    "array<string>": "^ARRAY",
}


def parse_json_object(payload_col: str, fields: Schema) -> Column:
    """Parse ``fields`` from the JSON in ``payload_col``; null unless it is one complete object.

    Missing fields and type mismatches become null. For duplicate keys, the last value is used.
    String fields accept any JSON value, with non-string values serialized as compact JSON.

    A valid payload is parsed once. Spark skips a mismatched value and would keep an earlier value
    for the same key, so payloads marked corrupt are parsed again to check each field's last value.
    """
    wrapped = f"""concat('{{"{_MARKER_SUFFIX}":[', `{payload_col}`, ',{{"{_MARKER_SUFFIX}":true}}]}}')"""
    schema = f"{_MARKER_SUFFIX} array<struct<{to_ddl(fields)}, {_MARKER_SUFFIX} boolean>>, flawed string"
    items = f"parsed.{_MARKER_SUFFIX}"
    is_complete = f"size({items}) = 2 AND get({items}, 0) IS NOT NULL AND get({items}, 1).{_MARKER_SUFFIX}"
    typed_fields = {name: f"get({items}, 0).`{name}`" for name in fields}

    last_values = (
        f"from_json(`{payload_col}`, '{to_ddl(dict.fromkeys(fields, 'variant'))}')"
    )
    validated_fields = {
        name: _null_if_incompatible(f"last.`{name}`", fields[name], typed_fields[name])
        for name in fields
    }
    result = f"nvl2(parsed.flawed, {_let('last', last_values, _struct_sql(validated_fields))}, {_struct_sql(typed_fields)})"
    parsed = f"from_json({wrapped}, '{schema}', {_JSON_OPTIONS})"
    return F.expr(_let("parsed", parsed, f"CASE WHEN {is_complete} THEN {result} END"))


def _null_if_incompatible(variant: str, sql_type: str, value: str) -> str:
    if sql_type == "string":
        return value
    type_matches = (
        f"schema_of_variant({variant}) RLIKE '{_COMPATIBLE_TYPE_PATTERNS[sql_type]}'"
    )
    in_range = f"try_cast({variant} AS {sql_type}) IS NOT NULL"
    return f"CASE WHEN {type_matches} AND {in_range} THEN {value} END"


def _struct_sql(values: Mapping[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in values.items())})"
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in the SQL expression ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
