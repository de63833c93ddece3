"""Column expressions for decoding message payloads and parsing their JSON."""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from newsloom.functions.arrays import evaluate_once
from newsloom.schemas import STRING

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = secrets.token_hex(8)
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def parse_json(text: Column, schema: ArrayType | MapType | StructType) -> Column:
    """Parse exactly one standard JSON value matching a string-valued ``schema``, or return null.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the
    text is parsed as the first of two array elements and accepted only if the parser reaches the
    second, a random sentinel that the input cannot forge. This still takes a single pass.
    """
    if isinstance(schema, ArrayType):
        sentinel_key, trailer = 0, [_END_SENTINEL]
    else:
        sentinel_key = schema.names[0] if isinstance(schema, StructType) else "end"
        trailer = {sentinel_key: _END_SENTINEL}

    def unwrap_if_complete(pair: Column) -> Column:
        second = get(pair, 1)
        sentinel = (
            get(second, sentinel_key) if sentinel_key == 0 else second[sentinel_key]
        )
        return when(sentinel == _END_SENTINEL, get(pair, 0))

    wrapped = concat(lit("["), text, lit(f",{json.dumps(trailer)}]"))
    return evaluate_once(
        from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS), unwrap_if_complete
    )


def field_types(text: Column) -> Column:
    """Return (field, json_type) for a JSON object's top-level fields, or null for a non-object.

    For duplicate keys, the last occurrence is used. Every JSON string is first prefixed with
    ``s``, so that the first character of a value identifies its type.
    """
    prefixed = regexp_replace(text, _JSON_STRING, '"s$1"')
    reversed_entries = reverse(
        map_entries(parse_json(prefixed, MapType(STRING, STRING)))
    )
    return transform(
        evaluate_once(reversed_entries, _deduplicate_fields),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("field"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )


def _deduplicate_fields(entries: Column) -> Column:
    keys = entries["key"]
    deduplicated = F.filter(
        entries, lambda entry, index: array_position(keys, entry["key"]) == index + 1
    )
    return when(size(array_distinct(keys)) == size(entries), entries).otherwise(
        deduplicated
    )


def _json_type(prefixed_value: Column) -> Column:
    first_char = substring(prefixed_value, 1, 1)
    return (
        when(prefixed_value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def malformed_reason(payload: Column) -> Column:
    """Classify a payload that is not a JSON object as ``null``, ``empty`` or ``malformed``."""
    is_blank = payload.cast("string").rlike(r"^[ \t\r\n]*\z")
    return when(payload.isNull(), "null").when(is_blank, "empty").otherwise("malformed")
