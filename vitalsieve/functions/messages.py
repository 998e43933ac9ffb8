"""Parse and serialize JSON messages: arrays with one object per reading. Unquoted NaN is allowed."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    forall,
    from_json,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from vitalsieve.functions.arrays import let
from vitalsieve.functions.readings import parse_field
from vitalsieve.rules import ScreeningRules
from vitalsieve.schema import FIELDS, LABELS, to_ddl

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_TEXT_FIELDS = ("id", *LABELS)
_NUMERIC_TEXT_FIELD_PATTERN = (
    rf'"({"|".join(_TEXT_FIELDS)})"[ \t\r\n]*+:[ \t\r\n]*+({_JSON_NUMBER})'
)
# Marks text inserted for parsing. It is random so producers cannot predict it, and is never output.
_SENTINEL = f"m{secrets.token_hex(8)}"

# Maps the first character of a value to its JSON type; anything else is a number.
_STRING_MARKER = "s"
_JSON_TYPES = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_message_readings(
    payload: Column,
    validation_rules: ScreeningRules = ScreeningRules(),
    fields: Sequence[str] = FIELDS,
) -> Column:
    """Parse a binary payload into an array of typed reading structs, or null if it is malformed."""
    # The parser normalizes numbers (1.50 to 1.5), which would corrupt numeric ids and labels. Wrap
    # them in sentinel-delimited strings and unwrap them after parsing, even inside nested values.
    text = regexp_replace(
        _decode_utf8(payload),
        _NUMERIC_TEXT_FIELD_PATTERN,
        f'"$1":"{_SENTINEL}$2{_SENTINEL}"',
    )
    raw_readings = _parse_json_objects(
        text, f"struct<{to_ddl(dict.fromkeys(fields, 'string'))}>"
    )

    def to_typed_field(reading: Column, name: str) -> Column:
        raw_value = reading[name]
        if name in _TEXT_FIELDS:
            unwrapped = regexp_replace(raw_value, f'"?{_SENTINEL}"?', "")
            raw_value = when(raw_value.contains(_SENTINEL), unwrapped).otherwise(
                raw_value
            )
        return parse_field(name, raw_value, validation_rules).alias(name)

    return transform(
        raw_readings,
        lambda reading: struct(*(to_typed_field(reading, name) for name in fields)),
    )


def infer_message_field_types(payload: Column) -> Column:
    """Return the top-level fields of each object in a message as structs of name and JSON type.

    For duplicate keys in an object, the last occurrence is used. Malformed messages return null.
    """
    # Values are parsed as text, so prefix strings (keys too) with a marker to distinguish "7" from 7.
    marked_json = regexp_replace(
        _decode_utf8(payload), _JSON_STRING, f'"{_STRING_MARKER}$1"'
    )

    def infer_field_type(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = when(first_char.isNull(), "null")
        for character, type_name in _JSON_TYPES.items():
            json_type = json_type.when(first_char == character, type_name)
        return struct(
            substr(entry["key"], lit(2)).alias("field"),
            json_type.otherwise("number").alias("json_type"),
        )

    def deduplicate_entries(obj: Column) -> Column:
        entries, size = map_entries(obj), F.size(obj)
        deduplicated = let(
            reverse(map_keys(obj)),
            lambda reversed_keys: F.filter(
                entries,
                lambda entry, index: array_position(reversed_keys, entry["key"])
                == size - index,
            ),
        )
        has_duplicate_keys = F.size(array_distinct(map_keys(obj))) < size
        return when(has_duplicate_keys, deduplicated).otherwise(entries)

    objects = _parse_json_objects(marked_json, "map<string,string>")
    return transform(
        objects, lambda obj: transform(deduplicate_entries(obj), infer_field_type)
    )


def reading_to_json(fields: Sequence[str] = FIELDS) -> Column:
    """Serialize the row's fields as a JSON object, writing missing values as null."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _decode_utf8(payload: Column) -> Column:
    return try_validate_utf8(payload.cast("string"))


def _parse_json_objects(text: Column, object_type: str) -> Column:
    """Parse an array of objects, or a single object as a one-element array; otherwise return null.

    ``from_json`` alone is too lenient: it skips some malformed values, ignores trailing content,
    and accepts null elements and unquoted infinities. The text is therefore parsed inside an
    envelope whose corrupt-record column captures errors. The envelope's keys are exactly
    ``message`` and the sentinel only if the message is a single complete JSON value. The remaining
    cases are validated after parsing.
    """
    envelope_schema = f"{_SENTINEL} map<string, array<{object_type}>>, corrupt string"

    def parse(text: Column) -> Column:
        is_object = text.rlike(r"^[ \t\r\n]*+\{")
        array_json = when(is_object, concat(lit("["), text, lit("]"))).otherwise(text)
        prefix = f'{{"{_SENTINEL}":{{"message":'
        suffix = f',"{_SENTINEL}":null}}}}'
        envelope_json = concat(lit(prefix), array_json, lit(suffix))
        contains_infinity = text.contains("Infinity") | text.contains("INF")
        has_unquoted_infinity = contains_infinity & regexp_replace(
            text, _JSON_STRING, ""
        ).contains("I")

        def validate_and_unwrap(envelope: Column) -> Column:
            objects = envelope[_SENTINEL]["message"]
            is_well_formed = (
                envelope["corrupt"].isNull()
                & (map_keys(envelope[_SENTINEL]) == lit(["message", _SENTINEL]))
                & (~is_object | (F.size(objects) == 1))
                & forall(objects, lambda element: element.isNotNull())
                & ~has_unquoted_infinity
            )
            return when(is_well_formed, objects)

        return let(
            from_json(envelope_json, envelope_schema, _JSON_OPTIONS),
            validate_and_unwrap,
        )

    return let(text, parse)
