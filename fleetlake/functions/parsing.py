"""Strict parsers for base64, JSON and ISO-8601 strings. Invalid input yields null, never an error.

Spark's built-in parsers are too lenient for schema validation: they skip whitespace in base64,
ignore trailing content after a JSON value, coerce numbers to strings and accept ``2024`` as a
timestamp. The input format is therefore validated before parsing. Only JSON with an unexpected
structure falls back to variant parsing, which is several times more expensive.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regexes for JSON values. None backtracks, so matching is linear even on long or malicious input.
_SPACE = r"[ \t\r\n]*+"
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
JSON_STRING = f'"{_UNESCAPED}(?:{_ESCAPE}{_UNESCAPED})*+"'
JSON_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

_ISO_LOCAL = r"(?!0000)\d{4}-\d\d-\d\d[Tt ]\d\d:\d\d(?::\d\d(?:[.,]\d++)?+)?+"
_ISO_OFFSET = r"[Zz]|[+-]\d\d(?::?\d\d)?+"
_ISO_SECONDS_POSITION = 17
_ISO_BASIC_MINUTE = r"\A(\d{4})(\d\d)(\d\d[Tt ]\d\d)(\d\d)(?!:)"


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream filter on it. A
    generator blocks that pushdown, so the values are exploded from a single-element array.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def decode_base64(text: Column) -> Column:
    """Decode standard, padded base64 to binary."""
    padding = F.when(text.endswith("=="), 2).when(text.endswith("="), 1).otherwise(0)
    # Spark's decoder accepts whitespace and missing padding; detect both by the decoded length.
    expected_length = F.octet_length(text) * 0.75 - padding
    decoded = F.array(F.try_to_binary(text, F.lit("base64")))
    return F.get(
        F.filter(decoded, lambda data: F.octet_length(data) == expected_length), 0
    )


def to_iso_extended_format(text: Column) -> Column:
    """Write ``20240131T081500`` as ``2024-01-31T08:15:00``; any other text stays as it is."""
    extended_to_minute = F.regexp_replace(text, _ISO_BASIC_MINUTE, "$1-$2-$3:$4")
    extended_to_second = F.regexp_replace(
        extended_to_minute, r"\A(.{4}-.{8}:\d\d)(?=\d)", "$1:"
    )
    return F.when(F.substring(text, 5, 1) == "-", text).otherwise(extended_to_second)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, truncated to milliseconds. Assume UTC if it has no offset."""
    text = to_iso_extended_format(text)
    with_offset = F.when(text.rlike(rf"\A{_ISO_LOCAL}(?:{_ISO_OFFSET})\z"), text).when(
        text.rlike(rf"\A{_ISO_LOCAL}\z"), F.concat(text, F.lit("Z"))
    )
    has_seconds = F.substring(text, _ISO_SECONDS_POSITION, 1) == ":"
    with_seconds = F.overlay(
        with_offset, F.when(has_seconds, "").otherwise(":00"), _ISO_SECONDS_POSITION, 0
    )
    timestamp = F.replace(F.upper(with_seconds), F.lit(","), F.lit(".")).try_cast(
        "timestamp_ltz"
    )
    return F.timestamp_millis(F.unix_millis(timestamp))


def json_key_pattern(names: Sequence[str]) -> str:
    """Build a regex for a JSON key in ``names``, written literally or with Unicode escapes."""
    escaped = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in names
    )
    return '"(?:' + "|".join([*names, *escaped]) + ')"'


def json_object_pattern(member_patterns: Mapping[str, str]) -> str:
    """Build a regex for a JSON object whose members each match a given key/value pattern pair."""
    member = "|".join(
        f"{key}{_SPACE}:{_SPACE}(?:{value})" for key, value in member_patterns.items()
    )
    return rf"\{{{_SPACE}(?:(?:{member}){_SPACE}(?:,{_SPACE}(?!\}})|(?=\}})))*+\}}"


NUMERIC_OBJECT_PATTERN = json_object_pattern({JSON_STRING: JSON_NUMBER})


def matches_json_pattern(text: Column, pattern: str) -> Column:
    """Check whether a string is exactly one JSON value matching ``pattern``."""
    return text.rlike(rf"\A{_SPACE}(?:{pattern}){_SPACE}\z")


def is_json(text: Column) -> Column:
    """Check whether a string is exactly one JSON value. The result is never null.

    The string is parsed as the first element of an array, followed by its own hash as a sentinel.
    Any trailing content either makes the array invalid or displaces the sentinel.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    return F.try_variant_get(F.try_parse_json(wrapped), "$[1]", "long").eqNullSafe(
        sentinel
    )


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object into a map of keys to JSON-encoded values; null for any other input."""
    variant_map = F.try_parse_json(text).try_cast("map<string,variant>")
    return F.when(
        is_json(text),
        F.transform_values(variant_map, lambda _, value: F.to_json(value)),
    )


def parse_json_numeric_map(text: Column) -> Column:
    """Like ``parse_json_map``, but with numbers as doubles and all other values as null."""
    map_type = "map<string,double>"
    fast_path = F.array(
        F.when(
            matches_json_pattern(text, NUMERIC_OBJECT_PATTERN),
            F.from_json(text, map_type),
        )
    )
    # from_json keeps every value of a duplicate key, but only the last should count, so fall back.
    unique_key_maps = F.filter(
        fast_path, lambda m: F.size(F.array_distinct(F.map_keys(m))) == F.size(m)
    )
    return F.coalesce(
        F.get(unique_key_maps, 0), parse_json_map(text).try_cast(map_type)
    )
