"""Decode and validate stream records. Works on both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import has_required_fields
from fleetlake.functions.parsing import (
    JSON_STRING,
    NUMERIC_OBJECT_PATTERN,
    with_columns_evaluated_once,
    decode_base64,
    matches_json_pattern,
    to_iso_extended_format,
    is_json,
    json_key_pattern,
    json_object_pattern,
    parse_iso_timestamp,
)
from fleetlake.schemas import (
    EVENT_TYPES,
    OPTIONAL_FIELDS,
    REQUIRED_FIELDS,
    SEVERITIES,
    WIRE_STRING_FIELDS,
)

# Matches a JSON object that contains only wire-format fields, each with the expected type.
WIRE_EVENT_PATTERN = json_object_pattern(
    {
        json_key_pattern(REQUIRED_FIELDS): JSON_STRING,
        json_key_pattern(["error_code", "message"]): f"{JSON_STRING}|null",
        json_key_pattern(["metrics"]): f"{NUMERIC_OBJECT_PATTERN}|null",
    }
)


def decode_records(records: DataFrame) -> DataFrame:
    """Add the event columns and ``reason``: null for a valid record, else the first failed check.

    The checks are ``decode`` (padded base64), ``json`` (a single UTF-8 JSON value) and ``schema``
    (an object with the wire-format fields, valid types and values, and no extra keys). The event
    columns are only meaningful for valid records. ``dt`` and ``hour`` use the device's own UTC
    offset, and ``omits_optional`` is true if any optional key is missing.
    """
    with_bytes = with_columns_evaluated_once(
        records, _bytes=decode_base64(F.col("payload"))
    )
    with_text = with_columns_evaluated_once(
        with_bytes, _text=F.try_validate_utf8(F.col("_bytes").cast("string"))
    )
    text = F.col("_text")
    events = with_event_columns(
        with_text, F.when(matches_json_pattern(text, WIRE_EVENT_PATTERN), text)
    )
    has_valid_enums = F.col("event_type").isin(*EVENT_TYPES) & F.col("severity").isin(
        *SEVERITIES
    )
    reason = (
        F.when(has_required_fields() & has_valid_enums, None)
        .when(F.col("_bytes").isNull(), "decode")
        .when(is_json(text), "schema")
        .otherwise("json")
    )
    missing_optional_fields = F.array_except(
        F.lit(list(OPTIONAL_FIELDS)), F.json_object_keys(text)
    )
    device_time = to_iso_extended_format(F.col("written_time"))
    validated = with_columns_evaluated_once(events, reason=reason).withColumns(
        {
            "dt": F.substring(device_time, 1, 10),
            "hour": F.substring(device_time, 12, 2),
            "omits_optional": F.size(missing_optional_fields) > 0,
        }
    )
    return validated.drop("_bytes", "_text", "written_time")


def is_valid() -> Column:
    return F.col("reason").isNull()


def with_event_columns(df: DataFrame, json_text: Column) -> DataFrame:
    """Parse a JSON object into event columns without validating field types.

    Missing or unparseable fields are null. ``written_time`` holds the original timestamp string.
    """
    parsed = df.select(
        "*", F.inline(F.array(F.from_json(json_text, WIRE_STRING_FIELDS)))
    )
    renamed = parsed.withColumnsRenamed(
        {"timestamp": "written_time", "metrics": "metrics_json"}
    )
    return with_columns_evaluated_once(
        renamed, timestamp=parse_iso_timestamp(F.col("written_time"))
    )
