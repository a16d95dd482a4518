"""Table schemas, and the field names and enum values of a device event."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fields of a wire-format event and the allowed values of its two enum fields.
REQUIRED_FIELDS = (
    "event_id",
    "device_id",
    "timestamp",
    "event_type",
    "severity",
    "device_type",
    "facility_id",
    "firmware_version",
)
OPTIONAL_FIELDS = ("error_code", "message", "metrics")
EVENT_TYPES = ("info", "warning", "error", "metric")
SEVERITIES = ("debug", "info", "warning", "error", "critical")

# Stored events have the wire-format fields, with the metrics serialized as a JSON string.
EVENT_COLUMNS = (*REQUIRED_FIELDS, "error_code", "message", "metrics_json")
STAGING_COLUMNS = tuple(
    "event_ts" if name == "timestamp" else name for name in EVENT_COLUMNS
)
PARTITION_COLUMNS = ("dt", "hour")

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampType()
_EVENT_COLUMN_TYPES = {
    name: _TIME if name == "timestamp" else _TEXT for name in EVENT_COLUMNS
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WIRE_STRING_FIELDS = _build_schema(
    **dict.fromkeys((*REQUIRED_FIELDS, *OPTIONAL_FIELDS), _TEXT)
)

RAW_EVENTS = _build_schema(**_EVENT_COLUMN_TYPES, dt=_TEXT, hour=_TEXT, landed_at=_TIME)

# The raw zone adds lineage columns: each row's delivery batch, or its line in a backfill export.
RAW_ZONE = _build_schema(
    **_EVENT_COLUMN_TYPES,
    landed_at=_TIME,
    batch_id=_LONG,
    export=_TEXT,
    record_no=_LONG,
    dt=_TEXT,
    hour=_TEXT
)

STAGING_EVENTS = _build_schema(
    **dict(zip(STAGING_COLUMNS, _EVENT_COLUMN_TYPES.values(), strict=True))
)

STREAM_RECORDS = _build_schema(
    sequence_no=_LONG,
    shard_id=_TEXT,
    batch_id=_LONG,
    partition_key=_TEXT,
    arrived_at=_TIME,
    payload=_TEXT,
)

BACKFILL_RECORDS = _build_schema(record_no=_LONG, export_hour=_TIME, record_json=_TEXT)

QUARANTINE = _build_schema(
    sequence_no=_LONG, batch_id=_LONG, reason=_TEXT, payload=_TEXT, arrived_at=_TIME
)

BATCH_COUNTERS = _build_schema(
    batch_id=_LONG,
    received=_LONG,
    processed=_LONG,
    rejected=_LONG,
    duplicates=_LONG,
    hour_groups=_LONG,
)

BACKFILL_COUNTERS = _build_schema(
    export=_TEXT, landed_at=_TIME, dt=_TEXT, hour=_TEXT, row_count=_LONG
)

EXPORT_COUNTERS = _build_schema(
    export=_TEXT,
    read_no=_LONG,
    load_no=IntegerType(),
    dt=_TEXT,
    hour=_TEXT,
    line_count=_LONG,
    skipped_lines=_LONG,
)

DEAD_LETTERS = _build_schema(
    message_id=_TEXT,
    shard_id=_TEXT,
    first_sequence_no=_LONG,
    last_sequence_no=_LONG,
    failed_at=_TIME,
    attempts=IntegerType(),
    error_text=_TEXT,
)

MONITOR_POINTS = _build_schema(
    metric_name=_TEXT, source_id=_TEXT, point_ts=_TIME, metric_value=_LONG
)

# Metric data points published by the ingest job also include their delivery batch ID.
INGEST_POINTS = StructType([*MONITOR_POINTS.fields, StructField("batch_id", _LONG)])

DIM_DEVICES = _build_schema(
    device_sk=_LONG,
    device_id=_TEXT,
    firmware_version=_TEXT,
    facility_id=_TEXT,
    valid_from=_TIME,
    valid_to=_TIME,
    is_current=BooleanType(),
)

ETL_RUNS = _build_schema(
    run_id=_TEXT,
    started_at=_TIME,
    ended_at=_TIME,
    raw_records_read=_LONG,
    clean_records_written=_LONG,
    rejected_records=_LONG,
    status=_TEXT,
    failure_reason=_TEXT,
)
