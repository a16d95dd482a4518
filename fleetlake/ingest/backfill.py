"""Backfill the raw zone from historical exports of unvalidated JSON lines."""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.parsing import (
    with_columns_evaluated_once,
    matches_json_pattern,
    parse_json_map,
)
from fleetlake.functions.times import hour_partition_columns, to_timestamp_column
from fleetlake.ingest.wire import WIRE_EVENT_PATTERN, with_event_columns
from fleetlake.schemas import EVENT_COLUMNS, PARTITION_COLUMNS
from fleetlake.session import repartition_small_scan
from fleetlake.sources import files
from fleetlake.sources.raw_zone import RawZone

# JSON key that the exporter sets on lines it could not serialize correctly.
MALFORMED_KEY = "_malformed"


def parse_export_events(lines: DataFrame) -> DataFrame:
    """Parse each line that is a JSON object and is not flagged as malformed into a raw row.

    No other validation is applied; incomplete rows are dropped in staging. Rows are partitioned by
    export hour, so they get a partition even if their timestamp cannot be parsed.
    """
    line = F.col("record_json")
    matches_schema = F.col("regular")
    json_fields = F.col("members")
    classified = with_columns_evaluated_once(
        lines, regular=matches_json_pattern(line, WIRE_EVENT_PATTERN)
    )
    parsed = with_columns_evaluated_once(
        classified, members=F.when(~matches_schema, parse_json_map(line))
    )
    is_unflagged_object = json_fields.isNotNull() & ~json_fields[
        MALFORMED_KEY
    ].eqNullSafe("true")
    events = with_event_columns(
        parsed.filter(matches_schema | is_unflagged_object), line
    )

    def is_string(key: str) -> Column:
        return json_fields[key].startswith('"')

    typed_columns = {
        name: F.when(matches_schema | is_string(name), F.col(name))
        for name in EVENT_COLUMNS
    }
    quoted_metrics = F.when(is_string("metrics"), json_fields["metrics"])
    typed_columns["metrics_json"] = F.coalesce(quoted_metrics, "metrics_json")
    raw_events = events.withColumns(
        typed_columns | hour_partition_columns("export_hour")
    )
    return raw_events.select("record_no", *EVENT_COLUMNS, *PARTITION_COLUMNS)


def load_export(raw: RawZone, lines: DataFrame, export_name: str) -> DataFrame:
    """Append an export to the raw zone, then save and return this load's row counts per hour.

    Rows are tagged with the export name and line number, which makes the load idempotent:
    rerunning it, even after a partial failure, appends only the missing lines.
    """
    load_metadata = {
        "export": F.lit(export_name),
        "landed_at": to_timestamp_column(datetime.now(UTC)),
    }
    export_filter = F.col("export") == export_name
    load_filter = export_filter & (F.col("landed_at") == load_metadata["landed_at"])

    dates = lines.agg(
        F.collect_set(hour_partition_columns("export_hour")["dt"])
    ).first()[0]
    if register_load_attempt(raw, export_name):
        lines = repartition_small_scan(lines)
    else:
        # Scan all partitions, since compaction may have moved previously loaded rows to any of them.
        lines = lines.join(
            raw.read_events().filter(export_filter), "record_no", "left_anti"
        )
    raw.append_events(parse_export_events(lines).withColumns(load_metadata))
    written_by_hour = (
        raw.read_events(dates)
        .filter(load_filter)
        .groupBy(*load_metadata, *PARTITION_COLUMNS)
    )
    raw.backfill_counters.append(written_by_hour.agg(F.count("*").alias("row_count")))
    return (
        raw.backfill_counters.read()
        .filter(load_filter)
        .select(*PARTITION_COLUMNS, "row_count")
    )


def register_load_attempt(raw: RawZone, export_name: str) -> bool:
    """Create the export's marker file if it is missing, and return True on the first attempt.

    The marker is written before any rows, so only later attempts need to scan the raw zone.
    """
    marker_path = raw.folder(
        "progress", "exports", hashlib.sha256(export_name.encode()).hexdigest()
    )
    if files.exists(raw.spark, marker_path):
        return False
    files.write_new_text(raw.spark, marker_path, export_name)
    return True
