"""Pair warnings with the errors that soon follow them on the same device."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.functions.events import is_error
from fleetlake.functions.times import (
    DATE_COLUMN,
    SECOND,
    shift_timestamp,
    time_bucket_index,
    utc_date,
    whole_units_between,
)
from fleetlake.operators.narrowing import prefilter_by_keys
from fleetlake.sources.tables import AppendOnlyTable, SegmentedTable, Zone
from fleetlake.sources.workspace import Workspace
from fleetlake.streaming.arrivals import WATERMARK_DELAY, deduplicate_on_time_events
from fleetlake.streaming.runner import start_foreach_batch
from fleetlake.streaming.sinks import is_batch_committed

# An error that occurs at most this long after a warning counts as its escalation.
MAX_LEAD_TIME = timedelta(minutes=10)

# Maximum number of a device's warnings or errors in one chunk.
_CHUNK_SIZE = 256


def escalations(zone: Zone) -> AppendOnlyTable:
    columns = (
        "device_id string, warning_id string, warning_ts timestamp, "
        "error_id string, error_ts timestamp, lead_seconds bigint, read_no bigint"
    )
    return AppendOnlyTable(zone, "live_escalations", StructType.fromDDL(columns))


def recent_events_table(zone: Zone) -> SegmentedTable:
    """Return the table of warnings and errors for the dates that a late event can still match."""
    columns = (
        "event_id string, timestamp timestamp, device_id string, event_type string"
    )
    return SegmentedTable.daily(zone, "live_escalation_events", columns)


def start_escalations(
    raw: DataFrame, zone: Zone, every: timedelta | None = None
) -> StreamingQuery:
    """Append each warning-error pair exactly once, as soon as both events have landed."""
    table, recent_events = escalations(zone), recent_events_table(zone)
    is_first_batch = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        with Workspace(zone.spark) as workspace:
            new_events, metrics = workspace.store_measured(
                batch_df.withColumn(DATE_COLUMN, utc_date("timestamp")),
                day=F.max(
                    utc_date(
                        shift_timestamp("timestamp", -WATERMARK_DELAY - MAX_LEAD_TIME)
                    )
                ),
            )
            if metrics["day"] is None or is_batch_committed(recent_events, batch_id):
                return
            pairs = _find_new_pairs(new_events, recent_events.read()).withColumn(
                "read_no", F.lit(batch_id)
            )
            if is_first_batch and table.exists():
                existing_pairs = table.read().filter(F.col("read_no") == batch_id)
                pairs = pairs.join(existing_pairs, table.schema.names, "left_anti")
            table.append(pairs)
            expired_dates = [
                day for day in recent_events.pieces() if day < metrics["day"]
            ]
            recent_events.replace_dates(new_events, expired_dates, read_no=batch_id)
            is_first_batch = False

    warnings_and_errors = raw.filter(F.col("event_type").isin("warning", "error"))
    events = deduplicate_on_time_events(warnings_and_errors, "device_id", "event_type")
    return start_foreach_batch(
        events, process_batch, zone.progress_folder(table.name), every
    )


def _find_new_pairs(new_events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return the warning-error pairs with at least one event in ``new_events``.

    Events are grouped into small time-ordered chunks, and two chunks are joined only if they are
    close enough in time. The cost therefore scales with the number of pairs, and a skewed device's
    pairs are spread over many tasks. Chunks are exploded after the last shuffle, so the pairs
    themselves are never shuffled.
    """
    events = new_events.withColumn("fresh", F.lit(True)).unionByName(
        prefilter_by_keys(stored_events, new_events, "device_id").withColumn(
            "fresh", F.lit(False)
        )
    )
    warning_chunks = _chunk_events(events.filter(~is_error()), "warning")
    error_chunks = _chunk_events(events.filter(is_error()), "error")

    bucket = time_bucket_index("first_error", MAX_LEAD_TIME)
    chunk_pairs = (
        warning_chunks.withColumn(
            "slot", time_bucket_index("first_warning", MAX_LEAD_TIME)
        )
        .join(
            error_chunks.withColumn("slot", F.explode(F.array(bucket - 1, bucket))),
            ["device_id", "slot"],
        )
        .filter(F.col("warning_run.fresh") | F.col("error_run.fresh"))
        .filter(F.col("last_error") > F.col("first_warning"))
        .filter(F.col("first_error") <= shift_timestamp("last_warning", MAX_LEAD_TIME))
    )
    # A few rows can explode into many pairs, so AQE must not coalesce these small partitions.
    num_partitions = int(
        new_events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    warning_ts = F.col("warning_ts")
    error_ts = F.col("error_ts")
    return (
        chunk_pairs.repartition(num_partitions, "device_id", "warning_run", "error_run")
        .select("device_id", "errors", F.inline("warnings"))
        .select("device_id", "warning_id", "warning_ts", F.inline("errors"))
        .filter(
            (error_ts > warning_ts)
            & (error_ts <= shift_timestamp(warning_ts, MAX_LEAD_TIME))
        )
        .withColumn("lead_seconds", whole_units_between(warning_ts, error_ts))
    )


def _chunk_events(events: DataFrame, event_type: str) -> DataFrame:
    """Collect each device's events into chunks spanning at most a tenth of ``MAX_LEAD_TIME``."""
    bucket_columns = ["stretch", "fresh"]
    window = Window.partitionBy("device_id", *bucket_columns).orderBy(
        "timestamp", "event_id"
    )
    event = F.struct(
        F.col("event_id").alias(f"{event_type}_id"),
        F.col("timestamp").alias(f"{event_type}_ts"),
    )
    return (
        events.withColumn("stretch", time_bucket_index("timestamp", MAX_LEAD_TIME / 10))
        .withColumn("number", F.ceil(F.row_number().over(window) / _CHUNK_SIZE))
        .groupBy("device_id", *bucket_columns, "number")
        .agg(
            F.collect_list(event).alias(f"{event_type}s"),
            F.min("timestamp").alias(f"first_{event_type}"),
            F.max("timestamp").alias(f"last_{event_type}"),
        )
        .withColumn(f"{event_type}_run", F.struct(*bucket_columns, "number"))
        .drop(*bucket_columns, "number")
    )
