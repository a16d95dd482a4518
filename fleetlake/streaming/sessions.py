"""Sessionize streaming errors into one alert per device, error code and session."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.events import is_error
from fleetlake.functions.times import DATE_COLUMN, shift_timestamp, utc_date
from fleetlake.metrics.incidents import INCIDENT_GAP
from fleetlake.operators.episodes import merge_spans, slot_spans
from fleetlake.session import materialize_with_metrics
from fleetlake.sources.tables import Table, Zone
from fleetlake.streaming.arrivals import deduplicate_on_time_events
from fleetlake.streaming.runner import start_foreach_batch
from fleetlake.streaming.sinks import is_batch_committed

_SESSION_KEY = ["device_id", "error_code"]
_SESSION_AGGREGATES = {"error_count": F.sum}


def error_sessions(zone: Zone) -> Table:
    """Return the sessions table, partitioned by the date of each session's last error."""
    columns = (
        "device_id string, error_code string, "
        "started_at timestamp, ended_at timestamp, error_count bigint"
    )
    return Table.daily(zone, "live_error_sessions", columns)


def start_error_sessions(
    raw: DataFrame, zone: Zone, every: timedelta | None = None
) -> StreamingQuery:
    """Write a session on its first error, then extend it, or merge two that a late error bridges.

    Spark's session windows would not emit a session until the watermark has passed it, a day
    later. Instead, each micro-batch is merged with the stored sessions recent enough to be affected.
    """
    table = error_sessions(zone)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        error_counts = batch_df.withColumn("error_count", F.lit(1))
        new_spans, metrics = materialize_with_metrics(
            slot_spans(
                error_counts,
                _SESSION_KEY,
                "timestamp",
                INCIDENT_GAP,
                _SESSION_AGGREGATES,
            ),
            day=F.min(utc_date(shift_timestamp("started_at", -INCIDENT_GAP))),
        )
        if metrics["day"] is None or is_batch_committed(table, batch_id):
            return
        existing_df = table.read_from(metrics["day"]).drop(DATE_COLUMN)
        merged_df = merge_spans(
            existing_df.unionByName(new_spans),
            _SESSION_KEY,
            INCIDENT_GAP,
            _SESSION_AGGREGATES,
        )
        sessions_df = merged_df.withColumn(DATE_COLUMN, utc_date("ended_at"))
        table.replace_from(sessions_df, metrics["day"], read_no=batch_id)

    errors = deduplicate_on_time_events(raw.filter(is_error()), *_SESSION_KEY)
    return start_foreach_batch(
        errors, process_batch, zone.progress_folder(table.name), every
    )
