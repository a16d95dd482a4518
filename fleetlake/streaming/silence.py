"""Open an alert as soon as a device has been silent for too long, and close it when it resumes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import (
    DATE_COLUMN,
    epoch_micros,
    from_epoch_micros,
    to_timestamp_column,
    shift_timestamp,
    utc_date,
)
from fleetlake.metrics.availability import OUTAGE_THRESHOLD
from fleetlake.operators.episodes import merge_spans, slot_spans, with_next_start
from fleetlake.session import materialize, materialize_with_metrics
from fleetlake.sources.tables import Table, Zone
from fleetlake.streaming.order import OutOfOrderError
from fleetlake.streaming.runner import start_foreach_batch
from fleetlake.streaming.sinks import is_batch_committed

_DEVICE_KEY = ["device_id"]


def silence_alerts(zone: Zone) -> Table:
    """Return the alerts table, partitioned by the last date of each silence.

    Open alerts therefore move to the latest partition as stream time advances.
    """
    columns = "device_id string, last_heard_at timestamp, alert_at timestamp, resumed_at timestamp"
    return Table.daily(zone, "live_silence_alerts", columns)


def last_heard(zone: Zone) -> Table:
    columns = "device_id string, first_heard_at timestamp, last_heard_at timestamp"
    return Table.declared(zone, "live_last_heard", columns)


def start_silence_alerts(
    raw: DataFrame, zone: Zone, every: timedelta | None = None
) -> StreamingQuery:
    """Detect silent devices, treating every row, valid or not, as a heartbeat at ``landed_at``.

    Stream time is the latest ``landed_at`` across all devices, so an alert opens without waiting
    for a row from its own device. Each micro-batch is pre-aggregated into half-hour buckets before
    the shuffle to avoid skew from high-volume devices. Duplicate heartbeats have no effect, but a
    late one that would change a device's history fails the job.
    """
    alerts_table = silence_alerts(zone)
    state_table = last_heard(zone)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(state_table, batch_id):
            return
        spans, metrics = materialize_with_metrics(
            slot_spans(batch_df, _DEVICE_KEY, "landed_at", OUTAGE_THRESHOLD),
            first=F.min(epoch_micros("started_at")),
            last=F.max(epoch_micros("ended_at")),
        )
        if metrics["last"] is None:
            return
        previous_stream_time = state_table.notes().get("now", metrics["first"])
        stream_time = max(previous_stream_time, metrics["last"])
        periods = materialize(_build_active_periods(state_table.read(), spans))
        # Write the alerts first: they are computed from the state as it was before this batch.
        if not is_batch_committed(alerts_table, batch_id):
            if metrics["first"] < previous_stream_time:
                _validate_late_heartbeats(
                    batch_df,
                    state_table.read(),
                    alerts_table.read(),
                    previous_stream_time,
                )
            silences = _find_silences(periods, from_epoch_micros(stream_time))
            _replace_open_alerts(
                alerts_table, silences, read_no=batch_id, now=stream_time
            )
        new_state = periods.groupBy(_DEVICE_KEY).agg(
            F.min("started_at").alias("first_heard_at"),
            F.max("ended_at").alias("last_heard_at"),
        )
        state_table.replace(new_state, read_no=batch_id, now=stream_time)

    heartbeats = raw.filter(F.col("device_id").isNotNull()).select(
        "device_id", "landed_at"
    )
    return start_foreach_batch(
        heartbeats, process_batch, zone.progress_folder(alerts_table.name), every
    )


def _build_active_periods(devices: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge new spans with each device's history, kept as one period so duplicates are no-ops."""
    history = devices.toDF("device_id", "started_at", "ended_at")
    return with_next_start(
        merge_spans(history.unionByName(spans), _DEVICE_KEY, OUTAGE_THRESHOLD),
        _DEVICE_KEY,
    )


def _validate_late_heartbeats(
    heartbeats: DataFrame, devices: DataFrame, alerts: DataFrame, stream_time: int
) -> None:
    """Raise if a late heartbeat precedes its device's first one or falls in a recorded silence."""
    landed_at = F.col("landed_at")
    stream_ts = to_timestamp_column(from_epoch_micros(stream_time))
    late_heartbeats = heartbeats.filter(landed_at < stream_ts)
    too_early = late_heartbeats.join(devices, _DEVICE_KEY).filter(
        landed_at < F.col("first_heard_at")
    )
    in_silence = (landed_at > F.col("last_heard_at")) & (
        landed_at < F.coalesce("resumed_at", stream_ts)
    )
    if (
        violation := too_early.first()
        or late_heartbeats.join(alerts, _DEVICE_KEY).filter(in_silence).first()
    ):
        raise OutOfOrderError(
            f"A row of {violation.device_id} came after rows that landed later"
        )


def _find_silences(periods: DataFrame, now: datetime) -> DataFrame:
    alert_at = shift_timestamp("ended_at", OUTAGE_THRESHOLD)
    silence_end = F.coalesce("resumed_at", to_timestamp_column(now))
    return periods.filter(alert_at < silence_end).select(
        "device_id",
        F.col("ended_at").alias("last_heard_at"),
        alert_at.alias("alert_at"),
        "resumed_at",
        utc_date(silence_end).alias(DATE_COLUMN),
    )


def _replace_open_alerts(
    alerts_table: Table, silences: DataFrame, **metadata: int
) -> None:
    if not alerts_table.exists():
        alerts_table.replace(silences, **metadata)
        return
    open_alerts_date = from_epoch_micros(alerts_table.notes()["now"]).date()
    closed_alerts = alerts_table.read_from(open_alerts_date).filter(
        F.col("resumed_at").isNotNull()
    )
    alerts_table.replace_from(
        closed_alerts.unionByName(silences), open_alerts_date, **metadata
    )
