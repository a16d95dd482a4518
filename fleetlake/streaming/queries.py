"""Run the streaming jobs over an extract until it is fully processed, and return their output."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import DATE_COLUMN
from fleetlake.sources.extract import AS_OF, read_table, read_table_stream
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import Zone
from fleetlake.streaming import (
    bursts,
    devices,
    escalation,
    sessions,
    silence,
    staging,
    windows,
)
from fleetlake.streaming.order import replay

StreamingJob = Callable[[DataFrame, Zone, timedelta | None], StreamingQuery]


def stream_staging_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the clean events, maintained by upserts instead of a full rebuild."""
    job = partial(staging.start_staging_upsert, as_of=as_of)
    return staging.live_events(
        _replay_raw_events(job, Lake.scratch(spark).staging, data_dir)
    ).read()


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event and error counts per facility."""
    zone = _replay_raw_events(
        windows.start_hourly_counts, Lake.scratch(spark).curated, data_dir
    )
    return windows.hourly_counts(zone).read().drop(DATE_COLUMN)


def stream_sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate per firmware version over one-hour windows sliding by 15 minutes."""
    zone = _replay_raw_events(
        windows.start_sliding_error_rates, Lake.scratch(spark).curated, data_dir
    )
    return windows.sliding_error_rates(zone).read().drop(DATE_COLUMN)


def stream_reject_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received and rejected record counts per five-minute window, with an alarm flag."""
    zone = _run_on_stream_records(windows.start_reject_alarm, spark, data_dir)
    return windows.reject_windows(zone).read().drop(DATE_COLUMN)


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert, open or closed, for each time a device is silent for over 30 minutes."""
    zone = _replay_raw_events(
        silence.start_silence_alerts, Lake.scratch(spark).curated, data_dir
    )
    return silence.silence_alerts(zone).read().drop(DATE_COLUMN)


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each hour in which a device's error count far exceeds its baseline."""
    zone = _replay_raw_events(
        bursts.start_burst_alerts, Lake.scratch(spark).curated, data_dir
    )
    return bursts.burst_alerts(zone).read().drop(DATE_COLUMN)


def stream_error_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per device, error code and session."""
    zone = _replay_raw_events(
        sessions.start_error_sessions, Lake.scratch(spark).curated, data_dir
    )
    return sessions.error_sessions(zone).read().drop(DATE_COLUMN)


def stream_warning_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warning paired with the errors that followed it within ten minutes."""
    zone = _replay_raw_events(
        escalation.start_escalations, Lake.scratch(spark).curated, data_dir
    )
    return escalation.escalations(zone).read().drop("read_no")


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's attributes, latest event and latest error."""
    zone = _run_on_stream_records(devices.start_device_state, spark, data_dir)
    return (
        devices.device_state(zone)
        .read()
        .drop("last_sequence_no", "last_error_sequence_no")
    )


def _replay_raw_events(job: StreamingJob, zone: Zone, data_dir: str) -> Zone:
    """Run a job over the raw events as several micro-batches in ``landed_at`` order."""
    replay(
        read_table(zone.spark, data_dir, "raw_events"),
        lambda raw, every: job(raw, zone, every),
    )
    return zone


def _run_on_stream_records(
    job: StreamingJob, spark: SparkSession, data_dir: str
) -> Zone:
    """Run an order-independent job over the stream records."""
    zone = Lake.scratch(spark).curated
    job(
        read_table_stream(spark, data_dir, "stream_records"), zone, None
    ).awaitTermination()
    return zone
