"""Windowed streaming counts: events per facility, errors per firmware, and rejected records.

Each micro-batch rewrites only the date partitions of the windows it has rows for.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.events import error_rate, event_count_aggs, sum_columns
from fleetlake.functions.times import (
    DATE_COLUMN,
    HOUR,
    to_interval_string,
    is_on_dates,
    utc_date,
)
from fleetlake.ingest.wire import decode_records, is_valid
from fleetlake.quality.operations import MONITOR_WINDOW, reject_alarm
from fleetlake.session import materialize_with_metrics
from fleetlake.sources.tables import Table, Zone
from fleetlake.streaming.arrivals import deduplicate_on_time_events
from fleetlake.streaming.runner import start_foreach_batch
from fleetlake.streaming.sinks import is_batch_committed, upsert_by_date

RATE_WINDOW = HOUR
RATE_SLIDE = timedelta(minutes=15)


def hourly_counts(zone: Zone) -> Table:
    columns = "facility_id string, hour_bucket timestamp, event_count bigint, error_count bigint"
    return Table.daily(zone, "live_hourly_counts", columns)


def sliding_error_rates(zone: Zone) -> Table:
    columns = (
        "firmware_version string, window_start timestamp, "
        "total_events bigint, error_count bigint, error_rate double"
    )
    return Table.daily(zone, "live_error_rates", columns)


def reject_windows(zone: Zone) -> Table:
    columns = "window_start timestamp, received bigint, rejected bigint, alarm boolean"
    return Table.daily(zone, "live_reject_windows", columns)


def reject_alerts_table(zone: Zone) -> Table:
    columns = "window_start timestamp, received bigint, rejected bigint"
    return Table.daily(zone, "live_reject_alerts", columns)


def start_hourly_counts(
    raw: DataFrame, zone: Zone, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain hourly event and error counts per facility, updating them as late rows arrive."""

    def aggregate(events: DataFrame) -> DataFrame:
        counts = _aggregate_by_window(
            events, ["facility_id"], "timestamp", HOUR, HOUR, *event_count_aggs()
        )
        renames = {"window_start": "hour_bucket", "total_events": "event_count"}
        return counts.withColumnsRenamed(renames)

    events = deduplicate_on_time_events(raw, "facility_id", "event_type")
    return _start_incremental_counts(
        events, aggregate, hourly_counts(zone), ["event_count", "error_count"], every
    )


def start_sliding_error_rates(
    raw: DataFrame, zone: Zone, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the error rate per firmware version over one-hour windows sliding by 15 minutes."""
    key_columns = ["firmware_version"]
    table = sliding_error_rates(zone)

    def aggregate(events: DataFrame) -> DataFrame:
        return _aggregate_by_window(
            events,
            key_columns,
            "timestamp",
            RATE_WINDOW,
            RATE_SLIDE,
            *event_count_aggs(),
        )

    events = deduplicate_on_time_events(raw, *key_columns, "event_type")
    count_columns = ["total_events", "error_count"]
    return _start_incremental_counts(
        events, aggregate, table, count_columns, every, error_rate=error_rate()
    )


def start_reject_alarm(
    records: DataFrame, zone: Zone, every: timedelta | None = None
) -> StreamingQuery:
    """Count the invalid stream records per window, and write one alert for each window in alarm.

    There is no watermark, so late records are never dropped. State grows by 288 small rows a day.
    """
    aggregates = F.count("*").alias("received"), F.count_if(~is_valid()).alias(
        "rejected"
    )
    decoded = decode_records(records)
    counts = _aggregate_by_window(
        decoded, [], "arrived_at", MONITOR_WINDOW, MONITOR_WINDOW, *aggregates
    )
    windows_table = reject_windows(zone)
    alerts_table = reject_alerts_table(zone)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        flagged_df = batch_df.withColumn("alarm", reject_alarm())
        if dates := upsert_by_date(windows_table, flagged_df, ["window_start"]):
            alerts_table.replace_dates(
                windows_table.read().filter(is_on_dates(dates) & F.col("alarm")), dates
            )

    return start_foreach_batch(
        counts, process_batch, zone.progress_folder(windows_table.name), every
    )


def _aggregate_by_window(
    df: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    duration: timedelta,
    slide: timedelta,
    *aggregates: Column,
) -> DataFrame:
    totals = df.groupBy(
        *key_columns,
        F.window(time_column, to_interval_string(duration), to_interval_string(slide)),
    ).agg(*aggregates)
    start = F.col("window.start")
    return totals.withColumns(
        {"window_start": start, DATE_COLUMN: utc_date(start)}
    ).drop("window")


def _start_incremental_counts(
    events: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: Table,
    count_columns: Sequence[str],
    every: timedelta | None,
    **derived_columns: Column,
) -> StreamingQuery:
    """Add each micro-batch's ``count_columns`` to the stored totals exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts, metrics = materialize_with_metrics(
            aggregate(batch_df), dates=F.collect_set(DATE_COLUMN)
        )
        if not metrics["dates"] or is_batch_committed(table, batch_id):
            return
        stored_counts = (
            table.read()
            .filter(is_on_dates(metrics["dates"]))
            .select(batch_counts.columns)
        )
        totals = (
            stored_counts.union(batch_counts)
            .groupBy(batch_counts.drop(*count_columns).columns)
            .agg(*sum_columns(*count_columns))
        )
        table.replace_dates(
            totals.withColumns(derived_columns), metrics["dates"], read_no=batch_id
        )

    return start_foreach_batch(
        events, process_batch, table.zone.progress_folder(table.name), every
    )
