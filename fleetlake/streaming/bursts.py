"""Streaming error burst detection, comparing each device-hour only to that device's past hours."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.events import hour_bucket, is_error, sum_columns
from fleetlake.functions.stats import square
from fleetlake.functions.times import DATE_COLUMN, EPOCH, shift_timestamp, utc_date
from fleetlake.metrics.bursts import detect_expanding_window_bursts
from fleetlake.session import materialize_with_metrics
from fleetlake.sources.tables import Table, Zone
from fleetlake.streaming.arrivals import WATERMARK_DELAY, deduplicate_on_time_events
from fleetlake.streaming.runner import start_foreach_batch
from fleetlake.streaming.sinks import is_batch_committed


def burst_alerts(zone: Zone) -> Table:
    schema_ddl = (
        "device_id string, hour_bucket timestamp, "
        "error_count bigint, mean_errors double, std_errors double"
    )
    return Table.daily(zone, "live_burst_alerts", schema_ddl)


def error_baselines(zone: Zone) -> Table:
    """Return the state table: per device, one row per open hour and a rollup of earlier hours."""
    schema_ddl = (
        "device_id string, hour_bucket timestamp, "
        "hours bigint, error_count bigint, squares decimal(38,0)"
    )
    return Table.declared(zone, "live_error_baselines", schema_ddl)


def start_burst_alerts(
    raw: DataFrame, zone: Zone, every: timedelta | None = None
) -> StreamingQuery:
    """Start the burst alert query. A late error changes later baselines and may retract an alert.

    Only dates that can still receive late errors are re-evaluated, so neither the work per
    micro-batch nor the stored baselines grow with the age of the stream.
    """
    alerts_table = burst_alerts(zone)
    baselines_table = error_baselines(zone)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_counts_df, metrics = materialize_with_metrics(
            batch_df.groupBy("device_id", hour_bucket("timestamp")).count(),
            day=F.max(utc_date(shift_timestamp("hour_bucket", -WATERMARK_DELAY))),
        )
        if metrics["day"] is None:
            return
        if not is_batch_committed(baselines_table, batch_id):
            open_from = baselines_table.notes().get(
                "next_open_from", EPOCH.date().isoformat()
            )
            baselines_table.replace(
                _update_hourly_state(
                    baselines_table.read(), new_counts_df, date.fromisoformat(open_from)
                ),
                read_no=batch_id,
                open_from=open_from,
                next_open_from=max(open_from, metrics["day"].isoformat()),
            )
        bursts_df = detect_expanding_window_bursts(baselines_table.read())
        alerts_df = bursts_df.withColumn(DATE_COLUMN, utc_date("hour_bucket"))
        alerts_table.replace_from(
            alerts_df, date.fromisoformat(baselines_table.notes()["open_from"])
        )

    errors_df = deduplicate_on_time_events(raw.filter(is_error()), "device_id")
    return start_foreach_batch(
        errors_df, process_batch, zone.progress_folder(alerts_table.name), every
    )


def _update_hourly_state(
    state_df: DataFrame, new_counts_df: DataFrame, open_from: date
) -> DataFrame:
    """Merge in the new hourly error counts and roll up each device's hours before ``open_from``."""
    is_rollup = F.col("hour_bucket").isNull()
    hourly_df = (
        state_df.filter(~is_rollup)
        .select("device_id", "hour_bucket", "error_count")
        .union(new_counts_df)
        .groupBy("device_id", "hour_bucket")
        .agg(*sum_columns("error_count"))
        .withColumns({"hours": F.lit(1), "squares": square("error_count")})
    )
    open_hour = F.when(utc_date("hour_bucket") >= open_from, F.col("hour_bucket"))
    return (
        state_df.filter(is_rollup)
        .unionByName(hourly_df)
        .groupBy("device_id", open_hour.alias("hour_bucket"))
        .agg(*sum_columns("hours", "error_count", "squares"))
    )
