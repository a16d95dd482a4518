"""Merge events into the device dimension table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import DAY, as_utc, whole_units_between
from fleetlake.operators.picks import max_row_per_key
from fleetlake.schemas import DIM_DEVICES
from fleetlake.session import materialize
from fleetlake.sources.frames import create_empty_df
from fleetlake.sources.tables import Table
from fleetlake.sources.versions import Version
from fleetlake.warehouse.dimensions import (
    TRACKED_COLUMNS,
    get_latest_device_states,
    merge_devices,
)


def bootstrap_devices(table: Table) -> None:
    """Create an empty dimension table with the declared schema if it does not exist."""
    if not table.exists():
        table.replace(create_empty_df(table.zone.spark, DIM_DEVICES))


def stage_devices(
    table: Table, events: DataFrame, run_at: datetime, *, keep_absent: bool = True
) -> Version:
    """Stage a new version of the dimension with ``events`` merged in, without publishing it."""
    bootstrap_devices(table)
    merged_df = merge_devices(
        table.read(), get_latest_device_states(events), run_at, keep_absent=keep_absent
    )
    return table.stage(merged_df, merged_at=as_utc(run_at).isoformat())


def update_devices(
    table: Table, events: DataFrame, run_at: datetime, *, keep_absent: bool = True
) -> DataFrame:
    """Merge clean ``events`` into the dimension and publish the result once it is fully written."""
    table.publish(stage_devices(table, events, run_at, keep_absent=keep_absent))
    return table.read()


def replay_daily_merges(
    table: Table, events: DataFrame, end_time: datetime, days: int
) -> DataFrame:
    """Backfill ``days`` daily merges ending at ``end_time``, each covering the preceding 24 hours.

    Each merge is committed with its run time, so an interrupted replay resumes at the first
    missing run. The events are scanned once to get the latest event per device and day.
    """
    start_time = as_utc(end_time) - days * DAY
    merged_at = table.notes().get("merged_at")
    completed_days = (
        max((datetime.fromisoformat(merged_at) - start_time) // DAY, 0)
        if merged_at
        else 0
    )
    if completed_days >= days:
        return table.read()

    day_no = whole_units_between(start_time, "event_ts", DAY).alias("day_no")
    pending_df = events.select(
        "device_id", day_no, "event_ts", "event_id", *TRACKED_COLUMNS
    ).filter(F.col("day_no").between(completed_days, days - 1))
    daily_latest_df = materialize(max_row_per_key(pending_df, ["device_id", "day_no"]))
    for day in range(completed_days, days):
        update_devices(
            table,
            daily_latest_df.filter(F.col("day_no") == day),
            start_time + (day + 1) * DAY,
        )
    return table.read()
