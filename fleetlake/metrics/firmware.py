"""Firmware metrics: rollout progress and the impact of releases on error rates."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.events import error_rate, event_count_aggs, is_error
from fleetlake.functions.times import (
    DAY,
    HOUR,
    floor_time,
    past_date_range,
    shift_timestamp,
    utc_date,
)
from fleetlake.operators.joins import join_aggregate
from fleetlake.operators.picks import max_row_per_key
from fleetlake.operators.running import (
    last_preceding,
    sum_preceding,
    with_running_aggregates,
)
from fleetlake.operators.shares import with_group_totals
from fleetlake.session import materialize_with_metrics
from fleetlake.sources.workspace import Workspace

_DEVICE_HOUR_KEYS = ["device_id", "hour"]


def error_rates_by_reported_version(events: DataFrame) -> DataFrame:
    """Compute each reported version's error rate and its risk relative to all other versions."""
    version_counts, fleet_totals = materialize_with_metrics(
        events.groupBy("firmware_version").agg(
            F.count_distinct("device_id").alias("device_count"), *event_count_aggs()
        ),
        events=F.sum("total_events"),
        errors=F.sum("error_count"),
    )
    other_versions_rate = F.try_divide(
        (fleet_totals["errors"] or 0) - F.col("error_count"),
        (fleet_totals["events"] or 0) - F.col("total_events"),
    )
    return version_counts.withColumns(
        {
            "error_rate": error_rate(),
            "relative_risk": F.try_divide(error_rate(), other_versions_rate),
        }
    )


def daily_rollout(events: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Count the devices on each version at the end of each of the last ``days`` days.

    A device's version is forward-filled from its latest event, however old that event is.
    """
    first_day, last_day = map(F.lit, past_date_range(as_of, days))
    day = F.greatest(utc_date("event_ts"), first_day).alias("day")
    version_reports = events.select(
        "device_id", day, "event_ts", "event_id", "firmware_version"
    )
    latest_per_day = max_row_per_key(
        version_reports.filter(F.col("day") <= last_day), ["device_id", "day"]
    )
    next_day = F.lead("day").over(Window.partitionBy("device_id").orderBy("day"))
    counts = (
        latest_per_day.withColumn(
            "held_until", F.coalesce(F.date_sub(next_day, 1), last_day)
        )
        .withColumn("report_date", F.explode(F.sequence("day", "held_until")))
        .groupBy("report_date", "firmware_version")
        .agg(F.count("*").alias("device_count"))
    )
    return with_group_totals(counts, "device_count", fleet=["report_date"]).select(
        *counts.columns, (F.col("device_count") / F.col("fleet")).alias("fleet_share")
    )


def change_impact(events: DataFrame, window: timedelta = DAY) -> DataFrame:
    """Compare error rates in the ``window`` before and after a change, per upgrade or rollback path.

    Joining events to changes would be quadratic for a device that changes version often. Instead,
    each change probes its device's running counts at the three window boundaries, and a window's
    count is the difference between two probes. The running counts use hourly totals, falling back
    to individual events only in hours that contain a probe.
    """
    workspace = Workspace(events.sparkSession)
    hour = floor_time("event_ts", HOUR).alias("hour")
    detail_cols = ("event_ts", "event_id", "firmware_version", "event_type")
    events = events.select("device_id", hour, *detail_cols)
    hourly_counts = workspace.store(
        events.groupBy(*_DEVICE_HOUR_KEYS, "firmware_version").agg(*event_count_aggs())
    )
    boundaries = F.array(
        *(shift_timestamp("event_ts", step * window) for step in (-1, 0, 1))
    )
    # Allows a device's rows to be split into slices even if its clock is stuck on one timestamp.
    tie_break = F.xxhash64("event_id").alias("tie_break")
    change_cols = ("device_id", "from_version", "to_version", tie_break)
    changes = _find_version_changes(events, hourly_counts, workspace)
    probes = workspace.store(
        changes.select(*change_cols, F.posexplode(boundaries).alias("edge", "at"))
    )
    probed_hours = probes.select(
        "device_id", floor_time("at", HOUR).alias("hour")
    ).distinct()
    hourly_increments = hourly_counts.join(
        probed_hours, _DEVICE_HOUR_KEYS, "left_anti"
    ).select(
        "device_id",
        F.col("hour").alias("at"),
        F.col("total_events").alias("event"),
        F.col("error_count").alias("error"),
        F.lit(0).alias("tie_break"),
    )
    event_increments = join_aggregate(
        events, probed_hours, _DEVICE_HOUR_KEYS, "left_semi"
    ).select("device_id", "event_ts", F.lit(1), is_error().cast("int"), tie_break)
    increments = hourly_increments.union(event_increments)
    # A probe has a null ``event``, so it sorts before events with the same timestamp.
    running_counts = with_running_aggregates(
        increments.unionByName(probes, allowMissingColumns=True),
        ["device_id"],
        ["at", "event", "tie_break"],
        events=sum_preceding(F.col("event")),
        errors=sum_preceding(F.col("error")),
    )

    def sum_at_boundary(count_col: str, boundary: int) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("edge") == boundary, F.col(count_col))), F.lit(0)
        )

    window_counts = [
        (
            sum_at_boundary(count_col, start + 1) - sum_at_boundary(count_col, start)
        ).alias(f"{count_col}_{side}")
        for start, side in enumerate(("before", "after"))
        for count_col in ("events", "errors")
    ]
    return (
        running_counts.filter(F.col("edge").isNotNull())
        .groupBy("from_version", "to_version")
        .agg(F.count_if(F.col("edge") == 0).alias("changes"), *window_counts)
        .withColumn("rate_before", F.try_divide("errors_before", "events_before"))
        .withColumn("rate_after", F.try_divide("errors_after", "events_after"))
    )


def _find_version_changes(
    events: DataFrame, hourly_counts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return events whose version (``to_version``) differs from the previous one (``from_version``).

    Hours with the same single version as the hours on either side are skipped.
    """
    version = F.col("firmware_version")
    version_ranges = hourly_counts.groupBy(*_DEVICE_HOUR_KEYS).agg(
        F.min(version).alias("low"), F.max(version).alias("high")
    )
    adjacent_window = Window.partitionBy("device_id").orderBy("hour").rowsBetween(-1, 1)
    version_varies = F.min("low").over(adjacent_window) != F.max("high").over(
        adjacent_window
    )
    candidate_hours = workspace.store(
        version_ranges.withColumn("varies", version_varies).filter("varies")
    )
    with_previous = with_running_aggregates(
        events.join(candidate_hours, _DEVICE_HOUR_KEYS, "left_semi"),
        ["device_id"],
        ["event_ts", "event_id"],
        from_version=last_preceding(version),
    )
    return with_previous.filter(version != F.col("from_version")).withColumn(
        "to_version", version
    )
