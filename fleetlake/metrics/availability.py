"""Device outages and daily availability."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import (
    DAY,
    SECOND,
    to_timestamp_column,
    to_micros,
    micros_between,
    past_date_range,
    shift_timestamp,
    start_of_date,
    utc_date,
    whole_units_between,
)
from fleetlake.operators.episodes import episodes, with_next_start

# A device is considered down once it has sent no events for this long.
OUTAGE_THRESHOLD = timedelta(minutes=30)


def find_outages(
    events: DataFrame, as_of: datetime, threshold: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Return every gap longer than ``threshold`` after an event; ``resumed_at`` is null if ongoing."""
    past_events = events.filter(F.col("event_ts") <= to_timestamp_column(as_of))
    gap_end = F.coalesce("resumed_at", to_timestamp_column(as_of))
    return (
        _active_periods(past_events, threshold)
        .filter(micros_between("ended_at", gap_end) > to_micros(threshold))
        .select(
            "device_id",
            F.col("ended_at").alias("silent_since"),
            "resumed_at",
            whole_units_between("ended_at", gap_end).alias("silent_seconds"),
        )
    )


def daily_availability(
    events: DataFrame,
    as_of: datetime,
    days: int = 7,
    threshold: timedelta = OUTAGE_THRESHOLD,
) -> DataFrame:
    """Compute each device's daily uptime over the last ``days`` days, starting at its first event.

    A device is up for ``threshold`` after each event. Each active period is exploded into the dates
    up to the start of the next one, so dates without events also get a row.
    """
    first_day, last_day = map(F.lit, past_date_range(as_of, days))
    from_day = F.greatest(utc_date("started_at"), first_day)
    to_day = F.least(utc_date("resumed_at"), last_day)
    day_start = start_of_date(F.col("report_date"))
    overlap_micros = micros_between(
        F.greatest("started_at", day_start),
        F.least(
            shift_timestamp("ended_at", threshold), shift_timestamp(day_start, DAY)
        ),
    )
    up_micros = F.sum(F.greatest(overlap_micros, F.lit(0)))
    return (
        _active_periods(events, threshold)
        .filter(from_day <= to_day)
        .withColumn("report_date", F.explode(F.sequence(from_day, to_day)))
        .groupBy("device_id", "report_date")
        .agg(
            (up_micros / to_micros(SECOND)).alias("up_seconds"),
            (up_micros / to_micros(DAY)).alias("availability"),
        )
    )


def _active_periods(events: DataFrame, max_gap: timedelta) -> DataFrame:
    return with_next_start(
        episodes(events, ["device_id"], "event_ts", max_gap), ["device_id"]
    )
