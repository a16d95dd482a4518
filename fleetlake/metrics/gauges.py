"""Gauge metrics from events: hourly statistics, trends, and readings that precede errors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import (
    explode_gauge_readings,
    hour_bucket,
    with_gauge_columns,
)
from fleetlake.functions.times import DAY, to_micros, micros_between, time_bucket_index
from fleetlake.operators.joins import asof_join, join_aggregate
from fleetlake.operators.narrowing import prefilter_by_keys
from fleetlake.sources.workspace import Workspace

# Readings older than this are too stale to associate with an error.
MAX_READING_AGE = timedelta(minutes=30)


def hourly_stats(events: DataFrame) -> DataFrame:
    """Compute the count, min, max and mean of the readings per device, hour and gauge."""
    return (
        explode_gauge_readings(events)
        .groupBy("device_id", hour_bucket(), "metric_name")
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
    )


def readings_before_errors(
    errors: DataFrame, events: DataFrame, max_age: timedelta = MAX_READING_AGE
) -> DataFrame:
    """Enrich each error with CPU and memory from its device's latest prior event that reported both."""
    errors = errors.select("event_id", "device_id", "event_ts", "error_code")
    errors = Workspace(errors.sparkSession).store(errors)
    # Only events in an error's time bucket or the previous one can match, so skip parsing the rest.
    bucket = time_bucket_index("event_ts", max_age)
    join_keys = ["device_id", "slot"]
    candidate_keys = errors.select(
        "device_id", F.explode(F.array(bucket - 1, bucket)).alias("slot")
    )
    prefiltered = prefilter_by_keys(
        events.withColumn("slot", bucket), candidate_keys, *join_keys
    )
    candidate_events = join_aggregate(
        prefiltered, candidate_keys.distinct(), join_keys, "left_semi"
    )
    readings = with_gauge_columns(candidate_events, "cpu_pct", "mem_pct").dropna(
        subset=["cpu_pct", "mem_pct"]
    )
    matched = asof_join(
        errors,
        readings.select("device_id", "event_ts", "event_id", "cpu_pct", "mem_pct"),
        ["device_id"],
        F.col("event_ts"),
        F.col("event_ts"),
        inclusive=False,
    )
    is_fresh = micros_between("match.event_ts", "event_ts") <= to_micros(max_age)
    reading = F.when(is_fresh, F.col("match"))
    return matched.withColumns(
        {
            "reading_ts": reading["event_ts"],
            "cpu_pct": reading["cpu_pct"],
            "mem_pct": reading["mem_pct"],
        }
    ).drop("match")


def gauge_trend(
    events: DataFrame, as_of: datetime, gauge: str = "mem_pct"
) -> DataFrame:
    """Fit a gauge's least-squares trend per device, returning its slope and its value at ``as_of``."""
    value = F.col(gauge)
    offset_days = micros_between(as_of, "event_ts") / to_micros(DAY)
    slope = F.when(
        F.min(value) < F.max(value), F.regr_slope(value, offset_days)
    ).otherwise(0.0)
    return (
        with_gauge_columns(events, gauge)
        .filter(value.isNotNull())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            slope.alias("slope_per_day"),
            (F.avg(value) - slope * F.avg(offset_days)).alias("fitted_now"),
            (F.min("event_ts") < F.max("event_ts")).alias("spans_time"),
        )
        .filter("spans_time")
        .drop("spans_time")
    )
