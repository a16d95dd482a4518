"""Health metrics for the stream consumer and the hourly job."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import (
    MINUTE,
    SECOND,
    floor_time,
    to_timestamp_column,
    to_micros,
    micros_between,
    utc_date,
    utc_hour,
)

MONITOR_WINDOW = timedelta(minutes=5)

# The alarm fires when a window has more rejected records than this.
MAX_REJECTS = 50

# The dead-letter queue is treated as empty if there is no depth metric within this lookback.
DEPTH_LOOKBACK = timedelta(minutes=15)


def reject_alarm() -> Column:
    return F.col("rejected") > MAX_REJECTS


def reject_rates(points: DataFrame) -> DataFrame:
    """Sum processed and rejected records per window across all shards, and add an alarm flag."""
    totals = _sum_metrics_by_window(
        points, processed="records_processed", rejected="records_rejected"
    )
    return totals.withColumn("alarm", reject_alarm())


def consumer_health(points: DataFrame) -> DataFrame:
    """Return consumer invocations, errors and error rate per shard and window."""
    totals = _sum_metrics_by_window(
        points, "source_id", invocations="invocations", errors="errors"
    )
    return totals.withColumn("error_share", F.try_divide("errors", "invocations"))


def compute_queue_depths(points: DataFrame) -> DataFrame:
    """Return the maximum dead-letter queue depth for each minute that has a measurement."""
    return (
        _filter_metrics(points, "dlq_depth")
        .groupBy(floor_time("point_ts", MINUTE).alias("minute_start"))
        .agg(F.max("metric_value").alias("depth"))
    )


def get_current_queue_depth(points: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the latest per-minute depth in the lookback before ``as_of``, or 0."""
    ts = F.col("point_ts")
    recent_df = points.filter(
        (ts >= to_timestamp_column(as_of - DEPTH_LOOKBACK))
        & (ts < to_timestamp_column(as_of))
    )
    return compute_queue_depths(recent_df).agg(
        F.max("minute_start").alias("minute_start"),
        F.coalesce(F.max_by("depth", "minute_start"), F.lit(0)).alias("depth"),
    )


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the latest audit row, if any, with the end time of the last successful run."""
    last_success_at = runs.filter(_is_success()).agg(F.max("ended_at")).scalar()
    latest_run = runs.orderBy(F.desc("started_at"), F.desc("run_id")).limit(1)
    return latest_run.withColumn("last_success_at", last_success_at)


def summarize_daily_runs(runs: DataFrame) -> DataFrame:
    """Return daily run counts by outcome, missed hours and the mean duration of successful runs.

    An hour is missed if no successful run started in it.
    """
    success_hours = F.count_distinct(F.when(_is_success(), utc_hour("started_at")))
    duration_micros = F.when(_is_success(), micros_between("started_at", "ended_at"))
    return runs.groupBy(utc_date("started_at").alias("run_date")).agg(
        F.count("*").alias("runs"),
        *_outcome_counts(),
        (24 - success_hours).alias("missed_hours"),
        (F.avg(duration_micros) / to_micros(SECOND)).alias("mean_seconds"),
    )


def count_run_outcomes(runs: DataFrame) -> DataFrame:
    """Count successful and failed runs per window, bucketed by end time."""
    window_start = floor_time("ended_at", MONITOR_WINDOW).alias("window_start")
    return runs.groupBy(window_start).agg(*_outcome_counts())


def _is_success() -> Column:
    return F.col("status") == "success"


def _outcome_counts() -> list[Column]:
    is_failed = F.col("status") == "failed"
    return [
        F.count_if(_is_success()).alias("succeeded"),
        F.count_if(is_failed).alias("failed"),
    ]


def _filter_metrics(points: DataFrame, *metrics: str) -> DataFrame:
    return points.filter(
        F.col("metric_name").isin(*metrics) & F.col("metric_value").isNotNull()
    )


def _sum_metrics_by_window(
    points: DataFrame, *group_keys: str, **metrics: str
) -> DataFrame:
    """Sum each metric into its own column, for every window with data for at least one metric."""
    value = F.col("metric_value")
    sum_exprs = [
        F.sum(F.when(F.col("metric_name") == metric, value).otherwise(0)).alias(alias)
        for alias, metric in metrics.items()
    ]
    window_start = floor_time("point_ts", MONITOR_WINDOW).alias("window_start")
    return (
        _filter_metrics(points, *metrics.values())
        .groupBy(*group_keys, window_start)
        .agg(*sum_exprs)
    )
