"""Train and apply the models on an extract. Model tables are written to a scratch lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.times import DAY, WEEK, start_of_utc_day
from fleetlake.models import jobs, volume
from fleetlake.models.critical_risk import DEFAULT_TRAINING_DAYS
from fleetlake.sources.extract import AS_OF
from fleetlake.sources.lake import Lake
from fleetlake.sources.workspace import Workspace
from fleetlake.warehouse.staging import read_clean_errors, read_clean_events


def critical_error_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    training_days: int = DEFAULT_TRAINING_DAYS,
) -> DataFrame:
    """Return each device's critical event risk and actual outcome for the last full day."""
    events = read_clean_events(
        spark, data_dir, as_of, "device_id", "event_type", "severity"
    )
    zone = Lake.scratch(spark).curated
    return jobs.forecast_critical_events(zone, events, as_of - DAY, training_days)


def error_rate_factors(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Model the past week's error rate by firmware, device type and region."""
    columns = ("event_type", "device_type", "facility_id", "firmware_version")
    events = read_clean_events(spark, data_dir, as_of, *columns, since=as_of - WEEK)
    return jobs.explain_error_rates(Lake.scratch(spark).curated, events, as_of)


def device_behavior_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster devices into peer groups by their mean gauge readings over the past week."""
    events = read_clean_events(
        spark, data_dir, as_of, "device_id", "metrics_json", since=as_of - WEEK
    )
    return jobs.group_peers(Lake.scratch(spark).curated, events, as_of)


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each facility's forecast and actual hourly event counts for the last full day."""
    forecast_start = start_of_utc_day(as_of) - DAY
    history_start = forecast_start - volume.HISTORY_DAYS * DAY
    events = read_clean_events(
        spark, data_dir, as_of, "facility_id", since=history_start
    )
    return volume.volume_forecast(events, forecast_start.date())


def error_code_imputation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict a code for errors that are missing one and for all errors in the last two days."""
    errors = read_clean_errors(
        spark, data_dir, as_of, "event_type", "error_code", "message"
    )
    return jobs.impute_error_codes(Lake.scratch(spark).curated, errors, as_of)


def metric_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score the gauge readings of each event in the last 24 hours against its device's baseline."""
    events = read_clean_events(spark, data_dir, as_of, "device_id", "metrics_json")
    events = Workspace(spark).store(events)
    return jobs.score_gauge_anomalies(Lake.scratch(spark).curated, events, as_of)


def log_template_mining(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Label each event with the log template mined from its message."""
    events = Workspace(spark).store(
        read_clean_events(spark, data_dir, as_of, "message")
    )
    return jobs.label_messages(Lake.scratch(spark).curated, events, as_of)
