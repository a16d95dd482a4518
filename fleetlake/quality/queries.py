"""Data quality and operational reports that run against an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake.ingest.wire import decode_records
from fleetlake.quality import operations, profiles
from fleetlake.quality.rules import build_rule_report, build_standard_rules
from fleetlake.session import repartition_small_scan
from fleetlake.sources.extract import AS_OF, read_runs, read_table
from fleetlake.sources.lake import Lake


def audit_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the raw rows that pass cleaning and the rows rejected for each reason."""
    return profiles.count_cleaning_outcomes(
        read_table(spark, data_dir, "raw_events"), as_of
    )


def dq_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the stream by type and arrival hour."""
    records = repartition_small_scan(read_table(spark, data_dir, "stream_records"))
    return profiles.profile_stream(decode_records(records))


def dq_rule_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate the standard rules on raw events and write failure counts per date partition."""
    report = build_rule_report(
        read_table(spark, data_dir, "raw_events"), build_standard_rules(as_of)
    )
    return Lake.scratch(spark).curated.dq_rule_report.replace(report)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events with conflicting duplicates that deduplication has to resolve."""
    return profiles.find_conflicting_duplicates(
        read_table(spark, data_dir, "raw_events")
    )


def arrival_lag_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-to-landing lag per device, which reveals clock skew and slow connections."""
    return profiles.compute_arrival_lags(read_table(spark, data_dir, "raw_events"))


def dim_devices_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each device's version history in the prior device dimension."""
    return profiles.check_dimension_integrity(
        read_table(spark, data_dir, "prior_dim_devices")
    )


def reject_rate_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed and rejected record counts and an alarm flag per five-minute window."""
    return operations.reject_rates(read_table(spark, data_dir, "monitor_points"))


def ingest_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer invocations and errors per shard and five-minute window."""
    return operations.consumer_health(read_table(spark, data_dir, "monitor_points"))


def dead_letter_depth(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the current dead-letter queue depth."""
    return operations.get_current_queue_depth(
        read_table(spark, data_dir, "monitor_points"), as_of
    )


def dead_letter_depth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter queue depth per minute."""
    return operations.compute_queue_depths(
        read_table(spark, data_dir, "monitor_points")
    )


def latest_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly job's latest run and the time of its last success."""
    return operations.get_latest_run(read_runs(spark, data_dir))


def etl_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily run statistics for the hourly job."""
    return operations.summarize_daily_runs(read_runs(spark, data_dir))


def etl_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly job's successful and failed runs per five-minute window."""
    return operations.count_run_outcomes(read_runs(spark, data_dir))
