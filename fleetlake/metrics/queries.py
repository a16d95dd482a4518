"""Dashboard and analytics queries computed directly from the raw events of an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.times import DAY, WEEK, start_of_utc_day
from fleetlake.metrics import (
    availability,
    bursts,
    cofailure,
    error_codes,
    facilities,
    firmware,
    gauges,
    incidents,
    sketches,
)
from fleetlake.metrics.fleet import RawFleet
from fleetlake.sources.extract import AS_OF, read_table
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import Table
from fleetlake.sources.workspace import Workspace
from fleetlake.warehouse.dimensions import TRACKED_COLUMNS
from fleetlake.warehouse.staging import (
    clean_events,
    read_clean_errors,
    read_clean_events,
)


def error_burst_trailing_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 3
) -> DataFrame:
    """Detect error bursts in the last ``days`` days against a trailing one-week baseline."""
    detection_start = start_of_utc_day(as_of) - days * DAY
    errors = read_clean_errors(
        spark, data_dir, as_of, "device_id", since=detection_start - WEEK
    )
    return bursts.detect_trailing_window_bursts(
        bursts.count_hourly_errors(errors), detection_start
    )


def clipped_burst_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect the past week's bursts with sigma clipping, so large bursts do not mask small ones."""
    errors = read_clean_errors(spark, data_dir, as_of, "device_id", since=as_of - WEEK)
    return bursts.detect_sigma_clipped_bursts(bursts.count_hourly_errors(errors))


def device_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return past and ongoing outages, i.e. periods in which a device sent no events."""
    return availability.find_outages(
        read_clean_events(spark, data_dir, as_of, "device_id"), as_of
    )


def device_availability(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each device's uptime fraction for each of the last seven days."""
    events = read_clean_events(spark, data_dir, as_of, "device_id")
    return availability.daily_availability(events, as_of)


def error_incidents(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sessionize each device's errors into incidents and find when the device recovered."""
    raw_events = read_table(spark, data_dir, "raw_events")
    events = clean_events(raw_events, as_of, "device_id", "event_type")
    return incidents.find_incidents(
        clean_events(
            raw_events,
            as_of,
            "device_id",
            "severity",
            "error_code",
            event_types=["error"],
        ),
        events.filter(events.event_type.isin(*incidents.NORMAL_EVENT_TYPES)),
    )


def facility_error_storms(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find five-minute windows in which at least three devices in one facility failed."""
    errors = read_clean_errors(
        spark, data_dir, as_of, "device_id", "facility_id", "error_code"
    )
    return incidents.find_facility_storms(errors)


def facility_error_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Roll up the past week's event, error and device counts by facility, region and fleet."""
    columns = ("device_id", "event_type", "severity", *TRACKED_COLUMNS)
    events = read_clean_events(spark, data_dir, as_of, *columns, since=as_of - WEEK)
    return facilities.error_rollup(events, as_of)


def cofailure_device_groups(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find connected components of devices that repeatedly fail in the same minute."""
    errors = read_clean_errors(spark, data_dir, as_of, "device_id", "facility_id")
    return cofailure.find_cofailure_groups(errors)


def error_code_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each error code's last 24 hours with the preceding week."""
    start = as_of - DAY - WEEK
    errors = read_clean_errors(
        spark, data_dir, as_of, "device_id", "error_code", since=start
    )
    return error_codes.code_trend(errors, as_of)


def error_code_transitions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute transitions between error codes on the same device within five minutes."""
    errors = read_clean_errors(spark, data_dir, as_of, "device_id", "error_code")
    return error_codes.code_transitions(errors)


def top_codes_by_firmware(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the past week's top three error codes for each firmware version."""
    columns = ("firmware_version", "error_code")
    errors = read_clean_errors(spark, data_dir, as_of, *columns, since=as_of - WEEK)
    return error_codes.top_codes_by_firmware(errors)


def error_message_patterns(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count error messages by their text after masking numbers."""
    errors = read_clean_errors(
        spark, data_dir, as_of, "device_id", "error_code", "message"
    )
    return error_codes.message_patterns(errors)


def firmware_errors_at_event_time(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the past week's error rate by the firmware version reported on each event."""
    columns = ("device_id", "event_type", "firmware_version")
    events = read_clean_events(spark, data_dir, as_of, *columns, since=as_of - WEEK)
    return firmware.error_rates_by_reported_version(events)


def firmware_rollout_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count devices per firmware version at the end of each of the last seven days."""
    events = read_clean_events(spark, data_dir, as_of, "device_id", "firmware_version")
    return firmware.daily_rollout(events, as_of)


def firmware_change_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare error rates in the 24 hours before and after each kind of firmware change."""
    events = read_clean_events(
        spark, data_dir, as_of, "device_id", "event_type", "firmware_version"
    )
    return firmware.change_impact(Workspace(spark).store(events))


def metric_hourly_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute hourly statistics per device and gauge."""
    return gauges.hourly_stats(
        read_clean_events(spark, data_dir, as_of, "device_id", "metrics_json")
    )


def metrics_before_error(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Enrich each error with its device's latest preceding CPU and memory readings."""
    return gauges.readings_before_errors(
        read_clean_errors(spark, data_dir, as_of, "device_id", "error_code"),
        read_clean_events(spark, data_dir, as_of, "device_id", "metrics_json"),
    )


def memory_leak_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each device's memory usage trend over the past week."""
    events = read_clean_events(
        spark, data_dir, as_of, "device_id", "metrics_json", since=as_of - WEEK
    )
    return gauges.gauge_trend(events, as_of, "mem_pct")


def approx_active_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate daily and weekly active devices per region from stored daily HLL sketches."""
    events = read_clean_events(spark, data_dir, as_of, "device_id", "facility_id")
    sketch_table = Table(Lake.scratch(spark).curated, "device_sketches")
    return sketches.estimate_active_devices(
        sketch_table.replace(sketches.device_sketches(events))
    )


def approx_metric_percentiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate daily percentiles of each gauge by device type."""
    events = read_clean_events(spark, data_dir, as_of, "device_type", "metrics_json")
    return sketches.gauge_percentiles(events)


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the lag between event time and landing time."""
    return sketches.arrival_lag_percentiles(read_table(spark, data_dir, "raw_events"))


def approx_frequent_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate which messages account for at least 0.1% of all messages."""
    return sketches.frequent_messages(
        read_clean_events(spark, data_dir, as_of, "message")
    )


def _load_fleet(spark: SparkSession, data_dir: str, as_of: datetime) -> RawFleet:
    return RawFleet(read_table(spark, data_dir, "raw_events"), as_of)
