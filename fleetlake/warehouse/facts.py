"""The event and error fact tables.

No join hints are used. Spark broadcasts the device dimension while its measured size allows, and
otherwise falls back to a shuffle join, splitting partitions skewed by high-volume devices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import is_error, sum_columns
from fleetlake.functions.times import DATE_COLUMN, epoch_micros, utc_date
from fleetlake.operators.joins import flatten_periods
from fleetlake.sources.workspace import Workspace
from fleetlake.warehouse.dimensions import TRACKED_COLUMNS

# Number of time buckets for the range join, each with about the same number of device changes.
NUM_TIME_BUCKETS = 16


def event_facts(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Join clean events to the current version of their device, regardless of event time."""
    return _join_device_keys(events, devices, "event_type", "severity", "metrics_json")


def error_facts(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the errors among ``event_facts``, with their code and message."""
    return _join_device_keys(
        events.filter(is_error()), devices, "error_code", "message"
    )


def build_point_in_time_facts(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Join clean events to the device version that was valid at event time, if any.

    Where versions overlap, the latest ``valid_from`` takes precedence, then the highest surrogate
    key. Versions are first flattened into non-overlapping periods, and each event is compared only
    with the periods of its device that overlap its time bucket.
    """
    events = events.select("event_id", "device_id", "event_ts", "event_type")
    versions = devices.select(
        "device_id", "valid_from", "device_sk", *TRACKED_COLUMNS, "valid_to"
    )
    changes, metrics = Workspace(events.sparkSession).store_measured(
        flatten_periods(versions, ["device_id"], "valid_from", "valid_to"),
        cuts=F.percentile_approx(
            epoch_micros("changed_at"),
            [n / NUM_TIME_BUCKETS for n in range(1, NUM_TIME_BUCKETS)],
        ),
    )
    boundaries = set(metrics["cuts"] or [])

    def bucket_index(time_column: str) -> Column:
        return sum(
            (
                (epoch_micros(time_column) >= boundary).cast("int")
                for boundary in boundaries
            ),
            F.lit(0),
        )

    period_ends = changes.select(
        "device_id",
        (F.col("change_no") - 1).alias("change_no"),
        F.col("changed_at").alias("until"),
    )
    overlapping_buckets = F.sequence(
        bucket_index("changed_at"),
        F.coalesce(bucket_index("until"), F.lit(len(boundaries))),
    )
    periods = (
        changes.filter(F.col("winner").isNotNull())
        .join(period_ends, ["device_id", "change_no"], "left")
        .select(
            F.col("device_id").alias("of"),
            "changed_at",
            "until",
            "winner",
            F.explode(overlapping_buckets),
        )
        .withColumnRenamed("col", "era")
    )
    event_ts = F.col("event_ts")
    period_end = F.col("until")
    in_period = (F.col("changed_at") <= event_ts) & (
        period_end.isNull() | (event_ts < period_end)
    )
    keys_match = (F.col("device_id") == F.col("of")) & (
        bucket_index("event_ts") == F.col("era")
    )
    version_columns = [f"winner.{name}" for name in ("device_sk", *TRACKED_COLUMNS)]
    return events.join(periods, keys_match & in_period, "left").select(
        *events.columns, *version_columns
    )


def compute_daily_facility_totals(
    events: DataFrame, errors: DataFrame, devices: DataFrame
) -> DataFrame:
    """Count events, errors and devices per date and current facility from the two fact tables."""

    def with_counts(facts: DataFrame, event_count: int, error_count: int) -> DataFrame:
        counts = {"event_count": F.lit(event_count), "error_count": F.lit(error_count)}
        return facts.select(DATE_COLUMN, "device_sk").withColumns(counts)

    totals = sum_columns("event_count", "error_count")
    return (
        with_counts(events, 1, 0)
        .unionByName(with_counts(errors, 0, 1))
        .groupBy(DATE_COLUMN, "device_sk")
        .agg(*totals)
        .join(devices, "device_sk")
        .groupBy(DATE_COLUMN, "facility_id")
        .agg(*totals, F.count_distinct("device_id").alias("device_count"))
    )


def _join_device_keys(
    events: DataFrame, devices: DataFrame, *extra_columns: str
) -> DataFrame:
    current_versions = devices.filter("is_current").select("device_id", "device_sk")
    return events.join(current_versions, "device_id").select(
        "event_id",
        "device_sk",
        "event_ts",
        *extra_columns,
        utc_date("event_ts").alias(DATE_COLUMN),
    )
