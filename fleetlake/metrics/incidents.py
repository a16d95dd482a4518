"""Group related errors into per-device incidents and facility-wide error storms."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.events import is_critical
from fleetlake.functions.times import HOUR, floor_time, time_bucket_index
from fleetlake.operators.episodes import episodes
from fleetlake.operators.joins import join_aggregate
from fleetlake.sources.workspace import Workspace

# Maximum gap between a device's consecutive errors within one incident.
INCIDENT_GAP = timedelta(minutes=5)

# Event types that indicate a device is operating normally.
NORMAL_EVENT_TYPES = ("info", "metric")

STORM_WINDOW = timedelta(minutes=5)
STORM_MIN_DEVICES = 3


def find_incidents(
    errors: DataFrame, normal_events: DataFrame, max_gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Sessionize errors into incidents; ``recovered_at`` is the time of the device's next normal event."""
    with_measures = errors.withColumns(
        {
            "error_count": F.lit(1),
            "critical_count": is_critical().cast("int"),
            "first": F.struct("event_ts", "event_id", "error_code"),
        }
    )
    measures = {"error_count": F.sum, "critical_count": F.sum, "first": F.min}
    incidents = episodes(with_measures, ["device_id"], "event_ts", max_gap, measures)
    incidents = Workspace(errors.sparkSession).store(incidents)
    timeline = incidents.unionByName(
        _find_recovery_candidates(incidents, normal_events), allowMissingColumns=True
    )
    # Sort newest first, with incidents first on ties, so a normal event at ``ended_at`` is excluded.
    lookahead_window = (
        Window.partitionBy("device_id")
        .orderBy(F.coalesce("ended_at", "normal_at").desc(), "normal_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_recovery = timeline.withColumn(
        "recovered_at", F.min("normal_at").over(lookahead_window)
    )
    return with_recovery.filter(F.col("ended_at").isNotNull()).select(
        "device_id",
        "started_at",
        "ended_at",
        "error_count",
        "critical_count",
        F.col("first.error_code").alias("first_error_code"),
        "recovered_at",
    )


def _find_recovery_candidates(
    incidents: DataFrame, normal_events: DataFrame
) -> DataFrame:
    """Per device and hour, keep the first normal event and the first one after each incident."""
    incident_ends = incidents.groupBy(
        "device_id", time_bucket_index("ended_at", HOUR).alias("hour")
    ).agg(F.collect_list("ended_at").alias("ends"))
    bucketed_events = normal_events.select(
        "device_id", "event_ts", time_bucket_index("event_ts", HOUR).alias("hour")
    )
    prior_incident_count = F.size(F.filter("ends", lambda end: end < F.col("event_ts")))
    return (
        join_aggregate(bucketed_events, incident_ends, ["device_id", "hour"], "left")
        .groupBy("device_id", "hour", prior_incident_count)
        .agg(F.min("event_ts").alias("normal_at"))
        .select("device_id", "normal_at")
    )


def find_facility_storms(
    errors: DataFrame,
    window: timedelta = STORM_WINDOW,
    min_devices: int = STORM_MIN_DEVICES,
) -> DataFrame:
    """Find windows where several devices in a facility failed, with the code affecting the most devices."""
    group_keys = ["facility_id", "window_start"]
    counts = (
        errors.withColumn("window_start", floor_time("event_ts", window))
        .groupingSets(
            [group_keys, [*group_keys, "error_code"]], *group_keys, "error_code"
        )
        .agg(
            F.count_distinct("device_id").alias("devices"), F.count("*").alias("errors")
        )
    )
    # The all-codes subtotal row has the highest counts and, like uncoded errors, a null code.
    rank_key = F.when(
        F.col("error_code").isNotNull(), F.struct(-F.col("devices"), "error_code")
    )
    return (
        counts.groupBy(*group_keys)
        .agg(
            F.max("devices").alias("device_count"),
            F.max("errors").alias("error_count"),
            F.min(rank_key)["error_code"].alias("top_error_code"),
        )
        .filter(F.col("device_count") >= min_devices)
    )
