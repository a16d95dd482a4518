"""The facility and firmware dimensions, and the SCD Type 2 device dimension."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import region
from fleetlake.functions.times import to_timestamp_column
from fleetlake.operators.picks import aggregate_by_key_hash
from fleetlake.operators.running import (
    last_preceding,
    sum_preceding,
    with_row_numbers,
    with_running_aggregates,
)
from fleetlake.schemas import DIM_DEVICES
from fleetlake.session import materialize

# A change in any of these attributes creates a new version of a device.
TRACKED_COLUMNS = ("firmware_version", "facility_id")


def aggregate_state_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate events for the dimensions: one row per device, firmware and facility.

    ``event_ts`` and ``event_id`` come from the latest of the group's ``event_count`` events, and
    ``first_ts`` is the timestamp of the earliest.
    """
    latest = F.max(F.struct("event_ts", "event_id"))
    return aggregate_by_key_hash(
        events,
        ["device_id", *TRACKED_COLUMNS],
        F.count("*").alias("event_count"),
        F.min("event_ts").alias("first_ts"),
        latest["event_ts"].alias("event_ts"),
        latest["event_id"].alias("event_id"),
    )


def build_facility_dimension(events: DataFrame) -> DataFrame:
    """Return one row per facility, with surrogate keys assigned from 1 in facility ID order."""
    facilities = events.select("facility_id").distinct()
    numbered = with_row_numbers(facilities, "facility_sk", ["facility_id"])
    return numbered.select("facility_sk", "facility_id", region().alias("region"))


def build_firmware_dimension(events: DataFrame) -> DataFrame:
    """Return one row per firmware version with its first event time, keyed in lexical order."""
    versions = events.groupBy(F.col("firmware_version").alias("version")).agg(
        F.min("event_ts").alias("first_observed")
    )
    numbered = with_row_numbers(versions, "firmware_sk", ["version"])
    return numbered.select("firmware_sk", "version", "first_observed")


def get_latest_device_states(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the tracked attributes of each device's latest event, plus any ``aggregates``."""
    latest = F.max(F.struct("event_ts", "event_id", *TRACKED_COLUMNS))
    attributes = [latest[name].alias(name) for name in TRACKED_COLUMNS]
    return aggregate_by_key_hash(events, ["device_id"], *attributes, *aggregates)


def merge_devices(
    dimension: DataFrame,
    states: DataFrame,
    run_at: datetime,
    *,
    keep_absent: bool = True
) -> DataFrame:
    """Apply an SCD Type 2 merge of ``states``, one row per device, to the device dimension.

    A current version that differs from its device's state is closed at ``run_at``, and a device
    without a matching current version gets a new one. New surrogate keys continue from the maximum
    in use, in device ID order. Closed versions are never modified, and the merge is idempotent.

    ``keep_absent`` carries forward the current versions of devices missing from ``states``. Disable
    it only when ``states`` covers the whole fleet, to drop the devices that have left it.
    """
    states = materialize(
        states.select("device_id", F.struct(*TRACKED_COLUMNS).alias("state"))
    )
    joined = dimension.join(states, "device_id", "left")
    if not keep_absent:
        joined = joined.filter(~F.col("is_current") | F.col("state").isNotNull())
    is_outdated = F.col("is_current") & (F.struct(*TRACKED_COLUMNS) != F.col("state"))
    existing_versions = joined.withColumns(
        {
            "valid_to": F.when(is_outdated, to_timestamp_column(run_at)).otherwise(
                F.col("valid_to")
            ),
            "is_current": F.when(is_outdated, False).otherwise(F.col("is_current")),
        }
    )

    current_versions = dimension.filter("is_current").select(
        "device_id", F.struct(*TRACKED_COLUMNS).alias("state")
    )
    unmatched = states.join(current_versions, ["device_id", "state"], "left_anti")
    max_device_sk = dimension.agg(F.coalesce(F.max("device_sk"), F.lit(0))).scalar()
    new_versions = with_row_numbers(unmatched, "rank", ["device_id"]).select(
        (max_device_sk + F.col("rank")).alias("device_sk"),
        "device_id",
        "state.*",
        to_timestamp_column(run_at).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return existing_versions.select(*DIM_DEVICES.names).unionByName(new_versions)


def build_device_history(events: DataFrame) -> DataFrame:
    """Return every version of each device in event time, including those between two merges.

    A version is a run of a device's consecutive events with equal tracked attributes. Each run is
    closed by the start of the next, and the last run by a sentinel row after the device's events.
    """
    states = events.select(
        "device_id", "event_ts", "event_id", F.struct(*TRACKED_COLUMNS).alias("state")
    )
    ordered = with_running_aggregates(
        states,
        ["device_id"],
        ["event_ts", "event_id"],
        previous=last_preceding(F.col("state")),
        position=sum_preceding(F.lit(1)),
    )
    version_starts = ordered.filter(
        ~F.col("state").eqNullSafe(F.col("previous"))
    ).select(
        "device_id",
        F.coalesce("position", F.lit(0)).alias("position"),
        "event_ts",
        "state",
    )
    end_sentinels = ordered.groupBy("device_id").agg(F.count("*").alias("position"))
    boundaries = with_running_aggregates(
        version_starts.unionByName(end_sentinels, allowMissingColumns=True),
        ["device_id"],
        ["position"],
        start=last_preceding(F.struct("position", "event_ts", "state")),
        version_no=sum_preceding(F.lit(1)),
    )
    return boundaries.filter(F.col("start").isNotNull()).select(
        "device_id",
        "version_no",
        "start.state.*",
        F.col("start.event_ts").alias("valid_from"),
        F.col("event_ts").alias("valid_to"),
        F.col("event_ts").isNull().alias("is_current"),
        (F.col("position") - F.col("start.position")).alias("event_count"),
    )
