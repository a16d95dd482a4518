"""Build individual warehouse tables from an extract. Tables are written to a scratch lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.times import DATE_COLUMN, DAY, HOUR
from fleetlake.plans.device_merge import replay_daily_merges, update_devices
from fleetlake.sources.extract import AS_OF, read_table
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import Table
from fleetlake.sources.workspace import Workspace
from fleetlake.warehouse import dimensions, facts
from fleetlake.warehouse.dimensions import TRACKED_COLUMNS
from fleetlake.warehouse.staging import read_clean_events


def stg_events_clean(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Clean the raw events and write them to the staging table."""
    return Lake.scratch(spark).staging.events_clean.replace(
        read_clean_events(spark, data_dir, as_of)
    )


def dim_facilities(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build and write the facility dimension."""
    events = read_clean_events(spark, data_dir, as_of, "facility_id")
    return Lake.scratch(spark).curated.dim_facilities.replace(
        dimensions.build_facility_dimension(events)
    )


def dim_firmware(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build and write the firmware dimension."""
    events = read_clean_events(spark, data_dir, as_of, "firmware_version")
    return Lake.scratch(spark).curated.dim_firmware.replace(
        dimensions.build_firmware_dimension(events)
    )


def dim_devices_first_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the initial load of the device dimension, creating one current version per device."""
    events = read_clean_events(spark, data_dir, as_of, "device_id", *TRACKED_COLUMNS)
    return update_devices(Lake.scratch(spark).curated.dim_devices, events, as_of)


def dim_devices_scd2(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge all events into the existing SCD2 dimension, dropping current devices without events."""
    events = read_clean_events(spark, data_dir, as_of, "device_id", *TRACKED_COLUMNS)
    table = _load_saved_devices(Lake.scratch(spark), data_dir)
    return update_devices(table, events, as_of, keep_absent=False)


def dim_devices_partial_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge the last hour of events into the existing dimension, keeping devices without events."""
    events = read_clean_events(
        spark, data_dir, as_of, "device_id", *TRACKED_COLUMNS, since=as_of - HOUR
    )
    return update_devices(
        _load_saved_devices(Lake.scratch(spark), data_dir), events, as_of
    )


def dim_devices_daily_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 5
) -> DataFrame:
    """Backfill the existing dimension by replaying the missed daily merges."""
    events = read_clean_events(
        spark, data_dir, as_of, "device_id", *TRACKED_COLUMNS, since=as_of - days * DAY
    )
    return replay_daily_merges(
        _load_saved_devices(Lake.scratch(spark), data_dir), events, as_of, days
    )


def device_history_rebuild(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild each device's full firmware and facility history using only its events."""
    return dimensions.build_device_history(
        read_clean_events(spark, data_dir, as_of, "device_id", *TRACKED_COLUMNS)
    )


def fct_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build and write the event fact table, with keys from the merged device dimension."""
    lake = Lake.scratch(spark)
    events_and_devices = _prepare_events_and_devices(
        lake, data_dir, as_of, "severity", "metrics_json"
    )
    return lake.curated.fct_events.replace(facts.event_facts(*events_and_devices)).drop(
        DATE_COLUMN
    )


def fct_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build and write the error fact table, with keys from the merged device dimension."""
    lake = Lake.scratch(spark)
    events_and_devices = _prepare_events_and_devices(
        lake, data_dir, as_of, "error_code", "message"
    )
    return lake.curated.fct_errors.replace(facts.error_facts(*events_and_devices)).drop(
        DATE_COLUMN
    )


def fct_events_point_in_time(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join each event to the existing device version that was valid at the event time."""
    events = read_clean_events(spark, data_dir, as_of, "device_id", "event_type")
    return facts.build_point_in_time_facts(
        events, read_table(spark, data_dir, "prior_dim_devices")
    )


def _load_saved_devices(lake: Lake, data_dir: str) -> Table:
    lake.curated.dim_devices.replace(
        read_table(lake.spark, data_dir, "prior_dim_devices")
    )
    return lake.curated.dim_devices


def _prepare_events_and_devices(
    lake: Lake, data_dir: str, as_of: datetime, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize clean events to Parquet once and merge the tracked columns into the dimension."""
    columns = ("device_id", "event_type", *TRACKED_COLUMNS, *extra_columns)
    events = Workspace(lake.spark).store(
        read_clean_events(lake.spark, data_dir, as_of, *columns)
    )
    return events, update_devices(
        _load_saved_devices(lake, data_dir), events, as_of, keep_absent=False
    )
