"""Maintain each device's attributes, last event and last error directly from the stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.events import is_error
from fleetlake.functions.times import shift_timestamp
from fleetlake.ingest.wire import decode_records, is_valid
from fleetlake.operators.picks import aggregate_by_key_hash
from fleetlake.session import repartition_small_scan
from fleetlake.sources.tables import Table, Zone
from fleetlake.streaming.runner import start_foreach_batch
from fleetlake.warehouse.staging import FUTURE_TOLERANCE

# Columns taken from a device's latest record and its latest error. The timestamp and sequence
# number come first because struct ordering determines which record is the latest.
_LAST_SEEN_COLUMNS = (
    "last_seen",
    "last_sequence_no",
    "device_type",
    "firmware_version",
    "facility_id",
)
_LAST_ERROR_COLUMNS = ("last_error_ts", "last_error_sequence_no", "last_error_code")


def device_state(zone: Zone) -> Table:
    schema_ddl = (
        "device_id string, last_seen timestamp, last_sequence_no bigint, "
        "device_type string, firmware_version string, facility_id string, "
        "last_error_ts timestamp, last_error_sequence_no bigint, last_error_code string"
    )
    return Table.declared(zone, "live_device_state", schema_ddl)


def start_device_state(
    records: DataFrame, zone: Zone, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the latest record per device in each batch. Late or duplicate records are harmless."""
    table = device_state(zone)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = aggregate_by_key_hash(
            table.read().unionByName(
                _to_device_states(repartition_small_scan(batch_df))
            ),
            ["device_id"],
            F.max(F.struct(*_LAST_SEEN_COLUMNS)).alias("seen"),
            F.max(F.struct(*_LAST_ERROR_COLUMNS)).alias("failed"),
        )
        table.replace(latest_df.select("device_id", "seen.*", "failed.*"))

    return start_foreach_batch(
        records, upsert_batch, zone.progress_folder(table.name), every
    )


def _to_device_states(records: DataFrame) -> DataFrame:
    """Map valid records to the device state schema, dropping those dated too far in the future."""
    within_tolerance = F.col("timestamp") <= shift_timestamp(
        "arrived_at", FUTURE_TOLERANCE
    )
    order_columns = ("timestamp", "sequence_no")
    error_columns = [
        F.when(is_error(), F.col(name)) for name in (*order_columns, "error_code")
    ]
    return (
        decode_records(records)
        .filter(is_valid() & within_tolerance)
        .select(
            "device_id",
            *order_columns,
            "device_type",
            "firmware_version",
            "facility_id",
            *error_columns
        )
        .toDF("device_id", *_LAST_SEEN_COLUMNS, *_LAST_ERROR_COLUMNS)
    )
