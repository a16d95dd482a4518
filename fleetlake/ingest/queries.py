"""Run the ingest jobs on an extract, each writing to the raw zone of a scratch lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.times import DAY, floor_time
from fleetlake.ingest.backfill import load_export
from fleetlake.ingest.batches import batch_counters, rejected_records
from fleetlake.ingest.redrive import redrive
from fleetlake.ingest.stream import start_ingest
from fleetlake.ingest.wire import decode_records
from fleetlake.operators.joins import join_aggregate
from fleetlake.quality.operations import MONITOR_WINDOW, reject_rates
from fleetlake.schemas import EVENT_COLUMNS, PARTITION_COLUMNS, MONITOR_POINTS
from fleetlake.session import repartition_small_scan
from fleetlake.sources.extract import AS_OF, read_table, read_table_stream
from fleetlake.sources.lake import Lake


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available stream records and return the raw zone's events."""
    raw = Lake.scratch(spark).raw
    start_ingest(
        read_table_stream(spark, data_dir, "stream_records"), raw
    ).awaitTermination()
    return raw.read_events().select("batch_id", *EVENT_COLUMNS, *PARTITION_COLUMNS)


def backfill_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical export and return the raw zone's events."""
    raw = Lake.scratch(spark).raw
    load_export(
        raw, read_table(spark, data_dir, "backfill_records"), "backfill_records"
    )
    return raw.read_events().select("record_no", *EVENT_COLUMNS, *PARTITION_COLUMNS)


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF + DAY
) -> DataFrame:
    """Redrive the dead-letter queue after the stream's day ends and return each message's outcome."""
    dead_letters = read_table(spark, data_dir, "dead_letters")
    records = read_table(spark, data_dir, "stream_records")
    return redrive(Lake.scratch(spark).raw, dead_letters, records, as_of)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid stream records and return them with their rejection reason."""
    quarantine = Lake.scratch(spark).raw.quarantine
    decoded = decode_records(
        repartition_small_scan(read_table(spark, data_dir, "stream_records"))
    )
    quarantine.append(rejected_records(decoded))
    return quarantine.read().select("sequence_no", "batch_id", "reason", "payload")


def ingest_batch_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest counters for each delivery batch."""
    return batch_counters(
        decode_records(
            repartition_small_scan(read_table(spark, data_dir, "stream_records"))
        )
    )


def ingest_monitor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream and return its metric points, each with its window's alarm state."""
    raw = Lake.scratch(spark).raw
    start_ingest(
        read_table_stream(spark, data_dir, "stream_records"), raw
    ).awaitTermination()
    points = raw.monitor_points.read()
    windowed = points.withColumn("window_start", floor_time("point_ts", MONITOR_WINDOW))
    with_alarms = join_aggregate(windowed, reject_rates(points), ["window_start"])
    return with_alarms.select("batch_id", *MONITOR_POINTS.names, "alarm")
