"""Split decoded batches into events, rejected records and counters, and write them out."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.ingest import monitor
from fleetlake.ingest.wire import decode_records, is_valid
from fleetlake.operators.picks import max_row_per_key, aggregate_by_key_hash
from fleetlake.schemas import EVENT_COLUMNS, PARTITION_COLUMNS, QUARANTINE
from fleetlake.session import run_concurrently, materialize
from fleetlake.sources.raw_zone import RawZone


def deduplicate_valid_events(decoded: DataFrame) -> DataFrame:
    """Deduplicate valid events within each batch, keeping the highest sequence number."""
    valid_events = decoded.filter(is_valid()).select(
        *EVENT_COLUMNS, "batch_id", *PARTITION_COLUMNS, "sequence_no"
    )
    return max_row_per_key(
        valid_events, ["batch_id", "event_id"], ["sequence_no"]
    ).drop("sequence_no")


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the invalid records with their original payload and rejection reason."""
    return decoded.filter(~is_valid()).select(*QUARANTINE.names)


def batch_counters(decoded: DataFrame) -> DataFrame:
    """Count received, processed, rejected and duplicate records and hourly partitions per batch."""
    outcomes = decoded.withColumn("event_id", F.when(is_valid(), F.col("event_id")))
    per_event = aggregate_by_key_hash(
        outcomes,
        ["batch_id", "event_id"],
        F.count("*").alias("copies"),
        F.max_by(F.concat(*PARTITION_COLUMNS), "sequence_no").alias("folder"),
    )
    is_written = F.col("event_id").isNotNull()
    return per_event.groupBy("batch_id").agg(
        F.sum("copies").alias("received"),
        F.count_if(is_written).alias("processed"),
        F.sum(F.when(is_written, 0).otherwise(F.col("copies"))).alias("rejected"),
        F.sum(F.when(is_written, F.col("copies") - 1).otherwise(0)).alias("duplicates"),
        F.count_distinct(F.when(is_written, F.col("folder"))).alias("hour_groups"),
    )


def decode_for_reuse(records: DataFrame) -> DataFrame:
    """Decode and materialize records, keeping the payload only for rows to be quarantined."""
    decoded = decode_records(records).withColumn(
        "payload", F.when(~is_valid(), F.col("payload"))
    )
    output_columns = (*QUARANTINE.names, "shard_id", *EVENT_COLUMNS, *PARTITION_COLUMNS)
    return materialize(decoded.select(*output_columns))


def write_batches(raw: RawZone, decoded: DataFrame, *, maybe_stored: bool) -> None:
    """Append the events, rejects, counters and metrics of complete batches to the raw zone.

    Set ``maybe_stored`` if the batches may already be fully or partially written; only missing
    rows are then appended. Write errors propagate so that the batches are redelivered.
    """
    events = deduplicate_valid_events(decoded).withColumn(
        "landed_at", F.current_timestamp()
    )
    rejects, counters = rejected_records(decoded), batch_counters(decoded)
    if maybe_stored and _has_data(raw):
        min_batch_id, max_batch_id, dates = decoded.agg(
            F.min("batch_id"),
            F.max("batch_id"),
            F.collect_set(F.when(is_valid(), F.col("dt"))),
        ).first()

        def exclude_existing(
            incoming: DataFrame, existing: DataFrame, *join_keys: str
        ) -> DataFrame:
            existing_in_range = existing.filter(
                F.col("batch_id").between(min_batch_id, max_batch_id)
            )
            return incoming.join(
                existing_in_range, ["batch_id", *join_keys], "left_anti"
            )

        events = exclude_existing(
            events, raw.read_events(_with_adjacent_dates(dates)), "event_id"
        )
        rejects = exclude_existing(rejects, raw.quarantine.read(), "sequence_no")
        counters = exclude_existing(counters, raw.batch_counters.read())
    run_concurrently(
        raw.spark,
        lambda: raw.append_events(events),
        lambda: raw.quarantine.append(rejects.hint("rebalance")),
        lambda: raw.batch_counters.append(counters),
    )
    monitor.publish_success_metrics(raw, decoded, maybe_published=maybe_stored)


def _has_data(raw: RawZone) -> bool:
    return raw.has_events() or raw.quarantine.exists() or raw.batch_counters.exists()


def _with_adjacent_dates(dates: list[str]) -> set[str]:
    """Add each date's neighbors, since compaction may have moved rows to their UTC partition."""
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in dates
        for offset in (-1, 0, 1)
    }
    return {
        date.fromordinal(ordinal).isoformat()
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
