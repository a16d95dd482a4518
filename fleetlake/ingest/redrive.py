"""Replay failed batches from the dead-letter queue."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import to_timestamp_column
from fleetlake.ingest.batches import decode_for_reuse, write_batches
from fleetlake.ingest.wire import is_valid
from fleetlake.operators.joins import range_join
from fleetlake.operators.narrowing import prefilter_by_keys
from fleetlake.session import materialize
from fleetlake.sources.raw_zone import RawZone

# How long the dead-letter queue retains a message.
DEAD_LETTER_RETENTION = timedelta(days=14)

_SEQUENCE_RANGE_COLUMNS = ["shard_id", "first_sequence_no", "last_sequence_no"]


def redrive(
    raw: RawZone, dead_letters: DataFrame, records: DataFrame, as_of: datetime
) -> DataFrame:
    """Write the stream records referenced by ``dead_letters`` and return each message's outcome.

    A message is ``replayed`` if the stream still has any of its records, otherwise ``expired``.
    Writes are idempotent: a record is stored once, even if messages overlap or are redriven again.
    """
    retained = dead_letters.filter(
        F.col("failed_at") >= to_timestamp_column(as_of - DEAD_LETTER_RETENTION)
    )
    ranges = retained.select(*_SEQUENCE_RANGE_COLUMNS).distinct()
    record_keys = records.select("shard_id", "sequence_no")
    matched_keys = materialize(
        range_join(
            record_keys,
            ranges,
            ["shard_id"],
            "sequence_no",
            *_SEQUENCE_RANGE_COLUMNS[1:]
        )
    )
    candidates = prefilter_by_keys(records, matched_keys, "sequence_no")
    decoded = decode_for_reuse(
        candidates.join(matched_keys, "sequence_no", "left_semi")
    )
    write_batches(raw, decoded, maybe_stored=True)

    counts = {
        "records_found": F.count("*"),
        "records_rejected": F.count_if(~is_valid()),
        "events_recovered": F.count_distinct(
            "batch_id", F.when(is_valid(), F.col("event_id"))
        ),
    }
    outcomes = (
        matched_keys.join(decoded.drop("shard_id"), "sequence_no")
        .groupBy(*_SEQUENCE_RANGE_COLUMNS)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    status = F.when(F.col("records_found") > 0, "replayed").otherwise("expired")
    return (
        retained.select("message_id", *_SEQUENCE_RANGE_COLUMNS)
        .distinct()
        .join(outcomes, _SEQUENCE_RANGE_COLUMNS, "left")
        .fillna(0, list(counts))
        .select("message_id", "shard_id", *counts, status.alias("status"))
    )
