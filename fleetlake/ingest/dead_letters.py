"""Retry batch writes and send batches that exhaust their attempts to the dead-letter queue."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.ingest import monitor
from fleetlake.ingest.batches import deduplicate_valid_events, write_batches
from fleetlake.session import materialize
from fleetlake.sources.raw_zone import RawZone, hour_partition_path


def write_batches_with_retry(
    raw: RawZone, decoded: DataFrame, max_attempts: int, *, maybe_stored: bool
) -> None:
    """Write complete batches, dead-lettering those that fail ``max_attempts`` times for ``redrive``.

    A batch that targets an unwritable partition fails in isolation, before any of its rows are
    written. Any other error fails every batch in that attempt.
    """
    if max_attempts < 1:
        raise ValueError("A batch needs at least one attempt")
    pending = decoded
    for _ in range(max_attempts):
        failed = _find_unwritable_batches(raw, pending)
        try:
            writable = (
                pending
                if failed is None
                else pending.join(failed, "batch_id", "left_anti")
            )
            if failed is None or not writable.isEmpty():
                write_batches(raw, writable, maybe_stored=maybe_stored)
        except Exception as error:
            error_text = F.lit(_format_error(error)).alias("error_text")
            failed, maybe_stored = (
                pending.select("batch_id", error_text).distinct(),
                True,
            )
        if failed is None:
            return
        failed = materialize(failed)
        pending = decoded.join(failed, "batch_id", "left_semi")
        monitor.publish_failure_metrics(raw, pending)
    dead_letters = _build_dead_letters(decoded, failed, max_attempts)
    raw.dead_letters.append(
        dead_letters.join(raw.dead_letters.read(), "message_id", "left_anti")
    )


def _find_unwritable_batches(raw: RawZone, decoded: DataFrame) -> DataFrame | None:
    """Return ``batch_id`` and ``error_text`` for batches with an unwritable partition, or None."""
    batch_partitions = deduplicate_valid_events(decoded).select(
        "batch_id", hour_partition_path().alias("folder")
    )
    errors_by_path = {}
    for (partition_path,) in batch_partitions.select("folder").distinct().collect():
        try:
            raw.check_writable(partition_path)
        except (OSError, Py4JJavaError) as error:
            errors_by_path[partition_path] = _format_error(error)
    if not errors_by_path:
        return None
    error_map = F.map_from_arrays(
        F.lit(list(errors_by_path)), F.lit(list(errors_by_path.values()))
    )
    error_text = F.max(F.try_element_at(error_map, "folder")).alias("error_text")
    return (
        batch_partitions.filter(F.col("folder").isin(*errors_by_path))
        .groupBy("batch_id")
        .agg(error_text)
    )


def _build_dead_letters(
    decoded: DataFrame, failed: DataFrame, attempts: int
) -> DataFrame:
    """Build one dead-letter message per failed batch and shard, with an ID stable across retries."""
    sequence_ranges = decoded.groupBy("batch_id", "shard_id").agg(
        F.min("sequence_no").alias("first_sequence_no"),
        F.max("sequence_no").alias("last_sequence_no"),
    )
    return sequence_ranges.join(failed, "batch_id").withColumns(
        {
            "message_id": F.concat_ws("-", "batch_id", "first_sequence_no", "shard_id"),
            "failed_at": F.current_timestamp(),
            "attempts": F.lit(attempts),
        }
    )


def _format_error(error: Exception) -> str:
    """Format an error without the JVM stack trace, which would be repeated in every dead letter."""
    lines = f"{type(error).__name__}: {error}".splitlines()
    return "\n".join(line for line in lines if not line.startswith("\t"))
