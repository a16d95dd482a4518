"""Stream consumer that writes delivery batches to the raw zone's hourly partitions."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.ingest.batches import decode_for_reuse, write_batches
from fleetlake.ingest.dead_letters import write_batches_with_retry
from fleetlake.session import repartition_small_scan
from fleetlake.sources.raw_zone import RawZone
from fleetlake.streaming.runner import start_foreach_batch

logger = logging.getLogger(__name__)


def log_stored(read_no: int) -> None:
    logger.info("Stored read %d of the stream", read_no)


def start_ingest(
    records: DataFrame,
    raw: RawZone,
    every: timedelta | None = None,
    on_stored: Callable[[int], None] = log_stored,
    attempts: int | None = None,
) -> StreamingQuery:
    """Ingest a stream, writing each event, rejected record and batch counter exactly once.

    The checkpoint is committed after the data, so the first micro-batch after a restart may already
    have been written. Only that one is deduplicated against the raw zone; the rest are appended.

    A failed write stops the stream and is retried on restart. If ``attempts`` is set, a delivery
    batch is instead tried up to that many times, then dead-lettered, and the stream continues.
    """
    is_first_micro_batch = True

    def process_micro_batch(batch_df: DataFrame, read_no: int) -> None:
        nonlocal is_first_micro_batch
        decoded = decode_for_reuse(repartition_small_scan(batch_df))
        if attempts is None:
            write_batches(raw, decoded, maybe_stored=is_first_micro_batch)
        else:
            write_batches_with_retry(
                raw, decoded, attempts, maybe_stored=is_first_micro_batch
            )
        is_first_micro_batch = False
        on_stored(read_no)

    return start_foreach_batch(
        records, process_micro_batch, raw.progress_folder("ingest"), every
    )
