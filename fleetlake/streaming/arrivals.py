"""Late-data filtering and deduplication of the raw stream for the streaming jobs.

The stream must be ordered by ``landed_at``. This bounds how far event time can lag behind the
latest event seen, so jobs can evict old state without losing rows. The ``order`` module sorts
stored rows into this order and validates it for streams.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import has_required_fields
from fleetlake.functions.times import DAY, SECOND, to_interval_string, shift_timestamp
from fleetlake.warehouse.staging import FUTURE_TOLERANCE

# Rows that land more than this long after their event time are left to the hourly job.
MAX_DELAY = DAY

# The extra second is needed because Spark drops rows that fall exactly on the watermark.
WATERMARK_DELAY = MAX_DELAY + FUTURE_TOLERANCE + SECOND


def deduplicate_on_time_events(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct ``event_id``, ``timestamp`` and ``columns`` of rows that land on time.

    Each row is emitted by the first micro-batch that contains it. An aggregation is used because
    it reduces duplicates before the shuffle; with ``dropDuplicates``, a device resending one event
    in a loop would overload a single task. In a stream, ``current_timestamp`` is the batch time.
    """
    is_on_time = F.col("timestamp").between(
        shift_timestamp("landed_at", -MAX_DELAY),
        shift_timestamp("landed_at", FUTURE_TOLERANCE),
    )
    dedup_keys = ["event_id", "timestamp", *columns]
    return (
        raw_df.filter(has_required_fields() & is_on_time)
        .select(*dedup_keys, F.current_timestamp().alias("read_at"))
        .withWatermark("timestamp", to_interval_string(WATERMARK_DELAY))
        .groupBy(*dedup_keys)
        .agg((F.min("read_at") == F.max("read_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
