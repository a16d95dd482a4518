"""Start checkpointed streaming queries with a processing-time or available-now trigger."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import MILLISECOND
from fleetlake.session import default_settings

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Keep state in RocksDB on executor disks instead of the heap, and upload only its changelog.
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # No job waits for the watermark to emit a result, so empty micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def get_num_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new streaming query.

    State partitions are never coalesced, so the default scales with the cluster size.
    """
    return int(
        spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    ``every`` is the trigger interval. If it is None, the query processes all available data and
    then stops.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every // MILLISECOND} milliseconds")
    partition_settings = {
        _SHUFFLE_PARTITIONS_SETTING: str(get_num_state_partitions(spark))
    }
    with default_settings(spark, STATE_SETTINGS | partition_settings):
        return writer.option("checkpointLocation", checkpoint_location).start()
