"""Replay rows to streaming jobs in ``landed_at`` order, and fail on out-of-order input.

Jobs evict state that falls behind the watermark, so out-of-order rows would be dropped.
"""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import epoch_micros
from fleetlake.operators.running import max_preceding, with_running_aggregates
from fleetlake.sources import files
from fleetlake.sources.workspace import Workspace
from fleetlake.streaming.runner import get_num_state_partitions

# Replay sizing: target rows per active core in a micro-batch, and the minimum number of batches.
ROWS_PER_CORE = 2_000_000
MIN_MICRO_BATCHES = 3

_POLL_INTERVAL = timedelta(milliseconds=50)


class OutOfOrderError(RuntimeError):
    """Raised when rows do not arrive in ``landed_at`` order."""


def replay(
    df: DataFrame, start_query: Callable[[DataFrame, timedelta], StreamingQuery]
) -> StreamingQuery:
    """Run a new streaming job over stored rows, sorted or not, and stop it once all are processed.

    The rows are split into micro-batches by ``landed_at`` and fed to the job one batch at a time,
    so its state stays as small as it would on a live stream.
    """
    spark = df.sparkSession
    # One task holds all of a batch's rows for its state partition, so extra cores add no capacity.
    active_cores = min(
        spark.sparkContext.defaultParallelism, get_num_state_partitions(spark)
    )
    batched_df = _assign_micro_batches(df, ROWS_PER_CORE * active_cores)
    with Workspace(spark) as workspace:
        batches_dir = workspace.deal(batched_df, "read")
        source_dir = workspace.new_path()
        files.make_dirs(spark, source_dir)
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        query = start_query(reader.parquet(source_dir), _POLL_INTERVAL)
        try:
            for name in sorted(
                files.list_subdirs(spark, batches_dir),
                key=lambda name: (len(name), name),
            ):
                files.move(
                    spark,
                    files.join_path(batches_dir, name),
                    files.join_path(source_dir, name),
                )
                query.processAllAvailable()
        finally:
            query.stop()
    return query


def _assign_micro_batches(df: DataFrame, rows_per_batch: int) -> DataFrame:
    """Add a ``read`` column that splits the rows into even micro-batches in ``landed_at`` order.

    Rows with the same ``landed_at`` have no defined order. Sub-microsecond jitter breaks the ties,
    so that a bulk load is split into batches like any other traffic.
    """
    landed_micros = epoch_micros("landed_at")
    row_count, mean_micros = df.agg(F.count("*"), F.avg(landed_micros)).first()
    num_batches = max(math.ceil(row_count / rows_per_batch), MIN_MICRO_BATCHES)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    # Center on the mean: a double holding epoch microseconds has too little precision for jitter.
    jittered_df = df.withColumn(
        "_place", landed_micros - round(mean_micros or 0) + F.rand(0)
    )
    boundaries = F.lit(
        jittered_df.agg(F.percentile_approx("_place", quantiles)).first()[0] or [0]
    )
    lower_boundaries = F.filter(boundaries, lambda boundary: F.col("_place") > boundary)
    return jittered_df.withColumn("read", F.size(lower_boundaries)).drop("_place")


def check_file_order(spark: SparkSession, path: str) -> None:
    """Raise unless the Parquet files, sorted by modification time, are in ``landed_at`` order.

    Files whose rows all share the same ``landed_at`` may be in any order relative to each other.
    """
    modified_at = F.col("_metadata.file_modification_time")
    landed_at = F.col("landed_at")
    file_ranges = (
        spark.read.schema("landed_at timestamp")
        .parquet(path)
        .groupBy("_metadata.file_path", modified_at.alias("written"))
        .agg(F.min(landed_at).alias("first"), F.max(landed_at).alias("last"))
        .withColumn("worst_case", -epoch_micros("last"))
    )
    order_by = ["written", "worst_case", "file_path"]
    ordered_files = with_running_aggregates(
        file_ranges, [], order_by, reached=max_preceding(F.col("last"))
    )
    if late_file := ordered_files.filter(F.col("first") < F.col("reached")).first():
        raise OutOfOrderError(
            f"{late_file.file_path} has rows that landed before an older file's"
        )


def await_or_fail_on_late_rows(query: StreamingQuery) -> None:
    """Wait for the query to terminate. Stop it and raise if the watermark has dropped any rows."""
    while True:
        terminated = query.awaitTermination(timeout=1)
        state_operators = (
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        if num_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
            query.stop()
            raise OutOfOrderError(
                f"{num_dropped} events came too far out of landing order to be counted"
            )
        if terminated:
            return
