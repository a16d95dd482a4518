"""Compact small files in the raw zone's hourly partitions and relocate misplaced rows."""

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.times import hour_partition_columns
from fleetlake.schemas import PARTITION_COLUMNS
from fleetlake.sources import files
from fleetlake.sources.raw_zone import (
    EVENTS,
    RawZone,
    hour_of,
    hour_partition_path,
    write_hour_folders,
)
from fleetlake.sources.versions import Version, new_write_dir_name
from fleetlake.sources.workspace import Workspace

# A partition is allowed one file per this many bytes. Compacted files target about twice this size.
MIN_FILE_BYTES = 64 << 20


class CompactionError(RuntimeError):
    """Raised on a row count mismatch after a rewrite. The original files remain in use."""


def compact_raw_zone(raw: RawZone, min_file_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    """Compact as needed and return ``row_count``, ``moved_in`` and ``file_count`` per partition.

    Rows move to the partition for their UTC hour, or stay in place if they have no timestamp. Row
    contents are unchanged. New files are written alongside the old ones and their row count is
    validated before publishing, so an interruption never loses data. Ingest and live jobs can run
    concurrently; files that land meanwhile stay readable and are left for the next compaction.

    Small files inflate size estimates, so statistics are recomputed after each rewrite.
    """
    max_files = F.ceil(F.col("bytes") / min_file_bytes)
    needs_compaction = (F.col("file_count") > max_files) | (
        F.col("moved_in") + F.col("moved_out") > 0
    )
    # Landed files in an already compacted partition are visible only until the next compaction.
    needs_compaction |= F.col("is_mixed")

    schema = raw.register_events().schema
    stats_df, zone_metrics = _compute_partition_stats(
        raw.read_events(schema=schema, with_metadata=True)
    )
    moved_in_df = stats_df.select(*PARTITION_COLUMNS, "moved_in")
    while hours := stats_df.filter(needs_compaction).collect():
        new_stats_df = _rewrite(
            raw, schema, hours, zone_metrics["newest_millis"], 2 * min_file_bytes
        )
        stats_df = stats_df.filter(~needs_compaction).unionByName(new_stats_df)
        raw.register_events()
    report_df = stats_df.drop("moved_in").join(moved_in_df, list(PARTITION_COLUMNS))
    return report_df.select(*PARTITION_COLUMNS, "row_count", "moved_in", "file_count")


def _compute_partition_stats(events: DataFrame) -> tuple[DataFrame, dict]:
    """Return per-partition row, file and move counts, and estimated ``bytes`` after relocation.

    Also return overall metrics: total ``rows`` and ``newest_millis``, the latest file landing time.
    """
    target_cols = _target_partition()
    file_counts_df = events.groupBy(
        *PARTITION_COLUMNS,
        *(value.alias(f"home_{name}") for name, value in target_cols.items()),
        "_metadata.file_path",
        "_metadata.file_size",
        _landing_time_millis().alias("changed_millis"),
    ).count()
    rows_in_file = F.sum("count").over(Window.partitionBy("file_path"))
    is_misplaced = (F.col("home_dt") != F.col("dt")) | (
        F.col("home_hour") != F.col("hour")
    )
    misplaced_count = F.sum(F.when(is_misplaced, F.col("count")))
    current_stats_df = file_counts_df.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("file_path").alias("file_count"),
        misplaced_count.alias("moved_out"),
        F.max("changed_millis").alias("changed_millis"),
        F.count("changed_millis").between(1, F.count("*") - 1).alias("is_mixed"),
    )
    target_stats_df = (
        file_counts_df.withColumn(
            "bytes", F.col("file_size") * (F.col("count") / rows_in_file)
        )
        .groupBy(*(F.col(f"home_{name}").alias(name) for name in target_cols))
        .agg(F.sum("bytes").alias("bytes"), misplaced_count.alias("moved_in"))
    )
    stats_df = (
        current_stats_df.join(target_stats_df, list(PARTITION_COLUMNS), "full")
        .fillna(0)
        .withColumn("path", hour_partition_path())
    )
    return Workspace(events.sparkSession).store_measured(
        stats_df,
        rows=F.coalesce(F.sum("row_count"), F.lit(0)),
        newest_millis=F.coalesce(F.max("changed_millis"), F.lit(0)),
    )


def _rewrite(
    raw: RawZone,
    schema: StructType,
    hours: list[Row],
    newest_millis: int,
    target_file_bytes: int,
) -> DataFrame:
    """Rewrite and publish the partitions in ``hours``, using all their files up to the cutoff time.

    The output is read back once to validate its row count and return its partition statistics.
    """
    previous = raw.compactions.latest() or Version(
        0, [], notes={"covers_millis": 0, "emptied": []}
    )
    cutoff_millis = max(newest_millis, previous.notes["covers_millis"])
    partition_paths = {hour.path for hour in hours}
    write_dir = new_write_dir_name(previous.number + 1)
    output_path = files.join_path(raw.compactions.folder, write_dir)

    def read_source_rows() -> DataFrame:
        df = raw.read_events({hour.dt for hour in hours}, schema, with_metadata=True)
        return df.filter(
            hour_partition_path().isin(partition_paths)
            & (F.zeroifnull(_landing_time_millis()) <= cutoff_millis)
        )

    source_df = read_source_rows()
    salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    relocated_df = source_df.withColumns({**_target_partition(), "_origin": salt})
    repartitioned_df = relocated_df.repartition(
        *PARTITION_COLUMNS, F.pmod("_origin", _files(hours, target_file_bytes))
    )
    write_hour_folders(repartitioned_df.drop("_metadata", "_origin"), output_path)
    stats_df, metrics = _compute_partition_stats(
        raw.spark.read.schema(schema).parquet(output_path)
    )

    # List the source files again, in case an earlier write has only just become visible.
    written_count = metrics["rows"]
    relisted_df = read_source_rows()
    matches_stats = written_count == sum(hour.row_count for hour in hours)
    expected_count = (
        _refresh_row_count(hours, source_df, relisted_df)
        if matches_stats
        else relisted_df.count()
    )
    if written_count != expected_count:
        raise CompactionError(
            f"Rewrote {written_count} rows in place of {expected_count}"
        )
    retained_dirs = [
        folder for folder in previous.folders if hour_of(folder) not in partition_paths
    ]
    new_dirs = [files.join_path(write_dir, hour.path) for hour in hours if hour.bytes]
    emptied_paths = {
        *previous.notes["emptied"],
        *(hour.path for hour in hours if not hour.bytes),
    }
    metadata = {"covers_millis": cutoff_millis, "emptied": sorted(emptied_paths)}
    raw.compactions.add(
        Version(
            previous.number + 1, retained_dirs + new_dirs, schema.jsonValue(), metadata
        )
    )
    return stats_df


def _refresh_row_count(hours: list[Row], previous_df: DataFrame, now: DataFrame) -> int:
    """Count the rows in ``now``, rescanning only partitions whose files differ from ``previous_df``."""
    changed_paths = {
        hour_of(path, 1) for path in {*previous_df.inputFiles()} ^ {*now.inputFiles()}
    }
    rescanned_count = (
        now.filter(hour_partition_path().isin(changed_paths)).count()
        if changed_paths
        else 0
    )
    return rescanned_count + sum(
        hour.row_count for hour in hours if hour.path not in changed_paths
    )


def _target_partition() -> dict[str, Column]:
    return {
        name: F.coalesce(value, name)
        for name, value in hour_partition_columns("timestamp").items()
    }


def _landing_time_millis() -> Column:
    """Return the modification time of the row's file, or null for files written by compaction."""
    is_landed = F.substring_index("_metadata.file_path", "/", -4).startswith(
        f"{EVENTS}/"
    )
    return F.when(is_landed, F.unix_millis("_metadata.file_modification_time"))


def _files(hours: list[Row], target_file_bytes: int) -> Column:
    """Return the target number of output files, and therefore tasks, for the row's partition."""
    large_partitions = [hour for hour in hours if hour.bytes > target_file_bytes]
    file_counts = F.map_from_arrays(
        F.lit([hour.path for hour in large_partitions]).cast("array<string>"),
        F.lit(
            [math.ceil(hour.bytes / target_file_bytes) for hour in large_partitions]
        ).cast("array<int>"),
    )
    return F.coalesce(F.try_element_at(file_counts, hour_partition_path()), F.lit(1))
