"""Incrementally load JSON-lines export files into the raw zone, each file exactly once.

Files are stored in one subfolder per UTC hour, such as ``2024-01-19T07``, ``2024-01-19/07`` or
``dt=2024-01-19/hour=07``, and may be compressed. The stream's checkpoint tracks processed files.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import hour_partition_columns
from fleetlake.ingest.backfill import parse_export_events, register_load_attempt
from fleetlake.schemas import EVENT_COLUMNS, PARTITION_COLUMNS
from fleetlake.session import materialize_with_metrics
from fleetlake.sources import files
from fleetlake.sources.raw_zone import RawZone
from fleetlake.streaming.runner import start_foreach_batch

_EXPORT_HOUR_PATTERN = r"(\d{4}-\d\d-\d\d)(?:T|/|/hour=)(\d\d)/[^/]+$"


def load_export_files(
    raw: RawZone, folder: str, load_no: int | None = None
) -> DataFrame:
    """Load new files and return the counts of lines read and skipped per load and hour.

    Lines are parsed by ``parse_export_events``. An interrupted load is completed first.
    Unless ``load_no`` is given, loads that find new files are numbered from 1.
    """
    export_path = files.qualify_path(raw.spark, folder)
    # Use a very large maxFileAge so that unprocessed files are never ignored for being too old.
    reader = raw.spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="100000d"
    )
    lines = reader.text(export_path).select(
        F.col("value").alias("record_json"), _export_hour()
    )
    checkpoint_dir = raw.progress_folder(
        f"export-{hashlib.sha256(export_path.encode()).hexdigest()}"
    )

    def process_micro_batch(batch_df: DataFrame, read_no: int) -> None:
        _write_load(
            raw,
            batch_df,
            export_path,
            read_no,
            read_no + 1 if load_no is None else load_no,
        )

    start_foreach_batch(lines, process_micro_batch, checkpoint_dir).awaitTermination()
    return (
        raw.export_counters.read()
        .filter(F.col("export") == export_path)
        .drop("export", "read_no")
    )


def _export_hour() -> Column:
    path = F.col("_metadata.file_path")
    day, hour = (
        F.regexp_extract(path, _EXPORT_HOUR_PATTERN, group) for group in (1, 2)
    )
    parsed_hour = F.concat(day, F.lit("T"), hour, F.lit(":00:00Z")).try_cast(
        "timestamp_ltz"
    )
    invalid_path_error = F.raise_error(
        F.concat(path, F.lit(" is not in the subfolder of an hour"))
    )
    return F.coalesce(parsed_hour, invalid_path_error).alias("export_hour")


def _write_load(
    raw: RawZone, lines: DataFrame, export_path: str, read_no: int, load_no: int
) -> None:
    load_name, partition_cols = f"{export_path}#{read_no}", list(PARTITION_COLUMNS)
    line_counts, metrics = materialize_with_metrics(
        lines.withColumns(hour_partition_columns("export_hour"))
        .groupBy(partition_cols)
        .count()
        .toDF(*partition_cols, "lines"),
        dates=F.collect_set("dt"),
    )
    events = parse_export_events(lines.withColumn("record_no", F.lit(None))).select(
        *EVENT_COLUMNS, *partition_cols
    )
    if register_load_attempt(raw, load_name):
        _append_export_events(raw, events, load_name)
        events = raw.read_events(metrics["dates"]).filter(F.col("export") == load_name)
    else:
        # Lines have no record number, so use a multiset difference to preserve identical lines.
        existing_events = raw.read_events(metrics["dates"], as_landed=True).filter(
            F.col("export") == load_name
        )
        _append_export_events(
            raw, events.exceptAll(existing_events.select(events.columns)), load_name
        )
    counters = line_counts.join(
        events.groupBy(partition_cols).count(), partition_cols, "left"
    ).withColumns(
        {
            "export": F.lit(export_path),
            "read_no": F.lit(read_no),
            "load_no": F.lit(load_no),
            "line_count": F.col("lines"),
            "skipped_lines": F.col("lines") - F.zeroifnull("count"),
        }
    )
    existing_counters = raw.export_counters.read()
    raw.export_counters.append(
        counters.join(
            existing_counters, ["export", "read_no", *partition_cols], "left_anti"
        )
    )


def _append_export_events(raw: RawZone, events: DataFrame, load_name: str) -> None:
    lineage_columns = {"export": F.lit(load_name), "landed_at": F.current_timestamp()}
    raw.append_events(events.withColumns(lineage_columns))
