"""The raw zone: unprocessed events, stored as Snappy Parquet under ``events/dt=.../hour=...``.

Rows always land in ``events``, which the streaming jobs monitor. Compaction rewrites individual
hourly partitions under ``compacted``. On read, a compacted partition supersedes the files that
had landed in that partition before the compaction.
"""

from collections.abc import Collection
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake import schemas
from fleetlake.functions.times import HOUR, as_utc
from fleetlake.schemas import PARTITION_COLUMNS
from fleetlake.session import default_settings
from fleetlake.sources import catalog, files
from fleetlake.sources.frames import create_empty_df
from fleetlake.sources.tables import AppendOnlyTable, Zone, with_write_column
from fleetlake.sources.versions import WRITE_COLUMN, Version, VersionLog

EVENTS = "events"

# Commit latency and clock skew can make a file visible this long after its modification time.
WRITE_MARGIN = HOUR

# Table property that records when the landed files were last scanned.
_REGISTERED_AT = "fleetlake.registered_at"


class RawZone(Zone):
    """Raw events, rejected records and batches, and per-load counters."""

    @property
    def quarantine(self) -> AppendOnlyTable:
        return AppendOnlyTable(self, "quarantine", schemas.QUARANTINE)

    @property
    def dead_letters(self) -> AppendOnlyTable:
        return AppendOnlyTable(self, "dead_letters", schemas.DEAD_LETTERS)

    @property
    def batch_counters(self) -> AppendOnlyTable:
        return AppendOnlyTable(self, "batch_counters", schemas.BATCH_COUNTERS)

    @property
    def monitor_points(self) -> AppendOnlyTable:
        return AppendOnlyTable(self, "monitor_points", schemas.INGEST_POINTS)

    @property
    def backfill_counters(self) -> AppendOnlyTable:
        return AppendOnlyTable(self, "backfill_counters", schemas.BACKFILL_COUNTERS)

    @property
    def export_counters(self) -> AppendOnlyTable:
        return AppendOnlyTable(self, "export_counters", schemas.EXPORT_COUNTERS)

    @property
    def compactions(self) -> VersionLog:
        """Compaction log. A version records its partitions and the latest file mtime it covers."""
        return VersionLog(self.spark, self.folder("compacted"))

    def events_folder(self) -> str:
        return self.folder(EVENTS)

    def superseded(self, keep: int = 2) -> list[str]:
        """List obsolete paths, including landed files covered by all ``keep`` last compactions."""
        oldest_retained = self.compactions.get(
            self.compactions.latest_number() - max(keep, 1) + 1
        )
        if oldest_retained is None:
            return super().superseded(keep)
        landed_df = self.spark.read.schema(schemas.RAW_ZONE).parquet(
            self.events_folder()
        )
        paths_df = (
            landed_df.filter(_is_compacted_sql(oldest_retained))
            .select("_metadata.file_path")
            .distinct()
        )
        return super().superseded(keep) + sorted(
            row[0] for row in paths_df.toLocalIterator()
        )

    def has_events(self) -> bool:
        events_dir = self.events_folder()
        subdirs = (
            files.list_subdirs(self.spark, events_dir)
            if files.exists(self.spark, events_dir)
            else []
        )
        return any(name.startswith("dt=") for name in subdirs) or bool(
            self.compactions.latest()
        )

    def read_events(
        self,
        dates: Collection[str] | None = None,
        schema: StructType = schemas.RAW_ZONE,
        *,
        written_since: datetime | None = None,
        as_landed: bool = False,
        with_metadata: bool = False,
    ) -> DataFrame:
        """Read events with the given schema, optionally including the file ``_metadata`` column.

        ``dates`` limits file listing to those partitions. ``written_since`` skips files older than
        that time minus ``WRITE_MARGIN``. ``as_landed`` ignores compaction and reads landed files.
        """
        events_dir = self.events_folder()
        version = None if as_landed else self.compactions.latest()
        partitions = None if dates is None else {f"dt={day}" for day in dates}
        requested_dirs = (
            [events_dir]
            if partitions is None
            else [
                files.join_path(events_dir, partition)
                for partition in sorted(partitions)
            ]
        )
        landed_dirs = [
            path for path in requested_dirs if files.exists(self.spark, path)
        ]
        compacted_dirs = [
            files.join_path(self.compactions.folder, path)
            for path in (version.folders if version else [])
            if partitions is None or path.split("/")[1] in partitions
        ]

        def read_parquet(base_path: str, paths: list[str]) -> DataFrame:
            reader = (
                self._reader(written_since).schema(schema).option("basePath", base_path)
            )
            return reader.parquet(*paths)

        dfs = (
            [read_parquet(self.compactions.folder, compacted_dirs)]
            if compacted_dirs
            else []
        )
        if landed_dirs:
            landed_df = read_parquet(events_dir, landed_dirs)
            dfs.append(
                landed_df.filter(f"NOT ({_is_compacted_sql(version)})")
                if version
                else landed_df
            )
        columns = [
            *map(catalog.quoted_name, schema.names),
            *["_metadata"] * with_metadata,
        ]
        projected_dfs = [df.select(*columns) for df in dfs] or [
            create_empty_df(self.spark, schema)
        ]
        return reduce(DataFrame.union, projected_dfs)

    def append_events(self, rows: DataFrame) -> None:
        """Append rows to their ``dt`` and ``hour`` partitions.

        Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        """
        write_hour_folders(
            rows.hint("rebalance", *PARTITION_COLUMNS), self.events_folder()
        )

    def check_writable(self, folder: str) -> None:
        """Raise the storage error if the partition ``dt=.../hour=...`` is not writable."""
        files.check_writable(self.spark, files.join_path(self.events_folder(), folder))

    def register_events(self, only_new: bool = True) -> DataFrame:
        """Create or refresh ``events`` in the catalog.

        New directories are added as partitions, and the schema evolves to include columns from
        newer files, which read as null in older files. No files are rewritten. With ``only_new``,
        files that predate the last registration are skipped.

        After the first compaction, ``events`` is a view over ``events_landed`` and
        ``events_compacted``.
        """
        version = self.compactions.latest()
        schema = self._register_landed(
            f"{EVENTS}_landed" if version else EVENTS, version, only_new
        )
        if version:
            self._register_view(version, schema)
        return self.spark.table(self.full_name(EVENTS))

    def _reader(self, written_since: datetime | None) -> DataFrameReader:
        if written_since is None:
            return self.spark.read
        cutoff = (as_utc(written_since) - WRITE_MARGIN).strftime("%Y-%m-%dT%H:%M:%S")
        return self.spark.read.options(modifiedAfter=cutoff, timeZone="UTC")

    def _register_landed(
        self, name: str, version: Version | None, only_new: bool
    ) -> StructType:
        events_dir = self.events_folder()
        table = self.full_name(name)
        started_at = datetime.now(UTC)
        files.make_dirs(self.spark, events_dir)
        registered_at = only_new and catalog.get_table_property(
            self.spark, table, events_dir, _REGISTERED_AT
        )
        since = datetime.fromisoformat(registered_at) if registered_at else None
        new_files = (
            self._reader(since)
            .schema(schemas.RAW_ZONE)
            .parquet(events_dir)
            .inputFiles()
        )

        known_schemas = [self.spark.table(table).schema] if since else []
        known_schemas += [StructType.fromJson(version.schema)] if version else []
        if new_files:
            known_schemas.append(
                self._reader(since)
                .option("mergeSchema", True)
                .parquet(events_dir)
                .schema
            )
        schema = _merge_schemas(known_schemas or [schemas.RAW_ZONE])
        self.register(name, schema, events_dir, PARTITION_COLUMNS)
        if since:
            catalog.add_partitions(
                self.spark, table, {hour_of(path, 1) for path in new_files}
            )
        else:
            # Skip per-partition file statistics, which would be stale after the next append.
            with default_settings(
                self.spark, {"spark.sql.hive.gatherFastStats": "false"}
            ):
                self.spark.catalog.recoverPartitions(table)
        catalog.set_table_property(
            self.spark, table, _REGISTERED_AT, started_at.isoformat()
        )
        self.spark.catalog.refreshTable(table)
        return schema

    def _register_view(self, version: Version, schema: StructType) -> None:
        name = f"{EVENTS}_compacted"
        compacted_dir = self.compactions.folder
        self.register(
            name,
            with_write_column(schema),
            compacted_dir,
            [WRITE_COLUMN, *PARTITION_COLUMNS],
        )
        partition_dirs = [
            files.join_path(compacted_dir, path) for path in version.folders
        ]
        catalog.set_partitions(
            self.spark, self.full_name(name), partition_dirs, depth=3
        )
        select_sql = f"SELECT {', '.join(map(catalog.quoted_name, schema.names))} FROM"
        landed_sql = f"{select_sql} {self.full_name(f'{EVENTS}_landed')} WHERE NOT ({_is_compacted_sql(version)})"
        view_sql = f"{landed_sql} UNION ALL {select_sql} {self.full_name(name)}"
        catalog.register_view(self.spark, self.full_name(EVENTS), view_sql)


def write_hour_folders(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(
        folder, mode="append", partitionBy=PARTITION_COLUMNS, compression="snappy"
    )


def hour_partition_path() -> Column:
    """Return each row's partition path, ``dt=.../hour=...``."""
    return F.concat(F.lit("dt="), "dt", F.lit("/hour="), "hour")


def hour_of(path: str, levels_below: int = 0) -> str:
    """Extract ``dt=.../hour=...`` from a path ``levels_below`` levels under its partition."""
    return "/".join(path.split("/")[-2 - levels_below :][:2])


def _is_compacted_sql(version: Version) -> str:
    """Build a SQL predicate matching compacted landed files, which Spark can prune unopened."""
    compacted_partitions = [*map(hour_of, version.folders), *version.notes["emptied"]]
    partitions_sql = ", ".join(map(catalog.quoted_text, compacted_partitions))
    return (
        f"unix_millis(_metadata.file_modification_time) <= {version.notes['covers_millis']} AND "
        f"substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2) IN ({partitions_sql})"
    )


def _merge_schemas(source_schemas: list[StructType]) -> StructType:
    """Merge schemas, keeping each column's first type. Partition columns come last, as strings."""
    fields_by_name = {}
    for field in (field for schema in source_schemas for field in schema):
        if field.name not in PARTITION_COLUMNS:
            fields_by_name.setdefault(field.name, field)
    return StructType(
        [
            *fields_by_name.values(),
            *(schemas.RAW_ZONE[name] for name in PARTITION_COLUMNS),
        ]
    )
