"""Versioned and append-only Parquet tables registered in the catalog."""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlake.functions.times import DATE_COLUMN
from fleetlake.sources import catalog, files
from fleetlake.sources.frames import create_empty_df
from fleetlake.sources.versions import (
    WRITE_COLUMN,
    Version,
    VersionLog,
    new_write_dir_name,
)

# Versioned tables are rewritten frequently, so use zstd to keep their files small.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class Zone:
    """A database and the storage location of its tables."""

    spark: SparkSession
    database: str
    location: str

    def __post_init__(self) -> None:
        if not self.location:
            raise ValueError(f"The zone {self.database} needs a location")
        object.__setattr__(
            self, "location", files.qualify_path(self.spark, self.location)
        )

    def create(self) -> None:
        catalog.create_database(self.spark, self.database, self.location)

    def register(
        self,
        name: str,
        schema: StructType,
        table_dir: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.create()
        catalog.register_table(
            self.spark, self.full_name(name), schema, table_dir, partition_by
        )

    def full_name(self, name: str) -> str:
        return catalog.quoted_name(self.database, name)

    def folder(self, *parts: str) -> str:
        return files.join_path(self.location, *parts)

    def progress_folder(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job that writes to this zone."""
        return self.folder("progress", job_name)

    def superseded(self, keep: int = 2) -> list[str]:
        """List each table's old write directories that its latest ``keep`` versions do not use."""
        if not files.exists(self.spark, self.location):
            return []
        table_dirs = map(self.folder, files.list_subdirs(self.spark, self.location))
        return [
            path
            for table_dir in table_dirs
            for path in VersionLog(self.spark, table_dir).superseded(keep)
        ]


@dataclass(frozen=True)
class Table:
    """A versioned table that is overwritten atomically once the new files are fully written.

    The new rows can therefore be derived from the table itself. With ``by_date``, the table is
    partitioned by ``event_date`` and individual partitions can be overwritten. With a ``schema``,
    rows are conformed to it on write, and the table reads as empty before the first write.
    """

    zone: Zone
    name: str
    by_date: bool = False
    schema: StructType | None = None

    @classmethod
    def declared(cls, zone: Zone, name: str, schema_ddl: str) -> "Table":
        return cls(zone, name, schema=StructType.fromDDL(schema_ddl))

    @classmethod
    def daily(cls, zone: Zone, name: str, schema_ddl: str) -> "Table":
        return cls(
            zone, name, True, StructType.fromDDL(f"{schema_ddl}, {DATE_COLUMN} date")
        )

    @property
    def versions(self) -> VersionLog:
        return VersionLog(self.zone.spark, self.zone.folder(self.name))

    @property
    def full_name(self) -> str:
        return self.zone.full_name(self.name)

    def exists(self) -> bool:
        has_versions = self.versions.latest_number() > 0
        return has_versions or self.zone.spark.catalog.tableExists(self.full_name)

    def notes(self) -> dict:
        """Return the progress metadata committed with the latest version."""
        version = self.versions.latest()
        return version.notes if version else {}

    def read(self) -> DataFrame:
        """Read the latest version, falling back to an externally registered table of this name."""
        version = self.versions.latest()
        if version is not None:
            return read_version(self.versions, version)
        if self.schema is not None and not self.exists():
            return create_empty_df(self.zone.spark, self.schema)
        return self.zone.spark.table(self.full_name)

    def read_from(self, first: date) -> DataFrame:
        return self.read().filter(F.col(DATE_COLUMN) >= first)

    def replace(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new version as read from storage."""
        version = self.stage(rows, **notes)
        self.publish(version)
        return read_version(self.versions, version)

    def replace_dates(
        self, rows: DataFrame, dates: Collection[date], **notes: object
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``rows``, retaining all other partitions."""
        replaced_dates = {day.isoformat() for day in dates}
        self._publish_beside(
            self.stage(rows, **notes), lambda day: day not in replaced_dates
        )

    def replace_from(self, rows: DataFrame, first: date, **notes: object) -> None:
        """Overwrite all partitions dated ``first`` or later with ``rows``."""
        self._publish_beside(
            self.stage(rows, **notes), lambda day: day < first.isoformat()
        )

    def stage(self, rows: DataFrame, **notes: object) -> Version:
        """Write the next version's data files, which readers cannot see until it is published."""
        version_number = self.versions.latest_number() + 1
        write_dir = new_write_dir_name(version_number)
        output_path = self.zone.folder(self.name, write_dir)
        if self.schema is not None:
            rows = rows.to(self.schema)
        if self.by_date:
            rebalance_by_date(rows).write.options(**_COMPRESSION_OPTIONS).partitionBy(
                DATE_COLUMN
            ).parquet(output_path)
            data_dirs = [
                f"{write_dir}/{name}"
                for name in files.list_subdirs(self.zone.spark, output_path)
            ]
        else:
            rows.write.options(**_COMPRESSION_OPTIONS).parquet(output_path)
            data_dirs = [write_dir]
        return Version(version_number, data_dirs, rows.schema.jsonValue(), notes)

    def publish(self, version: Version) -> None:
        """Commit a staged version to the version log, then update the catalog."""
        self.versions.add(version)
        self._register(version)

    def _publish_beside(
        self, staged: Version, should_retain: Callable[[str], bool]
    ) -> None:
        previous = self.versions.get(staged.number - 1)
        previous_dirs = previous.folders if previous else []
        retained_dirs = [
            path
            for path in previous_dirs
            if should_retain(catalog.parse_partition_value(path))
        ]
        self.publish(replace(staged, folders=[*retained_dirs, *staged.folders]))

    def _register(self, version: Version) -> None:
        schema = StructType.fromJson(version.schema)
        data_dirs = [self.zone.folder(self.name, path) for path in version.folders]
        if self.by_date:
            self.zone.register(
                self.name, schema, self.zone.folder(self.name), [DATE_COLUMN]
            )
            # Include the previous version, in case the job stopped before registering it.
            recent_dirs = version.written_since(version.number - 1)
            moved_dirs = [self.zone.folder(self.name, path) for path in recent_dirs]
            catalog.set_partitions(
                self.zone.spark, self.full_name, data_dirs, moved=moved_dirs
            )
        else:
            self.zone.register(self.name, schema, data_dirs[0])


@dataclass(frozen=True)
class SegmentedTable(Table):
    """A date-partitioned table where ``replace_dates`` can also append to retained partitions.

    A date can then span several segments, identified in the catalog by the ``write`` column.
    """

    by_date: bool = True

    def pieces(self) -> Counter[date]:
        version = self.versions.latest()
        segment_dirs = version.folders if version else []
        return Counter(
            date.fromisoformat(catalog.parse_partition_value(path))
            for path in segment_dirs
        )

    def _register(self, version: Version) -> None:
        schema = with_write_column(StructType.fromJson(version.schema))
        partition_by = [WRITE_COLUMN, DATE_COLUMN]
        self.zone.register(self.name, schema, self.zone.folder(self.name), partition_by)
        segment_dirs = [self.zone.folder(self.name, path) for path in version.folders]
        catalog.set_partitions(
            self.zone.spark, self.full_name, segment_dirs, depth=len(partition_by)
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table, such as the audit trail. It reads as empty before the first write."""

    zone: Zone
    name: str
    schema: StructType

    @property
    def folder(self) -> str:
        return self.zone.folder(self.name)

    def exists(self) -> bool:
        return files.exists(self.zone.spark, self.folder)

    def create(self) -> None:
        if not self.zone.spark.catalog.tableExists(self.zone.full_name(self.name)):
            files.make_dirs(self.zone.spark, self.folder)
            self.zone.register(self.name, self.schema, self.folder)

    def read(self) -> DataFrame:
        if not self.exists():
            return create_empty_df(self.zone.spark, self.schema)
        return self.zone.spark.read.schema(self.schema).parquet(self.folder)

    def append(self, rows: DataFrame) -> None:
        self.create()
        rows.to(self.schema).write.mode("append").parquet(self.folder)
        self.zone.spark.catalog.refreshTable(self.zone.full_name(self.name))


def rebalance_by_date(rows: DataFrame) -> DataFrame:
    """Rebalance so small date partitions get one file and large ones are split across tasks."""
    return rows.hint("rebalance", DATE_COLUMN)


def read_version(version_log: VersionLog, version: Version) -> DataFrame:
    """Read a snapshot of the table at the given version."""
    schema = StructType.fromJson(version.schema)
    if not version.folders:
        return create_empty_df(version_log.spark, schema)
    data_dirs = [files.join_path(version_log.folder, path) for path in version.folders]
    reader = version_log.spark.read.schema(with_write_column(schema)).option(
        "basePath", version_log.folder
    )
    return reader.parquet(*data_dirs).selectExpr(
        *map(catalog.quoted_name, schema.names)
    )


def with_write_column(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(WRITE_COLUMN, StringType())])
