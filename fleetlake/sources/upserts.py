"""Merge-on-read upserts for tables too large to rewrite, keeping the minimum row per key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.operators.narrowing import split_by_keys
from fleetlake.operators.picks import least_of_copies
from fleetlake.sources import catalog
from fleetlake.sources.tables import Zone, read_version, with_write_column
from fleetlake.sources.versions import (
    WRITE_COLUMN,
    Version,
    VersionLog,
    new_write_dir_name,
)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: upserts are appended, and reads keep the minimum row per key.

    The cost of an upsert therefore depends on its input size rather than the table size. Once later
    writes add up to the size of an earlier one, the next upsert compacts them together, keeping the
    number of writes logarithmic. The view ``name`` exposes the deduplicated rows to SQL users.
    """

    zone: Zone
    name: str
    schema: StructType
    key: str
    order: Sequence[str]

    @property
    def versions(self) -> VersionLog:
        return VersionLog(self.zone.spark, self.zone.folder(self.name))

    def read(self) -> DataFrame:
        """Read deduplicated rows. From the large base write, only updated keys are shuffled."""
        version = self._latest()
        base_df = self._rows(replace(version, folders=version.folders[:1]))
        if len(version.folders) < 2:
            return base_df
        updates_df = self._rows(replace(version, folders=version.folders[1:]))
        matched_df, unmatched_df = split_by_keys(base_df, updates_df, self.key)
        return unmatched_df.unionByName(
            least_of_copies(matched_df.union(updates_df), [self.key], self.order)
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, keeping the first row per key when sorted ascending by ``order``."""
        current = self._latest()
        row_counts = current.notes["rows"]
        compaction_candidates = (
            i for i, count in enumerate(row_counts) if count <= sum(row_counts[i + 1 :])
        )
        num_retained = next(compaction_candidates, len(row_counts))
        to_compact_df = self._rows(
            replace(current, folders=current.folders[num_retained:])
        )

        observation = Observation()
        write_dir = new_write_dir_name(current.number + 1)
        merged_df = least_of_copies(
            to_compact_df.unionByName(df), [self.key], self.order
        )
        observed_df = merged_df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(self.zone.folder(self.name, write_dir))

        metadata = {"rows": [*row_counts[:num_retained], observation.get["rows"]]}
        new_version = Version(
            current.number + 1,
            [*current.folders[:num_retained], write_dir],
            current.schema,
            metadata,
        )
        self.versions.add(new_version)
        self._register(new_version)

    def _latest(self) -> Version:
        return self.versions.latest() or Version(
            0, [], self.schema.jsonValue(), {"rows": []}
        )

    def _rows(self, version: Version) -> DataFrame:
        return read_version(self.versions, version)

    def _register(self, version: Version) -> None:
        zone = self.zone
        writes_name = f"{self.name}_writes"
        zone.register(
            writes_name,
            with_write_column(self.schema),
            self.versions.folder,
            [WRITE_COLUMN],
        )
        write_dirs = [zone.folder(self.name, path) for path in version.folders]
        catalog.set_partitions(zone.spark, zone.full_name(writes_name), write_dirs)
        columns = ", ".join(map(catalog.quoted_name, self.schema.names))
        order_by = ", ".join(map(catalog.quoted_name, self.order))
        key = catalog.quoted_name(self.key)
        base_write_id = catalog.parse_partition_value(version.folders[0])
        writes_table = zone.full_name(writes_name)
        updated_keys_sql = f"(SELECT {key} FROM {writes_table} WHERE {WRITE_COLUMN} <> '{base_write_id}')"
        zone.spark.sql(f"""
            CREATE OR REPLACE VIEW {zone.full_name(self.name)} AS
            SELECT {columns} FROM {writes_table} LEFT ANTI JOIN {updated_keys_sql} USING ({key})
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS _rank
                FROM {writes_table} LEFT SEMI JOIN {updated_keys_sql} USING ({key})
            ) WHERE _rank = 1
            """)
