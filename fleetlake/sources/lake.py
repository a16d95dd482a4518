"""Data lake layout: the raw, staging and curated zones and their tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetlake import schemas
from fleetlake.session import new_scratch_dir
from fleetlake.sources.files import join_path
from fleetlake.sources.raw_zone import RawZone
from fleetlake.sources.tables import AppendOnlyTable, Table, Zone


class StagingZone(Zone):
    """Cleaned, deduplicated events."""

    @property
    def events_clean(self) -> Table:
        return Table(self, "events_clean")


class CuratedZone(Zone):
    """The star schema and the audit trail of the ETL job that builds it."""

    @property
    def dim_facilities(self) -> Table:
        return Table(self, "dim_facilities")

    @property
    def dim_firmware(self) -> Table:
        return Table(self, "dim_firmware")

    @property
    def dim_devices(self) -> Table:
        return Table(self, "dim_devices")

    @property
    def fct_events(self) -> Table:
        return Table(self, "fct_events", by_date=True)

    @property
    def fct_errors(self) -> Table:
        return Table(self, "fct_errors", by_date=True)

    @property
    def dq_rule_report(self) -> Table:
        return Table(self, "dq_rule_report")

    @property
    def etl_runs(self) -> AppendOnlyTable:
        return AppendOnlyTable(self, "etl_runs", schemas.ETL_RUNS)


@dataclass(frozen=True)
class Lake:
    raw: RawZone
    staging: StagingZone
    curated: CuratedZone

    @classmethod
    def under(cls, spark: SparkSession, root: str, database_prefix: str = "") -> "Lake":
        """Return a lake with ``raw``, ``staging`` and ``curated`` directories under ``root``."""
        return cls(
            RawZone(spark, f"{database_prefix}raw", join_path(root, "raw")),
            StagingZone(spark, f"{database_prefix}staging", join_path(root, "staging")),
            CuratedZone(spark, f"{database_prefix}curated", join_path(root, "curated")),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in shared scratch storage, with unique database names."""
        root = new_scratch_dir(spark)
        return cls.under(spark, root, database_prefix=f"scratch_{root[-12:]}_")

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def create_databases(self) -> None:
        for zone in (self.raw, self.staging, self.curated):
            zone.create()
