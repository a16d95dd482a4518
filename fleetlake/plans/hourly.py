"""Hourly job: rebuild staging and the star schema from the raw zone, then audit and verify the run."""

import logging
import traceback
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.plans.device_merge import stage_devices
from fleetlake.plans.verify import MAX_COUNT_GAP, verify_load
from fleetlake.schemas import ETL_RUNS
from fleetlake.session import run_concurrently, materialize_with_metrics
from fleetlake.sources.frames import create_single_row_df
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import Table
from fleetlake.sources.versions import Version
from fleetlake.warehouse.dimensions import (
    build_facility_dimension,
    build_firmware_dimension,
    aggregate_state_spans,
)
from fleetlake.warehouse.facts import error_facts, event_facts
from fleetlake.warehouse.staging import clean_events

logger = logging.getLogger(__name__)

# Returns the raw events. Called on every attempt so that failures to open them are audited too.
# Returning the same DataFrame object on a retry signals that the events have not changed.
RawReader = Callable[[], DataFrame]

# Called with each table as soon as its new version is published.
PublishCallback = Callable[[Table], None]


@dataclass
class EtlRun:
    """Audit record and verification result for one attempt of the hourly job."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    raw_records_read: int = 0
    clean_records_written: int = 0
    status: str = "failed"
    failure_reason: str | None = None
    count_gap: float | None = None

    @property
    def rejected_records(self) -> int:
        return max(self.raw_records_read - self.clean_records_written, 0)


@dataclass
class RunProgress:
    """Intermediate results derived from ``raw``, shared across attempts so a retry can resume."""

    raw: DataFrame | None = None
    raw_count: int = 0
    staging_version: int | None = None
    spans: DataFrame | None = None
    clean_count: int = 0


def log_published(table: Table) -> None:
    logger.info("Published %s", table.full_name)


def run_hourly(
    lake: Lake,
    as_of: datetime,
    *,
    open_raw: RawReader | None = None,
    retries: int = 1,
    threshold: float = MAX_COUNT_GAP,
) -> EtlRun:
    """Rebuild the tables, audit every attempt, and raise if verification fails.

    Raw events come from ``open_raw`` if given, otherwise from the lake's raw zone after new data
    is registered. A retry skips counting and cleaning events that were already processed.
    """
    progress = RunProgress()

    def read_raw_zone() -> DataFrame:
        lake.raw.register_events()
        raw_df = lake.raw.read_events()
        previous_df = progress.raw
        # Raw files are immutable, so the same file list implies the same events.
        is_unchanged = previous_df is not None and {*raw_df.inputFiles()} == {
            *previous_df.inputFiles()
        }
        return previous_df if is_unchanged else raw_df

    def run_attempt() -> EtlRun:
        return rebuild_with_audit(
            lake, open_raw or read_raw_zone, as_of, progress=progress
        )

    run = run_with_retries(run_attempt, retries)
    counts = verify_load(
        lake.staging, lake.curated, threshold, run.clean_records_written
    )
    run.count_gap = counts.delta
    return run


def run_with_retries(run_attempt: Callable[[], EtlRun], retries: int) -> EtlRun:
    """Call ``run_attempt``, retrying up to ``retries`` times on failure."""
    for _ in range(retries):
        try:
            return run_attempt()
        except Exception as error:
            logger.warning("The run failed and is tried again: %s", error)
    return run_attempt()


def rebuild_with_audit(
    lake: Lake,
    open_raw: RawReader,
    as_of: datetime,
    on_published: PublishCallback = log_published,
    progress: RunProgress | None = None,
) -> EtlRun:
    """Rebuild the tables and append one audit row. Failures are recorded and then re-raised.

    Attempts of the same run, with the same ``lake`` and ``as_of``, may share ``progress``.
    """
    run = EtlRun()
    progress = progress or RunProgress()
    try:
        raw_df = open_raw()
        if raw_df is not progress.raw:
            progress.raw_count = raw_df.count()
            progress.raw, progress.staging_version = raw_df, None
        run.raw_records_read = progress.raw_count
        run.clean_records_written = rebuild_tables(
            lake, raw_df, as_of, on_published, progress
        )
        run.status = "success"
    except BaseException as error:
        run.failure_reason = f"{error!r}\n{''.join(traceback.format_exception(error))}"
        raise
    finally:
        audit_fields = {
            "ended_at": datetime.now(UTC),
            "rejected_records": run.rejected_records,
        }
        lake.curated.etl_runs.append(
            create_single_row_df(lake.spark, ETL_RUNS, asdict(run) | audit_fields)
        )
    return run


def rebuild_tables(
    lake: Lake,
    raw: DataFrame,
    as_of: datetime,
    on_published: PublishCallback = log_published,
    progress: RunProgress | None = None,
) -> int:
    """Replace staging, then the dimensions, then the facts, in ``get_star_schema_tables`` order.

    Tables in the same layer are written concurrently. Only the device dimension depends on its
    previous contents, and its merge is idempotent, so reruns are safe.

    A single scan of the stored clean events feeds all dimensions and yields the clean event count,
    which is returned. Staging is reused if its version still matches the one in ``progress``.
    """

    def replace_layer(tables: list[Table], *stage_fns: Callable[[], Version]) -> None:
        for table, version in zip(
            tables, run_concurrently(lake.spark, *stage_fns), strict=True
        ):
            table.publish(version)
            on_published(table)

    lake.create_databases()
    staging, dim_facilities, dim_firmware, dim_devices, fct_events, fct_errors = (
        get_star_schema_tables(lake)
    )
    progress = progress or RunProgress()
    if progress.staging_version != staging.versions.latest_number():
        replace_layer([staging], lambda: staging.stage(clean_events(raw, as_of)))
        progress.spans, metrics = materialize_with_metrics(
            aggregate_state_spans(staging.read()), events=F.sum("event_count")
        )
        progress.clean_count = metrics["events"] or 0
        progress.staging_version = staging.versions.latest_number()
    events_df = staging.read()
    spans_df = progress.spans
    first_seen_df = spans_df.select(
        "firmware_version", F.col("first_ts").alias("event_ts")
    )
    replace_layer(
        [dim_facilities, dim_firmware, dim_devices],
        lambda: dim_facilities.stage(build_facility_dimension(spans_df)),
        lambda: dim_firmware.stage(build_firmware_dimension(first_seen_df)),
        lambda: stage_devices(dim_devices, spans_df, as_of, keep_absent=False),
    )
    devices_df = dim_devices.read()
    replace_layer(
        [fct_events, fct_errors],
        lambda: fct_events.stage(event_facts(events_df, devices_df)),
        lambda: fct_errors.stage(error_facts(events_df, devices_df)),
    )
    return progress.clean_count


def get_star_schema_tables(lake: Lake) -> list[Table]:
    """Return the six tables that a run replaces, in publish order."""
    curated = lake.curated
    dimensions = [curated.dim_facilities, curated.dim_firmware, curated.dim_devices]
    return [
        lake.staging.events_clean,
        *dimensions,
        curated.fct_events,
        curated.fct_errors,
    ]


def count_table_rows(lake: Lake) -> DataFrame:
    """Return the name, zone and row count of each of the six tables, queried through the catalog."""

    def build_count_query(table: Table) -> str:
        zone = "staging" if table.zone is lake.staging else "curated"
        labels = f"'{table.name}' AS table_name, '{zone}' AS zone"
        return f"SELECT {labels}, count(*) AS row_count FROM {table.full_name}"

    return lake.spark.sql(
        " UNION ALL ".join(map(build_count_query, get_star_schema_tables(lake)))
    )
