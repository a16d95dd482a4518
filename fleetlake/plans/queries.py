"""Run each job against an extract in its own scratch lake and report on the output."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.times import DAY
from fleetlake.ingest.backfill import load_export
from fleetlake.ingest.stream import start_ingest
from fleetlake.plans.hourly import rebuild_tables, run_hourly, count_table_rows
from fleetlake.plans.incremental import IncrementalFacts
from fleetlake.plans.verify import MAX_COUNT_GAP, compare_stored_counts
from fleetlake.sources.extract import AS_OF, read_runs, read_table, read_table_stream
from fleetlake.sources.lake import Lake
from fleetlake.warehouse.facts import compute_daily_facility_totals, event_facts
from fleetlake.warehouse.staging import read_clean_events

_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)


def hourly_etl(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the hourly job on the prior device dimension and return one row per table written."""
    lake = Lake.scratch(spark)
    lake.curated.dim_devices.replace(read_table(spark, data_dir, "prior_dim_devices"))
    # Report a staging/fact row count mismatch in the ``verified`` column instead of raising.
    read_raw = partial(read_table, spark, data_dir, "raw_events")
    run = run_hourly(lake, as_of, open_raw=read_raw, threshold=math.inf)
    return count_table_rows(lake).withColumns(
        {
            "raw_records_read": F.lit(run.raw_records_read).cast("long"),
            "rejected_records": F.lit(run.rejected_records).cast("long"),
            "status": F.lit(run.status),
            "verified": F.lit(run.count_gap <= MAX_COUNT_GAP),
        }
    )


def verify_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the row count check on facts joined to the prior dimension without merging it first."""
    lake = Lake.scratch(spark)
    events = lake.staging.events_clean.replace(
        read_clean_events(spark, data_dir, as_of)
    )
    stale_devices = read_table(spark, data_dir, "prior_dim_devices")
    lake.curated.fct_events.replace(event_facts(events, stale_devices))
    return compare_stored_counts(lake.staging, lake.curated)


def end_to_end_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF + DAY
) -> DataFrame:
    """Load raw, backfill and stream events, run the hourly job and return daily facility totals."""
    lake = Lake.scratch(spark)
    lake.raw.append_events(read_table(spark, data_dir, "raw_events"))
    load_export(
        lake.raw, read_table(spark, data_dir, "backfill_records"), "backfill_records"
    )
    start_ingest(
        read_table_stream(spark, data_dir, "stream_records"), lake.raw
    ).awaitTermination()
    run_hourly(lake, as_of)
    curated = lake.curated
    return compute_daily_facility_totals(
        curated.fct_events.read(), curated.fct_errors.read(), curated.dim_devices.read()
    )


def incremental_fact_load(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    cutoffs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Load raw events incrementally up to each cutoff, then the rest, and return the fact table.

    By default, the cutoffs are two days and one day before ``as_of``.
    """
    raw_df = read_table(spark, data_dir, "raw_events")
    fact_table = IncrementalFacts(Lake.scratch(spark).curated)
    if cutoffs is None:
        cutoffs = (as_of - 2 * DAY, as_of - DAY)
    for landed_before in (*cutoffs, _MAX_TIMESTAMP):
        fact_table.load(raw_df, landed_before, as_of)
    detail_columns = ("event_type", "severity", "metrics_json", "event_date", "load_no")
    return fact_table.read().select(
        "event_id", "device_id", "event_ts", *detail_columns
    )
