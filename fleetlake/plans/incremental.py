"""Incrementally load newly landed rows into a date-partitioned table of clean events.

Loads are append-only. Each writes its new events, flagging those that supersede a stored event,
and the future-dated rows that a later load must reprocess. Superseded events are filtered out at
read time (merge-on-read), and ``merge_pieces`` can be run at any time to remove them permanently.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import has_required_fields
from fleetlake.functions.times import (
    DATE_COLUMN,
    as_utc,
    to_timestamp_column,
    is_on_dates,
    utc_date,
)
from fleetlake.operators.narrowing import prefilter_by_keys, split_by_keys
from fleetlake.operators.picks import max_row_per_key
from fleetlake.schemas import EVENT_COLUMNS, STAGING_COLUMNS
from fleetlake.sources import catalog
from fleetlake.sources.tables import SegmentedTable, Table, Zone, read_version
from fleetlake.sources.workspace import Workspace
from fleetlake.warehouse.staging import DEDUP_ORDER, clean_events, is_future

NAME = "fct_events_incremental"


@dataclass(frozen=True)
class IncrementalFacts:
    """Clean events with ``event_date`` and ``load_no``, the load that first delivered each row.

    Exposed to SQL as the ``fct_events_incremental`` view.
    """

    zone: Zone

    @property
    def stored(self) -> SegmentedTable:
        """All loaded rows. A row that supersedes another has that row's date in ``replaced_date``."""
        return SegmentedTable(self.zone, f"{NAME}_rows")

    @property
    def pending(self) -> Table:
        """Landed rows that are deferred because their timestamps are too far in the future."""
        return Table(self.zone, f"{NAME}_pending")

    def loaded_before(self) -> datetime | None:
        """All rows that landed before this time have been seen."""
        watermark = self.stored.notes().get("landed_before")
        return datetime.fromisoformat(watermark) if watermark else None

    def read(self) -> DataFrame:
        """Return the current version of each event, excluding superseded rows."""
        stored_df = self.stored.read()
        updated_ids_df = stored_df.filter(F.col("replaced_date").isNotNull()).select(
            "event_id"
        )
        candidates_df, unchanged_df = split_by_keys(
            stored_df, updated_ids_df, "event_id"
        )
        latest_df = max_row_per_key(candidates_df, ["event_id"], ["load_no"])
        return unchanged_df.unionByName(latest_df).drop("replaced_date")

    def load(self, raw_df: DataFrame, landed_before: datetime, as_of: datetime) -> None:
        """Upsert the raw rows that landed since the last load and before ``landed_before``.

        The result matches a full rebuild: a late-arriving duplicate replaces the stored event if
        deduplication would have selected it, even when that moves the event to another date. The
        watermark is committed atomically with the rows, so loads are idempotent.
        """
        checkpoint = self.stored.notes()
        watermark = self.loaded_before()
        if watermark and as_utc(landed_before) <= watermark:
            self._register()
            return
        batch_df = raw_df.filter(
            F.col("landed_at") < to_timestamp_column(landed_before)
        )
        if watermark:
            pending_version = self.pending.versions.get(checkpoint["pending"])
            new_df = batch_df.filter(
                F.col("landed_at") >= to_timestamp_column(watermark)
            ).select(*EVENT_COLUMNS)
            batch_df = new_df.unionByName(
                read_version(self.pending.versions, pending_version)
            )

        load_no = checkpoint.get("load_no", 0) + 1
        incoming_df = clean_events(batch_df, as_of).withColumns(
            {DATE_COLUMN: utc_date("event_ts"), "load_no": F.lit(load_no)}
        )
        future_df = batch_df.filter(has_required_fields() & is_future(as_of))
        self.pending.replace(future_df.select(*EVENT_COLUMNS).distinct())
        new_checkpoint = {
            "load_no": load_no,
            "landed_before": as_utc(landed_before).isoformat(),
            "pending": self.pending.versions.latest_number(),
        }
        with Workspace(self.zone.spark) as workspace:
            upserts_df = incoming_df.withColumn("replaced_date", _null_date())
            if watermark:
                upserts_df = _select_rows_to_upsert(
                    incoming_df, self.stored.read(), workspace
                )
            self.stored.replace_dates(upserts_df, [], **new_checkpoint)
        self._register()

    def merge_pieces(self, min_segments: int = 2) -> list[date]:
        """Remove superseded rows and compact dates with ``min_segments`` or more segments into one.

        Return the dates that were rewritten.
        """
        updates_df = self.stored.read().filter(F.col("replaced_date").isNotNull())
        new_dates, replaced_dates = updates_df.agg(
            *map(F.collect_set, (DATE_COLUMN, "replaced_date"))
        ).first()
        fragmented_dates = (
            day for day, count in self.stored.pieces().items() if count >= min_segments
        )
        if dates := sorted({*new_dates, *replaced_dates, *fragmented_dates}):
            compacted_df = (
                self.read()
                .filter(is_on_dates(dates))
                .withColumn("replaced_date", _null_date())
            )
            self.stored.replace_dates(compacted_df, dates, **self.stored.notes())
        return dates

    def _register(self) -> None:
        table_name = self.stored.full_name
        columns = ", ".join([*STAGING_COLUMNS, DATE_COLUMN, "load_no"])
        view_sql = f"""
            SELECT {columns} FROM {table_name} AS stored LEFT ANTI JOIN {table_name} AS later
            ON later.replaced_date IS NOT NULL
                AND later.event_id = stored.event_id AND later.load_no > stored.load_no"""
        catalog.register_view(self.zone.spark, self.zone.full_name(NAME), view_sql)


def _null_date() -> Column:
    return F.lit(None).cast("date")


def _select_rows_to_upsert(
    incoming_df: DataFrame, stored_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return incoming rows that are new or sort before the stored event in ``DEDUP_ORDER``.

    Timestamps cannot tie on dates with no incoming rows, so the tiebreaker columns are not read
    from those partitions.
    """
    incoming_df, metrics = workspace.store_measured(
        incoming_df, dates=F.collect_set(DATE_COLUMN)
    )
    is_batch_date = is_on_dates(metrics["dates"])
    other_dates_df = stored_df.filter(~is_batch_date).select(
        "event_id", "event_ts", DATE_COLUMN, "load_no"
    )
    existing_df = stored_df.filter(is_batch_date).unionByName(
        other_dates_df, allowMissingColumns=True
    )
    candidates_df = prefilter_by_keys(existing_df, incoming_df, "event_id")
    current_df = max_row_per_key(candidates_df, ["event_id"], ["load_no"]).select(
        "event_id",
        F.struct(*DEDUP_ORDER).alias("rival"),
        F.col(DATE_COLUMN).alias("replaced_date"),
    )
    should_upsert = F.col("rival").isNull() | (F.struct(*DEDUP_ORDER) < F.col("rival"))
    return (
        incoming_df.join(current_df, "event_id", "left")
        .filter(should_upsert)
        .drop("rival")
    )
