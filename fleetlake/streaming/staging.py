"""Keep the clean events up to date between runs of the hourly job."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.schemas import EVENT_COLUMNS, STAGING_EVENTS
from fleetlake.sources.tables import Zone
from fleetlake.sources.upserts import UpsertTable
from fleetlake.streaming.runner import start_foreach_batch
from fleetlake.warehouse.staging import DEDUP_ORDER, filter_valid_rows


def live_events(zone: Zone) -> UpsertTable:
    return UpsertTable(
        zone, "live_events_clean", STAGING_EVENTS, "event_id", DEDUP_ORDER
    )


def start_staging_upsert(
    raw: DataFrame,
    zone: Zone,
    every: timedelta | None = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch by event ID, deduplicating the same way as a full rebuild.

    A duplicate can replace the stored row however late it arrives. Rows count as future-dated if
    they are too far after ``as_of``, which defaults to the batch's processing time.
    """
    table = live_events(zone)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(filter_valid_rows(batch_df, as_of or datetime.now(UTC)))

    return start_foreach_batch(
        raw.select(*EVENT_COLUMNS),
        process_batch,
        zone.progress_folder(table.name),
        every,
    )
