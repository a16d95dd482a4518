"""Helpers for idempotent micro-batch writes, so that a retried batch is applied only once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import DATE_COLUMN, is_on_dates
from fleetlake.session import materialize_with_metrics
from fleetlake.sources.tables import Table


def upsert_by_date(
    table: Table, updates: DataFrame, key_columns: Sequence[str]
) -> list[date]:
    """Upsert ``updates`` on ``key_columns`` and return the dates of the rewritten partitions."""
    updates, metrics = materialize_with_metrics(
        updates, dates=F.collect_set(DATE_COLUMN)
    )
    if metrics["dates"]:
        unchanged_df = (
            table.read()
            .filter(is_on_dates(metrics["dates"]))
            .join(updates, list(key_columns), "left_anti")
        )
        table.replace_dates(unchanged_df.unionByName(updates), metrics["dates"])
    return metrics["dates"]


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's last write was ``batch_id``, as when a restart retries a batch."""
    last_batch_id = table.notes().get("read_no", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.full_name} is ahead of its stream, whose progress was lost"
        )
    return last_batch_id == batch_id
