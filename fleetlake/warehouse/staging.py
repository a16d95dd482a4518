"""Clean raw events: drop incomplete and future-dated rows, then deduplicate by event ID."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.events import has_required_fields
from fleetlake.functions.times import HOUR, to_timestamp_column
from fleetlake.operators.narrowing import prefilter_by_keys
from fleetlake.operators.picks import least_of_copies, least_per_key
from fleetlake.schemas import EVENT_COLUMNS, STAGING_COLUMNS
from fleetlake.sources.extract import read_table

# Maximum forward clock skew allowed before a device's events are excluded.
FUTURE_TOLERANCE = HOUR

# Deduplication keeps the first row per event in ascending order of these columns.
DEDUP_ORDER = (
    "event_ts",
    *(name for name in STAGING_COLUMNS[1:] if name != "event_ts"),
)


def is_future(as_of: datetime) -> Column:
    return F.col("timestamp") > to_timestamp_column(as_of + FUTURE_TOLERANCE)


def filter_valid_rows(raw_df: DataFrame, as_of: datetime) -> DataFrame:
    """Drop incomplete and future-dated rows, and project to the staging schema."""
    valid_df = raw_df.filter(has_required_fields() & ~is_future(as_of))
    return valid_df.select(*EVENT_COLUMNS).toDF(*STAGING_COLUMNS)


def clean_events(
    raw_df: DataFrame,
    as_of: datetime,
    *columns: str,
    since: datetime | None = None,
    event_types: Sequence[str] = (),
) -> DataFrame:
    """Return the earliest valid row per event, breaking ties by ``DEDUP_ORDER``.

    ``columns`` selects what to return in addition to ``event_id`` and ``event_ts``; ``since`` and
    ``event_types`` filter the events. The result is equivalent to filtering and projecting after
    deduplication, but the optimizer cannot push those steps below it, so that is done here.
    Columns after the last required one in ``DEDUP_ORDER`` are never read, and little data is
    shuffled for rows that fail the filters. With no projection or filter, only events that have
    duplicates are shuffled.
    """
    output_columns = ("event_id", "event_ts", *columns) if columns else STAGING_COLUMNS
    conditions = {}
    if since is not None:
        conditions["event_ts"] = F.col("event_ts") >= to_timestamp_column(since)
    if event_types:
        conditions["event_type"] = F.col("event_type").isin(*event_types)
    order_columns = _dedup_order_prefix(*output_columns[1:], *conditions)
    valid_df = filter_valid_rows(raw_df, as_of).select("event_id", *order_columns)
    if not conditions:
        deduplicate = least_per_key if columns else least_of_copies
        return deduplicate(valid_df, ["event_id"], order_columns).select(
            *output_columns
        )

    # A row that fails the filter can still outrank a matching duplicate. The sort prefix through
    # the last filter column determines that, so the trailing columns can be nulled for such rows.
    predicate = reduce(and_, conditions.values())
    trailing_columns = order_columns[len(_dedup_order_prefix(*conditions)) :]
    matching_df = raw_df.withColumnRenamed("timestamp", "event_ts").filter(predicate)
    candidates_df = prefilter_by_keys(valid_df, matching_df, "event_id").withColumns(
        {name: F.when(predicate, F.col(name)) for name in trailing_columns}
    )
    return (
        least_per_key(candidates_df, ["event_id"], order_columns)
        .filter(predicate)
        .select(*output_columns)
    )


def read_clean_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    *columns: str,
    since: datetime | None = None,
) -> DataFrame:
    """Read and clean the events in an extract."""
    return clean_events(
        read_table(spark, data_dir, "raw_events"), as_of, *columns, since=since
    )


def read_clean_errors(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    *columns: str,
    since: datetime | None = None,
) -> DataFrame:
    """Read and clean the error events in an extract."""
    raw_df = read_table(spark, data_dir, "raw_events")
    return clean_events(raw_df, as_of, *columns, since=since, event_types=["error"])


def _dedup_order_prefix(*columns: str) -> tuple[str, ...]:
    return DEDUP_ORDER[: max(map(DEDUP_ORDER.index, columns)) + 1]
