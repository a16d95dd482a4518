"""UTC time arithmetic that does not depend on the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Partition column of all date-partitioned tables.
DATE_COLUMN = "event_date"

TimestampLike = Column | str | datetime


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as a whole-second interval string for windows and watermarks."""
    return f"{duration // SECOND} seconds"


def from_epoch_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def start_of_utc_day(timestamp: datetime) -> datetime:
    """Truncate ``timestamp`` to the start of its UTC day."""
    return as_utc(timestamp).replace(hour=0, minute=0, second=0, microsecond=0)


def past_date_range(as_of: datetime, days: int) -> tuple[date, date]:
    """Return the inclusive date range covering the ``days`` full UTC days before ``as_of``."""
    today = as_utc(as_of).date()
    return today - days * DAY, today - DAY


def to_timestamp_column(value: TimestampLike) -> Column:
    """Convert a column, column name or Python datetime to a timestamp column."""
    if isinstance(value, datetime):
        return F.lit(as_utc(value))
    return F.col(value) if isinstance(value, str) else value


def epoch_micros(value: TimestampLike) -> Column:
    return F.unix_micros(to_timestamp_column(value))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket_index(value: TimestampLike, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket containing ``value``, counted from the epoch."""
    return floor_div(epoch_micros(value), to_micros(width))


def floor_time(value: TimestampLike, width: timedelta) -> Column:
    """Round ``value`` down to the start of its ``width``-sized time bucket."""
    micros = epoch_micros(value)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(width))))


def shift_timestamp(value: TimestampLike, offset: timedelta) -> Column:
    return F.timestamp_micros(epoch_micros(value) + to_micros(offset))


def micros_between(start: TimestampLike, end: TimestampLike) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def whole_units_between(
    start: TimestampLike, end: TimestampLike, unit: timedelta = SECOND
) -> Column:
    """Return the elapsed time in whole units, rounded down, rather than boundaries crossed."""
    return floor_div(micros_between(start, end), to_micros(unit))


def utc_date(value: TimestampLike) -> Column:
    return F.date_from_unix_date(time_bucket_index(value, DAY).cast("int"))


def utc_hour(value: TimestampLike) -> Column:
    return F.pmod(time_bucket_index(value, HOUR), F.lit(24))


def start_of_date(day: Column) -> Column:
    return F.timestamp_micros(F.unix_date(day).cast("long") * to_micros(DAY))


def hour_partition_columns(value: TimestampLike) -> dict[str, Column]:
    """Derive the ``dt`` and ``hour`` partition columns from a timestamp."""
    return {
        "dt": utc_date(value).cast("string"),
        "hour": F.lpad(utc_hour(value).cast("string"), 2, "0"),
    }


def is_on_dates(dates: Collection[date]) -> Column:
    """Check whether a row's date partition is one of ``dates``."""
    return F.col(DATE_COLUMN).isin(
        [F.lit(day.isoformat()).cast("date") for day in sorted(dates)]
    )


def filter_since(events: DataFrame, start: datetime) -> DataFrame:
    """Filter to events at or after ``start``, pruning older date partitions if there are any."""
    if DATE_COLUMN in events.columns:
        events = events.filter(F.col(DATE_COLUMN) >= F.lit(as_utc(start).date()))
    return events.filter(F.col("event_ts") >= to_timestamp_column(start))
