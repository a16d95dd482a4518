"""Event expressions: error predicates, region extraction, count aggregates and gauge parsing."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.parsing import (
    with_columns_evaluated_once,
    parse_json_numeric_map,
)
from fleetlake.functions.times import HOUR, floor_time, to_timestamp_column
from fleetlake.schemas import REQUIRED_FIELDS

CORE_GAUGES = ("cpu_pct", "mem_pct", "temp_c")


def has_required_fields() -> Column:
    """Check that all required fields of a raw row are non-null; empty strings count as present."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in REQUIRED_FIELDS))


def is_error() -> Column:
    return F.col("event_type") == "error"


def is_critical() -> Column:
    return F.col("severity") == "critical"


def region() -> Column:
    """Extract the region code from the facility ID, e.g. ``eu`` from ``fac-eu-01``."""
    return F.substring("facility_id", 5, 2)


def event_count_aggs() -> list[Column]:
    """Return the ``total_events`` and ``error_count`` aggregate expressions."""
    return [
        F.count("*").alias("total_events"),
        F.count_if(is_error()).alias("error_count"),
    ]


def event_count_aggs_since(start: datetime) -> list[Column]:
    """Like ``event_count_aggs``, but count only events at or after ``start``."""
    is_recent = F.col("event_ts") >= to_timestamp_column(start)
    return [
        F.count_if(is_recent).alias("total_events"),
        F.count_if(is_recent & is_error()).alias("error_count"),
    ]


def hour_bucket(timestamp_col: str = "event_ts") -> Column:
    return floor_time(timestamp_col, HOUR).alias("hour_bucket")


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's original name."""
    return [F.sum(name).alias(name) for name in names]


def error_rate() -> Column:
    return F.try_divide("error_count", "total_events")


def explode_gauge_readings(events: DataFrame) -> DataFrame:
    """Explode ``metrics_json`` into one (``metric_name``, ``value``) row per top-level number."""
    gauges = parse_json_numeric_map(F.col("metrics_json"))
    readings = events.select("*", F.explode(gauges).alias("metric_name", "value"))
    return readings.filter(_is_finite(F.col("value"))).drop("metrics_json")


def with_gauge_columns(events: DataFrame, *names: str) -> DataFrame:
    """Replace ``metrics_json`` with one column per named gauge, null unless a finite number."""
    parsed = with_columns_evaluated_once(
        events, _gauges=parse_json_numeric_map(F.col("metrics_json"))
    )
    gauges = {name: F.col("_gauges")[name] for name in names}
    finite_gauges = {
        name: F.when(_is_finite(value), value) for name, value in gauges.items()
    }
    return parsed.withColumns(finite_gauges).drop("_gauges", "metrics_json")


def _is_finite(value: Column) -> Column:
    """Check that a value is finite; a JSON number can overflow a double and corrupt any sum."""
    return F.abs(value) < math.inf
