"""Event and error rollups by facility, region and fleet."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import (
    error_rate,
    is_critical,
    region,
    sum_columns,
    event_count_aggs_since,
)
from fleetlake.functions.times import WEEK, to_timestamp_column
from fleetlake.warehouse.dimensions import get_latest_device_states


def error_rollup(
    events: DataFrame, as_of: datetime, period: timedelta = WEEK
) -> DataFrame:
    """Roll up totals by facility, region and fleet, attributing devices to their current facility."""
    start = as_of - period
    critical_count = F.count_if(
        is_critical() & (F.col("event_ts") >= to_timestamp_column(start))
    )
    rollup_level = (
        F.when(F.grouping("region") == 1, "fleet")
        .when(F.grouping("facility_id") == 1, "region")
        .otherwise("facility")
    )
    count_cols = ("total_events", "error_count", "critical_count")
    return (
        get_latest_device_states(
            events,
            *event_count_aggs_since(start),
            critical_count.alias("critical_count")
        )
        .filter(F.col("total_events") > 0)
        .withColumn("region", region())
        .rollup("region", "facility_id")
        .agg(
            rollup_level.alias("rollup_level"),
            F.count("*").alias("device_count"),
            *sum_columns(*count_cols)
        )
        .select("rollup_level", "region", "facility_id", "device_count", *count_cols)
        .withColumn("error_rate", error_rate())
    )
