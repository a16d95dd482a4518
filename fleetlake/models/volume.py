"""Forecast hourly event volume per facility, for ingest sizing and detecting missing traffic.

The forecast is a daily level multiplied by an hour-of-day seasonal factor. The level is an
exponentially weighted average that favors recent days, since devices are added and removed.
Seasonality is estimated over the whole week, since a facility's working hours are stable.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import (
    HOUR,
    epoch_micros,
    to_micros,
    start_of_date,
    utc_date,
    utc_hour,
)

HISTORY_DAYS = 7

# Exponential decay factor for the level: each day's weight relative to the following day's.
DAILY_DECAY = 0.6

# Pseudocount added to each hour, which smooths the seasonality of low-volume facilities.
SEASONALITY_PRIOR = 2

_HOURS_PER_DAY = 24


def volume_forecast(events: DataFrame, forecast_date: date) -> DataFrame:
    """Return forecast and actual event counts for each hour of ``forecast_date``.

    Only facilities that were active in the preceding week are included.
    """
    age_days = F.date_diff(F.lit(forecast_date), utc_date("event_ts"))
    counts_by_age = F.array(
        *(F.count_if(F.col("age") == days_ago) for days_ago in range(HISTORY_DAYS + 1))
    )
    weights = {
        days_ago: DAILY_DECAY**days_ago for days_ago in range(1, HISTORY_DAYS + 1)
    }
    counts, hour = F.col("by_age"), F.col("hour")
    weighted_total = sum(
        F.sum(counts[days_ago]) * weight for days_ago, weight in weights.items()
    )
    history_count = sum(counts[days_ago] for days_ago in weights)
    hourly_counts = F.struct(history_count.alias("usual"), counts[0].alias("actual"))
    facility_stats = (
        events.withColumn("age", age_days)
        .filter(F.col("age").between(0, HISTORY_DAYS))
        .groupBy("facility_id", utc_hour("event_ts").alias("hour"))
        .agg(counts_by_age.alias("by_age"))
        .groupBy("facility_id")
        .agg(
            (weighted_total / sum(weights.values())).alias("level"),
            F.sum(history_count).alias("week"),
            F.map_from_entries(F.collect_list(F.struct(hour, hourly_counts))).alias(
                "hours"
            ),
        )
        .filter(F.col("week") > 0)
    )

    def get_hourly_count(field: str) -> Column:
        return F.coalesce(F.col("hours")[hour][field], F.lit(0))

    seasonality = (get_hourly_count("usual") + SEASONALITY_PRIOR) / (
        F.col("week") + _HOURS_PER_DAY * SEASONALITY_PRIOR
    )
    hour_start_micros = epoch_micros(
        start_of_date(F.lit(forecast_date))
    ) + hour * to_micros(HOUR)
    return facility_stats.withColumn(
        "hour", F.explode(F.lit(list(range(_HOURS_PER_DAY))))
    ).select(
        "facility_id",
        F.timestamp_micros(hour_start_micros).alias("hour_bucket"),
        (F.col("level") * seasonality).alias("forecast_events"),
        get_hourly_count("actual").alias("actual_events"),
    )
