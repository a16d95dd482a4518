"""Approximate aggregations using bounded-size sketches, built per partition and then merged."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import explode_gauge_readings, hour_bucket, region
from fleetlake.functions.times import (
    DATE_COLUMN,
    SECOND,
    to_micros,
    micros_between,
    utc_date,
)

# An HLL sketch with 2 ** 14 registers takes about 8 kB and has a standard error of 0.8%.
DEVICE_SKETCH_BITS = 14

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
GAUGE_ACCURACY = 1_000
LAG_ACCURACY = 2_500

# Pre-merge message sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def device_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active devices per region and date."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("device_id"), DEVICE_SKETCH_BITS)
    by_region_date = events.groupBy(
        region().alias("region"), utc_date("event_ts").alias(DATE_COLUMN)
    )
    return by_region_date.agg(sketch.alias("sketch"))


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active devices from ``device_sketches`` output."""
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy("region", F.date_add(DATE_COLUMN, "age").alias(DATE_COLUMN))
        .agg(
            F.max(daily_estimate).alias("daily_devices"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_devices"),
        )
        .filter(F.col("daily_devices").isNotNull())
        .withColumn("weekly_devices", F.greatest("daily_devices", "weekly_devices"))
    )


def gauge_percentiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 of each gauge per device type and date."""
    return (
        explode_gauge_readings(events)
        .groupBy("device_type", utc_date("event_ts").alias(DATE_COLUMN), "metric_name")
        .agg(
            F.count("*").alias("readings"),
            *_percentiles(F.col("value"), GAUGE_ACCURACY),
        )
    )


def arrival_lag_percentiles(raw_events: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 event-to-landing lag in seconds, per landing hour."""
    lag_seconds = micros_between("timestamp", "landed_at") / to_micros(SECOND)
    return (
        raw_events.filter(F.col("timestamp").isNotNull())
        .groupBy(hour_bucket("landed_at"))
        .agg(
            F.count("*").alias("row_count"),
            *_percentiles(lag_seconds, LAG_ACCURACY, "_seconds"),
        )
    )


def frequent_messages(events: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return every message with relative frequency >= ``min_support``, and none below half of it.

    A frequent-items sketch that tracks ``k`` items overcounts by less than ``3.5 / k`` of the total
    and never undercounts, so ``k = 8 / min_support`` keeps the error below ``min_support / 2``.
    """
    max_items_tracked = F.lit(math.ceil(8 / min_support))
    partial_sketches = (
        events.filter(F.col("message").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("message"), max_items_tracked
            ).alias("summary"),
            F.count("*").alias("messages"),
        )
    )
    # Group by a constant so empty input yields no rows; Spark fails when merging zero sketches.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("summary"), max_items_tracked
        ).alias("summary"),
        F.sum("messages").alias("total_messages"),
    )
    top_k = F.lit(math.ceil(2 / min_support))
    top_items = F.call_function("approx_top_k_estimate", F.col("summary"), top_k)
    counts = merged.select(
        F.inline(top_items).alias("message", "estimated_count"), "total_messages"
    )
    return counts.filter(
        F.col("estimated_count") >= F.floor(min_support * F.col("total_messages"))
    )


def _percentiles(value: Column, accuracy: int, suffix: str = "") -> list[Column]:
    estimates = F.percentile_approx(value, list(PERCENTILES.values()), accuracy)
    return [
        estimates[index].alias(name + suffix) for index, name in enumerate(PERCENTILES)
    ]
