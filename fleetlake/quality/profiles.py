"""Data quality profiles for the stream, the raw zone and the device dimension."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import hour_bucket, has_required_fields, sum_columns
from fleetlake.functions.times import HOUR, MILLISECOND, whole_units_between
from fleetlake.ingest.wire import is_valid
from fleetlake.operators.narrowing import prefilter_by_keys
from fleetlake.operators.quantiles import with_quantile_flags
from fleetlake.operators.running import (
    last_preceding,
    max_preceding,
    with_running_aggregates,
)
from fleetlake.schemas import EVENT_COLUMNS
from fleetlake.warehouse.staging import is_future

# A row is late-arriving if it lands more than this long after its event time.
LATE_ARRIVAL_THRESHOLD = HOUR


def count_cleaning_outcomes(raw_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row counting all raw rows as clean, incomplete, future-dated or duplicate."""
    is_usable = has_required_fields() & ~is_future(as_of)
    raw_count = F.count("*")
    clean_count = F.count_distinct(F.when(is_usable, F.col("event_id")))
    return raw_df.agg(
        raw_count.alias("raw_records_read"),
        F.count_if(~has_required_fields()).alias("missing_field_rows"),
        F.count_if(has_required_fields() & is_future(as_of)).alias("future_rows"),
        (F.count_if(is_usable) - clean_count).alias("duplicate_rows"),
        clean_count.alias("clean_records_written"),
        (raw_count - clean_count).alias("rejected_records"),
    )


def profile_stream(decoded_df: DataFrame) -> DataFrame:
    """Count malformed, duplicate, incomplete, out-of-order and future records per arrival hour."""
    event_columns = ("event_id", "device_id", "timestamp", "omits_optional")
    records = with_running_aggregates(
        decoded_df.select(
            "sequence_no",
            "arrived_at",
            *(F.when(is_valid(), F.col(name)).alias(name) for name in event_columns),
        ),
        ["device_id"],
        ["sequence_no"],
        newest_before=max_preceding(F.col("timestamp")),
    ).withColumn("hour_bucket", hour_bucket("arrived_at"))

    hourly_counts = records.groupBy("hour_bucket").agg(
        F.count("*").alias("records"),
        F.count("event_id").alias("valid"),
        F.count_if("omits_optional").alias("missing_optional"),
        F.count_if(F.col("timestamp") < F.col("newest_before")).alias("out_of_order"),
        F.count_if(F.col("timestamp") > F.col("arrived_at")).alias("future_stamped"),
    )
    first_delivery_counts = (
        records.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min_by("hour_bucket", "sequence_no").alias("hour_bucket"))
        .groupBy("hour_bucket")
        .agg(F.count("*").alias("firsts"))
    )
    return hourly_counts.join(first_delivery_counts, "hour_bucket", "left").select(
        "hour_bucket",
        "records",
        (F.col("records") - F.col("valid")).alias("malformed"),
        (F.col("valid") - F.coalesce("firsts", F.lit(0))).alias("duplicates"),
        "missing_optional",
        "out_of_order",
        "future_stamped",
    )


def find_conflicting_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return event IDs with conflicting duplicates and the names of the columns that differ."""
    events = raw_df.filter(F.col("event_id").isNotNull())
    duplicate_ids = events.groupBy("event_id").count().filter(F.col("count") > 1)
    versions = (
        prefilter_by_keys(events, duplicate_ids, "event_id")
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    # Wrap each column in a struct so that nulls are compared like any other value.
    differing_columns = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in EVENT_COLUMNS
        if name != "event_id"
    ]
    return (
        versions.groupBy("event_id")
        .agg(
            *sum_columns("copies"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .filter(F.col("versions") > 1)
    )


def compute_arrival_lags(raw_df: DataFrame) -> DataFrame:
    """Compute exact quantiles of event-to-landing lag and early/late row counts per device."""
    lag = whole_units_between("timestamp", "landed_at", MILLISECOND).alias("lag")
    histogram = (
        raw_df.dropna(subset=["device_id", "timestamp"])
        .groupBy("device_id", lag)
        .count()
    )
    quantiles = {"median_lag_ms": Fraction(1, 2), "p95_lag_ms": Fraction(19, 20)}
    outlier_conditions = {
        "ahead_rows": F.col("lag") < 0,
        "late_rows": F.col("lag") > LATE_ARRIVAL_THRESHOLD // MILLISECOND,
    }
    return (
        with_quantile_flags(histogram, ["device_id"], "lag", quantiles)
        .groupBy("device_id")
        .agg(
            F.sum("count").alias("row_count"),
            *(F.max(name).alias(name) for name in quantiles),
            *(
                F.sum(F.col("count") * condition.cast("int")).alias(name)
                for name, condition in outlier_conditions.items()
            ),
        )
    )


def check_dimension_integrity(devices: DataFrame) -> DataFrame:
    """Check that each device has one current SCD Type 2 version and no gaps or overlaps."""
    versions = with_running_aggregates(
        devices.select(
            "device_id", "valid_from", "device_sk", "valid_to", "is_current"
        ),
        ["device_id"],
        ["valid_from", "device_sk"],
        previous=last_preceding(F.struct("valid_to")),
    )
    prev_valid_to = F.col("previous.valid_to")
    valid_from = F.col("valid_from")
    has_overlap = F.col("previous").isNotNull() & (
        prev_valid_to.isNull() | (prev_valid_to > valid_from)
    )
    violation_count = F.col("bad_flags") + F.col("gap_count") + F.col("overlap_count")
    return (
        versions.groupBy("device_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_current").alias("current_rows"),
            F.count_if(F.col("is_current") == F.col("valid_to").isNotNull()).alias(
                "bad_flags"
            ),
            F.count_if(prev_valid_to < valid_from).alias("gap_count"),
            F.count_if(has_overlap).alias("overlap_count"),
        )
        .withColumn("ok", (F.col("current_rows") == 1) & (violation_count == 0))
    )
