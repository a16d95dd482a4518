"""Error code metrics: trends, transitions, top codes per firmware version, and message patterns."""

import string
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import (
    DAY,
    WEEK,
    to_timestamp_column,
    to_micros,
    micros_between,
    filter_since,
)
from fleetlake.metrics.incidents import INCIDENT_GAP
from fleetlake.operators.running import last_preceding, with_running_aggregates
from fleetlake.operators.shares import with_group_totals


def code_trend(
    errors: DataFrame,
    as_of: datetime,
    recent_period: timedelta = DAY,
    baseline_period: timedelta = WEEK,
) -> DataFrame:
    """Compare each code's recent errors with the prior period; ``growth`` of 1 means the same rate."""
    is_recent = F.col("event_ts") >= to_timestamp_column(as_of - recent_period)
    counts = (
        filter_since(errors, as_of - recent_period - baseline_period)
        .groupBy("error_code")
        .agg(
            F.count_if(is_recent).alias("recent_count"),
            F.count_if(~is_recent).alias("earlier_count"),
            F.count_distinct(F.when(is_recent, F.col("device_id"))).alias(
                "recent_devices"
            ),
        )
    )
    expected_count = F.col("earlier_count") / (baseline_period / recent_period)
    return counts.withColumn("growth", F.try_divide("recent_count", expected_count))


def code_transitions(errors: DataFrame, max_gap: timedelta = INCIDENT_GAP) -> DataFrame:
    """Compute transition counts and probabilities between consecutive codes on the same device."""
    coded_errors = errors.filter(F.col("error_code").isNotNull())
    with_previous = with_running_aggregates(
        coded_errors.select("device_id", "event_ts", "event_id", "error_code"),
        ["device_id"],
        ["event_ts", "event_id"],
        previous=last_preceding(F.struct("event_ts", "error_code")),
    )
    transitions = (
        with_previous.filter(
            micros_between("previous.event_ts", "event_ts") <= to_micros(max_gap)
        )
        .withColumns(
            {"from_code": F.col("previous.error_code"), "to_code": F.col("error_code")}
        )
        .groupBy("from_code", "to_code")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("device_id").alias("device_count"),
        )
    )
    return with_group_totals(transitions, "transitions", leaving=["from_code"]).select(
        *transitions.columns,
        (F.col("transitions") / F.col("leaving")).alias("probability")
    )


def top_codes_by_firmware(errors: DataFrame, limit: int = 3) -> DataFrame:
    """Return each version's top codes; ``lift`` is a code's share there over its fleet-wide share."""
    counts = (
        errors.filter(F.col("error_code").isNotNull())
        .groupBy("firmware_version", "error_code")
        .agg(F.count("*").alias("error_count"))
    )
    with_totals = with_group_totals(
        counts,
        "error_count",
        of_version=["firmware_version"],
        of_code=["error_code"],
        of_fleet=[],
    )
    rank_window = Window.partitionBy("firmware_version").orderBy(
        F.desc("error_count"), "error_code"
    )
    share = F.col("error_count") / F.col("of_version")
    return with_totals.select(
        "firmware_version",
        F.row_number().over(rank_window).alias("code_rank"),
        "error_code",
        "error_count",
        share.alias("code_share"),
        (share / (F.col("of_code") / F.col("of_fleet"))).alias("lift"),
    ).filter(F.col("code_rank") <= limit)


def message_pattern(message: Column) -> Column:
    """Normalize a message's first line: lowercase it, mask numbers with ``#``, collapse whitespace."""
    first_line = F.substring_index(message, "\n", 1)
    lowercased = F.translate(first_line, string.ascii_uppercase, string.ascii_lowercase)
    masked = F.regexp_replace(lowercased, "0x[0-9a-f]+|[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, "[ \t]+", " "))


def message_patterns(errors: DataFrame) -> DataFrame:
    """Return error, device and code counts and first and last seen times per ``message_pattern``."""
    return (
        errors.filter(F.col("message").isNotNull())
        .groupBy(message_pattern(F.col("message")).alias("message_pattern"))
        .agg(
            F.count("*").alias("error_count"),
            F.count_distinct("device_id").alias("device_count"),
            F.count_distinct("error_code").alias("code_count"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )
