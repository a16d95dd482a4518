"""Error burst detection: hours more than three standard deviations above a device's baseline.

The detectors differ in how they define the baseline. All of them work on hourly counts, so a
device has at most one row per hour, regardless of its error volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlake.functions.events import hour_bucket
from fleetlake.functions.stats import Baseline, square
from fleetlake.functions.times import HOUR, WEEK, to_timestamp_column, time_bucket_index


def count_hourly_errors(errors: DataFrame, device_col: str = "device_id") -> DataFrame:
    """Return ``error_count`` for each device and hour that has errors."""
    return errors.groupBy(device_col, hour_bucket()).agg(
        F.count("*").alias("error_count")
    )


def detect_period_bursts(
    hourly_counts: DataFrame, device_col: str = "device_id"
) -> DataFrame:
    """Detect bursts against all of a device's input hours, including the hour being tested."""
    return _filter_bursts(hourly_counts, _baseline_over(Window.partitionBy(device_col)))


def detect_expanding_window_bursts(hourly_counts: DataFrame) -> DataFrame:
    """Detect bursts against a device's earlier hours with errors, as an online detector would.

    Each input row also has ``hours`` (the number of hours it covers) and ``squares`` (the sum of
    their squared counts), so a single row with a null ``hour_bucket`` can summarize older history.
    """
    device_window = Window.partitionBy("device_id").orderBy("hour_bucket")
    preceding_window = device_window.rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        F.sum(name).over(preceding_window)
        for name in ("hours", "error_count", "squares")
    )
    return _filter_bursts(hourly_counts, Baseline(*sums))


def detect_trailing_window_bursts(
    hourly_counts: DataFrame, start: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """Detect bursts from ``start`` on against a trailing window; hours without errors count as 0."""
    lookback_hours = lookback // HOUR
    device_window = Window.partitionBy("device_id").orderBy(
        time_bucket_index("hour_bucket", HOUR)
    )
    nonzero_baseline = _baseline_over(device_window.rangeBetween(-lookback_hours, -1))
    return (
        _filter_bursts(
            hourly_counts,
            Baseline(
                F.lit(lookback_hours), nonzero_baseline.total, nonzero_baseline.squares
            ),
        )
        .filter(F.col("hour_bucket") >= to_timestamp_column(start))
        .withColumn(
            "z_score",
            (F.col("error_count") - F.col("mean_errors")) / F.col("std_errors"),
        )
    )


def detect_sigma_clipped_bursts(hourly_counts: DataFrame) -> DataFrame:
    """Detect bursts by sigma clipping: remove flagged hours from the baseline until convergence.

    ``round_no`` is the pass that removed an hour; the mean and standard deviation describe the
    hours remaining at the end. Each pass removes the largest remaining counts, so a single fold
    over a device's counts in descending order runs any number of passes without another shuffle.
    """
    per_device = hourly_counts.groupBy("device_id").agg(
        F.sort_array(
            F.collect_list(F.struct("error_count", "hour_bucket")), False
        ).alias("hours"),
        _sample_stats_struct(
            F.count("*"), F.sum("error_count"), F.sum(square("error_count"))
        ).alias("whole"),
    )
    empty_passes = F.array().cast("array<int>")
    initial_state = _clip_state(
        empty_passes, F.lit(1), tested_on=F.col("whole"), left=F.col("whole")
    )
    clipped = per_device.withColumn(
        "walk", F.aggregate("hours.error_count", initial_state, _sigma_clip_step)
    )
    final_baseline = _to_baseline(F.col("walk.left"))
    return clipped.select(
        "*", F.posexplode("walk.passes").alias("position", "round_no")
    ).select(
        "device_id",
        F.get("hours", "position")["hour_bucket"].alias("hour_bucket"),
        F.get("hours", "position")["error_count"].alias("error_count"),
        "round_no",
        final_baseline.mean().alias("mean_errors"),
        final_baseline.std().alias("std_errors"),
    )


def _sigma_clip_step(walk: Column, count: Column) -> Column:
    """Clip ``count`` if it is an outlier in the current pass, or in a new pass over the remainder."""
    left = walk["left"]
    updated_stats = _sample_stats_struct(
        left["size"] - 1, left["total"] - count, left["squares"] - square(count)
    )

    def clip_in_pass(pass_no: Column, tested_on: Column) -> Column:
        return _clip_state(
            F.array_append(walk["passes"], pass_no), pass_no, tested_on, updated_stats
        )

    same_pass_state = clip_in_pass(walk["pass_no"], walk["tested_on"])
    return (
        F.when(_to_baseline(walk["tested_on"]).is_burst(count), same_pass_state)
        .when(
            _to_baseline(left).is_burst(count), clip_in_pass(walk["pass_no"] + 1, left)
        )
        .otherwise(walk)
    )


def _clip_state(
    passes: Column, pass_no: Column, tested_on: Column, left: Column
) -> Column:
    fields = {
        "passes": passes,
        "pass_no": pass_no,
        "tested_on": tested_on,
        "left": left,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _sample_stats_struct(size: Column, total: Column, sum_of_squares: Column) -> Column:
    return F.struct(
        size.alias("size"), total.alias("total"), sum_of_squares.alias("squares")
    )


def _to_baseline(stats: Column) -> Baseline:
    return Baseline(stats["size"], stats["total"], stats["squares"])


def _baseline_over(window: WindowSpec) -> Baseline:
    sums = (F.count("*"), F.sum("error_count"), F.sum(square("error_count")))
    return Baseline(*(aggregate.over(window) for aggregate in sums))


def _filter_bursts(hourly_counts: DataFrame, baseline: Baseline) -> DataFrame:
    with_stats = hourly_counts.withColumn(
        "sample", _sample_stats_struct(baseline.size, baseline.total, baseline.squares)
    )
    row_baseline = _to_baseline(F.col("sample"))
    return (
        with_stats.filter(row_baseline.is_burst(F.col("error_count")))
        .withColumns(
            {"mean_errors": row_baseline.mean(), "std_errors": row_baseline.std()}
        )
        .drop("sample")
    )
