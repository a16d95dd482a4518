"""Detect multivariate anomalies in CPU, memory and temperature against per-device baselines."""

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import CORE_GAUGES, with_gauge_columns

MIN_BASELINE_POINTS = 30

# Below this determinant the gauges are nearly collinear and rounding error dominates the distance.
MIN_DETERMINANT = 1e-6

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

_GAUGE_PAIRS = tuple(combinations(CORE_GAUGES, 2))


def extract_gauge_points(events: DataFrame) -> DataFrame:
    """Extract each core gauge into a column and drop events that are missing any of them."""
    return with_gauge_columns(events, *CORE_GAUGES).dropna(subset=CORE_GAUGES)


def fit_baselines(points: DataFrame) -> DataFrame:
    """Compute per-device gauge means, standard deviations and correlations.

    Devices with too few points, a constant gauge or nearly collinear gauges are excluded.
    """
    # Compare min and max, since rounding can give a constant gauge a small nonzero stddev.
    all_gauges_vary = reduce(and_, (F.min(name) < F.max(name) for name in CORE_GAUGES))
    moments = points.groupBy("device_id").agg(
        F.count("*").alias("points"),
        all_gauges_vary.alias("varies"),
        *(F.avg(name).alias(f"mean_{name}") for name in CORE_GAUGES),
        *(F.stddev(name).alias(f"std_{name}") for name in CORE_GAUGES),
        *(
            F.try_divide(F.covar_samp(a, b), F.stddev(a) * F.stddev(b)).alias(
                f"corr_{a}_{b}"
            )
            for a, b in _GAUGE_PAIRS
        ),
    )
    is_eligible = F.col("varies") & (F.col("points") >= MIN_BASELINE_POINTS)
    return moments.filter(
        is_eligible & (_correlation_determinant() >= MIN_DETERMINANT)
    ).drop("varies")


def compute_anomaly_scores(points: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute the squared Mahalanobis distance of each point whose device has a baseline."""
    x, y, z = (
        (F.col(name) - F.col(f"mean_{name}")) / F.col(f"std_{name}")
        for name in CORE_GAUGES
    )
    xy, xz, yz = _correlation_columns()
    squared_terms = (
        x * x * (1 - yz * yz) + y * y * (1 - xz * xz) + z * z * (1 - xy * xy)
    )
    cross_terms = (
        x * y * (xz * yz - xy) + x * z * (xy * yz - xz) + y * z * (xy * xz - yz)
    )
    score = (squared_terms + 2 * cross_terms) / _correlation_determinant()
    return (
        points.join(baselines, "device_id")
        .select("event_id", "device_id", "event_ts", score.alias("score"))
        .withColumn("is_anomaly", F.col("score") > ANOMALY_THRESHOLD)
    )


def _correlation_columns() -> list[Column]:
    return [F.col(f"corr_{a}_{b}") for a, b in _GAUGE_PAIRS]


def _correlation_determinant() -> Column:
    xy, xz, yz = _correlation_columns()
    return 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
