"""Cluster devices into peer groups by mean CPU, memory and temperature."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import CORE_GAUGES, with_gauge_columns
from fleetlake.models.convergence import warn_if_not_converged
from fleetlake.session import run_concurrently, materialize_with_metrics

PEER_GROUPS = 4

# K-means can converge to a poor local optimum, so keep the best of several initializations.
STARTS = 4
MAX_STEPS = 200


def compute_gauge_means(events: DataFrame) -> DataFrame:
    """Compute the per-device mean of each core gauge, for devices that report all of them."""
    # Clamp to [min, max] so rounding error cannot give equal, constant gauges different means.
    means = [
        F.least(F.greatest(F.avg(name), F.min(name)), F.max(name)).alias(name)
        for name in CORE_GAUGES
    ]
    return (
        with_gauge_columns(events, *CORE_GAUGES)
        .groupBy("device_id")
        .agg(*means)
        .dropna()
    )


def peer_groups(gauge_means: DataFrame, num_clusters: int = PEER_GROUPS) -> DataFrame:
    """Add a zero-based ``cluster_id`` by running k-means on the standardized gauge means."""
    gauge_means, fleet_stats = materialize_with_metrics(
        gauge_means,
        devices=F.count("*"),
        means=F.array(*map(F.avg, CORE_GAUGES)),
        deviations=F.array(*map(F.stddev_pop, CORE_GAUGES)),
    )
    if not fleet_stats["devices"]:
        return gauge_means.withColumn("cluster_id", F.lit(0))
    scaling_params = zip(
        CORE_GAUGES, fleet_stats["means"], fleet_stats["deviations"], strict=True
    )
    z_scores = [
        (F.col(name) - mean) / (stddev or 1) for name, mean, stddev in scaling_params
    ]
    points = gauge_means.withColumn("features", array_to_vector(F.array(*z_scores)))

    # Each initialization step adds a new candidate center, so all clusters are used when possible.
    make_kmeans = partial(
        KMeans, k=num_clusters, predictionCol="cluster_id", initSteps=num_clusters - 1
    )
    estimators = [make_kmeans(maxIter=MAX_STEPS, seed=seed) for seed in range(STARTS)]
    models = run_concurrently(
        gauge_means.sparkSession,
        *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged("K-means", best_model.summary.numIter, MAX_STEPS)
    return best_model.transform(points).drop("features")
