"""Publish ingest metrics for the reject-rate alarm and the consumer health chart.

Each delivery of a batch counts as one consumer invocation. Its metric points use the shard id and
arrival time of the batch's last record.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.ingest.wire import is_valid
from fleetlake.sources.raw_zone import RawZone

logger = logging.getLogger(__name__)


def publish_success_metrics(
    raw: RawZone, decoded: DataFrame, *, maybe_published: bool
) -> None:
    """Publish invocation and record counts for each stored batch that has no record counts yet."""
    with _suppress_errors():
        points = _build_metric_points(
            decoded,
            records_processed=F.count_distinct(F.when(is_valid(), F.col("event_id"))),
            records_rejected=F.count_if(~is_valid()),
        )
        if maybe_published and raw.monitor_points.exists():
            published_points = raw.monitor_points.read().filter(
                F.col("metric_name") == "records_processed"
            )
            points = points.join(published_points, "batch_id", "left_anti")
        raw.monitor_points.append(points)


def publish_failure_metrics(raw: RawZone, decoded: DataFrame) -> None:
    """Publish one failed invocation for each batch."""
    with _suppress_errors():
        raw.monitor_points.append(_build_metric_points(decoded, errors=F.lit(1)))


def _build_metric_points(decoded: DataFrame, **metrics: Column) -> DataFrame:
    metrics = {"invocations": F.lit(1), **metrics}
    batch_metrics = decoded.groupBy("batch_id").agg(
        F.max_by("shard_id", "sequence_no").alias("source_id"),
        F.max_by("arrived_at", "sequence_no").alias("point_ts"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    id_cols = ["batch_id", "source_id", "point_ts"]
    return batch_metrics.unpivot(id_cols, list(metrics), "metric_name", "metric_value")


@contextmanager
def _suppress_errors() -> Iterator[None]:
    """Log and suppress exceptions so that a monitoring failure does not stop ingestion."""
    try:
        yield
    except Exception as error:
        logger.warning("Monitor points could not be stored: %s", error)
