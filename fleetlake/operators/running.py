"""Skew-tolerant running aggregates per key.

A regular window function sends all rows of a key to the same task. This module samples the input
to find oversized keys and pick range boundaries along their sort order. Those keys are split into
slices that run in parallel, each combined with a one-row prefix aggregate of the preceding slices.
The boundaries only affect how work is distributed, never the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize_with_metrics

# Overrides the slice size. By default, each shuffle partition holds a few slices' worth of rows.
SLICE_ROWS_SETTING = "spark.fleetlake.sliceRows"
SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 25_000

# Caps the sample size, and therefore the slice boundaries and prefix aggregates that are broadcast.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding the current row; null if there are no input values.

    ``fold`` is the window function, ``summarize`` aggregates a slice from its values and sort keys,
    and ``combine`` merges the prefix from earlier slices with the current slice's partial result.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_preceding(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        fold=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=lambda prefix, partial: F.coalesce(partial, prefix),
    )


def sum_preceding(value: Column) -> RunningAggregate:
    """Return an aggregate for the sum of ``value`` over the preceding rows."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarize=lambda values, _: F.sum(values),
        combine=lambda prefix, partial: F.coalesce(prefix + partial, prefix, partial),
    )


def max_preceding(value: Column) -> RunningAggregate:
    """Return an aggregate for the maximum of ``value`` over the preceding rows."""
    return RunningAggregate(
        value, fold=F.max, summarize=lambda values, _: F.max(values), combine=F.greatest
    )


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows in ascending ``order``.

    Rows that tie on ``order`` are processed in arbitrary order and never split across slices, so
    ``order`` should end with a unique column. The input is materialized eagerly.
    """
    materialized_df, metrics = materialize_with_metrics(
        rows.withColumn("_slice", F.lit(0)), rows=F.count("*")
    )
    boundaries_df, max_boundaries = _compute_slice_boundaries(
        materialized_df, key, order, metrics["rows"]
    )
    if not max_boundaries:
        return _apply_window_aggregates(materialized_df, key, order, aggregates).drop(
            "_slice"
        )

    sliced_df = _assign_slices(
        materialized_df, order, key, boundaries_df, max_boundaries
    )
    prefixes_df = _compute_slice_prefixes(
        sliced_df.filter(F.col("_cuts").isNotNull()), order, aggregates
    )
    partials_df = _apply_window_aggregates(
        sliced_df.drop("_cuts", "_key"), key, order, aggregates
    )
    joined_df = partials_df.withColumn("_key", _null_safe_key(key)).join(
        F.broadcast(prefixes_df), ["_key", "_slice"], "left"
    )
    combined_cols = [
        agg.combine(F.col("_carried")[name], F.col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    return joined_df.select(*rows.columns, *combined_cols)


def with_row_numbers(
    rows: DataFrame, output_col: str, order: Sequence[str], key: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers in ascending ``order``, per key or across all rows."""
    counted_df = with_running_aggregates(
        rows, key, order, **{output_col: sum_preceding(F.lit(1))}
    )
    return counted_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def _apply_window_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(F.xxhash64(*key, "_slice"), *key, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: agg.fold(agg.value).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )


def _null_safe_key(key: Sequence[str]) -> Column:
    """Wrap the key columns in a non-null struct so that null keys match in joins."""
    return F.struct(F.lit(True).alias("_any"), *key)


def _get_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    num_slices = int(spark.conf.get("spark.sql.shuffle.partitions")) * SLICES_PER_TASK
    target_rows = spark.conf.get(SLICE_ROWS_SETTING, None) or max(
        total_rows // num_slices, MIN_SLICE_ROWS
    )
    return max(int(target_rows), math.ceil(total_rows / MAX_SLICES))


def _compute_slice_boundaries(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], total_rows: int
) -> tuple[DataFrame | None, int]:
    """Return sorted slice boundaries for oversized keys, and the maximum boundary count per key."""
    rows_per_slice = _get_rows_per_slice(rows.sparkSession, total_rows)
    if total_rows <= rows_per_slice * SLICES_PER_TASK:
        return None, 0
    sample_df = rows.sample(
        fraction=min(SAMPLES_PER_SLICE / rows_per_slice, 1.0), seed=0
    )
    positions_df = sample_df.groupBy(_null_safe_key(key).alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct(*order))).alias("positions")
    )
    boundaries = F.filter(
        "positions", lambda _, index: (index > 0) & (index % SAMPLES_PER_SLICE == 0)
    )
    is_oversized = F.size("positions") > SAMPLES_PER_SLICE * SLICES_PER_TASK
    boundaries_df = positions_df.filter(is_oversized).select(
        "_key", boundaries.alias("_cuts")
    )
    boundaries_df, metrics = materialize_with_metrics(
        boundaries_df, most=F.max(F.size("_cuts"))
    )
    return boundaries_df, metrics["most"] or 0


def _assign_slices(
    rows: DataFrame,
    order: Sequence[str],
    key: Sequence[str],
    boundaries_df: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Set ``_slice`` to the number of the key's boundaries at or before the row, by binary search."""
    sliced_df = rows.withColumn("_key", _null_safe_key(key)).join(
        F.broadcast(boundaries_df), "_key", "left"
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_index = F.col("_slice") + 2**bit
        reaches_boundary = F.try_element_at("_cuts", probe_index) <= F.struct(*order)
        sliced_df = sliced_df.withColumn(
            "_slice", F.when(reaches_boundary, probe_index).otherwise(F.col("_slice"))
        )
    return sliced_df


def _compute_slice_prefixes(
    sliced_df: DataFrame, order: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    summaries_df = sliced_df.groupBy("_key", "_slice").agg(
        *(
            agg.summarize(agg.value, F.struct(*order)).alias(name)
            for name, agg in aggregates.items()
        )
    )
    slice_window = Window.partitionBy("_key").orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = [
        agg.fold(F.col(name)).over(preceding_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return summaries_df.select(
        "_key", "_slice", F.struct(*prefix_cols).alias("_carried")
    )
