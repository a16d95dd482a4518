"""Skew-tolerant joins that spread hot keys across tasks and avoid per-key Cartesian products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.running import (
    last_preceding,
    with_row_numbers,
    with_running_aggregates,
)

_BITS_PER_LEVEL = 2


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by ``key``, without sending a hot key to a single task.

    Spark splits a skewed join only if both sides come directly from a shuffle. The join would
    otherwise reuse the aggregate's partitioning, so the rebalance hint forces an extra shuffle.
    """
    return df.join(agg_df.hint("rebalance"), list(key), how)


def asof_join(
    df: DataFrame,
    candidates_df: DataFrame,
    key: Sequence[str],
    row_time: Column,
    candidate_time: Column,
    *,
    inclusive: bool,
) -> DataFrame:
    """Add a ``match`` struct with the latest earlier candidate for each row's key, or null.

    If ``inclusive``, candidates with the same timestamp as the row also match. Ties go to the
    greatest candidate, compared column by column. Both sides are unioned and sorted together, so
    the cost is a single sort regardless of the number of candidates per key.
    """

    def prepare_side(
        side_df: DataFrame, timestamp: Column, sorts_first: bool, alias: str
    ) -> DataFrame:
        payload = F.struct(*(column for column in side_df.columns if column not in key))
        return side_df.select(
            *key,
            timestamp.alias("_time"),
            F.lit(not sorts_first).alias("_second"),
            payload.alias(alias),
        )

    union_df = prepare_side(df, row_time, not inclusive, "_row").unionByName(
        prepare_side(candidates_df, candidate_time, inclusive, "_candidate"),
        allowMissingColumns=True,
    )
    order = ["_time", "_second", "_candidate", "_row"]
    matched_df = with_running_aggregates(
        union_df, key, order, match=last_preceding(F.col("_candidate"))
    )
    return (
        matched_df.filter(F.col("_row").isNotNull())
        .select(*key, "_row.*", "match")
        .select(*df.columns, "match")
    )


def range_join(
    points_df: DataFrame,
    ranges_df: DataFrame,
    key: Sequence[str],
    point_col: str,
    low_col: str,
    high_col: str,
) -> DataFrame:
    """Join each point to the ranges with the same key that contain it, bounds inclusive.

    Positions must be integers. Each range is binned at a level whose bin size is close to the
    range's length, so it overlaps at most five bins. Each point probes one bin per level in use,
    so it is only compared with nearby ranges, regardless of their lengths.
    """
    length = F.col(high_col).cast("double") - F.col(low_col).cast("double") + 1
    level = F.least(
        F.floor(F.log2(length) / _BITS_PER_LEVEL) * _BITS_PER_LEVEL, F.lit(62)
    )
    range_levels_df = ranges_df.filter(F.col(low_col) <= F.col(high_col)).withColumn(
        "_level", level.cast("int")
    )
    levels = range_levels_df.agg(F.collect_set("_level")).first()[0]

    bins = F.sequence(
        _block_index(F.col(low_col), F.col("_level")),
        _block_index(F.col(high_col), F.col("_level")),
    )
    binned_df = range_levels_df.withColumn("_cell", F.explode(bins))
    probes_df = points_df.withColumn(
        "_level", F.explode(F.lit(levels).cast("array<int>"))
    )
    probes_df = probes_df.withColumn(
        "_cell", _block_index(F.col(point_col), F.col("_level"))
    )
    return (
        probes_df.join(binned_df, [*key, "_level", "_cell"])
        .filter(F.col(point_col).between(F.col(low_col), F.col(high_col)))
        .drop("_level", "_cell")
    )


def flatten_periods(
    periods_df: DataFrame, key: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Flatten periods that may overlap or have gaps into a timeline of change points.

    Periods are half-open intervals ``[start_col, end_col)``; a null end means open-ended. The
    result has one row per period boundary, with the key, ``changed_at``, ``change_no`` and
    ``winner``: a struct of the greatest active period (by ``start_col``, then by the remaining
    columns), or null. For changes at the same time, the highest ``change_no`` takes precedence.

    As in a segment tree, each period is decomposed into aligned blocks of change points, and each
    change point looks up one block per level. The cost is ``O(n log n)`` even if all periods overlap.
    """
    period = F.struct(
        start_col,
        *(name for name in periods_df.columns if name not in (*key, start_col)),
    )
    valid_df = periods_df.filter(
        F.col(end_col).isNull() | (F.col(end_col) > F.col(start_col))
    )
    boundaries_df = valid_df.select(
        *key,
        period.alias("period"),
        F.explode(F.array(start_col, end_col)).alias("changed_at"),
    ).withColumn("never", F.col("changed_at").isNull())
    changes_df = with_row_numbers(
        boundaries_df, "change_no", ["never", "changed_at", "period"], key
    )

    spans_df = changes_df.groupBy(*key, "period").agg(
        F.min("change_no").alias("low"), F.max("change_no").alias("high")
    )
    level = F.col("level")
    first_block = _block_index(F.col("low") - 1, level) + 1
    last_block = _block_index(F.col("high"), level) - 1
    blocks_df = (
        spans_df.withColumn("level", _explode_levels(F.col("high") - F.col("low")))
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy(*key, "level", "block")
        .agg(F.max("period").alias("winner"))
    )
    return (
        changes_df.filter(~F.col("never"))
        .select(
            *key,
            "changed_at",
            "change_no",
            _explode_levels(F.col("change_no")).alias("level"),
        )
        .withColumn("block", _block_index(F.col("change_no"), level))
        .join(blocks_df, [*key, "level", "block"], "left")
        .groupBy(*key, "changed_at", "change_no")
        .agg(F.max("winner").alias("winner"))
    )


def _block_index(position: Column, level: Column) -> Column:
    """Return the index of the aligned block of size ``2 ** level`` that contains ``position``."""
    return F.call_function("shiftright", position, level)


def _explode_levels(size: Column) -> Column:
    """Generate one row for each level whose block size is at most ``size``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))
