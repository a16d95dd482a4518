"""Exact quantiles for groups that are too large to sort in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import floor_div
from fleetlake.operators.joins import join_aggregate
from fleetlake.operators.running import sum_preceding, with_running_aggregates


def with_quantile_flags(
    histogram_df: DataFrame,
    key: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Add a column per quantile to a histogram with one ``count`` row per key and value.

    Uses the nearest-rank method: quantile ``q`` of ``n`` values has 1-based rank ``ceil(q * n)``.
    Each new column holds the value on the row containing that rank and null on the key's other
    rows, so ``max`` can extract it alongside any other aggregate of the histogram.
    """
    cumulative_df = with_running_aggregates(
        histogram_df, key, [value_col], _below=sum_preceding(F.col("count"))
    )
    group_sizes_df = cumulative_df.groupBy(*key).agg(F.sum("count").alias("_size"))
    count_below = F.coalesce("_below", F.lit(0))
    quantile_cols = {}
    for name, quantile in quantiles.items():
        rank = -floor_div(-F.col("_size") * quantile.numerator, quantile.denominator)
        quantile_cols[name] = F.when(
            rank.between(count_below + 1, count_below + F.col("count")),
            F.col(value_col),
        )
    return (
        join_aggregate(cumulative_df, group_sizes_df, key)
        .withColumns(quantile_cols)
        .drop("_below", "_size")
    )
