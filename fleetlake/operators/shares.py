"""Add group totals to rows for computing shares and ratios."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import join_aggregate
from fleetlake.session import materialize_with_metrics


def with_group_totals(
    df: DataFrame, value_col: str, /, **groups: Sequence[str]
) -> DataFrame:
    """Add a column per keyword argument with the sum of ``value_col`` grouped by the given columns.

    An empty column list gives the grand total. Grouping columns must not be null. A window would
    send each group to a single task, so the totals use partial aggregation and are joined back.
    """
    materialized_df, metrics = materialize_with_metrics(df, total=F.sum(value_col))
    result_df = materialized_df
    for name, key in groups.items():
        if key:
            totals_df = materialized_df.groupBy(*key).agg(F.sum(value_col).alias(name))
            result_df = join_aggregate(result_df, totals_df, key)
        else:
            result_df = result_df.withColumn(name, F.lit(metrics["total"] or 0))
    return result_df
