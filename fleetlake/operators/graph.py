"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges
in few iterations even on long chains and never grows the edge list. It uses only aggregations and
joins, so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import join_aggregate
from fleetlake.session import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, labelled by its minimum node ID."""
    oriented_df = edges_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current_df = materialize(oriented_df.distinct())
    while not _is_star_forest(current_df):
        current_df = materialize(_small_star(_large_star(current_df)))
    leaves_df = current_df.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    roots_df = current_df.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    )
    return leaves_df.unionByName(roots_df.distinct())


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("leaf"), F.count("*").alias("n")
    )
    return degrees_df.filter((F.col("leaf") == 1) & (F.col("n") > 1)).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour_df = edges_df.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined_df = join_aggregate(edges_df, min_neighbour_df, ["low"], "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_aggregate(edges_df, min_neighbour_df, ["high"])
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()
