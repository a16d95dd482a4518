"""Map the results of a similarity join over deduplicated content back to every input row.

Rows with the same fingerprint are exact duplicates. They enter the join as a single *node*, so a
large group of duplicates costs no more than one row and is never expanded into pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.graph import connected_components
from fleetlake.operators.joins import join_aggregate
from fleetlake.sources.workspace import Workspace


def build_nodes(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by ``fingerprint`` into ``node`` (minimum ``row_no``), ``least_id`` and ``copies``.

    Rows with a null fingerprint are excluded, so they are never linked.
    """
    by_fingerprint = rows.filter(F.col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    return by_fingerprint.agg(
        F.min("row_no").alias("node"),
        F.min("id").alias("least_id"),
        F.count("*").alias("copies"),
        *aggregates,
    )


def with_components(
    rows: DataFrame, nodes: DataFrame, forest: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``copy_of`` to each row.

    ``n_links`` counts the other rows that are directly linked, and ``component_id`` is the minimum
    id in the connected component. ``copy_of`` is the minimum id with the same content, which
    represents the row in ``to_id_pairs``.
    """
    forest = workspace.store(forest)
    degrees = forest.groupBy("node").agg(F.sum("links").alias("links"))
    labeled_nodes = nodes.join(
        connected_components(forest, "node", "anchor"), "node", "left"
    )
    labeled_nodes = labeled_nodes.withColumn(
        "component", F.coalesce("component", "node")
    )
    labeled_nodes = workspace.store(labeled_nodes.join(degrees, "node", "left"))
    component_ids = labeled_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    joined = rows.join(
        join_aggregate(labeled_nodes, component_ids, ["component"]),
        "fingerprint",
        "left",
    )
    return joined.select(
        *rows.columns,
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias(
            "n_links"
        ),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("least_id", "id").alias("copy_of"),
    )


def to_id_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Convert node pairs to pairs of each node's minimum id, with ``left_id <= right_id``."""
    node_ids = nodes.select("node", "least_id")
    joined = pairs.join(node_ids, "node").join(
        node_ids.toDF("other", "other_id"), "other"
    )
    sorted_ids = F.sort_array(F.array("least_id", "other_id"))
    return joined.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "similarity"
    )
