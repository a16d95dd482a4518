"""Deduplicate to one complete row per key.

Spark also applies the ``row_number() = 1`` filter within each input partition, so duplicates of a
hot key are reduced before the shuffle. Results are deterministic because the columns outside the
given sort order act as tiebreakers.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.narrowing import split_by_keys


def least_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum row per key by ``order``, then by the remaining columns, nulls first."""
    return _first_row_per_key(rows, key, order, F.asc)


def least_of_copies(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like ``least_per_key``, optimized for wide rows that are cheap to rescan.

    Counting key hashes identifies possible duplicates. Only those rows are shuffled and sorted;
    the rest bypass the shuffle.
    """
    hashed_df = rows.select("*", _hash(key))
    duplicate_hashes_df = hashed_df.groupBy("_hash").count().filter(F.col("count") > 1)
    candidates_df, unique_df = (
        df.drop("_hash")
        for df in split_by_keys(hashed_df, duplicate_hashes_df, "_hash")
    )
    return unique_df.unionByName(least_per_key(candidates_df, key, order))


def max_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key by ``order``, then by the remaining columns."""
    return _first_row_per_key(rows, key, order, F.desc)


def aggregate_by_key_hash(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(key).agg(...)``, faster when string aggregates force a sort-based plan."""
    return rows.groupBy(_hash(key), *key).agg(*aggregates).drop("_hash")


def _first_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    direction: Callable[[str], Column],
) -> DataFrame:
    sort_cols = [*order, *(name for name in rows.columns if name not in (*key, *order))]
    window = Window.partitionBy("_hash", *key).orderBy(*map(direction, sort_cols))
    ranked_df = rows.select("*", _hash(key)).withColumn(
        "_rank", F.row_number().over(window)
    )
    return ranked_df.filter("_rank = 1").drop("_hash", "_rank")


def _hash(key: Sequence[str]) -> Column:
    """Hash the key to speed up sorts: Spark compares 8-byte prefixes first, which IDs often share."""
    return F.xxhash64(*key).alias("_hash")
