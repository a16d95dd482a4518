"""Reduce shuffle size by prefiltering rows with a Bloom filter of the join keys.

The filter's size is bounded, so it can be broadcast without counting the keys first. Too many
keys only increase the false positive rate.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS_SETTING = "spark.fleetlake.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 2_000_000

# Each key sets four bits in one 64-bit word. The bit positions come from its hash at these offsets.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)


def can_broadcast(spark: SparkSession, num_keys: int) -> bool:
    """Return whether ``num_keys`` rows of a few bytes each fit within the broadcast limit."""
    return num_keys <= _get_max_broadcast_keys(spark)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Return all rows whose ``key`` occurs in ``keys_df``, possibly with false positives."""
    return split_by_keys(df, keys_df, *key)[0]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may occur in ``keys_df`` and definite non-matches."""
    num_words = _get_max_broadcast_keys(df.sparkSession)
    if not num_words:
        return df, df.limit(0)
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_HASH_SHIFTS
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = F.pmod(key_hash, F.lit(num_words))
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return tuple(
        df.join(F.broadcast(bloom_df), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def _get_max_broadcast_keys(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS))
    )
