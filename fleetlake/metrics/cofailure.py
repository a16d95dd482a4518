"""Groups of devices that repeatedly fail in the same minutes and may share power or a network link.

An error storm can affect a whole facility at once, so device pairs are never enumerated. Devices
that fail in exactly the same facilities and minutes are collapsed into one failure pattern. Each
pattern gets a sequential ID (``kind``), and the IDs are packed into bitsets that are compared one
64-bit word at a time. Nothing is capped; the result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import MINUTE, floor_div, time_bucket_index
from fleetlake.operators.graph import connected_components
from fleetlake.operators.joins import join_aggregate
from fleetlake.operators.running import with_row_numbers
from fleetlake.session import materialize

# Two devices are linked once they have failed together in this many distinct minutes.
MIN_SHARED_MINUTES = 3

_WORD_BITS = 64
_WORDS_PER_TASK = 256
_CELL = ["facility_id", "minute"]


def find_cofailure_groups(
    errors: DataFrame, min_minutes: int = MIN_SHARED_MINUTES
) -> DataFrame:
    """Return each linked device with its link count, group ID (lowest device ID) and group size."""
    devices = materialize(_failure_patterns(errors, min_minutes))
    patterns = materialize(_index_distinct_patterns(devices))
    links = materialize(_build_adjacency_bitsets(patterns, min_minutes))

    component = F.coalesce("component", "kind").alias("component")
    components = connected_components(_spanning_edges(links), "kind", "other")
    linked_patterns = materialize(
        patterns.join(_count_links(links, patterns), "kind")
        .filter(F.col("link_count") > 0)
        .join(components.withColumnRenamed("node", "kind"), "kind", "left")
        .select("pattern", "first_device", "devices", "link_count", component)
    )
    groups = linked_patterns.groupBy("component").agg(
        F.min("first_device").alias("group_id"), F.sum("devices").alias("group_size")
    )
    device_groups = join_aggregate(
        devices.join(linked_patterns, "pattern"), groups, ["component"]
    )
    return device_groups.select("device_id", "link_count", "group_id", "group_size")


def _failure_patterns(errors: DataFrame, min_minutes: int) -> DataFrame:
    """Collect the ``cells`` where each device co-failed, if they span at least ``min_minutes`` minutes.

    A cell is a (facility, minute) pair, so repeated errors in a cell do not grow the list.
    """
    minute = time_bucket_index("event_ts", MINUTE).alias("minute")
    failures = errors.select("device_id", "facility_id", minute).distinct()
    shared_cells = failures.groupBy(*_CELL).count().filter(F.col("count") > 1)
    return (
        join_aggregate(failures, shared_cells, _CELL, "left_semi")
        .groupBy("device_id")
        .agg(F.sort_array(F.collect_list(F.struct(*_CELL))).alias("cells"))
        .filter(F.size(F.array_distinct("cells.minute")) >= min_minutes)
        .withColumn("pattern", F.sha2(F.to_json("cells"), 256))
    )


def _index_distinct_patterns(devices: DataFrame) -> DataFrame:
    """Number the distinct patterns in first-cell order so that related patterns share bitset words."""
    patterns = devices.groupBy("pattern").agg(
        F.min("device_id").alias("first_device"),
        F.count("*").alias("devices"),
        F.first("cells").alias("cells"),
    )
    with_sort_key = patterns.withColumn("first_cell", F.col("cells")[0])
    return with_row_numbers(with_sort_key, "kind", ["first_cell", "pattern"])


def _build_adjacency_bitsets(patterns: DataFrame, min_minutes: int) -> DataFrame:
    """Build each pattern's bitset of linked patterns, including itself, with one row per ``word``."""
    words = (
        patterns.select(F.inline("cells"), "kind")
        .groupBy(*_CELL, _word_index("kind").alias("word"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", _long_lit(1), _bit_index("kind"))
            ).alias("bits")
        )
    )
    # Salt skewed cells across several tasks, replicating all of the cell's words to each task.
    salt_counts = words.groupBy(*_CELL).agg(
        F.ceil(F.count("*") / _WORDS_PER_TASK).alias("shares")
    )
    with_salt_counts = join_aggregate(words, salt_counts, _CELL)
    salted = with_salt_counts.select(
        *_CELL,
        F.pmod(F.xxhash64("word"), "shares").alias("share"),
        F.col("word").alias("own_word"),
        F.col("bits").alias("own_bits"),
    )
    replicated = with_salt_counts.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    return (
        salted.join(replicated, [*_CELL, "share"])
        .repartition("own_word", "word")
        .withColumn("kind", F.explode(_decode_pattern_ids("own_word", "own_bits")))
        .groupBy("own_word", "word", "kind", "minute")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("own_word", "word", "kind")
        .agg(_bits_set_at_least(F.collect_list("bits"), min_minutes).alias("bits"))
        .filter(F.col("bits") != 0)
        .select("kind", "word", "bits")
    )


def _count_links(links: DataFrame, patterns: DataFrame) -> DataFrame:
    """For each pattern, count the other devices that each of its devices is linked to."""
    pattern_sizes = patterns.groupBy(_word_index("kind").alias("word")).agg(
        F.collect_list(F.struct(_bit_index("kind").alias("bit"), "devices")).alias(
            "sizes"
        )
    )
    linked_device_count = F.aggregate(
        "sizes",
        _long_lit(0),
        lambda acc, kind: acc + F.bit_get("bits", kind.bit) * kind.devices,
    )
    links_with_sizes = join_aggregate(links, pattern_sizes, ["word"])
    return links_with_sizes.groupBy("kind").agg(
        (F.sum(linked_device_count) - 1).alias("link_count")
    )


def _spanning_edges(links: DataFrame) -> DataFrame:
    """Reduce links to a sparse edge list with the same connectivity, via each word's first pattern."""
    first_pattern_id = _decode_pattern_ids("word", "bits")[0].alias("other")
    bitsets = links.select("word", "bits").distinct()
    star_edges = bitsets.select(
        F.explode(_decode_pattern_ids("word", "bits")).alias("kind"), first_pattern_id
    )
    return links.select("kind", first_pattern_id).unionByName(star_edges)


def _bits_set_at_least(words: Column, min_count: int) -> Column:
    """Return a mask of the bits that are set in at least ``min_count`` of ``words``."""

    def accumulate_word(acc: Column, word: Column) -> Column:
        carries = [
            word,
            *(acc[level].bitwiseAND(word) for level in range(min_count - 1)),
        ]
        return F.array(
            *(acc[level].bitwiseOR(bits) for level, bits in enumerate(carries))
        )

    return F.aggregate(words, F.array_repeat(_long_lit(0), min_count), accumulate_word)[
        min_count - 1
    ]


def _decode_pattern_ids(word: str, bits: str) -> Column:
    positions = F.filter(
        F.lit(list(range(_WORD_BITS))), lambda bit: F.bit_get(bits, bit) == 1
    )
    return F.transform(positions, lambda bit: F.col(word) * _WORD_BITS + bit)


def _word_index(kind: str) -> Column:
    return floor_div(F.col(kind), _WORD_BITS)


def _bit_index(kind: str) -> Column:
    return (F.col(kind) % _WORD_BITS).cast("int")


def _long_lit(value: int) -> Column:
    return F.lit(value).cast("long")
