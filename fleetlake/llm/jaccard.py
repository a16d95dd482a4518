"""An exact Jaccard self-join of word n-grams, as a range join in the Jaccard metric.

Pivots partition a region into Voronoi cells. A document is replicated to another cell if its
distance to that pivot exceeds the distance to its own by at most twice the join radius, and cells
are split recursively until they are small (see ``voronoi``).

Unrelated texts all lie at a distance of about 1 from each other and from every pivot, so that
rule would replicate all of them to every cell. The recursion therefore starts not from the whole
corpus, but from regions that provably have no matches between them, found by prefix filtering.
With shingles ordered by ascending frequency, two matching sets share a shingle in their prefixes
(Chaudhuri, Ganti and Kaushik, 2006); an initial region is a connected component of documents that
share prefix shingles. This enumerates no pairs, and passages common to many documents sort last,
so they do not connect regions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from fleetlake.llm import linkage
from fleetlake.llm.post import MAIL, MessageBatch, ShardRouter
from fleetlake.llm.voronoi import (
    PartitionLayout,
    Links,
    PivotAssignment,
    RegionJoin,
    MetricSpace,
)
from fleetlake.llm.words import (
    WordBlock,
    extend_ngram_hashes,
    map_blocks_to_messages,
    estimate_shard_count,
    build_word_blocks,
)
from fleetlake.llm.workers import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    offsets_of,
    sorted_distinct,
    sum_by,
)
from fleetlake.operators.graph import connected_components
from fleetlake.operators.joins import join_aggregate
from fleetlake.session import default_settings
from fleetlake.sources.workspace import Workspace

DEFAULT_LAYOUT = PartitionLayout(cell_points=64, max_pivots=8, chunk_points=512)

# Each shard counts its shingles in about 2 ** 26 counters. A collision overestimates the frequency
# of both shingles, which changes their order but not the result.
_COUNTER_BITS = 26

# Maximum number of document-shingle matrix entries that a task holds in memory at a time.
_MATRIX_ENTRIES = 1 << 22

# Lets a join on block and row use a table that is bucketed by block alone.
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def find_near_duplicate_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    layout: PartitionLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id``, ``n_links`` and ``copy_of``.

    A text's shingle set is its distinct n-grams of ``shingle_words`` words, or the whole text if
    it is shorter. Rows are linked if the Jaccard similarity of their sets is at least
    ``threshold``. ``component_id`` is the minimum id in the connected component, and ``copy_of``
    the minimum id with the same set. A text that is null or has no words is never linked.
    Duplicate rows are linked to each other. Null ids are skipped when taking a minimum. Other
    columns are ignored.
    """
    with Workspace(docs.sparkSession) as temp_workspace:
        space = SetSpace.at(threshold)
        shingle_sets = _build_shingle_sets(
            docs, id_col, text_col, shingle_words, space, temp_workspace
        )
        nodes, join = _build_similarity_join(
            shingle_sets, space, layout, temp_workspace
        )
        clustered = linkage.with_components(
            shingle_sets, nodes, join.forest(), temp_workspace
        )
        output_cols = ("n_shingles", "component_id", "n_links", "copy_of")
        result = clustered.select(F.col("id").alias(id_col), *output_cols)
        return Workspace(docs.sparkSession).store(result)


def find_similar_text_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    layout: PartitionLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return matching pairs of distinct sets as ``left_id``, ``right_id`` and ``similarity``.

    Texts with identical shingle sets are represented by their minimum id, which is the
    ``copy_of`` column of ``find_near_duplicate_texts``.
    """
    workspace = Workspace(docs.sparkSession)
    space = SetSpace.at(threshold)
    shingle_sets = _build_shingle_sets(
        docs, id_col, text_col, shingle_words, space, workspace
    )
    nodes, join = _build_similarity_join(shingle_sets, space, layout, workspace)
    return linkage.to_id_pairs(join.pairs(), nodes)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id per connected component, preserving all columns.

    Rows with the same id and text are treated as one document, even if they have no words.
    """
    key = F.struct(
        F.col(id_col).isNull().alias("without_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("content"),
    ).alias("key")
    keyed = docs.select(key, F.col(text_col).alias("text"))
    components = find_near_duplicate_texts(
        keyed, threshold, shingle_words, id_col="key"
    )
    canonical_keys = (
        components.filter(F.col("key") == F.col("component_id"))
        .select("key")
        .distinct()
    )
    deduplicated = docs.select(key, F.struct("*").alias("row")).dropDuplicates(["key"])
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


@dataclass(frozen=True)
class SetSpace(MetricSpace):
    """Sets of 64-bit integers that match if their Jaccard similarity is at least ``threshold``."""

    threshold: Fraction

    @classmethod
    def at(cls, threshold: float) -> "SetSpace":
        """Create a space with a rational threshold (0.9 is 9/10), so that exact ties match."""
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        return cls(Fraction(threshold).limit_denominator(10**6))

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return one more than the maximum number of a set's elements that a match can lack."""
        max_distance = 1 - self.threshold
        return sizes * max_distance.numerator // max_distance.denominator + 1

    def locate(self, points: pa.Array, pivots: pa.Array) -> PivotAssignment:
        intersection, union = _intersection_and_union_sizes(points, pivots)
        scaled_distances = (1 - intersection / union) / (
            float(1 - self.threshold) + 1e-12
        )
        cutoff = scaled_distances.min(axis=1, keepdims=True) + 2
        return PivotAssignment(
            scaled_distances.argmin(axis=1),
            scaled_distances,
            scaled_distances <= cutoff,
        )

    def centre(self, points: pa.Array) -> bytes:
        """Return the elements found in a majority of the sets, or the first set if none are."""
        elements, counts = np.unique(
            from_binary_array(points, np.int64), return_counts=True
        )
        return elements[2 * counts > len(points)].tobytes() or points[0].as_py()

    def links(self, left: pa.Array, right: pa.Array) -> Iterator[Links]:
        intersection, union = _intersection_and_union_sizes(left, right)
        is_match = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        yield *np.nonzero(is_match), intersection[is_match] / union[is_match]


def _intersection_and_union_sizes(
    left: pa.Array, right: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of a left and a right set."""
    all_sets = pa.concat_arrays([left, right])
    sizes = pc.binary_length(all_sets).to_numpy().astype(np.int64) // 8
    elements = from_binary_array(all_sets, np.int64)
    order = np.argsort(elements)
    rows = np.repeat(np.arange(len(all_sets)), sizes)[order]
    columns = np.cumsum(np.diff(elements[order], prepend=-1) != 0) - 1

    left_counts = np.bincount(columns, rows < len(left))
    in_both = (left_counts > 0) & (left_counts < np.bincount(columns))
    rows = rows[in_both[columns]]
    columns = (np.cumsum(in_both) - 1)[columns[in_both[columns]]]

    intersection = np.zeros((len(left), len(right)), np.int64)
    chunk_width = min(_MATRIX_ENTRIES // len(all_sets), in_both.sum()) + 1
    for start in range(0, in_both.sum(), chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(all_sets), chunk_width), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
            np.int64
        )
    return intersection, sizes[: len(left), None] + sizes[len(left) :] - intersection


class _Shingles:
    """A block's shingle sets, as pairs of a text index and an index into the sorted ``hashes``."""

    def __init__(self, block: WordBlock, shingle_words: int, num_shards: int):
        # Pad each text with zeros, so that a text with too few words yields a single shingle.
        text_indices = np.repeat(np.arange(len(block.lengths)), block.lengths)
        starts = np.arange(len(text_indices)) + text_indices * (shingle_words - 1)
        padded = np.zeros(
            len(text_indices) + len(block.lengths) * (shingle_words - 1), np.int64
        )
        padded[starts] = block.words[block.tokens]
        is_valid_start = (padded[starts + shingle_words - 1] != 0) | (
            np.diff(text_indices, prepend=-1) != 0
        )
        starts = starts[is_valid_start]
        text_indices = text_indices[is_valid_start]
        ngram_hashes = padded[starts]
        for offset in range(1, shingle_words):
            ngram_hashes = extend_ngram_hashes(ngram_hashes, padded[starts + offset])

        self.hashes, hash_indices = np.unique(ngram_hashes, return_inverse=True)
        self.texts, self.places = np.divmod(
            sorted_distinct(text_indices << 32 | hash_indices), 1 << 32
        )
        self.sizes = np.bincount(self.texts, minlength=len(block.lengths))

        dropped_bits = max(63 - _COUNTER_BITS - num_shards.bit_length(), 0)
        truncated_hashes = self.hashes >> dropped_bits << dropped_bits
        is_new = np.diff(truncated_hashes, prepend=-1) != 0
        self.counters, self.counter_of = (
            truncated_hashes[is_new],
            (np.cumsum(is_new) - 1)[self.places],
        )


def _build_shingle_sets(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    space: SetSpace,
    workspace: Workspace,
) -> DataFrame:
    """Return each row's ``id``, ``block``, ``row_no``, and its set's size, fingerprint and prefix.

    The prefix keeps only those of the rarest shingles that also occur elsewhere. Only rows with a
    non-empty prefix can match, so only they store their full set in ``point``.
    """

    def count_shingles(block: int, words: WordBlock) -> pa.RecordBatch:
        shingles = _Shingles(words, shingle_words, router.shards)
        return router.scatter(
            block, shingles.counters, np.bincount(shingles.counter_of)
        )

    def sum_counts(received: pa.Table) -> pa.Table:
        messages = MessageBatch.opened(received)
        counters, counter_indices = np.unique(messages.columns[0], return_inverse=True)
        totals = sum_by(counter_indices, messages.columns[1], len(counters))
        return pa.table(router.reply(messages, totals[counter_indices]))

    def build_set_rows(block: pa.Table, received: pa.Table) -> pa.Table:
        shingles = _Shingles(
            WordBlock.of_parcel(block["parcel"][0]), shingle_words, router.shards
        )
        set_columns = _build_set_columns(
            shingles, MessageBatch.opened(received, 1).columns[0], space
        )
        ids = block["ids"].combine_chunks().flatten()
        return pa.table(
            {"id": ids, "block": pa.repeat(block["block"][0], len(ids)), **set_columns}
        )

    with Workspace(docs.sparkSession) as temp_workspace:
        blocks = temp_workspace.store_bucketed(
            build_word_blocks(docs, id_col, text_col), "block"
        )
        router = ShardRouter.serving(estimate_shard_count(blocks))
        totals = router.delivered(
            map_blocks_to_messages(blocks, count_shingles)
        ).applyInArrow(sum_counts, MAIL)
        schema = StructType().add("id", blocks.schema["ids"].dataType.elementType)
        schema = (
            schema.add("block", "long")
            .add("n_shingles", "long")
            .add("fingerprint", "binary")
        )
        schema = schema.add("prefix", ArrayType(LongType())).add("point", "binary")
        cogrouped = blocks.groupBy("block").cogroup(router.delivered(totals))
        row_no = F.monotonically_increasing_id().alias("row_no")
        shingle_sets = cogrouped.applyInArrow(build_set_rows, schema).select(
            "*", row_no
        )
        return workspace.store_bucketed(shingle_sets, "block")


def _build_set_columns(
    shingles: _Shingles, totals: np.ndarray, space: SetSpace
) -> dict[str, pa.Array]:
    text_indices = shingles.texts
    sizes = shingles.sizes
    offsets = offsets_of(shingles.sizes)
    hashes = shingles.hashes[shingles.places]
    frequency = totals[shingles.counter_of]
    # Each text's hashes are already sorted, so a stable sort orders by frequency and then by hash.
    order = np.argsort(
        text_indices << 32 | np.minimum(frequency, (1 << 32) - 1), kind="stable"
    )
    prefix_indices = order[
        np.arange(len(order))
        < (offsets[:-1] + space.prefix_lengths(sizes))[text_indices]
    ]
    prefix_indices = prefix_indices[frequency[prefix_indices] > 1]
    prefix_lengths = np.bincount(text_indices[prefix_indices], minlength=len(sizes))
    is_candidate = prefix_lengths > 0
    shingle_sets = (hashes[start:end] for start, end in zip(offsets, offsets[1:]))
    fingerprints = [xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets]
    return {
        "n_shingles": pa.array(sizes),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "prefix": to_list_array(hashes[prefix_indices], prefix_lengths),
        "point": to_binary_array(
            hashes[is_candidate[text_indices]], sizes * is_candidate
        ),
    }


def _build_similarity_join(
    shingle_sets: DataFrame,
    space: SetSpace,
    layout: PartitionLayout,
    workspace: Workspace,
) -> tuple[DataFrame, RegionJoin]:
    """Return the distinct sets as nodes, and the join over sets that share a prefix shingle.

    Region labels are joined into the existing buckets, so the sets themselves are not shuffled
    until the similarity join.
    """
    nodes = workspace.store(
        linkage.build_nodes(shingle_sets, F.min_by("block", "row_no").alias("block"))
    )
    shingle_sets = shingle_sets.filter(F.size("prefix") > 0).withColumnRenamed(
        "row_no", "node"
    )
    with default_settings(shingle_sets.sparkSession, _BUCKETED_JOIN_CONF):
        shingle = F.explode("prefix").alias("shingle")
        node_shingles = shingle_sets.join(nodes, ["block", "node"]).select(
            "node", shingle
        )
        min_node_per_shingle = node_shingles.groupBy("shingle").agg(
            F.min("node").alias("first")
        )
        edges = join_aggregate(node_shingles, min_node_per_shingle, ["shingle"])
        node_regions = nodes.join(connected_components(edges, "node", "first"), "node")
        points = shingle_sets.join(node_regions, ["block", "node"]).select(
            F.col("component").cast("string").alias("region"), "node", "copies", "point"
        )
        return nodes.drop("block"), RegionJoin(points, space, layout, workspace)
