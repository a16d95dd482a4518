"""Exact top-k search that prunes candidates using per-segment means and standard deviations.

Over a segment of n components, the squared distance of two vectors is at least
``n * ((mean - mean')**2 + (deviation - deviation')**2)`` (Hwang, Han and Ahn, "A Fast Nearest
Neighbor Search Algorithm by Nonlinear Embedding", 2012). As the norms are known, a lower bound on
the distance is also an upper bound on the inner product. The bound tightens as segments get
shorter, and only pairs that pass at every resolution are scored exactly.

Queries and candidates are both partitioned into blocks, and each task processes one pair of blocks,
so neither side has to fit in memory. A task emits only its local top k for each query.
"""

import math
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.workers import ship_package
from fleetlake.sources.workspace import Workspace

Metric = Literal["inner_product", "squared_distance"]

# Segment counts, from coarse to fine.
RESOLUTIONS = (2, 8, 32)

# Scores fit in 64 bits up to this magnitude. Lower values are clamped to a sentinel that ranks last.
_MAX_SCORE = 2**63 - 1
_TOO_LOW = -_MAX_SCORE - 1
_OVERFLOW = "The score of query %s and candidate %s does not fit in 64 bits"

# Tolerance added to each bound, as a fraction of the squared norms, to absorb rounding error.
_SLACK = 1e-9

# A task compares this many queries and candidates at a time.
_STRIP_QUERIES, _STRIP_CANDIDATES = 256, 1024
_SCORED_COMPONENTS = 1 << 17


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    metric: Metric = "inner_product",
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_components: int = 1 << 21,
) -> DataFrame:
    """Return up to ``k`` best candidates per query: ``query_id``, ``rank``, id, ``score``.

    Vectors are arrays of integers, and scores are exact: the highest inner products or the lowest
    squared distances. Ties go to the smaller id. A query is compared only with candidates of the
    same length. Duplicate queries are deduplicated, while duplicate candidates are each ranked.
    Rows with a null id, vector or component are skipped. If a score in the top ``k`` has a
    magnitude of ``2**63`` or more, the search fails with an error. Other columns are ignored.
    """
    spark = queries.sparkSession
    ship_package(spark)
    workspace = Workspace(spark)

    def materialize(rows: DataFrame) -> tuple[DataFrame, int]:
        numbered_df = rows.withColumn("row_no", F.monotonically_increasing_id())
        stored_df, stats = workspace.store_measured(
            numbered_df, components=F.sum(F.col("length") + 1)
        )
        return stored_df, math.ceil((stats["components"] or 1) / block_components)

    query_df, query_blocks = materialize(
        _select_valid_vectors(queries, id_col, vector_col).distinct()
    )
    candidate_df, candidate_blocks = materialize(
        _select_valid_vectors(candidates, id_col, vector_col)
    )
    cores = spark.sparkContext.defaultParallelism
    candidate_blocks = max(candidate_blocks, math.ceil(2 * cores / query_blocks))

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("row_no"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_blocks(left, right, k, metric, skip_own_id)

    query_df = query_df.withColumn("query_block", assign_block(query_blocks))
    candidate_df = candidate_df.withColumn(
        "candidate_block", assign_block(candidate_blocks)
    )
    group_keys = ["query_block", "candidate_block", "length"]
    local_top_k_df = (
        query_df.withColumn("candidate_block", explode_blocks(candidate_blocks))
        .groupBy(*group_keys)
        .cogroup(
            candidate_df.withColumn(
                "query_block", explode_blocks(query_blocks)
            ).groupBy(*group_keys)
        )
        .applyInArrow(search, "query_no long, query_id long, id long, merit long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_no").orderBy(F.desc("merit"), "id")
    )
    overflow = F.raise_error(F.format_string(_OVERFLOW, "query_id", "id"))
    similarity = F.when(F.col("merit") == _TOO_LOW, overflow).otherwise(F.col("merit"))
    score = similarity if metric == "inner_product" else -similarity
    top_k_df = local_top_k_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k_df.select(
        "query_id", "rank", F.col("id").alias(id_col), score.alias("score")
    )


def segment_statistics(vectors: np.ndarray, num_segments: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled by the square root of its length.

    The output rows preserve the vectors' norms, and their distances never exceed the original ones.
    """
    segments = np.array_split(vectors.astype(np.float64), num_segments, axis=1)
    columns = [
        statistic(segment, axis=1) * math.sqrt(segment.shape[1])
        for segment in segments
        if segment.shape[1]
        for statistic in (np.mean, np.std)
    ]
    return np.column_stack(columns) if columns else np.zeros((len(vectors), 0))


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    if dict(vectors.dtypes)["vector"] in ("array<float>", "array<double>"):
        raise TypeError(
            f"{vector_col} must hold integers; see fleetlake.llm.vectors.quantized"
        )
    is_valid = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return vectors.filter(is_valid).withColumn("length", F.size("vector"))


class _VectorBlock:
    """Equal-length vectors, with their segment statistics at every resolution.

    ``squares`` holds the squared norms as floats; ``wrapped`` holds them exactly, modulo ``2**64``.
    """

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        components = (
            rows["vector"].combine_chunks().flatten().to_numpy().astype(np.int64)
        )
        self.vectors = components.reshape(
            len(rows), len(components) // max(len(rows), 1)
        )
        self.squares = np.einsum(
            "ij,ij->i", self.vectors, self.vectors, dtype=np.float64
        )
        self.wrapped = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.levels = [
            segment_statistics(self.vectors, num_segments)
            for num_segments in RESOLUTIONS
        ]


def _search_blocks(
    left: pa.Table, right: pa.Table, k: int, metric: Metric, skip_own_id: bool
) -> pa.Table:
    """Return the top ``k`` candidates in block ``right`` for each query in block ``left``.

    The ``merit`` column holds a pair's similarity: its inner product or negated squared distance.
    """
    queries = _VectorBlock(left)
    candidates = _VectorBlock(right)
    thresholds = np.full(len(left), -np.inf)
    results = [np.empty((3, 0), np.int64)]
    for query_start in range(0, len(left), _STRIP_QUERIES):
        rows = np.arange(query_start, min(query_start + _STRIP_QUERIES, len(left)))
        best, start, batch_size = results[0], 0, k + 1
        while start < len(right):
            columns = np.arange(start, min(start + batch_size, len(right)))
            query_idx, candidate_idx = _prune_candidates(
                queries, rows, candidates, columns, thresholds, metric
            )
            if skip_own_id:
                ids_differ = queries.ids[query_idx] != candidates.ids[candidate_idx]
                query_idx = query_idx[ids_differ]
                candidate_idx = candidate_idx[ids_differ]
            similarities = _merits(
                queries, query_idx, candidates, candidate_idx, metric
            )
            meets_threshold = similarities >= thresholds[query_idx]
            scored = np.stack([query_idx, candidates.ids[candidate_idx], similarities])[
                :, meets_threshold
            ]
            best = _update_top_k(np.hstack([best, scored]), k, thresholds)
            # Start with small batches, since nothing can be pruned until k scores are known.
            start = start + batch_size
            batch_size = min(2 * batch_size, _STRIP_CANDIDATES)
        results.append(best)
    query_idx, ids, similarities = np.hstack(results)
    query_columns = {
        "query_no": left["row_no"].take(query_idx),
        "query_id": queries.ids[query_idx],
    }
    return pa.table({**query_columns, "id": ids, "merit": similarities})


def _prune_candidates(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
    thresholds: np.ndarray,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound meets the query's threshold at every resolution."""
    squared_norm_sums = queries.squares[rows, None] + candidates.squares[columns]
    threshold = thresholds[rows, None]
    required_product = (
        threshold if metric == "inner_product" else (threshold + squared_norm_sums) / 2
    )
    min_product = required_product - _SLACK * squared_norm_sums
    mask = np.ones(min_product.shape, bool)
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        mask &= query_stats[rows] @ candidate_stats[columns].T >= min_product
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        if not (row_mask.all() and column_mask.all()):
            rows = rows[row_mask]
            columns = columns[column_mask]
            axis_masks = (row_mask, column_mask)
            mask = mask[np.ix_(*axis_masks)]
            min_product = min_product[np.ix_(*axis_masks)]
    row_idx, column_idx = np.nonzero(mask)
    return rows[row_idx], columns[column_idx]


def _merits(
    queries: _VectorBlock,
    asker: np.ndarray,
    candidates: _VectorBlock,
    other: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    """Compute exact similarities for query indices ``asker`` and candidate indices ``other``.

    Pairs whose norms are large enough to overflow int64 are rescored with Python integers.
    """
    products = np.empty(len(asker), np.int64)
    batch_size = _SCORED_COMPONENTS // (queries.vectors.shape[1] + 1) + 1
    for start in range(0, len(asker), batch_size):
        batch = slice(start, start + batch_size)
        operands = queries.vectors[asker[batch]], candidates.vectors[other[batch]]
        products[batch] = np.einsum("ij,ij->i", *operands)
    norms = np.sqrt(queries.squares[asker]), np.sqrt(candidates.squares[other])
    if metric == "inner_product":
        similarities = products
        max_magnitude = norms[0] * norms[1]
    else:
        similarities = 2 * products - queries.wrapped[asker] - candidates.wrapped[other]
        max_magnitude = (norms[0] + norms[1]) ** 2
    for i in np.flatnonzero(max_magnitude * (1 + _SLACK) >= _MAX_SCORE):
        similarities[i] = _overflow_safe_score(
            queries, asker[i], candidates, other[i], metric
        )
    return similarities


def _overflow_safe_score(
    queries: _VectorBlock,
    asker: int,
    candidates: _VectorBlock,
    other: int,
    metric: Metric,
) -> int:
    """Compute one pair's similarity with Python integers.

    Positive overflow raises, since the pair would rank first. Negative overflow is clamped, since
    the pair may never reach the top k.
    """
    pairs = zip(queries.vectors[asker].tolist(), candidates.vectors[other].tolist())
    similarity = sum(
        a * b if metric == "inner_product" else -((a - b) ** 2) for a, b in pairs
    )
    if similarity > _MAX_SCORE:
        raise OverflowError(_OVERFLOW % (queries.ids[asker], candidates.ids[other]))
    return max(similarity, _TOO_LOW)


def _update_top_k(scored: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep the top ``k`` (query, id, similarity) columns per query.

    Updates ``thresholds`` in place to each query's k-th best similarity.
    """
    query_idx, ids, similarities = scored
    # Bitwise NOT reverses the order even for the minimum int64, whose negation would overflow.
    ordered = scored[:, np.lexsort((ids, ~similarities, query_idx))]
    rank = np.arange(len(query_idx)) - np.searchsorted(ordered[0], ordered[0])
    thresholds[ordered[0, rank == k - 1]] = ordered[2, rank == k - 1]
    return ordered[:, rank < k]
