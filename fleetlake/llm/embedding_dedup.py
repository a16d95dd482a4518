"""Exact near-duplicate detection for embeddings, implemented as a range join on the unit sphere.

Angular distance is a metric. Pivots partition the sphere into Voronoi cells, and a vector is
replicated to another cell only if the boundary is within range: by the triangle inequality, no
vector in that cell can be closer. Each cell is then joined independently by matrix multiplication.

Pruning depends on the data: clustered embeddings need little replication, while uniformly spread
high-dimensional ones lie near most boundaries and degrade to a tiled all-pairs comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import linkage
from fleetlake.llm.vectors import finite_or_null
from fleetlake.llm.voronoi import (
    PartitionLayout,
    Links,
    PivotAssignment,
    RegionJoin,
    MetricSpace,
)
from fleetlake.llm.workers import to_binary_array, from_binary_array, ship_package
from fleetlake.sources.workspace import Workspace

DEFAULT_LAYOUT = PartitionLayout(cell_points=256, max_pivots=16, chunk_points=16_384)

# Upper bound on the floating-point error in a cosine or a distance.
_ROUNDING_TOLERANCE = 1e-9

# Limits how many cosine similarities a task holds in memory at a time.
_MAX_COSINES_PER_SLICE = 1 << 21


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    layout: PartitionLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id``, ``kept`` and ``copy_of``.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``component_id`` is the minimum id in the connected component, and the row with that id is kept.
    Vectors that are null, zero, or contain a null or non-finite element have no links. Vectors of
    different lengths are never linked. Duplicate rows are linked to each other. Null ids sort last
    when choosing the minimum. Other columns are ignored.
    """
    with Workspace(vectors.sparkSession) as temp_workspace:
        rows, nodes, similarity_join = _build_similarity_join(
            vectors, min_cosine, id_col, vector_col, layout, temp_workspace
        )
        components = linkage.with_components(
            rows, nodes, similarity_join.forest(), temp_workspace
        )
        is_kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
        result = components.select(
            F.col("id").alias(id_col), "n_links", "component_id", is_kept, "copy_of"
        )
        return Workspace(vectors.sparkSession).store(result)


def find_similar_vector_pairs(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    layout: PartitionLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return similar pairs of distinct vectors as ``left_id``, ``right_id`` and ``similarity``.

    Identical vectors are represented by their minimum id, which ``find_near_duplicate_vectors``
    reports as ``copy_of``.
    """
    workspace = Workspace(vectors.sparkSession)
    _, nodes, similarity_join = _build_similarity_join(
        vectors, min_cosine, id_col, vector_col, layout, workspace
    )
    return linkage.to_id_pairs(similarity_join.pairs(), nodes)


def _build_similarity_join(
    vectors: DataFrame,
    min_cosine: float,
    id_col: str,
    vector_col: str,
    layout: PartitionLayout,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame, RegionJoin]:
    input_df = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )
    storage_dtype = (
        np.float32 if dict(input_df.dtypes)["vector"] == "array<float>" else np.float64
    )

    @F.arrow_udf("binary")
    def serialize_vectors(batch: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
        return to_binary_array(
            batch.flatten().to_numpy().astype(storage_dtype), lengths
        )

    ship_package(vectors.sparkSession)
    valid_vector = F.when(
        F.exists("vector", lambda x: x != 0), finite_or_null(F.col("vector"))
    )
    rows = input_df.select(
        "id", serialize_vectors(valid_vector).alias("point")
    ).withColumns(
        {
            "row_no": F.monotonically_increasing_id(),
            "fingerprint": F.when(F.length("point") > 0, F.unhex(F.sha2("point", 256))),
        }
    )
    rows = workspace.store(rows)
    nodes = workspace.store(linkage.build_nodes(rows))
    points = rows.join(nodes, F.col("row_no") == F.col("node")).select(
        F.length("point").cast("string").alias("region"), "node", "copies", "point"
    )
    return (
        rows,
        nodes,
        RegionJoin(points, CosineSpace(min_cosine, storage_dtype), layout, workspace),
    )


@dataclass(frozen=True)
class CosineSpace(MetricSpace):
    """Non-zero vectors of equal dimension, linked when cosine similarity is >= ``min_cosine``."""

    min_cosine: float
    stored_as: type = np.float64

    def locate(self, points: pa.Array, pivots: pa.Array) -> PivotAssignment:
        """Assign each vector to its nearest pivot and find the cells within its search radius.

        A unit vector's distance to the hyperplane between two pivots is the sine of its angle to it.
        """
        unit_pivots = _l2_normalize(self._vectors(pivots))
        cosines = _l2_normalize(self._vectors(points)) @ unit_pivots.T
        cosine_gaps = cosines.max(axis=1, keepdims=True) - cosines
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * unit_pivots @ unit_pivots.T, 0) + _ROUNDING_TOLERANCE
        )
        max_boundary_distance = math.sqrt(
            1 - min(max(self.min_cosine, 0), 1) ** 2 + _ROUNDING_TOLERANCE
        )
        nearest_pivot = cosines.argmax(axis=1)
        # If the threshold angle is too small to measure, use one full radius so no point is in a core.
        max_angle = math.acos(min(max(self.min_cosine, -1), 1))
        scaled_distances = (
            np.arccos(cosines.clip(-1, 1)) / max_angle
            if max_angle > 1e-3
            else np.ones_like(cosines)
        )
        return PivotAssignment(
            nearest_pivot,
            scaled_distances,
            cosine_gaps
            <= max_boundary_distance * pivot_distances[nearest_pivot]
            + _ROUNDING_TOLERANCE,
        )

    def centre(self, points: pa.Array) -> bytes:
        mean = _l2_normalize(self._vectors(points)).mean(axis=0).astype(self.stored_as)
        return mean.tobytes() if mean.any() else points[0].as_py()

    def links(self, left: pa.Array, right: pa.Array) -> Iterator[Links]:
        left_vectors = self._vectors(left)
        right_vectors = self._vectors(right)
        unit_left = _l2_normalize(left_vectors)
        unit_right = _l2_normalize(right_vectors)
        rows_per_slice = _MAX_COSINES_PER_SLICE // len(right_vectors) + 1
        for start in range(0, len(left_vectors), rows_per_slice):
            cosines = (unit_left[start : start + rows_per_slice] @ unit_right.T).ravel()
            candidates = np.flatnonzero(
                cosines >= self.min_cosine - _ROUNDING_TOLERANCE
            )
            left_idx = start + candidates // len(right_vectors)
            right_idx = candidates % len(right_vectors)
            similarities = cosines[candidates]
            borderline = np.flatnonzero(
                similarities < self.min_cosine + _ROUNDING_TOLERANCE
            )
            for chunk in np.array_split(
                borderline,
                len(borderline) * left_vectors.shape[1] // _MAX_COSINES_PER_SLICE + 1,
            ):
                similarities[chunk] = _precise_cosines(
                    left_vectors[left_idx[chunk]], right_vectors[right_idx[chunk]]
                )
            is_linked = similarities >= self.min_cosine
            yield left_idx[is_linked], right_idx[is_linked], similarities[is_linked]

    def _vectors(self, points: pa.Array) -> np.ndarray:
        """Deserialize vectors, scaled by powers of two to avoid overflow without changing cosines."""
        vectors = (
            from_binary_array(points, self.stored_as)
            .reshape(len(points), -1)
            .astype(np.float64)
        )
        return np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _precise_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity with minimal rounding, for pairs near the threshold."""
    return (left * right).sum(axis=1) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )
