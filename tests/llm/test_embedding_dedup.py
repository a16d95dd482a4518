"""Test the cosine range join against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from fleetlake.llm.embedding_dedup import (
    CosineSpace,
    find_near_duplicate_vectors,
    find_similar_vector_pairs,
)
from fleetlake.llm.voronoi import PartitionLayout
from fleetlake.llm.workers import to_binary_array
from tests.llm.support import to_multiset, components, make_table_df

FINE_GRAINED_LAYOUT = PartitionLayout(cell_points=8, max_pivots=6, chunk_points=40)
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 4,
    [0.0] * 4,
    [1.0, None, 1.0, 1.0],
    [math.nan] * 4,
    [math.inf] * 4,
]


def make_clustered_vectors(count, dimensions, noise, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dimensions))
    offsets = noise * rng.normal(size=(count, dimensions))
    return (centroids[rng.integers(12, size=count)] + offsets).astype(np.float32)


def find_similar_pairs(vectors, threshold):
    normalized = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return zip(*np.nonzero(np.triu(normalized @ normalized.T >= threshold, 1)))


@pytest.mark.parametrize(
    ("dimensions", "noise", "least"),
    [(3, 5.0, 0.995), (4, 0.4, 0.9), (64, 0.35, 0.9), (4, 1.0, -0.2)],
)
def test_degrees_and_components_match_brute_force_across_cells_and_tiles(
    spark, dimensions, noise, least
):
    vectors = make_clustered_vectors(500, dimensions, noise)
    vectors = np.vstack([vectors, np.tile(vectors[0], (150, 1)), 4 * vectors[:5]])
    embeddings = [*vectors.tolist(), *INVALID_VECTORS, [1.0] * 7]
    ids = np.random.default_rng(1).permutation(len(embeddings)).tolist()
    ids[7], ids[501] = None, ids[500]
    df = make_table_df(spark, "embeddings", zip(ids, embeddings))
    actual = find_near_duplicate_vectors(df, least, layout=FINE_GRAINED_LAYOUT)
    expected = components(ids, find_similar_pairs(vectors, least))
    assert to_multiset(actual.drop("copy_of")) == Counter(
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, (degree, component_id) in zip(ids, expected)
    )


def test_cosine_threshold_is_inclusive_at_any_magnitude(spark):
    vectors = [[3.0, 1.0, 0.0], [3 * 2.0**600, 0.0, 2.0**600], [3.0, 0.0, -1.0000001]]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    assert find_similar_vector_pairs(df, 0.9).collect() == [(0, 1, 0.9)]


def test_clustered_vectors_are_replicated_to_few_cells():
    points = to_binary_array(
        make_clustered_vectors(2000, 64, 0.1).ravel(), np.full(2000, 64)
    )
    assert CosineSpace(0.9, np.float32).locate(points, points[:40]).within.mean() < 0.2
