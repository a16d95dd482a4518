"""Test top-k vector search against a brute-force baseline."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import top_k as search
from fleetlake.llm.top_k import RESOLUTIONS, segment_statistics, top_k
from fleetlake.llm.vectors import quantized
from tests.llm.support import make_table_df

SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k, metric):
    sign = -1 if metric == "inner_product" else 1
    for query_id, query in queries:
        scored = [
            (
                sum(
                    -a * b if sign < 0 else (a - b) ** 2 for a, b in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, sign * score


def make_random_walk_vectors(count, seed=0):
    return np.random.default_rng(seed).integers(-20, 21, (count, 64)).cumsum(axis=1)


def test_lower_bounds_tighten_and_never_exceed_exact_distance():
    left = make_random_walk_vectors(200)
    right = make_random_walk_vectors(200, seed=1)
    diffs = [
        segment_statistics(left, n) - segment_statistics(right, n) for n in RESOLUTIONS
    ]
    bounds = [(diff**2).sum(axis=1) for diff in (*diffs, left - right)]
    assert (np.diff(bounds, axis=0) > -1e-6).all()


def test_prunes_most_pairs_of_smooth_vectors(spark, monkeypatch):
    vectors_df = spark.createDataFrame(
        list(enumerate(make_random_walk_vectors(5000).tolist())),
        "id long, vector array<long>",
    )
    block = vectors_df.withColumn("row_no", F.col("id")).toArrow()
    pair_counts = []
    score_fn = search._merits
    monkeypatch.setattr(
        search,
        "_merits",
        lambda *args: pair_counts.append(len(args[1])) or score_fn(*args),
    )
    search._search_blocks(block.slice(0, 20), block, 10, "squared_distance", True)
    assert sum(pair_counts) < 0.05 * 20 * 5000


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_matches_brute_force_across_blocks_with_ties_and_mixed_dimensions(
    spark, metric
):
    rng = np.random.default_rng(2)
    vectors = [
        *rng.integers(-1, 2, (400, 5)).tolist(),
        *[[1, 1, 1, 1, 1]] * 200,
        *make_random_walk_vectors(300).tolist(),
        *(10**9 + rng.integers(0, 3, (20, 2))).tolist(),
        *[[], [], [7]],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    query_rows = rows[::9] + rows[-4:]
    input_dfs = (spark.createDataFrame(data, SCHEMA) for data in (query_rows, rows))
    result_df = top_k(*input_dfs, 7, metric=metric, block_components=2000)
    assert sorted(result_df.collect()) == sorted(
        set(brute_force_top_k(query_rows, rows, 7, metric))
    )


def test_handles_invalid_and_duplicate_rows(spark):
    valid_rows = [(0, [1.0, 0.5]), (0, [1.0, 0.5]), (1, [-0.3, 0.0]), (1, [-0.3, 0.0])]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e30, math.nan],
    ]
    float_df = make_table_df(
        spark,
        "embeddings",
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 2)],
    )
    quantized_df = float_df.withColumn("embedding", quantized(F.col("embedding"), 4))
    result_df = top_k(quantized_df.filter("vec_id <> 1"), quantized_df)
    assert sorted(result_df.collect()) == [(0, 1, 1, -8), (0, 2, 1, -8)]
    with pytest.raises(TypeError, match="integers"):
        top_k(float_df, float_df)


@pytest.mark.parametrize(
    ("metric", "large"),
    [
        ("inner_product", [[4 * 10**9, 1], [-4 * 10**9, 1], [1, 2**61 + 1]]),
        (
            "squared_distance",
            [[sign * 2**62 + n, n] for sign in (1, -1) for n in range(3)],
        ),
    ],
)
def test_supports_large_vectors_when_top_scores_fit_in_int64(spark, metric, large):
    rows = list(enumerate([[1, 2], [-3, 1], [2, -1], [0, 0], *large]))
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    result_df = top_k(vectors_df, vectors_df, 2, metric=metric)
    assert sorted(result_df.collect()) == sorted(
        brute_force_top_k(rows, rows, 2, metric)
    )


@pytest.mark.parametrize(
    ("metric", "other"),
    [("inner_product", 2**32), ("inner_product", -(2**32)), ("squared_distance", 0)],
)
def test_raises_when_top_score_overflows_int64(spark, metric, other):
    vectors_df = spark.createDataFrame([(0, [2**32]), (1, [other])], SCHEMA)
    with pytest.raises(
        Exception, match=r"query \d and candidate \d does not fit in 64 bits"
    ):
        top_k(vectors_df, vectors_df, metric=metric).collect()


def test_raises_when_quantized_finite_component_overflows_int64(spark):
    float_df = make_table_df(spark, "embeddings", [(0, [1.0, 0.5]), (1, [1e30, 1.0])])
    quantized_df = float_df.withColumn("embedding", quantized(F.col("embedding"), 4))
    with pytest.raises(Exception, match="times 4 does not fit in 64 bits"):
        top_k(quantized_df, quantized_df).collect()
