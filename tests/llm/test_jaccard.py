"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fleetlake.llm import post, queries, words
from fleetlake.llm.jaccard import (
    SetSpace,
    drop_near_duplicates,
    find_near_duplicate_texts,
    find_similar_text_pairs,
)
from fleetlake.llm.voronoi import PartitionLayout, RegionJoin
from fleetlake.sources.workspace import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    components,
    documents,
    replace_words,
    generate_text,
    read_rows,
    make_table_df,
    split_words,
)

FINE_GRAINED_LAYOUT = PartitionLayout(cell_points=4, max_pivots=5, chunk_points=9)
RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def shingles(text, length):
    tokens = split_words(text)
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, 1))
    } - {()}


def find_similar_pairs(sets, threshold):
    min_similarity = Fraction(str(threshold))
    for (left, a), (right, b) in combinations(enumerate(sets), 2):
        if (overlap := len(a & b)) and Fraction(
            overlap, len(a) + len(b) - overlap
        ) >= min_similarity:
            yield left, right


def brute_force_components(rows, threshold, length):
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], length) for row in rows]
    node_stats = components(ids, find_similar_pairs(sets, threshold))
    return Counter(
        (doc_id, len(shingle_set), *stats)
        for doc_id, shingle_set, stats in zip(ids, sets, node_stats)
    )


def make_duplicate_clusters():
    """Generate exact and near duplicates, a chain of edits, a shared passage and two-word-vocabulary texts."""
    rng = random.Random(0)
    base = generate_text(1, 300)
    passage = generate_text(2, 120)
    chain = [generate_text(3, 200)]
    for step in range(40):
        chain.append(replace_words(chain[-1], 2, step))
    return [
        *[base] * 30,
        *(replace_words(base, rng.randrange(1, 9), seed) for seed in range(60)),
        *chain,
        *(f"{passage} {generate_text(seed, rng.randrange(40))}" for seed in range(50)),
        *(" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)),
        *(generate_text(seed, 100) for seed in range(100, 130)),
    ]


@pytest.mark.parametrize(("threshold", "length"), [(0.9, 3), (0.8, 5), (0.5, 1)])
def test_degrees_and_components_match_brute_force_across_cells_tiles_and_shards(
    spark, monkeypatch, threshold, length
):
    monkeypatch.setattr(words, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(post, "MAX_FAN_OUT", 7)
    long_text = generate_text(9, 60_000)
    texts = [
        *make_duplicate_clusters(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        replace_words(long_text, 50, 0),
    ]
    rows = list(zip(random.Random(1).sample(range(10**6), len(texts)), texts))
    rows += [
        rows[40],
        (None, texts[0]),
        (None, "only this"),
        (rows[0][0], "an id that repeats"),
    ]
    actual = find_near_duplicate_texts(
        make_table_df(spark, "documents", rows),
        threshold,
        length,
        layout=FINE_GRAINED_LAYOUT,
    )
    assert to_multiset(actual, *RESULT_COLUMNS) == brute_force_components(
        rows, threshold, length
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(f"w{n}" for n in range(count + 2)) for count in (100, 90, 89, 90)]
    pairs = find_similar_text_pairs(documents(spark, texts), 0.9, 3)
    assert sorted(pairs.collect()) == [(0, 1, 0.9), (1, 2, 89 / 90)]


def test_regions_split_recursively_and_emit_each_pair_once(spark):
    sets = [set(range(start, start + 1000)) for start in range(0, 1200, 4)]
    rows = [("all", n, 1, np.array(sorted(s)).tobytes()) for n, s in enumerate(sets)]
    points = spark.createDataFrame(
        rows, "region string, node long, copies long, point binary"
    )
    with Workspace(spark) as workspace:
        join = RegionJoin(points, SetSpace.at(0.98), FINE_GRAINED_LAYOUT, workspace)
        pairs = [tuple(sorted(row[:2])) for row in join.pairs().collect()]
    assert len(join.levels) > 2
    assert sorted(pairs) == list(find_similar_pairs(sets, 0.98))


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(spark):
    near_duplicates = [
        np.array([*range(n % 7), *range(n % 7 + 1, 100), 100 + n]) for n in range(3000)
    ]
    rows = [
        ("all", n, 2, members.tobytes()) for n, members in enumerate(near_duplicates)
    ]
    points = spark.createDataFrame(
        rows, "region string, node long, copies long, point binary"
    )
    with Workspace(spark) as workspace:
        forest = RegionJoin(
            points, SetSpace.at(0.9), FINE_GRAINED_LAYOUT, workspace
        ).forest()
        assert to_multiset(forest, "anchor", "links") == {(0, 5998): 3000}


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (5, text),
        (9, replace_words(text, 1, 0)),
        (None, text),
        (7, ""),
        (8, ""),
        (9, "x"),
    ]
    docs = make_table_df(spark, "documents", [*rows, (None, None)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated, "doc_id", "text") == Counter(
        [(5, text), (7, ""), (8, ""), (9, "x"), (None, None)]
    )


def test_corpus_components_match_brute_force(spark, corpus_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    assert to_multiset(
        queries.text_components(spark, corpus_dir), *RESULT_COLUMNS
    ) == brute_force_components(rows, 0.9, 3)
