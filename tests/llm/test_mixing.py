"""Test sampling thresholds against a sort by hash, and targets against hand-computed values."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import mixing, queries
from fleetlake.llm.mixing import SourceMixture, cyclic_weights, named_weights
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    index_by_id,
    make_table_df,
    split_words,
)
from tests.support import get_query_plan

MIXTURE = SourceMixture(cyclic_weights(5, 2, 1))


def corpus(spark, sizes_and_sources):
    rows = [
        (n, "w " * size, None, source)
        for n, (size, source) in enumerate(sizes_and_sources)
    ]
    return make_table_df(spark, "documents", rows)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "a", "b", "c", None], [6, 1, 1, 1, 1], k=9000)
    return corpus(spark, [(rng.randrange(30), source) for source in sources]), sources


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Weights in code point order: 5, 2, 1, 5, 2. "B" is capped first, "é" only after redistribution.
    docs = corpus(spark, [(10, "B"), (300, "a"), (300, "z"), (140, "é"), (250, None)])
    assert dict(
        MIXTURE.plan(docs).select("doc_id", "target").collect()
    ) == pytest.approx({0: 30, 1: 220, 2: 110, 3: 420, 4: 220})


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_nested_mixes_sample_lowest_hashes_to_approximate_target(
    skewed, monkeypatch, most_broadcast
):
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_SOURCES", most_broadcast)
    docs, sources = skewed
    hashes = dict(
        docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text")).collect()
    )
    plans = defaultdict(list)
    copies = defaultdict(dict)
    for row in MIXTURE.plan(docs, shares=(0.1, 0.5, 1.0)).collect():
        plans[sources[row.doc_id], row.share].append(row)
        copies[row.doc_id][row.share] = row.copies
    assert len(copies) == 9000 and all(
        c[0.1] <= c[0.5] <= c[1.0] <= 3 for c in copies.values()
    )
    for rows in plans.values():
        copy_counts = [
            row.copies
            for row in sorted(rows, key=lambda row: hashes[row.doc_id] % 2**64)
        ]
        assert (
            copy_counts == sorted(copy_counts, reverse=True)
            and copy_counts[0] - copy_counts[-1] <= 1
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            rows[0].target, abs=14.5
        )


def test_apply_replicates_rows_as_planned_regardless_of_partitioning(skewed):
    docs, _ = skewed
    mixed = MIXTURE.apply(docs.repartition(7))
    assert mixed.columns == docs.columns
    expected = Counter(
        {(row.doc_id,): row.copies for row in MIXTURE.plan(docs).collect()}
    )
    assert to_multiset(mixed, "doc_id") == expected


def test_handles_edge_case_rows_and_empty_or_unweighted_sources(spark):
    rows = [
        (n, text, None, "kept")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [
        rows[4],
        (None, "no id", None, "kept"),
        (50, None, None, "blank"),
        (51, "x", None, None),
    ]
    plan = SourceMixture(named_weights({"kept": 1, "blank": 9})).plan(
        make_table_df(spark, "documents", rows)
    )
    assert to_multiset(plan, "doc_id", "size") == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    plan_by_id = index_by_id(plan)
    assert plan_by_id[0].target == plan_by_id[0].source_size + 1
    assert [(plan_by_id[n].target, plan_by_id[n].copies) for n in (50, 51)] == [
        (0, 0),
        (0, 0),
    ]


def test_source_mix_preserves_size_without_python_udfs_or_sorts(
    spark, corpus_dir, capsys
):
    result = queries.source_mix(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Sort|Window|ExistingRDD", get_query_plan(result, capsys)
    )
    total_size, sampled_size = result.agg(F.sum("size"), F.sum("taken")).first()
    assert sampled_size == pytest.approx(total_size, rel=0.02)
