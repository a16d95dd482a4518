"""Test the generic operators against brute force, with slices small enough to split hot keys."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.graph import connected_components
from fleetlake.operators.joins import asof_join, range_join, flatten_periods
from fleetlake.operators.picks import max_row_per_key, least_per_key
from fleetlake.operators.quantiles import with_quantile_flags
from fleetlake.operators.running import (
    SLICE_ROWS_SETTING,
    last_preceding,
    max_preceding,
    sum_preceding,
    with_row_numbers,
    with_running_aggregates,
)
from fleetlake.session import default_settings
from tests.support import collect_rows, table

KEYS = ["hot", "hot", "hot", None, "", "a", "b"]


@pytest.fixture(autouse=True)
def small_slices(spark):
    with default_settings(spark, {SLICE_ROWS_SETTING: "10"}):
        yield


@pytest.fixture
def chance():
    return random.Random(11)


def create_df_from_tuples(spark, rows, *columns):
    return table(
        spark, **dict(zip(columns, map(list, zip(*rows)), strict=True))
    ).repartition(3)


def test_min_and_max_per_key_order_nulls_first_and_break_ties_on_other_columns(spark):
    rows = [
        ("a", "z", 1),
        ("a", None, 1),
        ("a", None, 2),
        ("a", "b", 2),
        (None, "x", 0),
    ]
    df = create_df_from_tuples(spark, rows, "key", "text", "at")
    assert collect_rows(least_per_key(df, ["key"], ["at"])) == [
        (None, "x", 0),
        ("a", None, 1),
    ]
    assert collect_rows(max_row_per_key(df, ["key"], ["at"])) == [
        (None, "x", 0),
        ("a", "b", 2),
    ]


def test_running_aggregates_carry_across_slices(spark, chance):
    rows = [
        (
            ts,
            chance.choice(KEYS),
            None if 100 < ts < 400 else chance.choice([None, -3, 5, ts]),
        )
        for ts in range(600)
    ]
    value_col = F.col("value")
    aggregates = {
        "last": last_preceding(value_col),
        "sum": sum_preceding(value_col),
        "max": max_preceding(value_col),
    }
    result_df = with_running_aggregates(
        create_df_from_tuples(spark, rows, "at", "key", "value"),
        ["key"],
        ["at"],
        **aggregates
    )

    expected, values_by_key = [], defaultdict(list)
    for ts, key, value in rows:
        preceding = values_by_key[key]
        expected_aggs = (
            (preceding[-1], sum(preceding), max(preceding))
            if preceding
            else (None, None, None)
        )
        expected.append((ts, key, value, *expected_aggs))
        preceding += [] if value is None else [value]
    assert collect_rows(result_df) == expected


def test_global_row_numbering_is_distributed_across_partitions(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_numbers(spark.range(3000), "number", ["id"])
        rows = collect_rows(numbered_df.withColumn("task", F.spark_partition_id()))
    assert [row_number for _, row_number, _ in rows] == list(range(1, 3001))
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 2000


@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join_matches_latest_row_and_breaks_ties_by_max_value(
    spark, chance, inclusive
):
    left_rows = [(n, chance.choice(KEYS), chance.randrange(60)) for n in range(200)]
    right_rows = [
        (chance.choice(KEYS[:-1]), chance.randrange(5, 60), n) for n in range(150)
    ]
    joined_df = asof_join(
        create_df_from_tuples(spark, left_rows, "n", "key", "at"),
        create_df_from_tuples(spark, right_rows, "key", "at", "offer"),
        ["key"],
        F.col("at"),
        F.col("at"),
        inclusive=inclusive,
    )

    def find_match(key, ts):
        candidates = [
            row[1:] for row in right_rows if row[0] == key and row[1] < ts + inclusive
        ]
        return max(candidates)[1] if candidates else None

    assert collect_rows(joined_df, "n", "match.offer") == [
        (n, find_match(key, ts)) for n, key, ts in left_rows
    ]


def test_range_join_handles_any_length_and_sign(spark, chance):
    max_long = 2**63 - 1
    points = [
        (chance.choice("ab"), point)
        for point in [-max_long - 1, *range(-150, 150), max_long]
    ]
    starts = [chance.randrange(-170, 170) for _ in range(60)]
    lengths = [-1, 0, 3, 4, 15, 99]
    ranges = [
        (chance.choice("abc"), start, start + chance.choice(lengths))
        for start in starts
    ]
    ranges += [("a", -max_long - 1, max_long), ("b", 0, max_long)]
    joined_df = range_join(
        create_df_from_tuples(spark, points, "key", "at"),
        create_df_from_tuples(spark, ranges, "key", "low", "high"),
        ["key"],
        "at",
        "low",
        "high",
    )
    assert collect_rows(joined_df) == sorted(
        (key, point, low, high)
        for key, point in points
        for range_key, low, high in ranges
        if key == range_key and low <= point <= high
    )


def test_flatten_periods_resolves_overlaps_by_latest_start(spark, chance):
    starts = [chance.randrange(300) for _ in range(90)]
    periods = [
        ("a", start, n, start + chance.choice([-2, 0, 1, 3, 20]))
        for n, start in enumerate(starts)
    ]
    periods.append(("a", 250, 90, None))
    periods_df = create_df_from_tuples(spark, periods, "key", "start", "n", "end")
    changes_df = flatten_periods(periods_df, ["key"], "start", "end")
    timeline = {
        ts: n
        for ts, _, n in collect_rows(changes_df, "changed_at", "change_no", "winner.n")
    }

    effective_id = None
    for ts in range(330):
        effective_id = timeline.get(ts, effective_id)
        started_periods = [period[1:] for period in periods if period[1] <= ts]
        active_periods = [
            (start, n) for start, n, end in started_periods if end is None or ts < end
        ]
        assert effective_id == max(active_periods, default=(None, None))[1]


def test_quantiles_are_exact(spark, chance):
    rows = [
        (chance.choice(["hot", "hot", "a"]), chance.randrange(-90, 90))
        for _ in range(500)
    ]
    rows.append(("single", 4))
    probabilities = {"median": Fraction(1, 2), "tail": Fraction(19, 20)}
    histogram_df = (
        create_df_from_tuples(spark, rows, "key", "value")
        .groupBy("key", "value")
        .count()
    )
    quantiles_df = (
        with_quantile_flags(histogram_df, ["key"], "value", probabilities)
        .groupBy("key")
        .max(*probabilities)
    )
    assert len(collect_rows(quantiles_df)) == 3
    for key, *quantiles in collect_rows(quantiles_df):
        values = sorted(value for row_key, value in rows if row_key == key)
        assert quantiles == [
            values[math.ceil(q * len(values)) - 1] for q in probabilities.values()
        ]


def test_connected_components_handles_long_chains_and_large_stars(spark, chance):
    nodes = chance.sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:399]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*ring, ring[0]]),
    ]
    edges.append((nodes[399], nodes[399]))
    components_df = connected_components(
        create_df_from_tuples(spark, edges, "a", "b"), "a", "b"
    )
    assert collect_rows(components_df) == sorted(
        (n, min(component)) for component in (chain, star, ring) for n in component
    )
