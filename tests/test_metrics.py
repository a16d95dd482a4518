"""Test cases the SQL comparison does not cover: row order, exact thresholds, dense co-failures."""

import random
from collections import defaultdict
from itertools import permutations

import pytest

from fleetlake.metrics import bursts, cofailure
from fleetlake.metrics.fleet import RawFleet, StarFleet
from fleetlake.plans.hourly import rebuild_tables
from fleetlake.sources.lake import Lake
from tests.odd_extract import generate_edge_case_tables
from tests.support import (
    HOUR,
    MINUTE,
    NOW,
    create_clean_df,
    error,
    create_raw_df,
    collect_rows,
    table,
)


@pytest.fixture(scope="module")
def fleets(spark):
    lake = Lake.scratch(spark)
    raw_df = create_raw_df(spark, generate_edge_case_tables()["raw_events"])
    rebuild_tables(lake, raw_df, NOW)
    return StarFleet.stored_in(lake.curated), RawFleet(raw_df, NOW)


def hourly(spark, counts):
    hours = [NOW - offset * HOUR for offset in range(len(counts))]
    return table(
        spark, device_id=["dev-1"] * len(counts), hour_bucket=hours, error_count=counts
    )


def test_count_exactly_three_stddevs_above_mean_is_not_a_burst(spark):
    baseline = [1, 1, 1] + [2] * 9
    assert (
        collect_rows(bursts.detect_period_bursts(hourly(spark, [*baseline, 5]))) == []
    )
    assert collect_rows(
        bursts.detect_period_bursts(hourly(spark, [*baseline, 6])), "error_count"
    ) == [(6,)]


def test_sigma_clipping_iteratively_detects_masked_bursts(spark):
    bursts_df = bursts.detect_sigma_clipped_bursts(
        hourly(spark, [1, 3] * 20 + [10**10, 10**7, 10**4, 10**4, 30])
    )
    assert collect_rows(bursts_df, "round_no", "error_count", "mean_errors") == [
        (1, 10**10, 2.0),
        (2, 10**7, 2.0),
        (3, 10**4, 2.0),
        (3, 10**4, 2.0),
        (4, 30, 2.0),
    ]


def test_cofailure_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cofailure, "_WORDS_PER_TASK", 2)
    rng, failures_by_device = random.Random(2), {}
    for i in range(400):
        base_minute = i % 5 * 100
        random_failures = {
            (rng.choice("ab"), base_minute + rng.randrange(14)) for _ in range(4)
        }
        failures_by_device[f"dev-{i:03d}"] = random_failures | {("a", -1)}
    failures_by_device |= {
        f"twin-{i}": {("c", 1), ("c", 2), ("c", 3)} for i in range(70)
    }
    failures_by_device |= {
        f"roamer-{i}": {("d", 1), ("e", 1), ("d", 2)} for i in range(2)
    }
    errors = [
        error(NOW + minute * MINUTE, device_id=device, facility_id=facility)
        for device, failures in failures_by_device.items()
        for facility, minute in failures
    ]

    neighbors = defaultdict(set)
    for a, b in permutations(failures_by_device, 2):
        if (
            len({minute for _, minute in failures_by_device[a] & failures_by_device[b]})
            >= 3
        ):
            neighbors[a].add(b)

    def find_component(device):
        component, frontier = set(), {device}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbors[member] for member in frontier)) - component
            )
        return min(component), len(component)

    assert collect_rows(
        cofailure.find_cofailure_groups(create_clean_df(spark, errors))
    ) == [
        (device, len(neighbors[device]), *find_component(device))
        for device in sorted(neighbors)
    ]
