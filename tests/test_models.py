"""Test the models on synthetic fleets with known ground truth, evaluated on held-out days."""

import json
import math
import random
from collections import Counter
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fleetlake.models import (
    error_factors,
    gauge_anomalies,
    jobs,
    logistic,
    peer_groups,
    queries,
    templates,
)
from fleetlake.models.convergence import ConvergenceWarning
from fleetlake.sources.tables import Table
from tests.odd_extract import generate_edge_case_tables
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    assert_same_rows,
    create_clean_df,
    error,
    event,
    collect_rows,
    table,
    write_extract,
)

QUERIES = [
    queries.critical_error_forecast,
    queries.error_rate_factors,
    queries.device_behavior_clusters,
    queries.hourly_volume_forecast,
    queries.error_code_imputation,
    queries.metric_anomaly_scores,
    queries.log_template_mining,
]


@pytest.fixture
def chance():
    return random.Random(8)


def gauges(cpu, mem, temp):
    return json.dumps({"cpu_pct": cpu, "mem_pct": mem, "temp_c": temp})


def levels(spark, points):
    cpu, mem, temp = (list(map(float, values)) for values in zip(*points))
    return table(
        spark, device_id=list(range(len(points))), cpu_pct=cpu, mem_pct=mem, temp_c=temp
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_finite_for_edge_cases_and_empty_for_empty_input(
    spark, tmp_path_factory, query
):
    rows = collect_rows(
        query(
            spark,
            write_extract(
                tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
            ),
        )
    )
    assert rows and all(row[-1] is not None for row in rows)
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert (
        collect_rows(query(spark, write_extract(tmp_path_factory.mktemp("empty"))))
        == []
    )


def test_critical_forecast_beats_constant_baseline_without_data_leakage(
    spark, lake, chance
):
    rows = [
        event(NOW - 400 * DAY, device_id="long gone"),
        event(NOW, device_id="brand new"),
    ]
    for device in range(240):
        critical_rate = chance.choice([0.03, 0.3, 0.85])
        for day in range(9):
            severity = "critical" if chance.random() < critical_rate else "info"
            rows.append(
                event(NOW - day * DAY, device_id=f"dev-{device}", severity=severity)
            )

    def forecast(input_rows):
        return collect_rows(
            jobs.forecast_critical_events(
                lake.curated, create_clean_df(spark, input_rows), NOW
            )
        )

    def get_critical_devices(day):
        critical_rows = (row for row in rows if row["severity"] == "critical")
        return {row["device_id"] for row in critical_rows if row["timestamp"] == day}

    risks = forecast(rows)
    history_only_risks = forecast([row for row in rows if row["timestamp"] < NOW])
    assert len(risks) == 241 and {
        device for device, _, label in risks if label
    } == get_critical_devices(NOW)
    base_rate = len(get_critical_devices(NOW - DAY)) / len(risks)
    brier_score = fmean((probability - label) ** 2 for _, probability, label in risks)
    assert brier_score < 0.75 * fmean((base_rate - label) ** 2 for *_, label in risks)
    assert_same_rows(
        [row[:2] for row in risks], [row[:2] for row in history_only_risks]
    )


@pytest.mark.parametrize(
    ("newton", "limit"), [(True, "MAX_NEWTON_STEPS"), (False, "MAX_LBFGS_STEPS")]
)
def test_logistic_regression_recovers_log_odds_or_warns_at_iteration_limit(
    spark, monkeypatch, newton, limit
):
    counts_df = table(
        spark, x=[0.0, 0.0, 1.0, 1.0], label=[0, 1, 0, 1], weight=[900, 100, 500, 500]
    )
    train_df = counts_df.withColumn("features", array_to_vector(F.array("x")))
    coefficients = dict(
        collect_rows(logistic.fit_logistic(train_df, ["x"], 0.01, newton=newton))
    )
    assert coefficients == pytest.approx(
        {"intercept": -math.log(9), "x": math.log(9)}, rel=0.01
    )
    monkeypatch.setattr(logistic, limit, 1)
    with pytest.warns(ConvergenceWarning):
        logistic.fit_logistic(train_df, ["x"], 0.01, newton=newton)


def test_peer_groups_warn_when_not_converged(spark, chance, monkeypatch):
    monkeypatch.setattr(peer_groups, "MAX_STEPS", 1)
    with pytest.warns(ConvergenceWarning):
        peer_groups.peer_groups(
            levels(spark, [[chance.random() for _ in "xyz"] for _ in range(50)])
        )


def test_firmware_effect_is_separated_from_confounding_device_type(spark):
    rows = [
        ("rare", "", "", 3, 0),
        ("doomed", "meter", "eu", 40, 40),
        ("new", "meter", "us", 900, 0),
    ]
    for firmware, device_type, region in product(
        ["good", "bad"], ["meter", "flaky"], ["eu", "us"]
    ):
        event_count = (
            900_000 if (firmware == "good") == (device_type == "flaky") else 50_000
        )
        odds = math.exp(-5 + 0.7 * (firmware == "bad") + 2 * (device_type == "flaky"))
        rows.append(
            (
                firmware,
                device_type,
                region,
                event_count,
                round(event_count * odds / (1 + odds)),
            )
        )
    columns = [*error_factors.FACTORS, "total_events", "error_count"]
    counts_df = table(spark, **dict(zip(columns, map(list, zip(*rows)))))

    effects_df = error_factors.fit_factor_effects(counts_df)
    effects = dict(collect_rows(effects_df))
    log_odds_ratio = effects["firmware_version=bad"] - effects["firmware_version=good"]
    assert log_odds_ratio == pytest.approx(0.7, rel=0.01)
    assert_fitted_errors_match_observed(
        error_factors.with_fitted_rates(counts_df, effects_df)
    )


def assert_fitted_errors_match_observed(fitted_df):
    observed, expected = Counter(), Counter()
    for *factor_values, event_count, error_count, rate in collect_rows(fitted_df):
        assert 0 < rate < 1
        observed.update(dict.fromkeys(enumerate(factor_values), error_count))
        expected.update(dict.fromkeys(enumerate(factor_values), event_count * rate))
    assert all(
        abs(expected[term] - count) <= 1 + count / 100
        for term, count in observed.items()
    )


def test_peer_group_cost_is_close_to_best_of_kmeans_restarts(spark, data_root):
    clusters_df = queries.device_behavior_clusters(spark, str(data_root / "sf0.1"))
    result = np.array(
        collect_rows(clusters_df, "mean_cpu", "mean_mem", "mean_temp", "cluster_id")
    )
    points = result[:, :3] / result[:, :3].std(axis=0)
    cluster_ids = result[:, 3].astype(int)

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    def compute_centroid_distances(labels):
        return squared_distances(
            [points[labels == n].mean(axis=0) for n in np.unique(labels)]
        )

    def compute_kmeans_cost(seed):
        distances = squared_distances(
            np.random.default_rng(seed).choice(points, 4, replace=False)
        )
        for _ in range(30):
            distances = compute_centroid_distances(distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    distances = compute_centroid_distances(cluster_ids)
    assert (
        set(cluster_ids) == {0, 1, 2, 3}
        and (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    )
    assert np.choose(cluster_ids, distances.T).sum() <= 1.25 * min(
        map(compute_kmeans_cost, range(150))
    )


def test_peer_groups_recover_true_clusters_across_feature_scales(spark, chance):
    centroids = [(10, 3000, 0.1), (50, 3000, 0.1), (10, 7000, 0.1), (10, 3000, 0.5)]
    true_labels = chance.choices(range(4), weights=[8, 4, 2, 1], k=300)
    points = [
        tuple(map(chance.gauss, centroids[label], (2, 200, 0.02)))
        for label in true_labels
    ]
    assignments = collect_rows(
        peer_groups.peer_groups(levels(spark, points)), "device_id", "cluster_id"
    )
    pairs = {(true_labels[device], cluster) for device, cluster in assignments}
    assert len(assignments) == 300 and sorted(cluster for _, cluster in pairs) == [
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("others", [[], [(1.001, 5, 0), (1.002, 5, 0), (90, 5, 0)]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, others):
    clusters_df = peer_groups.peer_groups(levels(spark, [(1, 5, 0)] * 50 + others))
    assert len(set(collect_rows(clusters_df, "cluster_id"))) == 1 + len(others)


def test_volume_forecast_learns_daily_seasonality_per_facility(spark, lake, chance):
    rows = [
        event(NOW, facility_id="opens today"),
        event(NOW - 8 * DAY, facility_id="closed"),
    ]
    for (facility, peak_hour), hour in product(
        {"east": 3, "west": 18}.items(), range(-7 * 24, 24)
    ):
        event_count = (
            chance.randint(7, 12)
            if abs(hour % 24 - peak_hour) < 4
            else chance.randint(0, 2)
        )
        rows += [
            event(NOW + hour * HOUR, facility_id=facility) for _ in range(event_count)
        ]
    history = [row for row in rows if row["timestamp"] < NOW]

    def forecast(input_rows):
        return collect_rows(
            jobs.forecast_volume(lake.curated, create_clean_df(spark, input_rows), NOW)
        )

    forecasts = forecast(rows)
    weekly_counts = Counter(row["facility_id"] for row in history)
    actual_counts = Counter((row["facility_id"], row["timestamp"]) for row in rows)
    keys = [
        (facility, NOW + hour * HOUR)
        for facility in ("east", "west")
        for hour in range(24)
    ]
    assert [(row[:2], row[3]) for row in forecasts] == [
        (key, actual_counts[key]) for key in keys
    ]
    baseline_sse = sum(
        (weekly_counts[facility] / 168 - actual) ** 2
        for facility, _, _, actual in forecasts
    )
    assert (
        sum((predicted - actual) ** 2 for *_, predicted, actual in forecasts)
        < 0.2 * baseline_sse
    )
    assert [row[:3] for row in forecasts] == [row[:3] for row in forecast(history)]


def test_imputes_error_codes_by_full_message_then_tokens_then_frequency(spark, lake):
    train_examples = [("LNK", "uplink lost after 3 retries")] * 5 + [
        ("FAN", "fan 2 has stopped")
    ] * 3
    train_examples += [
        ("PWR", "fan 7 has stopped"),
        ("PWR", "uplink lost"),
        ("SEC", None),
    ]
    test_cases = {
        "same but for digits": ("FAN", "fan 19 has stopped", "FAN"),
        "whole message first": ("PWR", "uplink lost", "PWR"),
        "one known word": (None, "FAN rattles", "FAN"),
        "nothing known": ("NEW", "flux inverted", "LNK"),
        "empty like null": ("SEC", "", "SEC"),
    }
    rows = [
        error(NOW - 3 * DAY, error_code=code, message=text)
        for code, text in train_examples
    ]
    for name, (code, text, _) in test_cases.items():
        rows.append(error(event_id=name, error_code=code, message=text))
    imputed_df = jobs.impute_error_codes(
        lake.curated, create_clean_df(spark, [*rows, event()]), NOW
    )
    expected = [
        (name, code, predicted) for name, (code, _, predicted) in test_cases.items()
    ]
    assert collect_rows(imputed_df) == sorted(expected)
    assert collect_rows(Table(lake.curated, "model_code_accuracy").read()) == [
        (4, 0.75)
    ]


def test_anomaly_scores_are_squared_mahalanobis_distances_for_valid_baselines(
    spark, lake
):
    mixing_matrix = np.array([[3, 1, 0], [0, 2, 1], [0, 0, 0.01]])
    baseline = np.random.default_rng(1).normal(size=(30, 3)) @ mixing_matrix + [
        40,
        1e6,
        20,
    ]
    history = {
        "sound": baseline,
        "too few": baseline[:29],
        "stuck gauge": baseline * [1, 1, 0] + [0, 0, 0.1],
        "lockstep": baseline[:, [0, 1, 0]],
    }
    test_points = {
        "usual": baseline.mean(axis=0) + 0.1,
        "odd mix": baseline.mean(axis=0) + [4, -3, 1],
    }
    rows = [
        event(NOW - DAY - MINUTE, device_id=device, metrics_json=gauges(*point))
        for device, points in history.items()
        for point in points
    ]
    rows += [
        event(
            NOW - DAY,
            event_id=f"{name}/{device}",
            device_id=device,
            metrics_json=gauges(*point),
        )
        for device, (name, point) in product(history, test_points.items())
    ]
    rows.append(event(device_id="sound", metrics_json=gauges(1, 2, None)))

    def compute_expected_score(name):
        offset = test_points[name] - baseline.mean(axis=0)
        return pytest.approx(
            offset @ np.linalg.inv(np.cov(baseline.T)) @ offset, rel=1e-5
        )

    scored_df = jobs.score_gauge_anomalies(
        lake.curated, create_clean_df(spark, rows), NOW
    )
    assert collect_rows(scored_df, "event_id", "score") == [
        ("odd mix/sound", compute_expected_score("odd mix")),
        ("usual/sound", compute_expected_score("usual")),
    ]
    assert all(
        flag == (score > 16.27)
        for score, flag in collect_rows(scored_df, "score", "is_anomaly")
    )


def test_constant_gauge_has_no_baseline_despite_rounding_across_partitions(
    spark, chance
):
    rows = [
        event(
            device_id=str(size),
            metrics_json=gauges(chance.random(), chance.random(), size / 10),
        )
        for size in range(30, 90)
        for _ in range(size)
    ]
    points_df = gauge_anomalies.extract_gauge_points(
        create_clean_df(spark, rows).repartition(7)
    )
    assert collect_rows(gauge_anomalies.fit_baselines(points_df), "device_id") == []


def test_recovers_templates_regardless_of_parameter_format(spark, chance):
    generators = {
        "{port}": lambda: str(chance.randrange(4)),
        "{number}": lambda: str(chance.randrange(10**6)),
        "{name}": lambda: chance.choice(["ada", "bo", "cy", "di", "ed"]),
        "{token}": lambda: "".join(chance.choices("abcdefgh", k=12)),
    }
    patterns = [
        "no carrier on port {port} for {number} ms",
        "uplink retry {port} after {number} ms",
        "backup cell {port} will not charge",
        "badge of {name} refused",
        "copied {token} {token} {token}",
        "датчик {port} не отвечает",
        "retry {number}",
        "ipv6 link is up",
        "gauges sampled",
        "uplink steady",
        "operation aborted",
        "ok",
        "done",
        "ready",
    ]
    expected = {"": "", "uplink \t steady ": "uplink steady"}
    for pattern in chance.choices(patterns, k=3000):
        tokens = [(token, generators.get(token)) for token in pattern.split()]
        message = " ".join(
            generator() if generator else token for token, generator in tokens
        )
        expected[message] = " ".join(
            "<*>" if generator else token for token, generator in tokens
        )
    templates_df = templates.mine_templates(
        table(spark, message=[None, *expected, *expected])
    )
    assert collect_rows(templates_df) == sorted(expected.items())


def test_templates_mask_parameters_in_stack_traces_and_uppercase_messages(spark):
    messages = [*(f"fan {n} has stopped" for n in range(5)), "FAN 7 HAS STOPPED"]
    messages.append("fan 8 has stopped\n  at stage_0 offset 0x016f7")
    # The stack traces are synthetic test data.
    frames = [f"  at stage_{n % 5} offset {n * 52:#07x}" for n in range(40)]
    messages.append("\n".join(["fan 9 has stopped", *frames]))
    events_df = table(spark, event_id=list(range(8)), message=messages)
    assigned_df = templates.assign_templates(
        events_df, templates.mine_templates(events_df)
    )
    assert collect_rows(assigned_df, "event_id", "template")[-3:] == [
        (5, "fan <*> has stopped"),
        (6, "fan <*> has stopped\nat <*> offset <*>"),
        (7, "fan <*> has stopped\nat <*> offset <*>"),
    ]


def test_template_uses_all_lines_of_multiline_message(spark):
    # The messages are synthetic test data.
    expected = {
        "fan 1 has stopped": "fan <*> has stopped",
        "fan 2 has stopped\nthen quit": "fan <*> has stopped\nthen quit",
        "\nfan 3 has stopped\r\n \r\n  THEN quit\n": "fan <*> has stopped\nthen quit",
        "fan 4 has stopped\nspare took over": "fan <*> has stopped\nspare took over",
        "then quit\nfan 5 has stopped\nthen quit": "then quit\nfan <*> has stopped\nthen quit",
        "waiting\n" * 5000 + "then quit": "waiting\nthen quit",
        " \n ": "",
        None: "",
    }
    events_df = table(
        spark, event_id=list(range(len(expected))), message=list(expected)
    )
    assignments = collect_rows(
        templates.assign_templates(events_df, templates.mine_templates(events_df))
    )
    assert [template for *_, template in assignments] == list(expected.values())
    assert len({template_id for _, template_id, _ in assignments}) == len(
        set(expected.values())
    )
