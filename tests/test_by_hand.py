"""Test analytics queries on small synthetic inputs against hand-computed results."""

import pytest

from fleetlake.metrics import queries as metrics
from fleetlake.quality import queries as quality
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    MS,
    NOW,
    error,
    event,
    record,
    collect_rows,
    make_wire_event,
    write_extract,
)

START = NOW - 3 * DAY


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_extract(tmp_path, **tables))


def test_availability_merges_overlapping_intervals_and_spans_midnight(run):
    rows = [event(START + minutes * MINUTE) for minutes in (-20, -10, 600)]
    availability_df = run(metrics.device_availability, raw_events=rows)
    assert collect_rows(availability_df, "report_date", "up_seconds") == [
        ((START + days * DAY).date(), 60.0 * minutes)
        for days, minutes in ((-1, 20), (0, 20 + 30), (1, 0), (2, 0))
    ]


def test_incidents_split_on_gaps_and_recover_at_next_normal_event(run):
    def at_minute(minutes):
        return START + minutes * MINUTE

    rows = [
        error(at_minute(0), event_id="b", error_code="E2"),
        error(at_minute(0), event_id="a", error_code=None),
        error(at_minute(5), severity="critical"),
        error(at_minute(10) + MS),
        error(at_minute(59)),
        error(at_minute(3000)),
        *(event(at_minute(minutes)) for minutes in (1, 5, 7, 8, 200)),
        event(at_minute(11), event_type="warning"),
        event(at_minute(12), device_id="other"),
    ]
    assert collect_rows(
        run(metrics.error_incidents, raw_events=rows).drop("device_id")
    ) == [
        (at_minute(0), at_minute(5), 3, 1, None, at_minute(7)),
        (at_minute(10) + MS, at_minute(10) + MS, 1, 0, "E1", at_minute(200)),
        (at_minute(59), at_minute(59), 1, 0, "E1", at_minute(200)),
        (at_minute(3000), at_minute(3000), 1, 0, "E1", None),
    ]


def test_firmware_change_windows_are_start_inclusive_and_end_exclusive(run):
    upgrade_ts = START + 30 * MINUTE
    rows_before = [
        event(upgrade_ts - DAY - MS),
        error(upgrade_ts - DAY),
        event(upgrade_ts - 5 * HOUR),
    ]
    rows_after = [
        error(upgrade_ts),
        error(upgrade_ts + 9 * HOUR),
        event(upgrade_ts + DAY - MS),
    ]
    rows = [
        *rows_before,
        *(row | {"firmware_version": "4.0"} for row in rows_after),
        event(upgrade_ts + DAY),
    ]
    assert collect_rows(run(metrics.firmware_change_impact, raw_events=rows)) == [
        ("3.9.1", "4.0", 1, 2, 1, 3, 2, 1 / 2, 2 / 3),
        ("4.0", "3.9.1", 1, 3, 2, 1, 0, 2 / 3, 0.0),
    ]


def test_error_joins_to_latest_complete_reading_in_preceding_30_minutes(run):
    rows = [
        event(START, metrics_json='{"cpu_pct": 1, "mem_pct": 2}'),
        event(START + MINUTE, metrics_json='{"cpu_pct": 3}'),
        *(error(START + offset) for offset in (0 * MS, 30 * MINUTE, 30 * MINUTE + MS)),
    ]
    assert collect_rows(
        run(metrics.metrics_before_error, raw_events=rows), "event_ts", "cpu_pct"
    ) == [
        (START, None),
        (START + 30 * MINUTE, 1.0),
        (START + 30 * MINUTE + MS, None),
    ]


def test_dq_profile_counts_each_issue_type(run):
    def make_complete_event(event_id, time):
        fields = {"error_code": None, "message": None, "metrics": None}
        return make_wire_event(
            event_id=event_id, timestamp=f"2024-01-31T{time}Z", **fields
        )

    payloads = [
        make_complete_event("a", "08:30:00"),
        "{",
        make_complete_event("a", "08:30:00"),
        make_wire_event(),
        make_complete_event("c", "09:00:01"),
    ]
    records = [
        record(sequence_no, payload) for sequence_no, payload in enumerate(payloads)
    ]
    assert collect_rows(run(quality.dq_profile, stream_records=records)) == [
        (NOW + 9 * HOUR, 5, 1, 1, 1, 1, 1)
    ]
