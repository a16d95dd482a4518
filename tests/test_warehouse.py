"""Tests for event cleaning, the device dimension and fact tables, using small datasets."""

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.times import to_timestamp_column
from fleetlake.operators.narrowing import MAX_BROADCAST_KEYS_SETTING
from fleetlake.schemas import DIM_DEVICES, REQUIRED_FIELDS
from fleetlake.session import default_settings
from fleetlake.warehouse import facts
from fleetlake.warehouse.dimensions import get_latest_device_states, merge_devices
from fleetlake.warehouse.facts import error_facts, event_facts
from fleetlake.warehouse.staging import clean_events
from tests.odd_extract import generate_edge_case_tables
from tests.support import (
    DAY,
    HOUR,
    MS,
    NOW,
    create_clean_df,
    error,
    event,
    create_df,
    create_raw_df,
    collect_rows,
    version,
)

VERSION_COLUMNS = (
    "device_sk",
    "device_id",
    "firmware_version",
    "valid_to",
    "is_current",
)


def test_cleaning_drops_incomplete_and_future_rows(spark):
    rows = [
        event(NOW + HOUR, event_id="on the limit"),
        event(NOW + HOUR + MS, event_id="past the limit"),
        event(event_id="empty text", facility_id=""),
        *(event() | {name: None} for name in REQUIRED_FIELDS),
    ]
    valid_ids = collect_rows(clean_events(create_raw_df(spark, rows), NOW), "event_id")
    assert valid_ids == [("empty text",), ("on the limit",)]


def test_deduplication_keeps_earliest_valid_row_regardless_of_other_columns(spark):
    duplicates = [
        event(NOW - DAY, event_id="e", device_id="z", message="kept"),
        event(NOW - DAY, event_id="e", device_id="z", message="tied, but greater"),
        event(NOW - DAY + MS, event_id="e", device_id="a"),
        event(NOW - 2 * DAY, event_id="e", severity=None),
    ]
    assert collect_rows(
        clean_events(create_raw_df(spark, duplicates), NOW), "message"
    ) == [("kept",)]


@pytest.mark.parametrize("broadcast_keys", ["0", "100000"])
def test_filter_pushdown_matches_filtering_after_cleaning(spark, broadcast_keys):
    raw_df = create_raw_df(spark, generate_edge_case_tables()["raw_events"])
    start = NOW - DAY
    predicate = (F.col("event_ts") >= to_timestamp_column(start)) & (
        F.col("event_type") == "error"
    )
    expected_df = clean_events(raw_df, NOW).filter(predicate)
    with default_settings(spark, {MAX_BROADCAST_KEYS_SETTING: broadcast_keys}):
        pushdown_df = clean_events(
            raw_df, NOW, "error_code", since=start, event_types=["error"]
        )
    assert (
        collect_rows(pushdown_df)
        == collect_rows(expected_df, *pushdown_df.columns)
        != []
    )


@pytest.mark.parametrize("keep_absent", [True, False])
def test_scd2_merge_closes_changed_versions_and_inserts_new_ones_idempotently(
    spark, keep_absent
):
    existing_versions = [
        version(1, "same"),
        version(2, "upgraded"),
        version(3, "unknown so far", firmware_version=None),
        version(4, "absent", valid_to=NOW - DAY, is_current=False),
        version(9, "absent"),
    ]
    events = [
        *(event(device_id=name) for name in ("same", "unknown so far", "new")),
        event(NOW - 3 * HOUR, device_id="upgraded", firmware_version="3.9.9"),
        event(NOW - 2 * HOUR, device_id="upgraded", firmware_version="3.10.0"),
    ]
    states_df = get_latest_device_states(create_clean_df(spark, events))
    merged_df = merge_devices(
        create_df(spark, DIM_DEVICES, existing_versions),
        states_df,
        NOW,
        keep_absent=keep_absent,
    )
    assert collect_rows(merged_df, *VERSION_COLUMNS) == [
        (1, "same", "3.9.1", None, True),
        (2, "upgraded", "3.9.1", NOW, False),
        (3, "unknown so far", None, NOW, False),
        (4, "absent", "3.9.1", NOW - DAY, False),
        *([(9, "absent", "3.9.1", None, True)] if keep_absent else []),
        (10, "new", "3.9.1", None, True),
        (11, "unknown so far", "3.9.1", None, True),
        (12, "upgraded", "3.10.0", None, True),
    ]
    rerun_df = merge_devices(merged_df, states_df, NOW + HOUR, keep_absent=keep_absent)
    assert collect_rows(rerun_df) == collect_rows(merged_df)


def test_facts_use_current_surrogate_key_regardless_of_event_time(spark):
    closed_version = version(1, valid_to=NOW - DAY, is_current=False)
    devices_df = create_df(
        spark, DIM_DEVICES, [closed_version, version(2, valid_from=NOW - DAY)]
    )
    rows = [
        error(NOW - 5 * DAY, event_id="old"),
        error(event_id="shouting", event_type="ERROR"),
    ]
    events_df = create_clean_df(spark, rows)
    key_columns = ("event_id", "device_sk")
    assert collect_rows(event_facts(events_df, devices_df), *key_columns) == [
        ("old", 2),
        ("shouting", 2),
    ]
    assert collect_rows(error_facts(events_df, devices_df), *key_columns) == [
        ("old", 2)
    ]


def test_point_in_time_join_handles_long_history_with_gaps(spark):
    start_times = [NOW - (300 - n) * HOUR for n in range(300)]
    history = [
        version(n, valid_from=ts, valid_to=ts + HOUR / 2)
        for n, ts in enumerate(start_times)
    ]
    expected_sk_by_ts = {ts: n for n, ts in enumerate(start_times)} | {
        ts - MS: None for ts in start_times
    }
    events_df = create_clean_df(spark, map(event, expected_sk_by_ts))
    facts_df = facts.build_point_in_time_facts(
        events_df, create_df(spark, DIM_DEVICES, history)
    )
    assert collect_rows(facts_df, "event_ts", "device_sk") == sorted(
        expected_sk_by_ts.items()
    )
