"""Tests for batch job outputs, catalog registration and failure recovery."""

import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import compaction, device_merge, hourly
from fleetlake.plans.incremental import IncrementalFacts
from fleetlake.plans.verify import CountMismatchError, compare_counts
from fleetlake.schemas import DIM_DEVICES, EVENT_COLUMNS, RAW_EVENTS
from fleetlake.sources.extract import read_table, read_parquet_stream
from fleetlake.sources.lake import Lake
from fleetlake.streaming import windows
from fleetlake.warehouse import dimensions
from fleetlake.warehouse.staging import clean_events
from tests.support import (
    DAY,
    HOUR,
    NOW,
    create_clean_df,
    list_data_files,
    error,
    event,
    create_df,
    create_raw_df,
    collect_rows,
    corrupt_and_backdate_files,
    task_costs,
    version,
)

AUDIT_COLUMNS = (
    "status",
    "raw_records_read",
    "clean_records_written",
    "rejected_records",
)


@pytest.fixture
def landed(spark, lake):
    duplicate = error(NOW - 2 * DAY)
    rows = [duplicate, duplicate, event(device_id="dev-2"), event(device_id=None)]
    lake.raw.append_events(create_raw_df(spark, rows))
    return lake


def fail(*_):
    raise OSError("storage is down")


def collect_catalog_rows(lake):
    return [
        collect_rows(lake.spark.table(table.full_name))
        for table in hourly.get_star_schema_tables(lake)
    ]


def test_hourly_run_is_idempotent(landed):
    hourly.run_hourly(landed, NOW)
    first_run_rows = collect_catalog_rows(landed)
    assert list(map(len, first_run_rows)) == [2, 1, 1, 2, 2, 1]
    hourly.run_hourly(landed, NOW)
    assert collect_catalog_rows(landed) == first_run_rows
    audit_df = landed.curated.etl_runs.read()
    assert collect_rows(audit_df, *AUDIT_COLUMNS) == [("success", 4, 2, 2)] * 2
    assert len(set(collect_rows(audit_df, "run_id"))) == 2


def make_edge_case_events():
    """Made up for the test: a rollback, a tie in time, copies, empty texts and missing fields."""
    duplicate = event(device_id="dev-3", facility_id="", firmware_version="")
    return [
        event(NOW - 5 * DAY, firmware_version="1"),
        event(NOW - 4 * DAY, firmware_version="2", facility_id="fac-sw-2"),
        event(NOW - 3 * DAY, firmware_version="1"),
        event(NOW, event_id="a", device_id="dev-2", firmware_version="3"),
        event(NOW, event_id="b", device_id="dev-2", firmware_version="2"),
        event(NOW - DAY, event_id="c", device_id="dev-2", firmware_version="3"),
        event(NOW, event_id="c", firmware_version="only in a later copy"),
        duplicate,
        duplicate,
        event(None),
        *(
            event(**{name: None})
            for name in ("event_id", "device_id", *dimensions.TRACKED_COLUMNS)
        ),
    ]


@pytest.mark.parametrize(
    ("rows", "clean"), [(make_edge_case_events(), 7), ([], 0)], ids=["odd", "empty"]
)
def test_run_writes_dimensions_and_audit_counts_for_all_clean_events(
    spark, lake, rows, clean
):
    hourly.run_hourly(lake, NOW, open_raw=lambda: create_raw_df(spark, rows))
    events_df = lake.staging.events_clean.read()
    curated = lake.curated
    assert collect_rows(curated.dim_facilities.read()) == collect_rows(
        dimensions.build_facility_dimension(events_df)
    )
    assert collect_rows(curated.dim_firmware.read()) == collect_rows(
        dimensions.build_firmware_dimension(events_df)
    )
    states_df = dimensions.get_latest_device_states(events_df)
    assert collect_rows(curated.dim_devices.read(), *states_df.columns) == collect_rows(
        states_df
    )
    audit_rows = collect_rows(curated.etl_runs.read(), *AUDIT_COLUMNS)
    assert audit_rows == [("success", len(rows), clean, len(rows) - clean)]


def test_run_audits_each_failed_attempt_and_raises_last_error(landed, monkeypatch):
    monkeypatch.setattr(hourly, "error_facts", fail)
    with pytest.raises(OSError, match="storage is down"):
        hourly.run_hourly(landed, NOW)
    audit_df = landed.curated.etl_runs.read()
    assert collect_rows(audit_df, *AUDIT_COLUMNS) == [("failed", 4, 0, 4)] * 2
    assert all(
        "storage is down" in reason
        for (reason,) in collect_rows(audit_df, "failure_reason")
    )
    assert collect_rows(landed.curated.dim_devices.read(), "device_sk") == [(1,), (2,)]
    assert not landed.curated.fct_events.exists()


def fail_first_fact_load(monkeypatch, before_failure=lambda: None):
    def fail_once(*_):
        monkeypatch.undo()
        before_failure()
        fail()

    monkeypatch.setattr(hourly, "error_facts", fail_once)


def test_retry_reads_only_fact_inputs(spark, lake, monkeypatch, tmp_path):
    rows = [error(NOW) for _ in range(1000)]
    lake.raw.append_events(create_raw_df(spark, [*rows, rows[0]]))
    fail_first_fact_load(monkeypatch)
    with task_costs(spark, tmp_path) as task_metrics:
        hourly.run_hourly(lake, NOW)
    # Eight scans for a normal run, plus one for the event facts discarded by the failed attempt.
    assert task_metrics.rows_read < 9.5 * len(rows)
    assert lake.staging.events_clean.versions.latest_number() == 1


@pytest.mark.parametrize(
    ("rows", "clean"), [(make_edge_case_events(), 7), ([], 0)], ids=["odd", "empty"]
)
def test_retry_produces_same_tables_as_normal_run(
    spark, lake, monkeypatch, rows, clean
):
    raw_df = create_raw_df(spark, rows)
    baseline_lake = Lake.scratch(spark)
    hourly.rebuild_tables(baseline_lake, raw_df, NOW)
    fail_first_fact_load(monkeypatch)
    hourly.run_hourly(lake, NOW, open_raw=lambda: raw_df)
    assert collect_catalog_rows(lake) == collect_catalog_rows(baseline_lake)
    assert collect_rows(lake.curated.etl_runs.read(), *AUDIT_COLUMNS) == [
        ("failed", len(rows), 0, len(rows)),
        ("success", len(rows), clean, len(rows) - clean),
    ]


def test_retry_includes_rows_landed_since_failed_attempt(spark, landed, monkeypatch):
    late_df = create_raw_df(spark, [event(device_id="dev-3")])
    fail_first_fact_load(monkeypatch, lambda: landed.raw.append_events(late_df))
    hourly.run_hourly(landed, NOW)
    audit_rows = collect_rows(landed.curated.etl_runs.read(), *AUDIT_COLUMNS)
    assert audit_rows == [("failed", 4, 0, 4), ("success", 5, 3, 2)]
    assert collect_rows(landed.curated.fct_events.read(), "device_sk") == [
        (1,),
        (2,),
        (3,),
    ]


def test_retry_rebuilds_staging_if_it_was_overwritten(spark, landed, monkeypatch):
    staging_table = landed.staging.events_clean
    fail_first_fact_load(
        monkeypatch, lambda: staging_table.replace(create_clean_df(spark, []))
    )
    hourly.run_hourly(landed, NOW)
    assert (staging_table.read().count(), landed.curated.fct_events.read().count()) == (
        2,
        2,
    )


def test_corrupt_raw_file_writes_failed_audit_row_per_attempt(landed):
    corrupt_and_backdate_files(list_data_files(landed.raw.events_folder())[:1])
    with pytest.raises(Exception, match="(?i)parquet|checksum"):
        hourly.run_hourly(landed, NOW)
    assert (
        collect_rows(landed.curated.etl_runs.read(), *AUDIT_COLUMNS)
        == [("failed", 0, 0, 0)] * 2
    )


def test_run_fails_when_duplicate_current_versions_fan_out_facts(spark, landed):
    landed.curated.dim_devices.replace(
        create_df(spark, DIM_DEVICES, [version(1), version(2)])
    )
    with pytest.raises(CountMismatchError, match="has 2 events but the facts have 3"):
        hourly.run_hourly(landed, NOW)


@pytest.mark.parametrize(
    ("staged", "facts", "ok"),
    [
        (1000, 950, True),
        (1000, 949, False),
        (1000, 1051, False),
        (0, 0, True),
        (0, 7, True),
    ],
)
def test_count_check_has_five_percent_tolerance(spark, staged, facts, ok):
    counts = compare_counts(spark.range(staged), spark.range(facts)).first()
    assert counts.ok is ok
    assert compare_counts(staged, spark.range(facts)).first() == counts


def test_interrupted_replay_resumes_from_first_missing_day(spark, lake, monkeypatch):
    upgrades = [
        event(NOW - age * DAY, firmware_version=f"{age} days ago") for age in (3, 2, 1)
    ]
    events_df = create_clean_df(spark, upgrades)
    table = lake.curated.dim_devices
    merge_times = []
    original_update = device_merge.update_devices

    def fail_second_update(table, events, run_at):
        merge_times.append(run_at)
        return (
            fail() if len(merge_times) == 2 else original_update(table, events, run_at)
        )

    monkeypatch.setattr(device_merge, "update_devices", fail_second_update)
    with pytest.raises(OSError):
        device_merge.replay_daily_merges(table, events_df, NOW, 3)
    replayed_df = device_merge.replay_daily_merges(table, events_df, NOW, 3)
    assert [run_at.day for run_at in merge_times] == [29, 30, 30, 31]
    assert collect_rows(replayed_df, "device_sk", "valid_to") == [
        (1, NOW - DAY),
        (2, NOW),
        (3, None),
    ]


def test_incremental_load_moves_event_without_rewriting_other_partitions(spark, lake):
    rows = [
        event(NOW - 9 * DAY, event_id="untouched"),
        event(NOW - 9 * DAY, event_id="untouched", landed_at=NOW),
        event(NOW - 2 * DAY, event_id="moved"),
        event(NOW - 5 * DAY, event_id="moved", landed_at=NOW),
        event(NOW + 2 * HOUR, event_id="comes due", landed_at=NOW - HOUR),
    ]
    facts = IncrementalFacts(lake.curated)
    raw_df = create_raw_df(spark, rows)
    facts.load(raw_df, NOW, as_of=NOW)
    assert len(collect_rows(facts.read())) == 2
    initial_folders = facts.stored.versions.latest().folders
    for _ in range(2):
        facts.load(create_raw_df(spark, rows[1::2]), NOW + HOUR, as_of=NOW + HOUR)
    assert_facts(
        facts,
        ("comes due", NOW.date(), 2),
        ("moved", (NOW - 5 * DAY).date(), 2),
        ("untouched", (NOW - 9 * DAY).date(), 1),
    )
    latest_version = facts.stored.versions.latest()
    assert latest_version.number == 2 and set(initial_folders) < set(
        latest_version.folders
    )
    assert set(facts.stored.pieces().values()) == {1}


def assert_facts(facts, *expected):
    catalog_df = facts.zone.spark.table(facts.zone.full_name("fct_events_incremental"))
    assert collect_rows(catalog_df) == collect_rows(facts.read())
    assert collect_rows(catalog_df, "event_id", "event_date", "load_no") == list(
        expected
    )


def test_loads_are_append_only_and_compaction_drops_superseded_rows(spark, lake):
    rows = [
        event(NOW - offset * DAY, event_id="e", landed_at=NOW + offset * HOUR)
        for offset in range(3)
    ]
    rows += [
        event(NOW - 9 * DAY, event_id=f"late {n}", landed_at=NOW + n * HOUR)
        for n in range(2)
    ]
    facts = IncrementalFacts(lake.curated)
    late_date = (NOW - 9 * DAY).date()
    for load_no in (1, 2, 3):
        facts.load(create_raw_df(spark, rows), NOW + load_no * HOUR, NOW)
    expected = [
        ("e", (NOW - 2 * DAY).date(), 3),
        ("late 0", late_date, 1),
        ("late 1", late_date, 2),
    ]
    assert_facts(facts, *expected)
    assert facts.stored.pieces()[late_date] == 2 and facts.stored.read().count() == 5

    assert len(facts.merge_pieces()) == 4 and facts.merge_pieces() == []
    assert_facts(facts, *expected)
    assert facts.stored.pieces()[late_date] == 1 and facts.stored.read().count() == 3


def test_incremental_loads_write_only_changes_and_match_full_rebuild(
    spark, lake, data_root
):
    raw_df = read_table(spark, data_root / "sf0.01", "raw_events")
    facts = IncrementalFacts(lake.curated)
    cutoffs = [
        ts.replace(tzinfo=UTC)
        for ts in (NOW - 99 * DAY, NOW - 2 * DAY, NOW - DAY, NOW + DAY)
    ]
    for start, end in zip(cutoffs, cutoffs[1:]):
        batch_df = raw_df.filter(
            (F.col("landed_at") >= start) & (F.col("landed_at") < end)
        )
        existing_files = set(list_data_files(facts.stored.versions.folder))
        facts.load(batch_df, end, NOW)
        new_files = set(list_data_files(facts.stored.versions.folder)) - existing_files
        assert 0 < spark.read.parquet(*map(str, new_files)).count() <= batch_df.count()
    assert collect_rows(facts.read().drop("event_date", "load_no")) == collect_rows(
        clean_events(raw_df, NOW)
    )


def test_read_events_skips_files_written_before_cutoff(spark, landed):
    corrupt_and_backdate_files(list_data_files(landed.raw.events_folder()))
    landed.raw.append_events(create_raw_df(spark, [event(event_id="new")]))
    assert collect_rows(
        landed.raw.read_events(written_since=datetime.now(UTC)), "event_id"
    ) == [("new",)]


def test_compaction_moves_misplaced_rows_and_skips_compact_partitions(spark, lake):
    raw_zone = lake.raw
    misplaced_rows = [event(NOW + HOUR, hour="00"), event(NOW + HOUR, hour="05")]
    for rows in (
        [event(NOW)] * 60,
        misplaced_rows,
        [event(None, hour="07"), event(NOW + HOUR)],
    ):
        raw_zone.append_events(create_raw_df(spark, rows))
    original_rows = collect_rows(
        raw_zone.register_events(), *EVENT_COLUMNS, "landed_at"
    )

    report = collect_rows(compaction.compact_raw_zone(raw_zone).drop("dt"))
    assert report == [("00", 60, 0, 1), ("01", 3, 2, 1), ("07", 1, 0, 1)]
    compacted_files = list_data_files(raw_zone.compactions.folder)
    assert [path.parent.name for path in compacted_files] == ["hour=00", "hour=01"]
    assert raw_zone.superseded(keep=2) == [] and len(raw_zone.superseded(keep=1)) == 4

    corrupt_and_backdate_files(
        path
        for path in list_data_files(raw_zone.events_folder())
        if path.parent.name != "hour=07"
    )
    assert (
        collect_rows(compaction.compact_raw_zone(raw_zone), "moved_in", "file_count")
        == [(0, 1)] * 3
    )
    assert list_data_files(raw_zone.compactions.folder) == compacted_files
    for events_df in (
        spark.table(raw_zone.full_name("events")),
        raw_zone.read_events(),
    ):
        assert collect_rows(events_df, *EVENT_COLUMNS, "landed_at") == original_rows


def test_compaction_splits_partition_by_bytes_not_row_count(spark, lake):
    def create_misplaced_df(event_ts, count, message):
        seed_df = create_raw_df(spark, [event(event_ts, hour="09")])
        exploded_df = seed_df.withColumn(
            "n", F.explode(F.sequence(F.lit(1), F.lit(count)))
        )
        return exploded_df.withColumn("message", message).drop("n")

    lake.raw.append_events(create_misplaced_df(NOW, 200_000, F.lit("the same")))
    lake.raw.append_events(
        create_misplaced_df(NOW + HOUR, 20_000, F.sha2(F.col("n").cast("string"), 512))
    )
    report_df = compaction.compact_raw_zone(lake.raw, min_file_bytes=100_000)
    files_by_row_count = dict(collect_rows(report_df, "row_count", "file_count"))
    assert files_by_row_count[200_000] == 1 and files_by_row_count[20_000] > 1


def test_streaming_job_counts_rows_exactly_once_across_compaction(spark, lake):
    def append_and_count():
        lake.raw.append_events(create_raw_df(spark, [event(NOW)]))
        stream_df = read_parquet_stream(spark, lake.raw.events_folder(), RAW_EVENTS)
        windows.start_hourly_counts(stream_df, lake.curated).awaitTermination()
        catalog_count = lake.raw.register_events().count()
        return (
            catalog_count,
            windows.hourly_counts(lake.curated).read().first().event_count,
        )

    lake.raw.append_events(create_raw_df(spark, [event(NOW)]))
    for expected_count in (2, 3):
        assert append_and_count() == (expected_count, expected_count)
        assert collect_rows(
            compaction.compact_raw_zone(lake.raw), "row_count", "file_count"
        ) == [(expected_count, 1)]


def test_compaction_keeps_original_files_active_if_rewrite_loses_rows(
    landed, monkeypatch
):
    landed.raw.append_events(landed.raw.read_events())
    original_write = compaction.write_hour_folders
    original_rows = collect_rows(landed.raw.read_events())

    def write_truncated(df, *args):
        original_write(df.limit(3), *args)

    monkeypatch.setattr(compaction, "write_hour_folders", write_truncated)
    with pytest.raises(compaction.CompactionError, match="Rewrote 3 rows"):
        compaction.compact_raw_zone(landed.raw)
    assert collect_rows(landed.raw.read_events()) == original_rows


def add_file_before_compaction_step(step_name, raw_zone, monkeypatch, *, backdated):
    """Write two files to an hourly partition, and a third just before the given compaction step."""
    events_df = create_raw_df(raw_zone.spark, [event(NOW)])
    original_step = getattr(compaction, step_name)
    raw_zone.append_events(events_df)
    raw_zone.append_events(events_df)

    def append_then_run_step(*args):
        existing_files = list_data_files(raw_zone.events_folder())
        raw_zone.append_events(events_df)
        if backdated:
            (late_file,) = set(list_data_files(raw_zone.events_folder())) - set(
                existing_files
            )
            os.utime(late_file, (existing_files[0].stat().st_mtime - 1,) * 2)
        return original_step(*args)

    monkeypatch.setattr(compaction, step_name, append_then_run_step)


def test_compaction_includes_backdated_file_added_before_rewrite(lake, monkeypatch):
    add_file_before_compaction_step("_rewrite", lake.raw, monkeypatch, backdated=True)
    assert collect_rows(
        compaction.compact_raw_zone(lake.raw), "row_count", "file_count"
    ) == [(3, 1)]
    assert lake.raw.read_events().count() == 3


def test_compaction_aborts_if_backdated_file_is_added_during_rewrite(lake, monkeypatch):
    add_file_before_compaction_step(
        "write_hour_folders", lake.raw, monkeypatch, backdated=True
    )
    with pytest.raises(
        compaction.CompactionError, match="Rewrote 2 rows in place of 3"
    ):
        compaction.compact_raw_zone(lake.raw)
    assert lake.raw.read_events().count() == 3


def test_rows_landed_during_compaction_are_deferred_to_next_run(lake, monkeypatch):
    add_file_before_compaction_step(
        "write_hour_folders", lake.raw, monkeypatch, backdated=False
    )
    assert collect_rows(
        compaction.compact_raw_zone(lake.raw), "row_count", "file_count"
    ) == [(2, 1)]
    assert lake.raw.read_events().count() == 3
    monkeypatch.undo()
    assert collect_rows(
        compaction.compact_raw_zone(lake.raw), "row_count", "file_count"
    ) == [(3, 1)]
