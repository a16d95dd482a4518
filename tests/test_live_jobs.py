"""Test streaming jobs across micro-batches, with restarts and redelivered batches."""

import os
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fleetlake.schemas import RAW_EVENTS, STREAM_RECORDS
from fleetlake.sources.tables import Table
from fleetlake.sources.versions import VersionLog
from fleetlake.streaming import (
    bursts,
    devices,
    escalation,
    sessions,
    silence,
    staging,
    windows,
)
from fleetlake.streaming import expected_sql as sql
from fleetlake.streaming.order import (
    OutOfOrderError,
    await_or_fail_on_late_rows,
    check_file_order,
    replay,
)
from fleetlake.streaming.sinks import is_batch_committed
from tests.odd_extract import generate_edge_case_tables
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    MS,
    NOW,
    SECOND,
    FileStreamSource,
    assert_matches_sql,
    list_data_files,
    error,
    event,
    create_raw_df,
    record,
    collect_rows,
    run_sql,
    make_wire_event,
    write_extract,
)

EVENT_JOBS = {
    "hourly counts": (
        windows.start_hourly_counts,
        windows.hourly_counts,
        sql.STREAM_HOURLY_COUNTS,
    ),
    "error rates": (
        windows.start_sliding_error_rates,
        windows.sliding_error_rates,
        sql.STREAM_SLIDING_ERROR_RATE,
    ),
    "bursts": (bursts.start_burst_alerts, bursts.burst_alerts, sql.STREAM_ERROR_BURSTS),
    "sessions": (
        sessions.start_error_sessions,
        sessions.error_sessions,
        sql.STREAM_ERROR_SESSIONS,
    ),
    "silence": (
        silence.start_silence_alerts,
        silence.silence_alerts,
        sql.STREAM_SILENT_DEVICES,
    ),
    "escalations": (
        escalation.start_escalations,
        escalation.escalations,
        sql.STREAM_WARNING_ESCALATION,
    ),
    "staging": (
        partial(staging.start_staging_upsert, as_of=NOW),
        staging.live_events,
        sql.STREAM_STAGING_UPSERT,
    ),
}
RECORD_JOBS = {
    "reject alarm": (
        windows.start_reject_alarm,
        windows.reject_windows,
        sql.STREAM_REJECT_ALARM,
    ),
    "device state": (
        devices.start_device_state,
        devices.device_state,
        sql.STREAM_DEVICE_STATE,
    ),
}


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    tables = generate_edge_case_tables()
    return tables, write_extract(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, RAW_EVENTS)


def run_batches_with_failure(start_query, zone, source, batches):
    """Run the job once per batch. Fail the second batch after its first write, then retry it."""
    original_add = VersionLog.add

    def add_then_fail(log, version):
        original_add(log, version)
        raise OSError("stopped by the test")

    for batch_index, rows in enumerate(batches):
        stream_df = source.deliver(rows)
        if batch_index == 1:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(VersionLog, "add", add_then_fail)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    start_query(stream_df, zone).awaitTermination()
        start_query(stream_df, zone).awaitTermination()


def assert_table_matches_sql(output_table, data_dir, expected_sql):
    columns = run_sql(data_dir, expected_sql).column_names
    assert_matches_sql(output_table.read().select(*columns), data_dir, expected_sql)


@pytest.mark.parametrize(
    ("start", "stored_in", "expected"), EVENT_JOBS.values(), ids=EVENT_JOBS
)
def test_micro_batched_events_match_batch_result(
    lake, feed, odd, start, stored_in, expected
):
    tables, data_dir = odd
    rows = tables["raw_events"]
    bounds = [
        0,
        len(rows) * 3 // 10,
        len(rows) * 6 // 10,
        len(rows) * 8 // 10,
        len(rows),
    ]
    run_batches_with_failure(
        start, lake.curated, feed, [rows[a:b] for a, b in zip(bounds, bounds[1:])]
    )
    assert_table_matches_sql(stored_in(lake.curated), data_dir, expected)


@pytest.mark.parametrize(
    ("start", "stored_in", "expected"), RECORD_JOBS.values(), ids=RECORD_JOBS
)
def test_out_of_order_records_match_batch_result(
    lake, tmp_path, odd, start, stored_in, expected
):
    tables, data_dir = odd
    batches = [tables["stream_records"][offset::3] for offset in range(3)]
    run_batches_with_failure(
        start,
        lake.curated,
        FileStreamSource(lake.spark, tmp_path, STREAM_RECORDS),
        batches,
    )
    assert_table_matches_sql(stored_in(lake.curated), data_dir, expected)


def test_event_at_max_lateness_is_counted_after_max_clock_skew(lake, feed):
    future_event = event(NOW + HOUR, landed_at=NOW)
    late_event = error(NOW - DAY, landed_at=NOW)
    for rows in ([future_event], [future_event], [late_event, late_event]):
        windows.start_hourly_counts(feed.deliver(rows), lake.curated).awaitTermination()
    counts_df = windows.hourly_counts(lake.curated).read()
    assert collect_rows(counts_df, "hour_bucket", "event_count") == [
        (NOW - DAY, 1),
        (NOW + HOUR, 1),
    ]


def test_silence_alert_opens_on_timeout_and_closes_when_device_resumes(lake, feed):
    def process_batch(*rows):
        silence.start_silence_alerts(
            feed.deliver(rows), lake.curated
        ).awaitTermination()
        alerts_df = (
            silence.silence_alerts(lake.curated).read().filter("device_id = 'quiet'")
        )
        return collect_rows(alerts_df, "alert_at", "resumed_at")

    alert_at = NOW + 30 * MINUTE
    assert process_batch(event(NOW, device_id="quiet"), event(alert_at)) == []
    assert process_batch(event(alert_at + SECOND)) == [(alert_at, None)]
    invalid_event = event(
        None, device_id="quiet", event_id=None, landed_at=NOW + 3 * DAY
    )
    assert process_batch(invalid_event) == [(alert_at, NOW + 3 * DAY)]
    redelivered = event(NOW, device_id="quiet")
    assert process_batch(redelivered) == [(alert_at, NOW + 3 * DAY)]
    with pytest.raises(
        StreamingQueryException, match="came after rows that landed later"
    ):
        process_batch(event(NOW + DAY, device_id="quiet"))


def test_late_error_merges_sessions_across_midnight(lake, feed):
    def process_batch(*rows):
        sessions.start_error_sessions(
            feed.deliver(rows), lake.curated
        ).awaitTermination()
        return collect_rows(
            sessions.error_sessions(lake.curated).read(), "started_at", "error_count"
        )

    before, after = NOW - 5 * MINUTE, NOW + 5 * MINUTE
    assert process_batch(error(before), error(after)) == [(before, 1), (after, 1)]
    assert process_batch(error(NOW, landed_at=NOW + 9 * HOUR)) == [(before, 3)]


def test_late_errors_retract_burst_alert_and_old_hours_are_compacted(lake, feed):
    def process_batch(*rows):
        bursts.start_burst_alerts(feed.deliver(rows), lake.curated).awaitTermination()
        return collect_rows(
            bursts.burst_alerts(lake.curated).read(), "hour_bucket", "error_count"
        )

    assert process_batch(*(error(NOW - days * DAY) for days in (9, 8, 8, 7, 2))) == []
    assert process_batch(*(error(NOW) for _ in range(5))) == [(NOW, 5)]
    late_errors = [error(NOW - HOUR, landed_at=NOW + HOUR) for _ in range(6)]
    assert process_batch(*late_errors) == [(NOW - HOUR, 6)]
    baseline = collect_rows(
        bursts.error_baselines(lake.curated).read(), "hour_bucket", "hours"
    )
    assert baseline == [(None, 3), (NOW - 2 * DAY, 1), (NOW - HOUR, 1), (NOW, 1)]


def test_running_reject_alarm_upserts_one_alert_above_threshold(lake, tmp_path):
    source = FileStreamSource(lake.spark, tmp_path, STREAM_RECORDS)
    query = windows.start_reject_alarm(source.stream(), lake.curated, every=SECOND)

    def process_batch(*payloads):
        source.deliver([record(0, payload) for payload in payloads])
        query.processAllAvailable()
        return collect_rows(
            windows.reject_alerts_table(lake.curated).read(), "received", "rejected"
        )

    try:
        assert process_batch(make_wire_event(), *["{"] * 50) == []
        assert process_batch("{") == [(52, 51)]
        assert process_batch("{") == [(53, 52)]
    finally:
        query.stop()


def test_batch_commit_check_raises_after_checkpoint_loss(lake):
    table = Table(lake.curated, "live")
    table.replace(lake.spark.range(1), read_no=4)
    assert is_batch_committed(table, 4) and not is_batch_committed(table, 5)
    with pytest.raises(RuntimeError, match="progress was lost"):
        is_batch_committed(table, 0)


def test_replay_of_shuffled_rows_uses_multiple_batches_and_evicts_state(
    spark, lake, odd
):
    tables, data_dir = odd
    shuffled = random.Random(0).sample(tables["raw_events"], len(tables["raw_events"]))
    raw_df = create_raw_df(spark, shuffled).repartition(5)
    query = replay(
        raw_df,
        lambda stream_df, interval: windows.start_hourly_counts(
            stream_df, lake.curated, interval
        ),
    )
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    assert len(batches) == 3 and batches[-1].stateOperators[0].numRowsRemoved > 0
    assert_table_matches_sql(
        windows.hourly_counts(lake.curated), data_dir, sql.STREAM_HOURLY_COUNTS
    )


def test_out_of_order_rows_are_not_silently_dropped(spark, lake, feed):
    def process_batch(*rows):
        await_or_fail_on_late_rows(
            windows.start_hourly_counts(feed.deliver(rows), lake.curated)
        )

    process_batch(event(NOW))
    process_batch(event(NOW + HOUR))
    check_file_order(spark, str(feed.folder))
    with pytest.raises(
        OutOfOrderError, match="1 events came too far out of landing order"
    ):
        process_batch(event(NOW - 3 * DAY))
    with pytest.raises(OutOfOrderError, match="2.parquet has rows that landed before"):
        check_file_order(spark, str(feed.folder))
    os.utime(feed.folder / "2.parquet", (0, 0))
    check_file_order(spark, str(feed.folder))


def test_escalation_join_scales_with_matches_and_is_distributed_across_tasks(
    lake, feed
):
    def process_batch(*rows):
        query = escalation.start_escalations(feed.deliver(rows), lake.curated)
        assert query.awaitTermination(timeout=120)
        return escalation.escalations(lake.curated).read().count()

    errors = [error(NOW + n * MS) for n in range(50_000)]
    warnings = [
        event(NOW + MINUTE + n * MS, event_type="warning") for n in range(50_000)
    ]
    assert process_batch(*errors, *warnings) == 0
    assert process_batch(*(error(NOW + 5 * MINUTE) for _ in range(4))) == 200_000
    file_sizes = [
        path.stat().st_size
        for path in list_data_files(escalation.escalations(lake.curated).folder)
    ]
    assert max(file_sizes) < 0.7 * sum(file_sizes)
