"""Tests for job scan volume, peak memory and shuffle size. All test data is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlake.plans.compaction import compact_raw_zone
from fleetlake.plans.hourly import rebuild_tables, run_hourly
from fleetlake.schemas import RAW_EVENTS
from fleetlake.streaming import bursts, escalation, sessions, silence, staging, windows
from fleetlake.streaming.order import replay
from tests.support import (
    HOUR,
    NOW,
    SECOND,
    FileStreamSource,
    create_clean_df,
    error,
    event,
    create_raw_df,
    collect_rows,
    task_costs,
)

# (start function, output table getter, expected row count after one error per second for 2000s)
REPLAYED_JOBS = {
    "bursts": (bursts.start_burst_alerts, bursts.error_baselines, 1),
    "sessions": (sessions.start_error_sessions, sessions.error_sessions, 1),
    "silence": (silence.start_silence_alerts, silence.last_heard, 1),
    "error rates": (windows.start_sliding_error_rates, windows.sliding_error_rates, 6),
    "hourly counts": (windows.start_hourly_counts, windows.hourly_counts, 1),
}


def make_large_events():
    """Return 1,000 events whose messages total 4 MB (at least 2 MB compressed)."""
    rng = random.Random(0)
    return [event(NOW, message=rng.randbytes(2000).hex()) for _ in range(1000)]


def get_batch_sizes(query):
    return [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ]


def test_upserts_and_reads_shuffle_only_rows_with_duplicate_keys(spark, lake, tmp_path):
    rows = make_large_events()
    target = staging.live_events(lake.staging)
    earlier_duplicate = {**rows[0], "timestamp": NOW - HOUR}
    with task_costs(spark, tmp_path) as task_metrics:
        target.upsert(create_clean_df(spark, rows[:500]))
        target.upsert(
            create_clean_df(spark, [*rows[500:], rows[-1], earlier_duplicate])
        )
        deduplicated_rows = collect_rows(target.read(), "event_id", "event_ts")
    assert deduplicated_rows == [
        (row["event_id"], row["timestamp"]) for row in [earlier_duplicate, *rows[1:]]
    ]
    assert task_metrics.shuffled_bytes < 500_000


def test_rebuild_shuffles_full_rows_only_for_duplicate_events(spark, lake, tmp_path):
    rows = make_large_events()
    earlier_duplicate = {**rows[0], "timestamp": NOW - HOUR}
    with task_costs(spark, tmp_path) as task_metrics:
        rebuild_tables(
            lake, create_raw_df(spark, [*rows, rows[-1], earlier_duplicate]), NOW
        )
    clean_rows = collect_rows(lake.staging.events_clean.read(), "event_id", "event_ts")
    assert clean_rows == [
        (row["event_id"], row["timestamp"]) for row in [earlier_duplicate, *rows[1:]]
    ]
    assert task_metrics.shuffled_bytes < 500_000


def test_dimensions_and_counts_share_one_staging_scan(spark, lake, tmp_path):
    rows = [error(NOW) for _ in range(1000)]
    lake.raw.append_events(create_raw_df(spark, [*rows, rows[0]]))
    with task_costs(spark, tmp_path) as task_metrics:
        run = run_hourly(lake, NOW)
    assert (run.raw_records_read, run.clean_records_written, run.count_gap) == (
        1001,
        1000,
        0,
    )
    # Four scans count and clean the raw rows, one aggregates them, two write facts, one verifies.
    assert task_metrics.rows_read < 8.5 * len(rows)


def test_compaction_scans_compact_partitions_once_and_others_three_times(
    spark, lake, tmp_path
):
    edge_case_rows = [
        event(NOW, event_id=None, message=""),
        event(None, device_id=None),
    ]
    fragmented_rows = [*edge_case_rows, *(event(NOW) for _ in range(498))]
    for rows in (fragmented_rows, fragmented_rows, [event(NOW + HOUR)] * 1000):
        lake.raw.append_events(create_raw_df(spark, rows))
    original_rows = collect_rows(lake.raw.read_events())
    with task_costs(spark, tmp_path) as task_metrics:
        report = collect_rows(compact_raw_zone(lake.raw).drop("dt"))
    assert report == [("00", 1000, 0, 1), ("01", 1000, 0, 1)]
    assert collect_rows(lake.raw.read_events()) == original_rows
    assert task_metrics.rows_read < 4500


@pytest.mark.parametrize(
    ("start", "stored_in", "size"), REPLAYED_JOBS.values(), ids=REPLAYED_JOBS
)
def test_replay_tasks_do_not_buffer_entire_input(
    spark, lake, tmp_path, start, stored_in, size
):
    errors_df = create_raw_df(
        spark, [error(NOW + n * SECOND) for n in range(2000)]
    ).repartition(1)
    large_messages_df = errors_df.withColumn("message", F.repeat("error_code", 50_000))
    with task_costs(spark, tmp_path) as task_metrics:
        replay(
            large_messages_df,
            lambda stream, trigger: start(stream, lake.curated, trigger),
        )
    assert stored_in(lake.curated).read().count() == size
    assert task_metrics.peak_bytes < 100_000_000


@pytest.mark.parametrize(
    ("start", "stored_in", "size"), REPLAYED_JOBS.values(), ids=REPLAYED_JOBS
)
def test_bulk_load_is_replayed_in_even_micro_batches(
    spark, lake, tmp_path, start, stored_in, size
):
    rows = 2 * [error(NOW + n * SECOND, landed_at=NOW + HOUR) for n in range(2000)]
    query = replay(
        create_raw_df(spark, rows),
        lambda stream, trigger: start(stream, lake.curated, trigger),
    )
    assert get_batch_sizes(query) == pytest.approx([len(rows) / 3] * 3, rel=0.05)
    start(
        FileStreamSource(spark, tmp_path, RAW_EVENTS).deliver(rows), lake.staging
    ).awaitTermination()
    single_batch_rows = collect_rows(stored_in(lake.staging).read())
    assert len(single_batch_rows) == size
    assert collect_rows(stored_in(lake.curated).read()) == single_batch_rows


def test_micro_batches_shrink_when_state_partitions_are_fewer_than_cores(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("fleetlake.streaming.order.ROWS_PER_CORE", 100)
    raw_df = create_raw_df(spark, [error(NOW + n * SECOND) for n in range(1160)])
    query = replay(
        raw_df,
        lambda stream, trigger: windows.start_hourly_counts(
            stream, lake.curated, trigger
        ),
    )
    num_state_partitions = query.lastProgress.stateOperators[0].numShufflePartitions
    assert num_state_partitions < spark.sparkContext.defaultParallelism
    assert max(get_batch_sizes(query)) <= 100 * num_state_partitions
    assert collect_rows(windows.hourly_counts(lake.curated).read(), "event_count") == [
        (1160,)
    ]


def test_escalation_pairs_of_high_volume_device_are_not_shuffled(spark, lake, tmp_path):
    timestamps = [NOW + n * SECOND for n in range(600)]
    raw_df = create_raw_df(
        spark,
        [
            *map(error, timestamps),
            *(event(t, event_type="warning") for t in timestamps),
        ],
    )
    with task_costs(spark, tmp_path) as task_metrics:
        replay(
            raw_df,
            lambda stream, trigger: escalation.start_escalations(
                stream, lake.curated, trigger
            ),
        )
    pair_count = escalation.escalations(lake.curated).read().count()
    assert pair_count == 600 * 599 // 2
    assert task_metrics.shuffled_rows < pair_count / 10
