"""Test exactly-once ingest, backfill and redrive under failures. All payloads are synthetic."""

import gzip
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from fleetlake.ingest.backfill import load_export
from fleetlake.ingest.export_files import load_export_files
from fleetlake.ingest.redrive import redrive
from fleetlake.ingest.stream import start_ingest
from fleetlake.plans.compaction import compact_raw_zone
from fleetlake.quality.operations import consumer_health, reject_rates
from fleetlake.schemas import BACKFILL_RECORDS, DEAD_LETTERS, STREAM_RECORDS
from fleetlake.sources.raw_zone import RawZone
from fleetlake.sources.tables import AppendOnlyTable
from tests.support import (
    HOUR,
    NOW,
    FileStreamSource,
    encode_base64,
    create_df,
    record,
    collect_rows,
    make_wire_event,
)

FIRST_BATCH = [
    record(1, make_wire_event(event_id="a", message="first")),
    record(2, make_wire_event(event_id="b", timestamp="2024-02-01T03:00:00+05:30")),
    record(3, make_wire_event(event_id="a", message="last")),
    record(4, make_wire_event(event_id="a", severity="fatal")),
]
SECOND_BATCH = [
    record(7, make_wire_event(event_id="a", message="again"), 2),
    record(8, "{", 2),
]


def assert_both_batches_stored_once(raw_zone):
    assert collect_rows(raw_zone.read_events(), "batch_id", "event_id", "message") == [
        (1, "a", "last"),
        (1, "b", None),
        (2, "a", "again"),
    ]
    assert collect_rows(
        raw_zone.quarantine.read(), "sequence_no", "reason", "payload"
    ) == [
        (4, "schema", FIRST_BATCH[3]["payload"]),
        (8, "json", encode_base64("{")),
    ]
    assert collect_rows(raw_zone.batch_counters.read()) == [
        (1, 4, 2, 1, 1, 2),
        (2, 2, 1, 1, 0, 1),
    ]
    assert collect_rows(reject_rates(raw_zone.monitor_points.read())) == [
        (NOW + 9 * HOUR, 3, 2, False)
    ]


def list_relative_data_files(raw_zone):
    root = Path(urlparse(raw_zone.location).path)
    return sorted(str(path.relative_to(root)) for path in root.rglob("*.parquet"))


def fail(*_):
    raise OSError("storage is down")


def test_writes_hourly_partitions_and_restart_without_new_data_is_noop(lake, tmp_path):
    source = FileStreamSource(lake.spark, tmp_path, STREAM_RECORDS)
    start_ingest(
        source.deliver(FIRST_BATCH + SECOND_BATCH), lake.raw
    ).awaitTermination()
    assert_both_batches_stored_once(lake.raw)
    written_files = list_relative_data_files(lake.raw)
    event_files = [name for name in written_files if name.startswith("events/")]
    assert [name.rpartition("/")[0] for name in event_files] == [
        "events/dt=2024-01-31/hour=08",
        "events/dt=2024-02-01/hour=03",
    ]
    assert all(name.endswith(".snappy.parquet") for name in event_files)

    start_ingest(source.stream(), lake.raw).awaitTermination()
    assert list_relative_data_files(lake.raw) == written_files


@pytest.mark.parametrize(
    "broken", [(RawZone, "append_events"), (AppendOnlyTable, "append"), None]
)
def test_restart_completes_micro_batch_that_failed_at_any_step(lake, tmp_path, broken):
    source = FileStreamSource(lake.spark, tmp_path, STREAM_RECORDS)
    with pytest.MonkeyPatch.context() as patch:
        if broken:
            patch.setattr(*broken, fail)
        with pytest.raises(StreamingQueryException, match="storage is down"):
            options = {} if broken else {"on_stored": fail}
            start_ingest(
                source.deliver(FIRST_BATCH), lake.raw, **options
            ).awaitTermination()
    start_ingest(source.deliver(SECOND_BATCH), lake.raw).awaitTermination()
    assert_both_batches_stored_once(lake.raw)


def test_redrive_is_idempotent_after_compaction(spark, lake):
    def make_dead_letter(message_id, first_sequence_no, last_sequence_no):
        sequence_range = {
            "first_sequence_no": first_sequence_no,
            "last_sequence_no": last_sequence_no,
        }
        return {
            "message_id": message_id,
            "shard_id": "shard-1",
            **sequence_range,
            "failed_at": NOW,
        }

    dead_letters = [make_dead_letter("one", 1, 4)] * 2 + [
        make_dead_letter("both", 0, 8),
        make_dead_letter("gone", 20, 30),
    ]
    dead_letters_df = create_df(spark, DEAD_LETTERS, dead_letters)
    records_df = create_df(
        spark,
        STREAM_RECORDS,
        [*FIRST_BATCH, *SECOND_BATCH, record(9, make_wire_event(), 3)],
    )
    for _ in range(2):
        assert collect_rows(
            redrive(lake.raw, dead_letters_df, records_df, NOW).drop("shard_id")
        ) == [
            ("both", 6, 2, 3, "replayed"),
            ("gone", 0, 0, 0, "expired"),
            ("one", 4, 1, 2, "replayed"),
        ]
        assert_both_batches_stored_once(lake.raw)
        compact_raw_zone(lake.raw)


def test_reloading_export_appends_only_missing_records(spark, lake):
    def load(export_name, *json_lines):
        rows = [
            {
                "record_no": record_no,
                "export_hour": NOW + record_no // 2 * HOUR,
                "record_json": line,
            }
            for record_no, line in enumerate(json_lines)
        ]
        report_df = load_export(
            lake.raw, create_df(spark, BACKFILL_RECORDS, rows), export_name
        )
        return collect_rows(report_df, "hour", "row_count")

    lines = [
        make_wire_event(),
        make_wire_event(_malformed=True),
        make_wire_event(device_id=5, metrics="n/a", extra=1),
        make_wire_event(),
    ]
    assert load("january", *lines[:2]) == [("00", 1)]
    assert load("january", *lines) == [("01", 2)]
    assert load("january", *lines) == []
    assert load("february", make_wire_event()) == [("00", 1)]
    assert collect_rows(
        lake.raw.read_events(), "export", "record_no", "device_id", "metrics_json"
    ) == [
        ("february", 0, "dev-1", None),
        ("january", 0, "dev-1", None),
        ("january", 2, None, '"n/a"'),
        ("january", 3, "dev-1", None),
    ]


def test_batch_for_unwritable_partition_is_dead_lettered_and_redriven(
    spark, lake, tmp_path
):
    raw_zone = lake.raw
    source = FileStreamSource(spark, tmp_path, STREAM_RECORDS)
    # A dangling symlink at the partition path makes writes to that partition fail.
    partition_path = Path(
        urlparse(raw_zone.events_folder()).path, "dt=2024-02-01", "hour=03"
    )
    partition_path.parent.mkdir(parents=True)
    partition_path.symlink_to(tmp_path / "nowhere")
    stream_df = source.deliver(FIRST_BATCH + SECOND_BATCH)
    with pytest.raises(StreamingQueryException, match="storage is down"):
        start_ingest(stream_df, raw_zone, on_stored=fail, attempts=2).awaitTermination()
    assert collect_rows(
        consumer_health(raw_zone.monitor_points.read()), "invocations", "errors"
    ) == [(3, 2)]
    start_ingest(stream_df, raw_zone, attempts=2).awaitTermination()

    (dead_letter,) = raw_zone.dead_letters.read().collect()
    assert (
        dead_letter.first_sequence_no,
        dead_letter.last_sequence_no,
        dead_letter.attempts,
    ) == (1, 4, 2)
    assert "hour=03" in dead_letter.error_text and collect_rows(
        raw_zone.read_events(), "batch_id"
    ) == [(2,)]
    partition_path.unlink()
    records_df = create_df(spark, STREAM_RECORDS, FIRST_BATCH + SECOND_BATCH)
    redrive(raw_zone, raw_zone.dead_letters.read(), records_df, datetime.now(UTC))
    assert_both_batches_stored_once(raw_zone)


def test_transient_write_failure_is_retried_without_dead_letter(
    lake, tmp_path, monkeypatch
):
    original_append = RawZone.append_events
    pending_failures = [fail]

    def append_and_fail_once(raw_zone, events_df):
        original_append(raw_zone, events_df)
        if pending_failures:
            pending_failures.pop()()

    monkeypatch.setattr(RawZone, "append_events", append_and_fail_once)
    stream_df = FileStreamSource(lake.spark, tmp_path, STREAM_RECORDS).deliver(
        FIRST_BATCH + SECOND_BATCH
    )
    start_ingest(stream_df, lake.raw, attempts=3).awaitTermination()
    assert_both_batches_stored_once(lake.raw)
    assert not lake.raw.dead_letters.exists()


def test_ingest_continues_when_monitor_points_write_fails(lake, tmp_path, monkeypatch):
    monkeypatch.setattr(RawZone, "monitor_points", property(fail))
    stream_df = FileStreamSource(lake.spark, tmp_path, STREAM_RECORDS).deliver(
        SECOND_BATCH
    )
    start_ingest(stream_df, lake.raw).awaitTermination()
    assert collect_rows(lake.raw.read_events(), "message") == [("again",)]


def test_export_files_are_loaded_exactly_once_after_failure(lake, tmp_path):
    def load():
        return collect_rows(load_export_files(lake.raw, str(tmp_path)).drop("dt"))

    hour_07_dir = tmp_path / "2024-01-19T07"
    hour_08_dir = tmp_path / "2024-01-19" / "08"
    hour_07_dir.mkdir()
    (hour_07_dir / "a.jsonl").write_bytes(
        f"{make_wire_event()}\n\n{make_wire_event()}\r\n".encode() + b"\xff{\n"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendOnlyTable, "append", fail)
        with pytest.raises(StreamingQueryException, match="storage is down"):
            load()
    assert load() == [(1, "07", 4, 2)]

    hour_08_dir.mkdir(parents=True)
    (hour_07_dir / "b.jsonl.gz").write_bytes(gzip.compress(make_wire_event().encode()))
    (hour_08_dir / "a.jsonl").write_text(make_wire_event(_malformed=True))
    assert load() == load() == [(1, "07", 4, 2), (2, "07", 1, 0), (2, "08", 1, 1)]
    assert (
        collect_rows(lake.raw.read_events(), "dt", "hour") == [("2024-01-19", "07")] * 3
    )
