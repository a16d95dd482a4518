"""End-to-end tests for the command-line interface."""

import pytest

from fleetlake.cli import main
from fleetlake.schemas import RAW_EVENTS
from tests.support import DAY, NOW, FileStreamSource, error, collect_rows


def test_live_hourly_counts_with_one_file_per_micro_batch(spark, tmp_path_factory):
    source = FileStreamSource(spark, tmp_path_factory.mktemp("feed"), RAW_EVENTS)
    for event_ts in (NOW - 3 * DAY, NOW):
        source.deliver([error(event_ts), error(event_ts)])
    lake_args = [
        f"--root={tmp_path_factory.mktemp('lake')}",
        "--curated-database=cli_live",
    ]
    main(
        [
            "live",
            "hourly-counts",
            f"--source={source.folder}",
            "--files-per-read=1",
            *lake_args,
        ]
    )
    counts = collect_rows(
        spark.table("cli_live.live_hourly_counts"), "hour_bucket", "error_count"
    )
    assert counts == [(NOW - 3 * DAY, 2), (NOW, 2)]


def test_ingest_exits_without_raw_zone_location(spark, tmp_path):
    with pytest.raises(SystemExit, match="raw zone has no location"):
        main(["ingest", "--source", str(tmp_path)])
