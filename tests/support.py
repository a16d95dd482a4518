"""Helpers for building test inputs and comparing results. All data here is synthetic."""

import base64
import json
import os
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake import schemas
from fleetlake.sources.extract import AS_OF, TABLES, read_parquet_stream, get_table_path

NOW = AS_OF.replace(tzinfo=None)
MS = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)

_DEFAULT_EVENT = {
    "device_id": "dev-1",
    "event_type": "info",
    "severity": "info",
    "device_type": "meter",
    "facility_id": "fac-ne-1",
    "firmware_version": "3.9.1",
}
_event_counter = count()


def event(at=NOW - HOUR, **columns):
    """Build a raw event row; by default it is valid, partitioned by event hour and not late."""
    landed_at = at or NOW
    ingest_metadata = {
        "dt": landed_at.date().isoformat(),
        "hour": f"{landed_at:%H}",
        "landed_at": landed_at,
    }
    key_columns = {"event_id": f"evt-{next(_event_counter):07d}", "timestamp": at}
    return {**key_columns, **_DEFAULT_EVENT, **ingest_metadata, **columns}


def error(at=NOW - HOUR, **columns):
    return event(
        at,
        **{"event_type": "error", "severity": "error", "error_code": "E1", **columns},
    )


def make_wire_event(**fields):
    """Return a valid event as JSON with ``fields`` overridden; pass ``...`` to omit a field."""
    merged = {
        "event_id": "evt-1",
        "timestamp": "2024-01-31T08:15:00Z",
        **_DEFAULT_EVENT,
        **fields,
    }
    return json.dumps({key: value for key, value in merged.items() if value is not ...})


def encode_base64(body):
    return base64.b64encode(body if isinstance(body, bytes) else body.encode()).decode()


def record(sequence_no, body, batch_id=1, **columns):
    position = {"sequence_no": sequence_no, "shard_id": "shard-1", "batch_id": batch_id}
    content = {
        "partition_key": "dev-1",
        "arrived_at": NOW + 9 * HOUR,
        "payload": encode_base64(body),
    }
    return {**position, **content, **columns}


def version(device_sk, device_id="dev-1", **columns):
    attributes = {
        name: _DEFAULT_EVENT[name] for name in ("firmware_version", "facility_id")
    }
    validity = {"valid_from": NOW - 9 * DAY, "valid_to": None, "is_current": True}
    return {
        "device_sk": device_sk,
        "device_id": device_id,
        **attributes,
        **validity,
        **columns,
    }


def create_df(spark, schema, rows):
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def create_raw_df(spark, rows):
    return create_df(spark, schemas.RAW_EVENTS, rows)


def create_clean_df(spark, rows):
    return (
        create_raw_df(spark, rows)
        .select(*schemas.EVENT_COLUMNS)
        .toDF(*schemas.STAGING_COLUMNS)
    )


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def write_extract(folder, **tables):
    """Write a Parquet extract and return its path. Tables not in ``tables`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), get_table_path(folder, name)
        )
    return str(folder)


class FileStreamSource:
    """A directory-backed streaming source to which tests add one Parquet file per micro-batch."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = Path(folder)
        self.schema = schema
        self._files = count()

    def deliver(self, rows):
        temp_path = self.folder / f"_{next(self._files)}.parquet"
        pq.write_table(_to_arrow_table(self.schema, rows), temp_path)
        temp_path.rename(self.folder / temp_path.name.lstrip("_"))
        return self.stream()

    def stream(self):
        return read_parquet_stream(self.spark, str(self.folder), self.schema)


def collect_rows(df, *columns):
    """Collect rows as sorted tuples, converting timestamps to naive UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_sorted_rows(actual), _to_sorted_rows(expected))


def assert_same_rows(actual, expected):
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )
    assert len(actual) == len(expected)


def list_data_files(folder):
    """Recursively list the Parquet files under a lake directory."""
    return sorted(Path(urlparse(folder).path).rglob("*.parquet"))


def corrupt_and_backdate_files(paths):
    """Corrupt files and backdate them by a week, so a job succeeds only if it skips them."""
    week_ago = (datetime.now(UTC) - 7 * DAY).timestamp()
    for path in paths:
        path.write_text("deliberately damaged for the test")
        os.utime(path, (week_ago, week_ago))


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def task_costs(spark, folder):
    """Capture Spark task metrics for the ``with`` block.

    The yielded object is populated on exit from an event log written to ``folder``.
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(60_000)
    context.addSparkListener(listener)
    try:
        yield metrics
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    entries = map(json.loads, (folder / "tasks").read_text().splitlines())
    task_metrics = [
        entry["Task Metrics"] for entry in entries if "Task Metrics" in entry
    ]
    shuffle_metrics = [task["Shuffle Write Metrics"] for task in task_metrics]
    metrics.peak_bytes = max(task["Peak Execution Memory"] for task in task_metrics)
    metrics.rows_read = sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics
    )
    metrics.shuffled_bytes = sum(
        shuffle["Shuffle Bytes Written"] for shuffle in shuffle_metrics
    )
    metrics.shuffled_rows = sum(
        shuffle["Shuffle Records Written"] for shuffle in shuffle_metrics
    )


def _to_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _get_column_types(arrow_table):
    return [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _to_sorted_rows(arrow_table):
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    rows = [tuple(map(to_naive_utc, row.values())) for row in arrow_table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
