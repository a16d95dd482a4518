"""Tests for stream record validation. All payloads are synthetic, most deliberately malformed."""

import base64
import json
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.events import explode_gauge_readings
from fleetlake.functions.parsing import decode_base64, parse_iso_timestamp
from fleetlake.ingest.wire import decode_records
from fleetlake.schemas import (
    EVENT_TYPES,
    OPTIONAL_FIELDS,
    REQUIRED_FIELDS,
    SEVERITIES,
    STREAM_RECORDS,
)
from tests.support import create_df, record, collect_rows, table, make_wire_event

VALIDATION_CASES = {
    "plain": (make_wire_event(), None),
    "outer blanks": (f" \r\n\t{make_wire_event()}\n", None),
    "empty texts": (make_wire_event(event_id="", device_id="", message=""), None),
    "null optional fields": (
        make_wire_event(error_code=None, message=None, metrics=None),
        None,
    ),
    "numbers of any form": (
        make_wire_event(metrics={"a": -0.0, "b": 10**40, "c": 1e-300, "": 7}),
        None,
    ),
    "escaped key": (
        make_wire_event().replace("event_id", "even\\u0074\\u005Fid"),
        None,
    ),
    "escaped value": (make_wire_event().replace('"info"', '"inf\\u006f"'), None),
    "very many escapes": (make_wire_event(message='"\\\n' * 50_000), None),
    "very many gauges": (
        make_wire_event(metrics={str(n): n for n in range(20_000)}),
        None,
    ),
    "empty": ("", "json"),
    "not UTF-8": (make_wire_event().encode().replace(b"meter", b"m\xe9ter"), "json"),
    "byte order mark": ("\ufeff" + make_wire_event(), "json"),
    "cut off": (make_wire_event()[:-1], "json"),
    "two values": (make_wire_event() + make_wire_event(), "json"),
    "two values with a comma": (f"{make_wire_event()},0", "json"),
    "closes an array": (f"{make_wire_event()}]", "json"),
    "trailing comma": (make_wire_event()[:-1] + ",}", "json"),
    "single quotes": (make_wire_event().replace('"', "'"), "json"),
    "raw line break": (make_wire_event().replace("meter", "me\nter"), "json"),
    "endless nesting": ("[" * 100_000, "json"),
    "array": (f"[{make_wire_event()}]", "schema"),
    "null": ("null", "schema"),
    "number": ("12", "schema"),
    "quoted object": (json.dumps(make_wire_event()), "schema"),
    "unknown key": (make_wire_event(site="north"), "schema"),
    "unknown key holding null": (make_wire_event(site=None), "schema"),
    "missing field": (make_wire_event(facility_id=...), "schema"),
    "null field": (make_wire_event(facility_id=None), "schema"),
    "number for a string": (make_wire_event(firmware_version=3), "schema"),
    "number for a code": (make_wire_event(error_code=404), "schema"),
    "unknown value": (make_wire_event(severity="fatal"), "schema"),
    "other case": (make_wire_event(event_type="Info"), "schema"),
    "impossible day": (make_wire_event(timestamp="2023-02-29T10:00:00Z"), "schema"),
    "gauges in a list": (make_wire_event(metrics=[1.0]), "schema"),
    "gauges as text": (make_wire_event(metrics="{}"), "schema"),
    "null gauge": (make_wire_event(metrics={"cpu_pct": None}), "schema"),
    "nested gauge": (make_wire_event(metrics={"cpu": {"pct": 1}}), "schema"),
}


def get_reject_reasons(spark, bodies):
    records_df = create_df(
        spark, STREAM_RECORDS, [record(n, body) for n, body in enumerate(bodies)]
    )
    return [
        reason
        for _, reason in collect_rows(
            decode_records(records_df), "sequence_no", "reason"
        )
    ]


def reason_by_python(body):
    try:
        fields = json.loads(body)
    except ValueError:
        return "json"
    if not isinstance(fields, dict) or fields.keys() - {
        *REQUIRED_FIELDS,
        *OPTIONAL_FIELDS,
    }:
        return "schema"
    try:
        datetime.fromisoformat(fields.get("timestamp"))
    except (TypeError, ValueError):
        return "schema"
    gauges = {} if fields.get("metrics") is None else fields["metrics"]
    is_valid = (
        all(isinstance(fields.get(name), str) for name in REQUIRED_FIELDS)
        and all(
            isinstance(fields.get(name), str | None)
            for name in ("error_code", "message")
        )
        and fields["event_type"] in EVENT_TYPES
        and fields["severity"] in SEVERITIES
        and isinstance(gauges, dict)
        and all(type(value) in (int, float) for value in gauges.values())
    )
    return None if is_valid else "schema"


def test_reject_reason_is_first_failed_check(spark):
    reasons = get_reject_reasons(spark, [body for body, _ in VALIDATION_CASES.values()])
    assert dict(zip(VALIDATION_CASES, reasons)) == {
        name: reason for name, (_, reason) in VALIDATION_CASES.items()
    }


def test_validation_of_fuzzed_payloads_matches_python_json_parser(spark):
    rng = random.Random(3)
    template = make_wire_event(
        timestamp="@", error_code=None, message='é"\n', metrics={"a": -1.5e3, "b": 0}
    )
    bodies = []
    for _ in range(6000):
        position = rng.randrange(len(template) + 1)
        token = rng.choice(["", *'{}[]",:\\ \n\t0.-+eu\x00\x7f\u2028', "null", "true"])
        mutated = template[:position] + token + template[position + rng.randrange(3) :]
        bodies.append(mutated.replace('"@"', '"2024-01-31T08:15:00Z"'))
    expected_reasons = list(map(reason_by_python, bodies))
    assert set(expected_reasons) == {None, "json", "schema"}
    results = zip(
        bodies, get_reject_reasons(spark, bodies), expected_reasons, strict=True
    )
    assert [body for body, actual, expected in results if actual != expected] == []


def test_only_standard_padded_base64_is_decoded(spark):
    rng = random.Random(5)
    texts = {
        "".join(rng.choices("QQQa+/== \n-é", k=rng.randrange(9))) for _ in range(20_000)
    }
    base64_pattern = re.compile(r"([\w+/]{4})*([\w+/]{2}==|[\w+/]{3}=)?", re.ASCII)
    decoded_df = table(spark, text=list(texts)).select(
        "text", decode_base64(F.col("text"))
    )
    assert dict(collect_rows(decoded_df)) == {
        text: base64.b64decode(text) if base64_pattern.fullmatch(text) else None
        for text in texts
    }


def test_iso_timestamps_are_parsed_to_utc_and_truncated_to_milliseconds(spark):
    valid = [
        "2024-01-31T08:15:00",
        "2024-01-31 08:15:00.9999999Z",
        "2024-01-31T00:15:00,5+05:30",
        "2024-01-31T23:15-0800",
        "2024-01-31T23:15:07+01",
        "2024-02-29T08:15",
        "20240131T081500Z",
        "20240131T0815-0800",
        "20240131T081507,25+05",
        "1969-12-31T23:59:59.9995Z",
        "1500-03-01T00:00:00Z",
        "9999-12-31T23:59:59Z",
    ]
    invalid = ["", "2024", "2024-01-31", "1706688900", "now", "31/01/2024 10:15"]
    invalid += ["2024-1-3T8:15:00", "2024-13-01T00:00:00", "2024-01-31T25:00:00Z"]
    invalid += [
        "2024-01-31T08:15:00Z\n",
        " 2024-01-31T08:15:00",
        "2024-01-31T08:15:00 UTC",
    ]
    invalid += ["20240131", "20240131T08150Z", "20240230T081500Z", "20240131T0815:00"]

    def parse_and_truncate(text):
        ts = datetime.fromisoformat(text)
        ts = ts.astimezone(UTC) if ts.tzinfo else ts
        return ts.replace(tzinfo=None, microsecond=ts.microsecond // 1000 * 1000)

    input_df = table(spark, text=valid + invalid)
    parsed = dict(collect_rows(input_df, "text", parse_iso_timestamp(F.col("text"))))
    assert parsed == {text: parse_and_truncate(text) for text in valid} | dict.fromkeys(
        invalid
    )


@pytest.mark.parametrize(
    "written", ["2024-02-01T03:10:00+05:30", "20240201T031000+0530"]
)
def test_event_is_partitioned_by_device_local_hour(spark, written):
    records_df = create_df(
        spark, STREAM_RECORDS, [record(1, make_wire_event(timestamp=written))]
    )
    assert collect_rows(decode_records(records_df), "timestamp", "dt", "hour") == [
        (datetime(2024, 1, 31, 21, 40), "2024-02-01", "03")
    ]


@pytest.mark.parametrize(
    ("text", "readings"),
    [
        (
            '{"a": 1, "b": "2", "c": true, "d": [3], "e": -2.5e1}',
            [("a", 1.0), ("e", -25.0)],
        ),
        ('{"a": 1e999, "b": 2}', [("b", 2.0)]),
        ('{"a": 1, "b": 2, "a": 3}', [("a", 3.0), ("b", 2.0)]),
        ('{"a": 1} {"b": 2}', []),
        ('[{"a": 1}]', []),
    ],
)
def test_gauge_readings_include_only_top_level_numbers_of_single_json_object(
    spark, text, readings
):
    assert (
        collect_rows(explode_gauge_readings(table(spark, metrics_json=[text])))
        == readings
    )
