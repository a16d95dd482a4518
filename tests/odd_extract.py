"""Generate a small synthetic extract of edge cases for every query, much of it invalid by design.

Values have low cardinality, so ties are common. Timestamps fall on the queries' window boundaries
or a millisecond to either side. The data is skewed: one device sends a third of the events, and
one event ID has about as many duplicates.
"""

import json
import random
from datetime import datetime

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    MS,
    NOW,
    SECOND,
    encode_base64,
    error,
    event,
    record,
    version,
    make_wire_event,
)

# The last two IDs sort differently by code point than by UTF-16 code unit.
DEVICES = ["dev-1", "dev-2", "DEV-1", " dev-1", "", "dev-😀", "dev-～"]
FACILITIES = [
    "fac-ne-1",
    "fac-ne-2",
    "fac-sw-1",
    "FAC-NE-1",
    "fac-😀é-1",
    "fac-x",
    "f",
    "",
]
FIRMWARE = ["3.9.1", "3.10.0", "3.10.0 ", ""]
CODES = [None, "", "e1", "É1", *(f"E{number}" for number in range(12))]
MESSAGES = [
    None,
    "",
    "probe 7 gave no answer",
    " PROBE  12\tgave no answer ",
    "bad pointer 0X1Fg 00x1f 0x",
    "Fühler ٣ İst heiß\r\nat step 4",
    "\nonly a trace",
    "long " * 3000,
]
GAUGES = [
    None,
    "",
    "{}",
    "null",
    "[1.5, 2]",
    '{"cpu_pct": 12.5, "mem_pct": 4',
    '{"cpu_pct": 1, "mem_pct": 2} trailing',
    "{'cpu_pct': 1}",
    '{"cpu_pct": "7", "mem_pct": 30, "temp_c": null}',
    '{"cpu_pct": true, "inner": {"mem_pct": 99}, "list": [1], "a.b": -3e2}',
    ' {\n"CPU_PCT":1, "": 2, "mem\\u005fpct": 12345678901234567890.5e-18 } ',
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "raw_events": _generate_raw_events(rng),
        "stream_records": _generate_stream_records(rng),
        "backfill_records": _generate_backfill_records(rng),
        "prior_dim_devices": _generate_device_versions(rng),
        "dead_letters": _generate_dead_letters(rng),
        "monitor_points": _generate_monitor_points(rng),
        "etl_runs": _generate_runs(rng),
    }


def _random_timestamp(rng):
    base_ts = NOW - rng.choice(
        [-HOUR, 0 * DAY, 0 * DAY, DAY, 2 * DAY, 3 * DAY, 7 * DAY, 8 * DAY]
    )
    offset = rng.choice([-60, -30, -10, -5, 0, 0, 0, 5, 10, 30]) * MINUTE
    return (
        base_ts
        + offset
        + rng.choice([0 * MS, 0 * MS, 0 * MS, MS, -MS, 999 * MS, SECOND + MS])
    )


def _random_event(rng):
    event_ts = _random_timestamp(rng)
    choice = rng.choice
    readings = {
        name: rng.randrange(900) / 10 for name in ("cpu_pct", "mem_pct", "temp_c")
    }
    row = event(
        event_ts,
        device_id=choice(["hub", choice(DEVICES), choice(DEVICES)]),
        event_type=choice(["error", "error", "warning", "info", "metric", "ERROR"]),
        severity=choice(["info", "error", "critical", "fatal"]),
        device_type=choice(["meter", "sensor", ""]),
        facility_id=choice(FACILITIES),
        firmware_version=choice(FIRMWARE),
        error_code=choice(CODES),
        message=choice(MESSAGES),
        metrics_json=choice([json.dumps(readings), choice(GAUGES)]),
        landed_at=event_ts
        + choice([0 * MS, MS / 2, -MS / 2, HOUR, DAY, DAY + MS, -HOUR, -HOUR - MS]),
    )
    if rng.random() < 0.03:
        outlier_timestamps = [
            datetime(1970, 1, 1),
            datetime(1969, 12, 31, 23, 59, 59),
            datetime(2036, 2, 7),
        ]
        row["timestamp"] = choice(outlier_timestamps)
    if rng.random() < 0.1:
        row[
            choice([name for name in row if name not in ("dt", "hour", "landed_at")])
        ] = None
    return row


def _generate_raw_events(rng):
    rows = [_random_event(rng) for _ in range(700)]
    for original in rng.choices(rows, k=300):
        other = _random_event(rng)
        changed_columns = rng.sample(
            sorted(other.keys() - {"event_id"}), rng.choice([0, 1, 2, 9])
        )
        rows.append(original | {name: other[name] for name in changed_columns})
    rows += [_random_event(rng) | {"event_id": "evt-looping"} for _ in range(500)]

    hourly_error_counts = [1, 1, 2] * 20 + [6, 40]
    for hour, error_count in enumerate(hourly_error_counts):
        rows += [
            error(NOW - 80 * HOUR + hour * HOUR, device_id="bursting")
            for _ in range(error_count)
        ]
    rows += [
        event(NOW - 30 * MINUTE, device_id="just in time"),
        event(NOW - 30 * MINUTE - MS, device_id="just too late"),
        event(NOW - 20 * DAY, device_id="long gone"),
        event(NOW + HOUR, device_id="only ahead"),
    ]
    return sorted(rows, key=lambda row: row["landed_at"])


def _random_wire_event(rng):
    choice = rng.choice
    event_ts = (
        NOW
        + choice([0, 11, 12, 13, 23]) * HOUR
        + choice([0 * MS, MS / 2, MS, 5 * MINUTE])
    )
    event_ids = ["evt-looping", f"evt-s{rng.randrange(150)}", f"evt-t{rng.random()}"]
    fields = {
        "event_id": choice(event_ids),
        "device_id": choice(["hub", choice(DEVICES)]),
        "timestamp": event_ts.isoformat() + choice(["Z", "Z", "", "+05:30", "-11:00"]),
        "event_type": choice(["info", "error"]),
        "facility_id": choice(FACILITIES),
        "firmware_version": choice(FIRMWARE),
        "error_code": choice([..., *CODES[:5]]),
        "message": choice([..., *MESSAGES]),
        "metrics": choice([..., None, {}, {"cpu_pct": 1.5, "message": 2}]),
    }
    mutations = [
        {"event_id": 7},
        {"device_id": None},
        {"severity": ...},
        {"event_type": "INFO"},
        {"timestamp": "2024-02-30T10:00:00Z"},
        {"timestamp": "soon"},
        {"message": {"text": "nested"}},
        {"metrics": [1.5]},
        {"metrics": "{}"},
        {"metrics": {"cpu_pct": None}},
        {"Message": "a key in another case"},
        {"_malformed": True},
        {"_malformed": "true"},
    ]
    valid_json = make_wire_event(**fields)
    mutated_json = make_wire_event(**fields | choice(mutations))
    malformed_json = choice(
        [valid_json[:-1], valid_json + "}", f"[{valid_json}]", "", "null"]
    )
    return choice([valid_json, valid_json, valid_json, mutated_json, malformed_json])


def _generate_stream_records(rng):
    records = []
    for i in range(600):
        arrived_at = NOW + 11 * HOUR + (i // 100) * 30 * MINUTE
        shard = i % 2
        position = {"shard_id": f"shard-{shard}", "batch_id": i // 70 * 2 + shard}
        records.append(
            record(3 * i, _random_wire_event(rng), arrived_at=arrived_at, **position)
        )
    for corrupt_record in rng.sample(records, 25) + records[100:140]:
        corrupt_record["payload"] = rng.choice(
            [None, "e30", "e3 0=", "e30=e30=", encode_base64(b'"\xff"')]
        )
    return records


def _generate_backfill_records(rng):
    lines = [None, *(_random_wire_event(rng) for _ in range(300))]
    export_start = NOW - 11 * DAY
    return [
        {
            "record_no": i,
            "export_hour": export_start + i % 3 * HOUR,
            "record_json": line,
        }
        for i, line in enumerate(lines)
    ]


def _generate_device_versions(rng):
    rows = [
        version(
            5 * i + 2,
            rng.choice(["hub", "retired", *DEVICES[1:]]),
            firmware_version=rng.choice([None, *FIRMWARE]),
            facility_id=rng.choice([None, *FACILITIES]),
            valid_from=_random_timestamp(rng),
            valid_to=rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
            is_current=rng.random() < 0.4,
        )
        for i in range(60)
    ]
    return [
        *rows,
        version(900, "long gone"),
        version(901, "long gone"),
        version(902, "bursting"),
    ]


def _generate_dead_letters(rng):
    dead_letters = []
    for i in range(25):
        first_sequence_no = rng.randrange(-100, 2000)
        dead_letters.append(
            {
                "message_id": f"notice-{i}",
                "shard_id": rng.choice(["shard-0", "shard-1", "SHARD-1"]),
                "first_sequence_no": first_sequence_no,
                "last_sequence_no": first_sequence_no
                + rng.choice([-40, 0, 5, 200, 2**62]),
                "failed_at": NOW - 13 * DAY + rng.choice([-MS, 0 * MS, DAY]),
                "attempts": 3,
            }
        )
    return dead_letters + dead_letters[:5]


def _generate_monitor_points(rng):
    metric_names = [
        "invocations",
        "errors",
        "records_processed",
        "records_rejected",
        "dlq_depth",
    ]
    return [
        {
            "metric_name": rng.choice([*metric_names, "Errors"]),
            "source_id": rng.choice(["shard-0", "shard-1", ""]),
            "point_ts": _random_timestamp(rng),
            "metric_value": rng.choice([None, 0, 1, 25, 50, 51]),
        }
        for _ in range(400)
    ]


def _generate_runs(rng):
    start_times = [_random_timestamp(rng) for _ in range(40)]
    return [
        {
            "run_id": f"run-{i}",
            "started_at": started_at,
            "ended_at": started_at + rng.randrange(10**6) * MS,
            "raw_records_read": rng.choice([None, 10]),
            "status": rng.choice(["success", "failed", "SUCCESS"]),
        }
        for i, started_at in enumerate([*start_times, max(start_times)])
    ]
