"""Expected final contents of the streaming tables, as DuckDB batch queries over an extract."""

from fleetlake.ingest.expected_sql import DECODED
from fleetlake.metrics.expected_sql import (
    ERROR_COUNT,
    HOUR_BUCKET,
    IS_BURST,
    RATE,
    TOTALS,
)
from fleetlake.warehouse.expected_sql import COMPLETE, RAW, STG_EVENTS_CLEAN


def _on_time_events_sql(columns: str) -> str:
    return f"""(
    SELECT DISTINCT event_id, "timestamp" AS event_ts, event_type, {columns} FROM {RAW}
    WHERE {COMPLETE}
        AND "timestamp" BETWEEN landed_at - INTERVAL 24 HOUR AND landed_at + INTERVAL 1 HOUR)"""


STREAM_STAGING_UPSERT = STG_EVENTS_CLEAN

STREAM_HOURLY_COUNTS = f"""
SELECT facility_id, {HOUR_BUCKET}, count(*) AS event_count, {ERROR_COUNT} AS error_count
FROM {_on_time_events_sql("facility_id")} GROUP BY ALL"""

STREAM_SLIDING_ERROR_RATE = f"""
SELECT firmware_version, window_start, {TOTALS}, {RATE}
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM {_on_time_events_sql("firmware_version")})
GROUP BY ALL"""

STREAM_REJECT_ALARM = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start, count(*) AS received,
    count(reason) AS rejected, count(reason) > 50 AS alarm
FROM {DECODED} GROUP BY ALL"""

STREAM_SILENT_DEVICES = f"""
SELECT device_id, landed_at AS last_heard_at, landed_at + INTERVAL 30 MINUTE AS alert_at,
    lead(landed_at) OVER (PARTITION BY device_id ORDER BY landed_at) AS resumed_at
FROM {RAW} WHERE device_id IS NOT NULL
QUALIFY coalesce(resumed_at, max(landed_at) OVER ()) > alert_at"""

STREAM_ERROR_BURSTS = f"""
WITH hourly AS (
    SELECT device_id, {HOUR_BUCKET}, count(*) AS error_count
    FROM {_on_time_events_sql("device_id")} WHERE event_type = 'error' GROUP BY ALL)
SELECT *, avg(error_count) OVER earlier AS mean_errors,
    stddev_samp(error_count) OVER earlier AS std_errors
FROM hourly
WINDOW earlier AS (
    PARTITION BY device_id ORDER BY hour_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY {IS_BURST}"""

STREAM_ERROR_SESSIONS = f"""
WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY device_id, error_code ORDER BY event_ts)
        > INTERVAL 5 MINUTE AS opens
    FROM {_on_time_events_sql("device_id, error_code")} WHERE event_type = 'error'),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id, error_code ORDER BY event_ts)
        AS episode
    FROM marked)
SELECT device_id, error_code, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    count(*) AS error_count
FROM numbered GROUP BY device_id, error_code, episode"""

STREAM_WARNING_ESCALATION = f"""
WITH timely AS {_on_time_events_sql("device_id")}
SELECT device_id, w.event_id AS warning_id, w.event_ts AS warning_ts,
    e.event_id AS error_id, e.event_ts AS error_ts,
    epoch_us(e.event_ts - w.event_ts) // 1000000 AS lead_seconds
FROM timely w JOIN timely e USING (device_id)
WHERE w.event_type = 'warning' AND e.event_type = 'error'
    AND e.event_ts > w.event_ts AND e.event_ts <= w.event_ts + INTERVAL 10 MINUTE"""

STREAM_DEVICE_STATE = f"""
WITH records AS (
    FROM {DECODED} WHERE reason IS NULL AND "timestamp" <= arrived_at + INTERVAL 1 HOUR),
seen AS (
    SELECT DISTINCT ON (device_id)
        device_id, "timestamp" AS last_seen, device_type, firmware_version, facility_id
    FROM records ORDER BY device_id, "timestamp" DESC, sequence_no DESC),
failed AS (
    SELECT DISTINCT ON (device_id)
        device_id, "timestamp" AS last_error_ts, error_code AS last_error_code
    FROM records WHERE event_type = 'error' ORDER BY device_id, "timestamp" DESC, sequence_no DESC)
SELECT * FROM seen LEFT JOIN failed USING (device_id)"""
