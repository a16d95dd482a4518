"""Reference DuckDB SQL that computes the expected quality reports from an extract's tables."""

from fleetlake.ingest.expected_sql import DECODED
from fleetlake.schemas import EVENT_COLUMNS, EVENT_TYPES, OPTIONAL_FIELDS, SEVERITIES
from fleetlake.warehouse.expected_sql import COMPLETE, NOW, RAW, SAVED_DEVICES

_IS_FUTURE = f'"timestamp" > {NOW} + INTERVAL 1 HOUR'
_COMPARED_COLUMNS = [f'"{name}"' for name in EVENT_COLUMNS if name != "event_id"]
_DIFFERING_COLUMN_EXPRS = [
    f"if(count(DISTINCT [{name}]) > 1, '{name[1:-1]}', NULL)"
    for name in _COMPARED_COLUMNS
]

_MONITOR_POINTS = """(
    SELECT *, make_timestamp(epoch_us(point_ts)) AS measured_at,
        time_bucket(INTERVAL 5 MINUTE, measured_at) AS window_start
    FROM monitor_points WHERE metric_value IS NOT NULL)"""

_ETL_RUNS = """(
    SELECT * REPLACE (
        make_timestamp(epoch_us(started_at)) AS started_at,
        make_timestamp(epoch_us(ended_at)) AS ended_at)
    FROM etl_runs)"""

_OUTCOME_COUNTS = """count(*) FILTER (status = 'success') AS succeeded,
    count(*) FILTER (status = 'failed') AS failed"""


def _sum_metric(metric: str) -> str:
    return f"coalesce(sum(metric_value) FILTER (metric_name = '{metric}'), 0)::BIGINT"


AUDIT_COUNTS = f"""
WITH counts AS (
    SELECT count(*) AS raw_records_read, count(*) FILTER (NOT {COMPLETE}) AS missing_field_rows,
        count(*) FILTER ({COMPLETE} AND {_IS_FUTURE}) AS future_rows,
        count(DISTINCT event_id) FILTER ({COMPLETE} AND NOT {_IS_FUTURE}) AS kept
    FROM {RAW})
SELECT * EXCLUDE (kept),
    raw_records_read - missing_field_rows - future_rows - kept AS duplicate_rows,
    kept AS clean_records_written, raw_records_read - kept AS rejected_records
FROM counts"""

DQ_PROFILE = f"""
WITH records AS (
    SELECT *, reason IS NULL AS ok,
        min(sequence_no) OVER (PARTITION BY reason, event_id) AS first_no,
        max("timestamp") OVER (PARTITION BY reason, device_id ORDER BY sequence_no) AS newest
    FROM {DECODED})
SELECT date_trunc('hour', arrived_at) AS hour_bucket, count(*) AS records,
    count(reason) AS malformed, count(*) FILTER (ok AND sequence_no > first_no) AS duplicates,
    count(*) FILTER (ok AND NOT list_has_all(json_keys(doc), {list(OPTIONAL_FIELDS)}))
        AS missing_optional,
    count(*) FILTER (ok AND "timestamp" < newest) AS out_of_order,
    count(*) FILTER (ok AND "timestamp" > arrived_at) AS future_stamped
FROM records GROUP BY ALL"""

DQ_RULE_REPORT = f"""
WITH docs AS (SELECT *, if(json_valid(metrics_json), metrics_json, '[]') AS doc FROM {RAW}),
checked AS (
    SELECT dt, NOT {COMPLETE} AS required_filled,
        event_type NOT IN {EVENT_TYPES} AS event_type_known,
        severity NOT IN {SEVERITIES} AS severity_known,
        {_IS_FUTURE} AS not_future,
        count(event_id) OVER (PARTITION BY event_id) > 1 AS event_id_unique,
        event_type = 'error' AND error_code IS NULL AS error_has_code,
        metrics_json IS NOT NULL AND NOT (json_type(doc) = 'OBJECT'
            AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc, '$.*')))
            AS metrics_numeric,
        strftime("timestamp", '%Y-%m-%d %H') <> dt || ' ' || hour AS filed_by_utc_hour
    FROM docs)
SELECT dt, rule_name, count(*) AS row_count, count(*) FILTER (broken) AS failed_rows
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (dt))))
GROUP BY ALL"""

DUPLICATE_CONFLICTS = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT ({", ".join(_COMPARED_COLUMNS)})) AS versions,
    concat_ws(',', {", ".join(_DIFFERING_COLUMN_EXPRS)}) AS differing_columns,
    min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM {RAW} WHERE event_id IS NOT NULL GROUP BY event_id HAVING versions > 1"""

ARRIVAL_LAG_BY_DEVICE = f"""
SELECT device_id, count(*) AS row_count,
    list(lag_ms ORDER BY lag_ms)[(row_count + 1) // 2] AS median_lag_ms,
    list(lag_ms ORDER BY lag_ms)[(row_count * 95 + 99) // 100] AS p95_lag_ms,
    count(*) FILTER (lag_ms < 0) AS ahead_rows, count(*) FILTER (lag_ms > 3600000) AS late_rows
FROM (
    SELECT device_id, floor((epoch_us(landed_at) - epoch_us("timestamp")) / 1000)::BIGINT AS lag_ms
    FROM {RAW})
WHERE device_id IS NOT NULL AND lag_ms IS NOT NULL GROUP BY device_id"""

DIM_DEVICES_INTEGRITY = f"""
SELECT device_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (is_current <> (valid_to IS NULL)) AS bad_flags,
    count(*) FILTER (valid_to < next_from) AS gap_count,
    count(*) FILTER (coalesce(valid_to, 'infinity') > next_from) AS overlap_count,
    current_rows = 1 AND bad_flags + gap_count + overlap_count = 0 AS ok
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from, device_sk)
        AS next_from
    FROM {SAVED_DEVICES})
GROUP BY device_id"""

REJECT_RATE_ALERT = f"""
SELECT window_start, {_sum_metric("records_processed")} AS processed,
    {_sum_metric("records_rejected")} AS rejected, rejected > 50 AS alarm
FROM {_MONITOR_POINTS} WHERE metric_name IN ('records_processed', 'records_rejected')
GROUP BY window_start"""

INGEST_HEALTH_ROLLUP = f"""
SELECT source_id, window_start, {_sum_metric("invocations")} AS invocations,
    {_sum_metric("errors")} AS errors, errors / nullif(invocations, 0) AS error_share
FROM {_MONITOR_POINTS} WHERE metric_name IN ('invocations', 'errors') GROUP BY source_id, window_start"""

DEAD_LETTER_DEPTH_SERIES = f"""
SELECT date_trunc('minute', measured_at) AS minute_start, max(metric_value) AS depth
FROM {_MONITOR_POINTS} WHERE metric_name = 'dlq_depth' GROUP BY ALL"""

DEAD_LETTER_DEPTH = f"""
SELECT max(s.minute_start) AS minute_start, coalesce(arg_max(s.depth, s.minute_start), 0) AS depth
FROM ({DEAD_LETTER_DEPTH_SERIES}) s
WHERE s.minute_start >= {NOW} - INTERVAL 15 MINUTE AND s.minute_start < {NOW}"""

LATEST_ETL_RUN = f"""
SELECT *, max(ended_at) FILTER (status = 'success') OVER () AS last_success_at
FROM {_ETL_RUNS} ORDER BY started_at DESC, run_id DESC LIMIT 1"""

ETL_RUN_HISTORY = f"""
SELECT started_at::DATE AS run_date, count(*) AS runs, {_OUTCOME_COUNTS},
    24 - count(DISTINCT hour(started_at)) FILTER (status = 'success') AS missed_hours,
    avg(epoch(ended_at - started_at)) FILTER (status = 'success') AS mean_seconds
FROM {_ETL_RUNS} GROUP BY ALL"""

ETL_RUN_OUTCOMES = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, ended_at) AS window_start, {_OUTCOME_COUNTS}
FROM {_ETL_RUNS} GROUP BY ALL"""
