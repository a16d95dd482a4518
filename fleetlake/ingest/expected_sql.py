"""Reference DuckDB SQL that defines the expected results of the ingest queries on an extract."""

from fleetlake.schemas import EVENT_TYPES, OPTIONAL_FIELDS, REQUIRED_FIELDS, SEVERITIES
from fleetlake.warehouse.expected_sql import COMPLETE, DETAILS


def _text(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc->>'$.{key}' END"


def _json_type_sql(key: str) -> str:
    return f"coalesce(json_type(doc, '$.{key}'), 'NULL')"


_ISO_DATE_TIME = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
)

_EVENT_COLUMNS_SQL = f"""
    {", ".join(f"{_text(key)} AS {key}" for key in REQUIRED_FIELDS if key != "timestamp")},
    {_text("error_code")} AS error_code, {_text("message")} AS message,
    CASE WHEN {_json_type_sql("metrics")} <> 'NULL' THEN (doc->'$.metrics')::VARCHAR END AS metrics_json,
    {_text("timestamp")} AS written,
    written || if(regexp_matches(written[17:], '[Z+-]'), '', '+00') AS zoned,
    CASE WHEN regexp_full_match(written, '{_ISO_DATE_TIME}')
        THEN date_trunc('millisecond', make_timestamp(epoch_us(try_cast(zoned AS TIMESTAMPTZ))))
    END AS "timestamp"
"""

DECODED = f"""(
    WITH texts AS (
        SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
            regexp_full_match(payload, '[A-Za-z0-9+/]*=?=?') AND length(payload) % 4 = 0 AS decodes,
            CASE WHEN decodes THEN try(decode(from_base64(payload))) END AS body,
            CASE WHEN json_valid(body) THEN body END AS doc
        FROM stream_records),
    fields AS (SELECT *, {_EVENT_COLUMNS_SQL} FROM texts)
    SELECT *, written[1:10] AS dt, written[12:13] AS hour, CASE
        WHEN decodes IS NOT TRUE THEN 'decode'
        WHEN doc IS NULL THEN 'json'
        WHEN {COMPLETE} AND event_type IN {EVENT_TYPES} AND severity IN {SEVERITIES}
            AND list_has_all({[*REQUIRED_FIELDS, *OPTIONAL_FIELDS]}, json_keys(doc))
            AND {_json_type_sql("error_code")} IN ('VARCHAR', 'NULL')
            AND {_json_type_sql("message")} IN ('VARCHAR', 'NULL')
            AND {_json_type_sql("metrics")} IN ('OBJECT', 'NULL')
            AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc, '$.metrics.*'))
            THEN NULL
        ELSE 'schema' END AS reason
    FROM fields)"""

_WRITTEN = f"""(
    SELECT DISTINCT ON (batch_id, event_id) * FROM {DECODED}
    WHERE reason IS NULL ORDER BY batch_id, event_id, sequence_no DESC)"""

STREAM_INGEST = f"""
SELECT batch_id, event_id, device_id, "timestamp", {DETAILS}, dt, hour FROM {_WRITTEN}"""

INGEST_REJECTS = f"""
SELECT sequence_no, batch_id, reason, payload FROM {DECODED} WHERE reason IS NOT NULL"""

INGEST_BATCH_COUNTERS = f"""
WITH delivered AS (
    SELECT batch_id, count(*) AS received, count(reason) AS rejected FROM {DECODED} GROUP BY ALL),
stored AS (
    SELECT batch_id, count(*) AS events, count(DISTINCT dt || hour) AS folders
    FROM {_WRITTEN} GROUP BY ALL)
SELECT batch_id, received, coalesce(events, 0) AS processed, rejected,
    received - rejected - processed AS duplicates, coalesce(folders, 0) AS hour_groups
FROM delivered LEFT JOIN stored USING (batch_id)"""

INGEST_MONITOR_FEED = f"""
WITH calls AS (
    SELECT DISTINCT ON (batch_id) batch_id, shard_id AS source_id,
        make_timestamp(epoch_us(arrived_at)) AS point_ts
    FROM stream_records ORDER BY batch_id, sequence_no DESC),
judged AS (
    SELECT *,
        sum(rejected) OVER (PARTITION BY time_bucket(INTERVAL 5 MINUTE, point_ts)) > 50 AS alarm
    FROM calls JOIN ({INGEST_BATCH_COUNTERS}) USING (batch_id))
SELECT batch_id, unnest(['invocations', 'records_processed', 'records_rejected']) AS metric_name,
    source_id, point_ts, unnest([1, processed, rejected]) AS metric_value, alarm
FROM judged"""

BACKFILL_RAW = f"""
WITH docs AS (
    SELECT record_no, make_timestamp(epoch_us(export_hour)) AS exported,
        CASE WHEN json_valid(record_json) THEN record_json END AS doc
    FROM backfill_records),
fields AS (
    SELECT *, {_EVENT_COLUMNS_SQL} FROM docs
    WHERE json_type(doc) = 'OBJECT' AND (doc->'$._malformed')::VARCHAR IS DISTINCT FROM 'true')
SELECT record_no, event_id, device_id, "timestamp", {DETAILS},
    strftime(exported, '%Y-%m-%d') AS dt, strftime(exported, '%H') AS hour
FROM fields"""

DEAD_LETTER_REDRIVE = f"""
SELECT message_id, n.shard_id, count(sequence_no) AS records_found,
    count(reason) AS records_rejected,
    count(DISTINCT (batch_id, event_id)) FILTER (sequence_no IS NOT NULL AND reason IS NULL)
        AS events_recovered,
    if(records_found > 0, 'replayed', 'expired') AS status
FROM (SELECT DISTINCT * FROM dead_letters WHERE failed_at >= '2024-01-18 00:00:00+00') n
LEFT JOIN {DECODED} r
    ON n.shard_id = r.shard_id AND sequence_no BETWEEN first_sequence_no AND last_sequence_no
GROUP BY message_id, n.shard_id"""
