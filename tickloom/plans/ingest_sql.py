"""DuckDB reference queries for `plans.ingest`."""

from tickloom.plans.shared_sql import MESSAGES_CTE, POLLS_CTE, json_member_sql
from tickloom.schemas import DOUBLE_FIELDS, QUOTE_FIELDS

POLL_HEALTH = f"""
WITH {POLLS_CTE},
    waits AS (
        SELECT *, epoch_us(polled_at) - lag(epoch_us(polled_at))
                  OVER (PARTITION BY producer_id ORDER BY polled_at, poll_id) AS wait
        FROM polls)
SELECT producer_id, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (status = 200 AND data IS NULL) AS unusable,
       coalesce(sum(len(data)), 0)::BIGINT AS assets, max(wait) AS longest_wait_micros
FROM waits GROUP BY ALL"""

DELIVERY_COUNTS = """
WITH reports AS (
    SELECT producer_id, date_trunc('hour', reported_at) AS hour_start, error,
           count(error) OVER (PARTITION BY producer_id, hour_start, error) AS alike
    FROM (SELECT DISTINCT * FROM delivery_reports))
SELECT producer_id, hour_start, count(*) - count(error) AS delivered, count(error) AS failed,
       count(error) / count(*) AS failure_rate, first(error ORDER BY alike DESC, error) AS top_error
FROM reports GROUP BY ALL"""

PARTITION_AUDIT = f"""
WITH {MESSAGES_CTE},
    steps AS (
        SELECT *, count(key) OVER (PARTITION BY partition_no, key) AS key_uses,
               offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) step
        FROM members)
SELECT partition_no, count(*) AS messages, min(offset_no) AS first_offset,
       max(offset_no) AS last_offset, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gaps, count(*) - count(key) AS null_keys,
       max(key_uses) AS top_key_messages, count(*) FILTER (key <> encode(symbol)) AS key_mismatches
FROM steps GROUP BY partition_no"""

INGEST_LAG = f"""
WITH {MESSAGES_CTE},
    lags AS (
        SELECT date_trunc('hour', logged_at) AS hour_start,
               epoch_us(logged_at) - epoch_us(quote_time) AS micros,
               100 * count(*) OVER (PARTITION BY hour_start ORDER BY micros)
                   // count(*) OVER (PARTITION BY hour_start) AS reached
        FROM messages WHERE quote_time IS NOT NULL)
SELECT hour_start, count(*) AS messages, count(*) FILTER (micros < 0) AS early,
       count(*) FILTER (micros > 600000000) AS late,
       min(micros) FILTER (reached >= 50) AS p50_micros,
       min(micros) FILTER (reached >= 95) AS p95_micros,
       min(micros) FILTER (reached >= 99) AS p99_micros, max(micros) AS max_micros
FROM lags GROUP BY hour_start"""


def _field_quality_sql(name: str) -> str:
    typed_expr = {"symbol": "nullif(symbol, '')", "timestamp": "quote_time"}.get(
        name, name
    )
    return f"""
        SELECT logged_at::DATE AS day, '{name}' AS field_name,
               CASE WHEN NOT list_contains(json_keys(document), '{name}') THEN 'absent'
                    WHEN {json_member_sql("document", name)} IS NULL THEN 'nulls'
                    WHEN {typed_expr} IS NULL THEN 'unreadable'
                    WHEN {f"isfinite({name})" if name in DOUBLE_FIELDS else "true"} THEN 'good'
                    ELSE 'non_finite' END AS verdict
        FROM messages WHERE document IS NOT NULL"""


FIELD_QUALITY = f"""
WITH {MESSAGES_CTE}
SELECT day, field_name,
       count(*) FILTER (verdict = 'absent') AS absent,
       count(*) FILTER (verdict = 'nulls') AS nulls,
       count(*) FILTER (verdict = 'unreadable') AS unreadable,
       count(*) FILTER (verdict = 'non_finite') AS non_finite,
       count(*) FILTER (verdict = 'good') AS good
FROM ({" UNION ALL ".join(map(_field_quality_sql, QUOTE_FIELDS))}) GROUP BY ALL"""

SCHEMA_DRIFT = f"""
WITH {MESSAGES_CTE},
    found AS (
        SELECT logged_at, entry.key AS member_name,
               CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                    WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(entry.type) END AS json_type
        FROM documents, json_each(document) AS entry
        QUALIFY entry.id = max(entry.id) OVER (PARTITION BY partition_no, offset_no, entry.key))
SELECT member_name, json_type, count(*) AS messages, min(logged_at) AS first_seen,
       max(logged_at) AS last_seen,
       member_name IN {QUOTE_FIELDS} AND json_type IN ('string', 'null') AS declared
FROM found GROUP BY member_name, json_type"""

LATENESS_COSTS = f"""
WITH {MESSAGES_CTE},
    limits(lateness, seconds) AS (
        VALUES ('10s', 10), ('1m', 60), ('10m', 600), ('1h', 3600), ('6h', 21600), ('1d', 86400)),
    judged AS (
        SELECT lateness, (symbol, quote_time) AS quote,
               min(logged_at::DATE) OVER (PARTITION BY symbol, quote_time) AS day,
               abs(epoch_us(logged_at) - epoch_us(quote_time)) <= seconds * 1e6 AS timely
        FROM timed_messages, limits)
SELECT day, lateness, count(*) AS messages, count(*) FILTER (NOT timely) AS set_aside,
       count(DISTINCT quote) AS quotes,
       count(DISTINCT quote) - count(DISTINCT quote) FILTER (timely) AS quotes_lost
FROM judged GROUP BY day, lateness"""

MESSAGE_RESENDS = f"""
WITH {MESSAGES_CTE},
    quotes AS (
        SELECT min(logged_at) AS first_at, count(*) AS copies, count(DISTINCT priceUsd) AS prices,
               epoch_us(max(logged_at)) - epoch_us(min(logged_at)) AS delay
        FROM timed_messages GROUP BY symbol, quote_time)
SELECT date_trunc('hour', first_at) AS hour_start, count(*) AS quotes,
       count(*) FILTER (copies > 1) AS resent, count(*) FILTER (prices > 1) AS repriced,
       sum(copies - 1)::BIGINT AS extra_messages,
       max(delay) FILTER (copies > 1) AS longest_delay_micros
FROM quotes GROUP BY ALL"""

PRODUCER_CLOCKS = f"""
WITH {MESSAGES_CTE},
    lags AS (
        SELECT DISTINCT producer_id, logged_at::DATE AS day, partition_no, offset_no,
               epoch_us(logged_at) - epoch_us(quote_time) AS lag
        FROM messages JOIN delivery_reports USING (partition_no, offset_no)
        WHERE error IS NULL AND quote_time IS NOT NULL)
SELECT producer_id, day, count(*) AS messages, count(*) FILTER (lag < -600000000) AS ahead,
       count(*) FILTER (lag > 600000000) AS behind,
       list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag_micros
FROM lags GROUP BY ALL"""
