"""DuckDB reference queries for `plans.layers`."""

from tickloom.plans.shared_sql import (
    ARCHIVE_CTE,
    ARRIVAL_ORDER_DESC,
    MEASUREMENT,
    MESSAGES_CTE,
    POLLS_CTE,
    QUOTE_COLUMNS,
    TOPIC,
    ZERO_FILLED_COLUMNS,
    parse_number_sql,
    json_object_sql,
    parse_time_sql,
    json_member_sql,
)
from tickloom.schemas import NUMERIC_FIELDS, QUOTE_FIELDS

PUBLISHED_MESSAGES = f"""
WITH {POLLS_CTE}
SELECT {TOPIC} AS topic, id AS message_key, id AS symbol,
       replace(strftime(polled_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp,
       {", ".join(f"{json_member_sql('asset', name)} AS {name}" for name in NUMERIC_FIELDS)}
FROM listings"""

STREAMED_POINTS = f"""
WITH {MESSAGES_CTE}
SELECT {MEASUREMENT} AS measurement, symbol,
       if(timestamp IS NULL, logged_at, quote_time) AS point_time, {ZERO_FILLED_COLUMNS}
FROM messages WHERE symbol <> '' AND point_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, point_time ORDER BY {ARRIVAL_ORDER_DESC}) = 1"""

TYPED_QUOTES = f"WITH {MESSAGES_CTE} SELECT {QUOTE_COLUMNS} FROM messages"

ARCHIVE_DOCUMENTS = f"SELECT {QUOTE_COLUMNS} FROM quote_archive"

LAYER_COUNTS = f"""
WITH {POLLS_CTE},
    texts AS (SELECT *, {json_member_sql("asset", "priceUsd")} AS price FROM listings),
    quotes AS (
        SELECT coalesce(id, '') AS symbol, poll_id, place,
               coalesce({parse_number_sql("priceUsd", "price")}, 0) AS price,
               if(id <> '', polled_at, NULL) AS point_time,
               date_trunc('hour', point_time) = TIMESTAMP '2025-02-12 23:00:00' AS shown
        FROM texts)
SELECT symbol, count(*) AS messages, count(*) AS archived, count(*) AS documents,
       count(DISTINCT point_time) AS points,
       count(DISTINCT point_time) FILTER (shown) AS last_hour_points,
       last(price ORDER BY point_time, poll_id, place) FILTER (shown) AS last_price
FROM quotes GROUP BY symbol"""

DECODED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, offset_no,
       coalesce(try(decode(key)), replace(decode(key, 'replace'), '?', chr(65533))) AS symbol_key,
       {QUOTE_COLUMNS}
FROM members"""

REJECTED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, offset_no,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN symbol IS NULL OR symbol = '' THEN 'no_symbol'
            WHEN quote_time IS NULL THEN 'bad_time'
            WHEN priceUsd IS NULL OR NOT isfinite(priceUsd) OR priceUsd <= 0 THEN 'bad_price'
       END AS reason,
       octet_length(value)::INTEGER AS value_bytes
FROM messages WHERE reason IS NOT NULL"""

MERGED_PRICES = f"""
WITH {MESSAGES_CTE}, {ARCHIVE_CTE},
    live AS (
        SELECT symbol, quote_time, first(priceUsd ORDER BY {ARRIVAL_ORDER_DESC}) AS priceUsd
        FROM priced_messages GROUP BY ALL)
SELECT symbol, quote_time, coalesce(live.priceUsd, prices.priceUsd) AS priceUsd,
       CASE WHEN live.priceUsd IS NULL THEN 'archive'
            WHEN prices.priceUsd IS NULL THEN 'topic' ELSE 'both' END AS found_in
FROM live FULL JOIN prices USING (symbol, quote_time)"""

DAILY_DOCUMENTS = f"""
WITH {ARCHIVE_CTE},
    hourly AS (
        SELECT symbol, quote_time::DATE AS day, hour(quote_time)::INTEGER AS hour, count(*) AS n,
               arg_max(priceUsd, quote_time) AS close, min(priceUsd) AS low, max(priceUsd) AS high
        FROM prices GROUP BY ALL)
SELECT symbol || '|' || day AS doc_id, symbol, day, sum(n)::BIGINT AS quotes,
       min(low) AS low, max(high) AS high,
       list({{'hour': hour, 'close': close, 'quotes': n}} ORDER BY hour) AS hours
FROM hourly GROUP BY symbol, day"""

REPLAYED_QUOTES = (
    f"WITH {ARCHIVE_CTE} SELECT symbol AS message_key, {QUOTE_COLUMNS} FROM timed"
)


def _json_member_ignore_case(name: str) -> str:
    keys_expr = "list_reverse(json_keys(document))"
    position_expr = f"""coalesce(list_position({keys_expr}, '{name}'),
        list_position([lower(name) FOR name IN {keys_expr}], '{name.lower()}'))"""
    return f"list_reverse(json_extract_string(document, '$.*'))[{position_expr}]"


SALVAGED_QUOTES = rf"""
WITH texts AS (
        SELECT partition_no, offset_no, reason, key,
               regexp_replace(decode(value, 'replace'), '^[\s\x{{FEFF}}\[]+', '') AS text
        FROM ({REJECTED_MESSAGES}) JOIN quote_messages USING (partition_no, offset_no)),
    cuts AS (
        SELECT *, text[:cut] || '}}' AS closed
        FROM (SELECT *, unnest(range(1, length(text) + 1)) AS cut FROM texts)
        WHERE text[cut] IN ('"', ']', '}}') OR text[cut + 1] IN (',', '}}')),
    documents AS (
        SELECT partition_no, offset_no, reason, key, arg_max({json_object_sql("closed")}, cut) AS document
        FROM cuts GROUP BY ALL),
    found AS (
        SELECT *, {", ".join(f"{_json_member_ignore_case(name)} AS {name}" for name in QUOTE_FIELDS)}
        FROM documents),
    typed AS (
        SELECT partition_no, offset_no, reason,
               coalesce(nullif(symbol, ''), try(decode(key))) AS symbol,
               if(regexp_full_match(timestamp, '\d{{13}}'), epoch_ms(try_cast(timestamp AS BIGINT)),
                  {parse_time_sql("timestamp")}) AS quote_time,
               {", ".join(f"{parse_number_sql(name, name)} AS {name}" for name in NUMERIC_FIELDS)}
        FROM found)
SELECT * FROM typed
WHERE symbol <> '' AND quote_time IS NOT NULL AND isfinite(priceUsd) AND priceUsd > 0"""
