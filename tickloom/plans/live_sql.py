"""DuckDB reference queries for `plans.live`."""

from tickloom.plans.shared_sql import (
    ARCHIVE_CTE,
    BY_TIME_WINDOW,
    ARRIVAL_ORDER_ASC,
    ARRIVAL_ORDER_DESC,
    MESSAGES_CTE,
    NOW,
    NUMERIC_COLUMNS,
    in_last_week,
)

_ON_TIME_PREDICATE = "abs(epoch_us(logged_at) - epoch_us(quote_time)) <= 600000000"

FIRST_ARRIVALS = f"""
WITH {MESSAGES_CTE}
SELECT symbol, quote_time, partition_no, offset_no, {NUMERIC_COLUMNS}
FROM timed_messages WHERE {_ON_TIME_PREDICATE}
QUALIFY row_number() OVER (PARTITION BY symbol, quote_time ORDER BY {ARRIVAL_ORDER_ASC}) = 1"""

HOURLY_BARS = f"""
WITH {MESSAGES_CTE}
SELECT symbol, date_trunc('hour', quote_time) AS bar_start,
       first(priceUsd ORDER BY quote_time, priceUsd DESC) AS open, max(priceUsd) AS high,
       min(priceUsd) AS low, last(priceUsd ORDER BY quote_time, priceUsd) AS close,
       count(*) AS messages
FROM priced_messages WHERE {_ON_TIME_PREDICATE} GROUP BY ALL"""

SLIDING_STATS = f"""
WITH {MESSAGES_CTE}
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, quote_time) - to_minutes(15 * step) AS window_start,
       count(*) AS messages, avg(priceUsd) AS mean_price, min(priceUsd) AS low,
       max(priceUsd) AS high
FROM priced_messages, range(4) steps(step) GROUP BY ALL"""

LATEST_QUOTES = f"""
WITH {MESSAGES_CTE}
SELECT symbol, quote_time, {NUMERIC_COLUMNS} FROM timed_messages
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quote_time DESC, {ARRIVAL_ORDER_DESC}) = 1"""

PRICE_JUMPS = f"""
WITH {MESSAGES_CTE},
    accepted AS (
        SELECT symbol, quote_time, priceUsd FROM priced_messages
        QUALIFY coalesce(quote_time > max(quote_time) OVER (
            PARTITION BY symbol ORDER BY {ARRIVAL_ORDER_ASC}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT *, lag(quote_time) OVER by_time AS previous_time,
       lag(priceUsd) OVER by_time AS previous_price,
       100 * (priceUsd / previous_price - 1) AS change_percent
FROM accepted {BY_TIME_WINDOW} QUALIFY abs(change_percent) >= 3"""

FEED_SESSIONS = f"""
WITH {MESSAGES_CTE},
    pauses AS (
        SELECT symbol, quote_time,
               quote_time > lag(quote_time) OVER by_time + INTERVAL 5 MINUTE AS paused
        FROM timed_messages {BY_TIME_WINDOW}),
    sessions AS (SELECT *, count(*) FILTER (paused) OVER by_time AS n FROM pauses {BY_TIME_WINDOW})
SELECT symbol, min(quote_time) AS session_start, max(quote_time) AS session_end,
       count(*) AS messages
FROM sessions GROUP BY symbol, n"""

RANGE_BREAKOUTS = f"""
WITH {MESSAGES_CTE}, {ARCHIVE_CTE},
    ranges AS (
        SELECT symbol, min(priceUsd) AS low, max(priceUsd) AS high
        FROM priced WHERE {in_last_week("quote_time")} GROUP BY symbol)
SELECT partition_no, offset_no, symbol, quote_time, priceUsd,
       if(priceUsd < low, 'below', 'above') AS side, if(priceUsd < low, low, high) AS bound
FROM priced_messages JOIN ranges USING (symbol)
WHERE quote_time >= {NOW} AND (priceUsd < low OR priceUsd > high)"""

DELIVERY_OUTCOMES = """
WITH reports AS (
    SELECT DISTINCT * FROM delivery_reports
    WHERE error IS NULL AND partition_no IS NOT NULL AND offset_no IS NOT NULL)
SELECT coalesce(m.partition_no, r.partition_no) AS partition_no,
       coalesce(m.offset_no, r.offset_no) AS offset_no, report_id, logged_at, reported_at,
       CASE WHEN report_id IS NULL THEN 'unconfirmed'
            WHEN logged_at IS NULL THEN 'not_in_topic' ELSE 'confirmed' END AS status
FROM quote_messages m FULL JOIN reports r
  ON m.partition_no = r.partition_no AND m.offset_no = r.offset_no
 AND reported_at BETWEEN logged_at AND logged_at + INTERVAL 10 MINUTE"""
