"""DuckDB reference queries for `plans.archive`."""

from tickloom.plans.shared_sql import (
    ARCHIVE_CTE,
    BY_TIME_WINDOW,
    VERSION_ORDER_DESC,
    NUMERIC_COLUMNS,
    POLLS_CTE,
    QUOTE_COLUMNS,
    json_member_sql,
)

RULE_VIOLATIONS = """
WITH checks(symbol, rule, usable, broken) AS (
    SELECT symbol, 'price_not_positive', isfinite(priceUsd), priceUsd <= 0 FROM quote_archive
    UNION ALL
    SELECT symbol, 'negative_volume', isfinite(volumeUsd24Hr), volumeUsd24Hr < 0 FROM quote_archive
    UNION ALL
    SELECT symbol, 'rank_below_one', rank IS NOT NULL, rank < 1 FROM quote_archive
    UNION ALL
    SELECT symbol, 'supply_above_max', isfinite(supply) AND isfinite(maxSupply), supply > maxSupply
    FROM quote_archive
    UNION ALL
    SELECT symbol, 'cap_mismatch',
           isfinite(marketCapUsd) AND isfinite(priceUsd) AND isfinite(supply),
           abs(marketCapUsd - priceUsd * supply) > 0.01 * abs(marketCapUsd)
    FROM quote_archive)
SELECT symbol, rule, count(*) FILTER (usable) AS checked,
       count(*) FILTER (usable AND broken) AS violations
FROM checks WHERE symbol <> '' GROUP BY ALL"""

FEED_GAPS = f"""
WITH {ARCHIVE_CTE}
SELECT symbol, lag(quote_time) OVER by_time AS gap_start, quote_time AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 - 1 AS missed_polls
FROM (SELECT DISTINCT symbol, quote_time FROM timed) {BY_TIME_WINDOW}
QUALIFY gap_end > gap_start + INTERVAL 2 HOUR"""

FROZEN_PRICES = f"""
WITH {ARCHIVE_CTE},
    changes AS (
        SELECT *, priceUsd IS DISTINCT FROM lag(priceUsd) OVER by_time AS changed
        FROM prices {BY_TIME_WINDOW}),
    runs AS (SELECT *, sum(changed::INTEGER) OVER by_time AS run FROM changes {BY_TIME_WINDOW})
SELECT symbol, min(quote_time) AS run_start, max(quote_time) AS run_end, priceUsd,
       count(*) AS quotes
FROM runs GROUP BY symbol, run, priceUsd
HAVING quotes >= 3 AND run_end >= run_start + INTERVAL 1 HOUR"""

PRICE_SPIKES = f"""
WITH {ARCHIVE_CTE}
SELECT *, median(priceUsd) OVER nearby AS local_median, priceUsd / local_median AS ratio
FROM prices
WINDOW nearby AS (PARTITION BY symbol ORDER BY quote_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER nearby >= 5 AND (ratio > 1.25 OR ratio < 0.8)"""

CHANGE_24H_CHECK = f"""
WITH {ARCHIVE_CTE},
    quotes AS (
        SELECT symbol, quote_time, max(priceUsd) AS price,
               max(changePercent24Hr) FILTER (isfinite(changePercent24Hr)) AS reported_percent
        FROM priced GROUP BY ALL)
SELECT q.symbol, q.quote_time, max(b.quote_time) AS base_time,
       100 * (q.price / arg_max(b.price, b.quote_time) - 1) AS computed_percent,
       q.reported_percent, abs(computed_percent - q.reported_percent) > 1 AS deviates
FROM quotes q LEFT JOIN quotes b
  ON q.symbol = b.symbol
 AND b.quote_time BETWEEN q.quote_time - INTERVAL 25 HOUR AND q.quote_time - INTERVAL 24 HOUR
GROUP BY q.symbol, q.quote_time, q.price, q.reported_percent"""

DATED_ARCHIVE = f"WITH {ARCHIVE_CTE} SELECT {QUOTE_COLUMNS}, quote_time::DATE AS quote_date FROM archive"

CLEAN_HISTORY = f"""
WITH {ARCHIVE_CTE},
    versions AS (SELECT symbol, quote_time, {NUMERIC_COLUMNS}, count(*) AS n FROM timed GROUP BY ALL)
SELECT * EXCLUDE (n), (sum(n) OVER alike)::BIGINT AS copies, count(*) OVER alike AS versions
FROM versions WINDOW alike AS (PARTITION BY symbol, quote_time)
QUALIFY row_number() OVER (alike ORDER BY {VERSION_ORDER_DESC}) = 1"""

ASSET_DIRECTORY = f"""
WITH {POLLS_CTE},
    assets AS (
        SELECT id, last(asset ORDER BY polled_at, poll_id, place) AS latest,
               min(polled_at) AS first_seen, max(polled_at) AS last_seen,
               count(DISTINCT poll_id) AS polls, count(DISTINCT {json_member_sql("asset", "name")}) AS names
        FROM listings WHERE id <> '' GROUP BY id)
SELECT id AS symbol, {json_member_sql("latest", "symbol")} AS ticker, {json_member_sql("latest", "name")} AS name,
       {json_member_sql("latest", "explorer")} AS explorer, first_seen, last_seen, polls, names
FROM assets"""

SUPPLY_HISTORY = f"""
WITH {ARCHIVE_CTE},
    supplies AS (
        SELECT symbol, quote_time, supply, if(isfinite(maxSupply), maxSupply, NULL) AS ceiling
        FROM timed WHERE isfinite(supply) AND supply > 0
        QUALIFY row_number() OVER (
            PARTITION BY symbol, quote_time ORDER BY supply DESC, ceiling DESC NULLS LAST) = 1),
    changes AS (
        SELECT * FROM supplies {BY_TIME_WINDOW}
        QUALIFY supply IS DISTINCT FROM lag(supply) OVER by_time
             OR ceiling IS DISTINCT FROM lag(ceiling) OVER by_time)
SELECT symbol, (row_number() OVER by_time)::INTEGER AS version, quote_time AS valid_from,
       lead(quote_time) OVER by_time AS valid_to, supply, ceiling AS maxSupply
FROM changes {BY_TIME_WINDOW}"""

RANK_SPELLS = f"""
WITH {ARCHIVE_CTE},
    ranks AS (SELECT symbol, quote_time, min(rank) AS rank FROM timed WHERE rank >= 1 GROUP BY ALL),
    exits AS (
        SELECT *, min(if(rank > 20, quote_time, NULL))
                  OVER (PARTITION BY symbol ORDER BY quote_time DESC) AS left_at
        FROM ranks)
SELECT symbol, min(quote_time) AS entered_at, left_at, min(rank) AS best_rank, count(*) AS quotes
FROM exits WHERE rank <= 20 GROUP BY symbol, left_at"""

SYMBOL_VARIANTS = r"""
WITH spellings AS (
    SELECT symbol, count(*) AS archived_rows FROM quote_archive WHERE symbol <> '' GROUP BY symbol)
SELECT symbol, archived_rows, first(symbol) OVER alike AS usual_symbol,
       first(archived_rows) OVER alike AS usual_rows
FROM spellings
WINDOW alike AS (PARTITION BY lower(regexp_replace(symbol, '^[\t-\r ]+|[\t-\r ]+$', '', 'g'))
                 ORDER BY archived_rows DESC, symbol)
QUALIFY symbol <> usual_symbol"""

FEED_COVERAGE = f"""
WITH {ARCHIVE_CTE},
    quoted AS (
        SELECT symbol, quote_time::DATE AS day, date_trunc('minute', quote_time) AS minute
        FROM timed),
    live AS (SELECT day, count(DISTINCT minute) AS live_minutes FROM quoted GROUP BY day),
    spans AS (SELECT symbol, min(day) AS first_day, max(day) AS last_day FROM quoted GROUP BY ALL),
    due AS (FROM spans JOIN live ON day BETWEEN first_day AND last_day)
SELECT symbol, day, count(DISTINCT minute) AS minutes, live_minutes,
       minutes / live_minutes AS coverage
FROM due LEFT JOIN quoted USING (symbol, day) GROUP BY symbol, day, live_minutes"""
