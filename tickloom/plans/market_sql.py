"""DuckDB reference queries for `plans.market`."""

from tickloom.plans.shared_sql import ARCHIVE_CTE, RETURNS_CTE

TOP_MOVERS = f"""
WITH {ARCHIVE_CTE},
    closes AS (
        SELECT symbol, quote_time::DATE AS day, arg_max(priceUsd, quote_time) AS close
        FROM prices GROUP BY ALL),
    moves AS (
        SELECT a.*, 100 * (a.close / b.close - 1) AS change_percent,
               if(change_percent > 0, 'gainer', 'loser') AS side
        FROM closes a JOIN closes b ON a.symbol = b.symbol AND a.day = b.day + 1
        WHERE change_percent <> 0)
SELECT day, side,
       (row_number() OVER (PARTITION BY day, side ORDER BY abs(change_percent) DESC, symbol))::INT
           AS place,
       symbol, close, change_percent
FROM moves QUALIFY place <= 5"""

CAP_LEADERBOARD = f"""
WITH {ARCHIVE_CTE},
    caps AS (
        SELECT symbol, date_trunc('hour', quote_time) AS hour_start,
               last(marketCapUsd ORDER BY quote_time, marketCapUsd) AS cap
        FROM timed WHERE isfinite(marketCapUsd) AND marketCapUsd > 0 GROUP BY ALL),
    places AS (
        SELECT *, (row_number() OVER (hourly ORDER BY cap DESC, symbol))::INTEGER AS place,
               cap / sum(cap) OVER hourly AS dominance
        FROM caps WINDOW hourly AS (PARTITION BY hour_start))
SELECT a.hour_start, a.place, a.symbol, a.cap AS marketCapUsd, a.dominance,
       b.place AS previous_place
FROM places a LEFT JOIN places b
  ON a.symbol = b.symbol AND a.hour_start = b.hour_start + INTERVAL 1 HOUR
WHERE a.place <= 20"""

MARKET_ROLLUP = f"""
WITH {ARCHIVE_CTE},
    latest AS (
        SELECT *, quote_time::DATE AS day,
               CASE WHEN rank IS NULL OR rank < 1 THEN 'unranked' WHEN rank <= 10 THEN 'top_10'
                    WHEN rank <= 20 THEN 'top_20' ELSE 'rest' END AS rank_tier
        FROM timed
        WHERE isfinite(marketCapUsd) AND isfinite(volumeUsd24Hr) AND isfinite(changePercent24Hr)
        QUALIFY row_number() OVER (
            PARTITION BY symbol, day
            ORDER BY quote_time DESC, marketCapUsd DESC, volumeUsd24Hr DESC,
                     changePercent24Hr DESC, rank DESC NULLS LAST) = 1)
SELECT day, coalesce(rank_tier, 'all') AS tier, count(*) AS assets,
       sum(marketCapUsd) AS market_cap, sum(volumeUsd24Hr) AS volume,
       volume / nullif(market_cap, 0) AS turnover,
       count(*) FILTER (changePercent24Hr > 0) AS advancers,
       count(*) FILTER (changePercent24Hr < 0) AS decliners
FROM latest GROUP BY day, ROLLUP (rank_tier)"""

CAP_WEIGHTED_INDEX = f"""
WITH {ARCHIVE_CTE},
    closes AS (
        SELECT symbol, date_trunc('hour', quote_time) AS hour_start, priceUsd, marketCapUsd
        FROM priced WHERE isfinite(marketCapUsd) AND marketCapUsd > 0
        QUALIFY row_number() OVER (
            PARTITION BY symbol, hour_start
            ORDER BY quote_time DESC, priceUsd DESC, marketCapUsd DESC) = 1),
    hourly AS (
        SELECT a.hour_start, count(*) AS members,
               sum(a.priceUsd / b.priceUsd * b.marketCapUsd) / sum(b.marketCapUsd) AS growth
        FROM closes a JOIN closes b
          ON a.symbol = b.symbol AND a.hour_start = b.hour_start + INTERVAL 1 HOUR
        WHERE a.priceUsd / b.priceUsd BETWEEN 0.7 AND 1.4 GROUP BY ALL)
SELECT *, 100 * product(growth) OVER (ORDER BY hour_start) AS level FROM hourly"""

CROSS_RATES = f"""
WITH {ARCHIVE_CTE},
    matched AS (
        SELECT q.*, b.quote_time AS base_time, q.priceUsd / b.priceUsd AS rate,
               b.quote_time >= q.quote_time - INTERVAL 5 MINUTE AS fresh
        FROM prices q ASOF LEFT JOIN (FROM prices WHERE symbol = 'zorvanium') b
          ON q.quote_time >= b.quote_time)
SELECT symbol, quote_time, priceUsd, if(fresh, base_time, NULL) AS base_time,
       if(fresh, rate, NULL) AS rate
FROM matched WHERE symbol <> 'zorvanium'"""

BETA_TO_LEAD = f"""
WITH {RETURNS_CTE}
SELECT y.symbol, count(*)::INTEGER AS hours,
       if(count(DISTINCT x.r) > 1, covar_pop(x.r, y.r) / var_pop(x.r), NULL) AS beta,
       avg(y.r) - beta * avg(x.r) AS alpha,
       if(count(DISTINCT x.r) > 1 AND count(DISTINCT y.r) > 1, corr(x.r, y.r) ** 2, NULL)
           AS r_squared
FROM returns y JOIN returns x USING (hour_start)
WHERE x.symbol = 'zorvanium' AND y.symbol <> x.symbol
GROUP BY y.symbol HAVING hours >= 24"""

_PAIRS_CTE = f"""{RETURNS_CTE},
    pairs AS (
        SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::INTEGER AS hours,
               corr(a.r, b.r) AS correlation
        FROM returns a JOIN returns b ON a.hour_start = b.hour_start AND a.symbol < b.symbol
        GROUP BY ALL
        HAVING hours >= 24 AND correlation >= 0.7
           AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))"""

CORRELATED_PAIRS = f"WITH {_PAIRS_CTE} SELECT * FROM pairs"

CORRELATION_GROUPS = f"""
WITH RECURSIVE {_PAIRS_CTE},
    links(source, target) AS MATERIALIZED (
        FROM (SELECT symbol_a, symbol_b FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs)),
    reachable(symbol, other) AS (
        SELECT symbol, symbol FROM returns
        UNION
        SELECT symbol, target FROM reachable JOIN links ON other = source)
SELECT symbol, min(other) AS group_symbol, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reachable GROUP BY symbol"""

MARKET_CONCENTRATION = f"""
WITH {ARCHIVE_CTE},
    caps AS (
        SELECT symbol, quote_time::DATE AS day,
               first(marketCapUsd ORDER BY quote_time DESC, marketCapUsd DESC) AS cap
        FROM timed WHERE isfinite(marketCapUsd) AND marketCapUsd > 0 GROUP BY ALL),
    shares AS (SELECT *, cap / sum(cap) OVER (PARTITION BY day) AS share FROM caps)
SELECT day, count(*) AS assets, first(symbol ORDER BY cap DESC, symbol) AS largest_symbol,
       max(share) AS largest_share, sum(share * share) AS herfindahl,
       1 / sum(share * share) AS effective_assets
FROM shares GROUP BY day"""
