"""DuckDB reference queries for `plans.prices`."""

from tickloom.plans.shared_sql import (
    ARCHIVE_CTE,
    BY_TIME_WINDOW,
    MESSAGES_CTE,
    RETURNS_CTE,
)

_BAR_AGGREGATES = """arg_min(priceUsd, quote_time) AS open, max(priceUsd) AS high, min(priceUsd) AS low,
    arg_max(priceUsd, quote_time) AS close, count(*) AS quotes"""

OHLC_BARS = f"""
WITH {ARCHIVE_CTE},
    sizes(bar_size, unit) AS (VALUES ('1m', 'minute'), ('1h', 'hour'), ('1d', 'day'))
SELECT symbol, bar_size, date_trunc(unit, quote_time) AS bar_start, {_BAR_AGGREGATES}
FROM prices, sizes GROUP BY ALL"""

MERGED_DAILY_BARS = f"""
WITH {ARCHIVE_CTE}, {MESSAGES_CTE},
    all_prices AS (
        SELECT symbol, quote_time, max(priceUsd) AS priceUsd
        FROM (FROM prices UNION ALL SELECT symbol, quote_time, priceUsd FROM priced_messages)
        GROUP BY ALL),
    b AS (SELECT symbol, quote_time::DATE AS day, {_BAR_AGGREGATES} FROM prices GROUP BY ALL),
    a AS (SELECT symbol, quote_time::DATE AS day, {_BAR_AGGREGATES} FROM all_prices GROUP BY ALL)
SELECT a.*,
       CASE WHEN b.quotes IS NULL THEN 'inserted'
            WHEN (a.open, a.high, a.low, a.close, a.quotes)
               = (b.open, b.high, b.low, b.close, b.quotes) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM a LEFT JOIN b USING (symbol, day)"""

HOURLY_GRID = f"""
WITH {ARCHIVE_CTE},
    reached AS (
        SELECT *, date_trunc('hour', quote_time) + to_hours(step) AS grid_time
        FROM prices, range(25) steps(step)
        WHERE grid_time >= quote_time AND grid_time < quote_time + INTERVAL 24 HOUR)
SELECT symbol, grid_time, quote_time, priceUsd, grid_time >= quote_time + INTERVAL 1 HOUR AS carried
FROM reached QUALIFY quote_time = max(quote_time) OVER (PARTITION BY symbol, grid_time)"""

TIME_WEIGHTED_PRICES = f"""
WITH {ARCHIVE_CTE},
    holds AS (
        SELECT *, least(lead(quote_time) OVER by_time, quote_time + INTERVAL 1 HOUR) AS held_until
        FROM prices {BY_TIME_WINDOW}),
    pieces AS (
        SELECT symbol, priceUsd, quote_time::DATE + step::INTEGER AS day,
               epoch_us(least(held_until, day + INTERVAL 1 DAY))
                   - epoch_us(greatest(quote_time, day::TIMESTAMP)) AS held
        FROM holds, range(2) steps(step))
SELECT symbol, day, sum(held)::BIGINT AS covered_micros, sum(priceUsd * held) / sum(held) AS twap
FROM pieces WHERE held > 0 GROUP BY ALL"""

TRAILING_PRICE_STATS = f"""
WITH {ARCHIVE_CTE}
SELECT *, count(*) OVER recent AS quotes, avg(priceUsd) OVER recent AS mean_price,
       min(priceUsd) OVER recent AS low, max(priceUsd) OVER recent AS high
FROM prices
WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(quote_time) RANGE 86399999999 PRECEDING)"""

REALIZED_VOLATILITY = f"""
WITH {RETURNS_CTE}
SELECT symbol, hour_start::DATE AS day, count(*)::INTEGER AS hours, sum(r) AS log_return,
       sqrt(sum(r * r)) AS volatility, min(r) AS worst_return
FROM returns GROUP BY ALL"""

MAX_DRAWDOWN = f"""
WITH {ARCHIVE_CTE},
    falls AS (
        SELECT *, max(priceUsd) OVER by_time AS peak, 1 - priceUsd / peak AS drawdown
        FROM prices {BY_TIME_WINDOW}),
    troughs AS (
        SELECT * FROM falls WHERE drawdown > 0
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, quote_time) = 1)
SELECT symbol, coalesce(t.drawdown, 0) AS drawdown,
       min(p.quote_time) FILTER (p.priceUsd = t.peak) AS peak_time, t.peak AS peak_price,
       t.quote_time AS trough_time, t.priceUsd AS trough_price,
       min(p.quote_time) FILTER (p.quote_time > t.quote_time AND p.priceUsd >= t.peak)
           AS recovery_time
FROM prices p LEFT JOIN troughs t USING (symbol) GROUP BY ALL"""

_NUMBERED_CLOSES_CTE = f"""{RETURNS_CTE},
    numbered AS MATERIALIZED (
        SELECT *, row_number() OVER by_hour AS n, close - lag(close) OVER by_hour AS change
        FROM closes WINDOW by_hour AS (PARTITION BY symbol ORDER BY hour_start))"""

MACD = f"""
WITH RECURSIVE {_NUMBERED_CLOSES_CTE},
    lines(symbol, n, hour_start, close, ema_12, ema_26, signal) AS (
        SELECT symbol, n, hour_start, close, close, close, 0::DOUBLE FROM numbered WHERE n = 1
        UNION ALL
        SELECT c.symbol, c.n, c.hour_start, c.close,
               ema_12 + 2 / 13 * (c.close - ema_12) AS fast,
               ema_26 + 2 / 27 * (c.close - ema_26) AS slow,
               signal + 2 / 10 * (fast - slow - signal)
        FROM lines l JOIN numbered c ON c.symbol = l.symbol AND c.n = l.n + 1)
SELECT symbol, hour_start, close, ema_12, ema_26, ema_12 - ema_26 AS macd, signal FROM lines"""

RELATIVE_STRENGTH = f"""
WITH RECURSIVE {_NUMBERED_CLOSES_CTE},
    averages(symbol, n, gain, loss) AS (
        SELECT symbol, 15::BIGINT, avg(greatest(change, 0)), avg(greatest(-change, 0))
        FROM numbered WHERE n BETWEEN 2 AND 15 GROUP BY symbol
        UNION ALL
        SELECT c.symbol, c.n, (13 * gain + greatest(change, 0)) / 14,
               (13 * loss + greatest(-change, 0)) / 14
        FROM averages a JOIN numbered c ON c.symbol = a.symbol AND c.n = a.n + 1)
SELECT symbol, hour_start, close, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi
FROM averages JOIN numbered USING (symbol, n)"""

PRICE_SWINGS = f"""
WITH RECURSIVE {ARCHIVE_CTE},
    turns(symbol, turn_no, kind, turn_time, price, confirmed_at) AS (
        SELECT symbol, 0, 'trough', NULL::TIMESTAMP, NULL::DOUBLE, min(quote_time)
        FROM prices GROUP BY symbol
        UNION ALL
        SELECT symbol, turn_no + 1, next_kind, candidate.quote_time, candidate.priceUsd, quote_time
        FROM (SELECT p.*, turn_no, if(kind = 'peak', 'trough', 'peak') AS next_kind,
                     min({{'priority': if(kind = 'peak', priceUsd, -priceUsd),
                          'quote_time': quote_time, 'priceUsd': priceUsd}})
                         OVER (PARTITION BY p.symbol ORDER BY quote_time) AS candidate
              FROM turns t JOIN prices p ON p.symbol = t.symbol AND quote_time >= confirmed_at)
        WHERE if(next_kind = 'peak', priceUsd <= 0.95 * candidate.priceUsd,
                                     priceUsd >= 1.05 * candidate.priceUsd)
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quote_time) = 1)
SELECT symbol, turn_no, kind, turn_time, price AS priceUsd, confirmed_at
FROM turns WHERE turn_no > 0"""

VALUE_AT_RISK = f"""
WITH {RETURNS_CTE},
    tails AS (
        SELECT symbol, count(*) AS hours, list_sort(list(r))[:(count(*) + 19) // 20] AS tail
        FROM returns GROUP BY symbol)
SELECT symbol, hours, -list_max(tail) AS value_at_risk, -list_avg(tail) AS expected_shortfall
FROM tails"""

BOLLINGER_BANDS = f"""
WITH {RETURNS_CTE},
    windows AS (
        SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY hour_start ROWS 19 PRECEDING) AS xs
        FROM closes)
SELECT symbol, hour_start, close, list_avg(xs) - 2 * list_stddev_pop(xs) AS lower,
       list_avg(xs) AS middle, list_avg(xs) + 2 * list_stddev_pop(xs) AS upper
FROM windows WHERE len(xs) = 20"""

BREAKOUT_BACKTEST = f"""
WITH RECURSIVE {_NUMBERED_CLOSES_CTE},
    signals AS MATERIALIZED (
        SELECT c.symbol, lookback, c.n, c.close,
               count(p.n) = lookback AND c.close > max(p.close) AS buy,
               count(p.n) = lookback AND c.close < min(p.close) AS sell
        FROM numbered c CROSS JOIN (VALUES (6), (24), (72)) settings(lookback)
        LEFT JOIN numbered p ON p.symbol = c.symbol AND p.n BETWEEN c.n - lookback AND c.n - 1
        GROUP BY c.symbol, lookback, c.n, c.close),
    accounts(symbol, lookback, n, close, buy, sell, cash, units, trades, wins) AS (
        SELECT *, 1::DOUBLE, NULL::DOUBLE, 0::BIGINT, 0::BIGINT FROM signals WHERE n = 1
        UNION ALL
        SELECT s.*, if(a.sell AND units IS NOT NULL, units * s.close * 0.999, cash) AS new_cash,
               CASE WHEN a.buy THEN coalesce(units, cash * 0.999 / s.close)
                    WHEN NOT a.sell THEN units END,
               trades + (a.sell AND units IS NOT NULL)::INTEGER, wins + (new_cash > cash)::INTEGER
        FROM accounts a JOIN signals s
          ON s.symbol = a.symbol AND s.lookback = a.lookback AND s.n = a.n + 1)
SELECT symbol, lookback, max(trades) AS trades, max(wins) AS wins,
       arg_max(coalesce(units * close, cash), n) AS equity,
       arg_max(close, n) / arg_min(close, n) AS buy_and_hold
FROM accounts GROUP BY ALL"""
