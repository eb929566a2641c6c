"""DuckDB reference queries for `plans.dashboards`."""

from tickloom.plans.shared_sql import LONG_POINTS_CTE, MEASUREMENT, NOW, in_last_week
from tickloom.schemas import NUMERIC_FIELDS


def _duration_micros(column: str, prefix: str) -> str:
    amount = f"try_cast(regexp_extract({column}, '^{prefix}([0-9]{{1,5}})[smhdw]$', 1) AS BIGINT)"
    return f"""nullif({amount}, 0) * 1000000 * CASE right({column}, 1)
        WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 WHEN 'd' THEN 86400 ELSE 604800 END"""


_PANELS_CTE = f"""{LONG_POINTS_CTE},
    panels AS (
        SELECT *, {_duration_micros("range_start", "-")} AS lookback,
               {_duration_micros("window_every", "")} AS width
        FROM dashboard_panels),
    series AS (
        SELECT panel_id, lookback, point_time, epoch_us(point_time) AS micros, value
        FROM panels JOIN long_points USING (measurement, symbol, field_name)),
    shown AS (SELECT * FROM series WHERE epoch_us({NOW}) - micros BETWEEN 1 AND lookback),
    seen AS (
        SELECT view_id, point_time, value, epoch_us(viewed_at) - micros AS age
        FROM (SELECT DISTINCT * FROM panel_views) v LEFT JOIN series s
          ON v.panel_id = s.panel_id AND epoch_us(viewed_at) - micros BETWEEN 1 AND lookback)"""

LAST_HOUR_PRICES = f"""
SELECT point_time AS _time, measurement AS _measurement, symbol, 'priceUsd' AS _field,
       priceUsd AS _value
FROM quote_points
WHERE measurement = {MEASUREMENT} AND symbol = 'zorvanium'
  AND point_time >= {NOW} - INTERVAL 1 HOUR AND point_time < {NOW}"""

PANEL_SERIES = f"WITH {_PANELS_CTE} SELECT panel_id, point_time AS _time, value AS _value FROM shown"

PANEL_WINDOW_MEANS = f"""
WITH {_PANELS_CTE},
    ranges AS (SELECT *, epoch_us({NOW}) - lookback AS start FROM panels),
    windows AS (
        SELECT panel_id, width,
               unnest(range(start - (start % width + width) % width, epoch_us({NOW}), width)) AS w
        FROM ranges)
SELECT windows.panel_id, make_timestamp(w) AS window_start, count(value) AS points,
       avg(value) AS mean_value
FROM windows LEFT JOIN shown
  ON windows.panel_id = shown.panel_id AND micros >= w AND micros < w + width AND isfinite(value)
GROUP BY ALL"""

VIEW_LAST_VALUES = f"""
WITH {_PANELS_CTE}
SELECT view_id, max(point_time) AS _time, arg_max(value, point_time) AS _value,
       min(age) AS age_micros
FROM seen GROUP BY view_id"""

VIEW_RANGE_STATS = f"""
WITH {_PANELS_CTE}
SELECT view_id, count(v) AS points, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT view_id, if(isfinite(value), value, NULL) AS v FROM seen) GROUP BY view_id"""

DOWNSAMPLED_PRICES = f"""
SELECT symbol, point_time,
       (date_diff('microsecond', {NOW} - INTERVAL 7 DAY, point_time) // 6048000000)::INTEGER
           AS slice_no,
       priceUsd
FROM quote_points
WHERE measurement = {MEASUREMENT} AND isfinite(priceUsd) AND priceUsd > 0
  AND {in_last_week("point_time")}
WINDOW slice AS (PARTITION BY symbol, slice_no)
QUALIFY row_number() OVER (slice ORDER BY point_time) = 1
     OR row_number() OVER (slice ORDER BY point_time DESC) = 1
     OR row_number() OVER (slice ORDER BY priceUsd, point_time) = 1
     OR row_number() OVER (slice ORDER BY priceUsd DESC, point_time) = 1"""

PANEL_PROBLEMS = f"""
WITH {_PANELS_CTE},
    checked AS (
        SELECT *, (SELECT max(point_time) FROM quote_points q
                   WHERE q.measurement = p.measurement AND q.symbol = p.symbol
                     AND point_time < {NOW}) AS newest_point
        FROM panels p)
SELECT panel_id,
       CASE WHEN lookback IS NULL THEN 'bad_range'
            WHEN width IS NULL THEN 'bad_window'
            WHEN coalesce(field_name, '') NOT IN {NUMERIC_FIELDS} THEN 'unknown_field'
            WHEN newest_point IS NULL THEN 'unknown_series'
            WHEN panel_id NOT IN (SELECT panel_id FROM shown) THEN 'stale' END AS problem,
       newest_point,
       (SELECT count(DISTINCT view_id) FROM panel_views v WHERE v.panel_id = c.panel_id) AS views
FROM checked c"""

ZERO_FILL_BIAS = f"""
WITH {LONG_POINTS_CTE}
SELECT measurement, symbol, field_name, count(*) AS points, count(*) FILTER (value = 0) AS zeros,
       avg(value) AS mean_value, avg(value) FILTER (value <> 0) AS mean_without_zeros
FROM long_points WHERE isfinite(value)
GROUP BY measurement, symbol, field_name HAVING zeros > 0 AND zeros < points"""
