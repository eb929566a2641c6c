"""DuckDB reference queries for `plans.points`."""

from tickloom.plans.layers_sql import STREAMED_POINTS
from tickloom.plans.shared_sql import (
    ARCHIVE_CTE,
    VERSION_ORDER_DESC,
    LONG_POINTS_CTE,
    MEASUREMENT,
    NOW,
    NUMERIC_COLUMNS,
    ZERO_FILLED_COLUMNS,
    in_last_week,
)
from tickloom.schemas import NUMERIC_FIELDS

POINTS_BY_FIELD = f"""
WITH {LONG_POINTS_CTE}
SELECT point_time AS _time, measurement AS _measurement, symbol, field_name AS _field,
       value AS _value
FROM long_points"""

UPSERTED_POINTS = f"""
SELECT measurement, symbol, point_time,
       {", ".join(f"coalesce(fresh.{name}, stored.{name}) AS {name}" for name in NUMERIC_FIELDS)},
       CASE WHEN stored.rank IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"fresh.{name} <> stored.{name}" for name in NUMERIC_FIELDS)}
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM ({STREAMED_POINTS}) AS fresh
FULL JOIN quote_points AS stored USING (measurement, symbol, point_time)"""

RETAINED_POINTS = f"""
SELECT measurement, symbol, point_time, {NUMERIC_COLUMNS}
FROM quote_points WHERE point_time >= {NOW} - INTERVAL 7 DAY"""

MISSING_POINTS = f"""
WITH {ARCHIVE_CTE}
SELECT {MEASUREMENT} AS measurement, symbol, quote_time AS point_time, {ZERO_FILLED_COLUMNS}
FROM (SELECT * FROM timed
      QUALIFY row_number() OVER (PARTITION BY symbol, quote_time ORDER BY {VERSION_ORDER_DESC}) = 1) a
WHERE {in_last_week("quote_time")} AND NOT EXISTS (
    FROM quote_points p
    WHERE p.measurement = {MEASUREMENT} AND p.symbol = a.symbol
      AND p.point_time = a.quote_time)"""

HOURLY_FIELD_SUMMARIES = f"""
WITH {LONG_POINTS_CTE}
SELECT measurement, symbol, field_name, date_trunc('hour', point_time) AS hour_start,
       count(*) AS points, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, arg_min(value, point_time) AS first_value,
       arg_max(value, point_time) AS last_value
FROM long_points WHERE isfinite(value) GROUP BY ALL"""

RECONCILIATION = f"""
WITH {ARCHIVE_CTE},
    stored AS (
        SELECT symbol, point_time AS quote_time, priceUsd AS stored_price
        FROM quote_points WHERE measurement = {MEASUREMENT} AND symbol <> ''),
    classes AS (
        SELECT symbol, quote_time,
               CASE WHEN count(stored_price) = 0 THEN 'only_archive'
                    WHEN count(timestamp) = 0 THEN 'only_points'
                    WHEN bool_or(coalesce(priceUsd, 0) = stored_price) THEN 'matched'
                    ELSE 'price_differs' END AS class
        FROM timed FULL JOIN stored USING (symbol, quote_time)
        WHERE {in_last_week("quote_time")} GROUP BY symbol, quote_time)
SELECT symbol, quote_time::DATE AS day,
       count(*) FILTER (class = 'matched') AS matched,
       count(*) FILTER (class = 'price_differs') AS price_differs,
       count(*) FILTER (class = 'only_archive') AS only_archive,
       count(*) FILTER (class = 'only_points') AS only_points
FROM classes GROUP BY ALL"""
