"""Shared SQL fragments that parse messages, polls and archive rows in the DuckDB reference queries.

The queries define each expected result as directly as possible, without regard to scale. They
share no logic with the Spark code, so they provide an independent check of its output.
"""

from tickloom.schemas import DOUBLE_FIELDS, NUMERIC_FIELDS, QUOTE_FIELDS

NUMERIC_COLUMNS = ", ".join(NUMERIC_FIELDS)
QUOTE_COLUMNS = ", ".join(QUOTE_FIELDS)
ZERO_FILLED_COLUMNS = ", ".join(
    f"coalesce(nullif({name}, 0), 0) AS {name}" for name in NUMERIC_FIELDS
)
ARRIVAL_ORDER_ASC = "logged_at, partition_no, offset_no"
ARRIVAL_ORDER_DESC = "logged_at DESC, partition_no DESC, offset_no DESC"
VERSION_ORDER_DESC = ", ".join(
    f"{name} DESC NULLS LAST" for name in (*DOUBLE_FIELDS, "rank")
)
NOW = "TIMESTAMP '2025-02-10'"
TOPIC = "(SELECT any_value(topic) FROM quote_messages)"
MEASUREMENT = "(SELECT mode(measurement) FROM quote_points)"


def in_last_week(time_col: str) -> str:
    return f"{time_col} >= {NOW} - INTERVAL 7 DAY AND {time_col} < {NOW}"


def parse_time_sql(expr: str) -> str:
    """Build SQL that parses `expr` as a timestamp, or yields null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_valid} THEN try_cast({expr} AS TIMESTAMP) END"


def parse_number_sql(field_name: str, expr: str) -> str:
    """Build SQL that parses `expr` as the field's numeric type, or yields null if it is invalid."""
    trimmed = rf"lower(regexp_replace({expr}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g'))"
    if field_name == "rank":
        return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?\.\d*') THEN 0
            WHEN regexp_full_match({trimmed}, '[+-]?\d+(\.\d*)?')
            THEN try_cast(split_part({trimmed}, '.', 1) AS INTEGER) END"""
    return rf"""CASE WHEN regexp_full_match({trimmed}, 'nan|[+-]?inf(inity)?')
        THEN try_cast({trimmed} AS DOUBLE)
        WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?')
        THEN try_cast(rtrim({trimmed}, 'df') AS DOUBLE) END"""


def json_object_sql(expr: str) -> str:
    """Build SQL that yields `expr` if it is a single well-formed JSON object, otherwise null."""
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}, NULL) END"


def json_member_sql(
    document: str, key: str, extract_fn: str = "json_extract_string"
) -> str:
    """Build SQL that extracts `key` from a JSON object, using the last occurrence if duplicated."""
    position = f"list_position(list_reverse(json_keys({document})), '{key}')"
    return f"list_reverse({extract_fn}({document}, '$.*'))[{position}]"


MESSAGES_CTE = f"""
    decoded AS (SELECT *, try(decode(value)) AS text FROM quote_messages),
    documents AS (SELECT *, {json_object_sql("text")} AS document FROM decoded),
    members AS MATERIALIZED (
        SELECT *, {", ".join(f"{json_member_sql('document', name)} AS {name}" for name in QUOTE_FIELDS)}
        FROM documents),
    messages AS (
        SELECT * REPLACE ({", ".join(f"{parse_number_sql(n, n)} AS {n}" for n in NUMERIC_FIELDS)}),
               {parse_time_sql("timestamp")} AS quote_time
        FROM members),
    timed_messages AS (SELECT * FROM messages WHERE symbol <> '' AND quote_time IS NOT NULL),
    priced_messages AS (SELECT * FROM timed_messages WHERE isfinite(priceUsd) AND priceUsd > 0)"""

POLLS_CTE = f"""
    bodies AS (SELECT DISTINCT *, {json_object_sql("body")} AS document FROM asset_polls),
    polls AS (
        SELECT *, CASE WHEN status = 200 AND {json_member_sql("document", "data", "json_type")} = 'ARRAY'
                       THEN json_extract({json_member_sql("document", "data")}, '$[*]') END AS data
        FROM bodies),
    elements AS (
        SELECT poll_id, polled_at, unnest(data) AS asset, generate_subscripts(data, 1) AS place
        FROM polls),
    listings AS (
        SELECT *, {json_member_sql("asset", "id")} AS id FROM elements WHERE json_type(asset) = 'OBJECT')"""

ARCHIVE_CTE = f"""
    archive AS (SELECT *, {parse_time_sql("timestamp")} AS quote_time FROM quote_archive),
    timed AS (SELECT * FROM archive WHERE symbol <> '' AND quote_time IS NOT NULL),
    priced AS (SELECT * FROM timed WHERE isfinite(priceUsd) AND priceUsd > 0),
    prices AS (SELECT symbol, quote_time, max(priceUsd) AS priceUsd FROM priced GROUP BY ALL)"""

RETURNS_CTE = f"""{ARCHIVE_CTE},
    closes AS (
        SELECT symbol, date_trunc('hour', quote_time) AS hour_start,
               arg_max(priceUsd, quote_time) AS close
        FROM prices GROUP BY ALL),
    returns AS (
        SELECT a.symbol, a.hour_start, greatest(-0.1, least(0.1, ln(a.close / b.close))) AS r
        FROM closes a JOIN closes b
          ON a.symbol = b.symbol AND a.hour_start = b.hour_start + INTERVAL 1 HOUR)"""

LONG_POINTS_CTE = "long_points AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT point_time, measurement, symbol, '{name}' AS field_name, {name}::DOUBLE AS value
            FROM quote_points"""
        for name in NUMERIC_FIELDS
    )
)

BY_TIME_WINDOW = "WINDOW by_time AS (PARTITION BY symbol ORDER BY quote_time)"
