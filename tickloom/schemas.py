"""Field names and schemas for all job inputs and outputs."""

# The default topic, also used as the archive directory name, and its default measurement.
TOPIC = "quote-data"
MEASUREMENT = "quote_measurements"

# Quote message fields, in serialization order.
DOUBLE_FIELDS = (
    "priceUsd",
    "marketCapUsd",
    "volumeUsd24Hr",
    "changePercent24Hr",
    "vwap24Hr",
    "supply",
    "maxSupply",
)
NUMERIC_FIELDS = ("rank", *DOUBLE_FIELDS)
QUOTE_FIELDS = ("symbol", "timestamp", *NUMERIC_FIELDS)

TIME_FIELDS = ("symbol", "timestamp")
PRICE_FIELDS = (*TIME_FIELDS, "priceUsd")

MESSAGE_ID_FIELDS = ("partition_no", "offset_no")
ARRIVAL_FIELDS = ("logged_at", *MESSAGE_ID_FIELDS)
POINT_KEY = ("measurement", "symbol", "point_time")
POINT_COLUMNS = (*POINT_KEY, *NUMERIC_FIELDS)

NUMERIC_SCHEMA = "rank int, " + ", ".join(f"{name} double" for name in DOUBLE_FIELDS)
MESSAGE_ID_SCHEMA = "partition_no bigint, offset_no bigint"
ARRIVAL_SCHEMA = f"logged_at timestamp_ntz, {MESSAGE_ID_SCHEMA}"
PRICE_SCHEMA = "symbol string, quote_time timestamp_ntz, priceUsd double"
QUOTE_SCHEMA = f"symbol string, timestamp string, {NUMERIC_SCHEMA}"
MESSAGE_SCHEMA = f"key binary, value binary, topic string, {ARRIVAL_SCHEMA}"
POINT_SCHEMA = (
    f"measurement string, symbol string, point_time timestamp_ntz, {NUMERIC_SCHEMA}"
)
POLL_SCHEMA = "poll_id bigint, producer_id bigint, polled_at timestamp_ntz, status int, body string"
REPORT_SCHEMA = (
    "report_id bigint, producer_id bigint, reported_at timestamp_ntz, key binary, "
    "partition_no bigint, offset_no bigint, error string"
)
PANEL_SCHEMA = (
    "panel_id bigint, measurement string, field_name string, symbol string, "
    "range_start string, window_every string"
)
VIEW_SCHEMA = "view_id bigint, panel_id bigint, viewed_at timestamp_ntz"


def get_default_measurement(topic: str) -> str:
    """Return the default measurement name for a topic's points."""
    return f"{topic.removesuffix('-data')}_measurements"
