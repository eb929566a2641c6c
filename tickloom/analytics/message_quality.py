"""Data quality and schema drift checks for message payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_text import json_type, mark_strings, decode_utf8_strict
from tickloom.functions.numbers import parse_double, parse_int
from tickloom.functions.times import parse_timestamp
from tickloom.operators.projection import alias_columns, with_json_object
from tickloom.schemas import QUOTE_FIELDS

_QUALITY_STATUSES = ("absent", "nulls", "unreadable", "non_finite", "good")


def field_quality(messages: DataFrame) -> DataFrame:
    """Count absent, null, unparseable, non-finite and valid values per day and field."""
    status_counts = {
        status: f"sum(if(verdict = '{status}', messages, 0))"
        for status in _QUALITY_STATUSES
    }
    return (
        _with_member_lists(messages, decode_utf8_strict("value"))
        .withColumn("day", F.to_date("logged_at"))
        .withColumn("field_name", F.explode(F.lit(list(QUOTE_FIELDS))))
        .withColumn("place", F.expr("int(array_position(names, field_name))"))
        .withColumn("text", F.expr("get(texts, place - 1)"))
        .groupBy("day", "field_name", _quality_status().alias("verdict"))
        .agg(*alias_columns(messages="count(*)"))
        .groupBy("day", "field_name")
        .agg(*alias_columns(**status_counts))
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report each JSON key and type with its count, first and last seen times and `declared` flag."""
    observed_schemas = (
        _with_member_lists(messages, mark_strings(decode_utf8_strict("value")))
        .groupBy(
            "names", *alias_columns(initials="transform(texts, text -> left(text, 1))")
        )
        .agg(
            *alias_columns(
                messages="count(*)",
                first_seen="min(logged_at)",
                last_seen="max(logged_at)",
            )
        )
    )
    is_declared = F.col("member_name").isin(*QUOTE_FIELDS) & F.col("json_type").isin(
        "string", "null"
    )
    return (
        observed_schemas.selectExpr(
            "*", "explode(array_distinct(names)) AS marked_name"
        )
        .selectExpr(
            "*", "get(initials, int(array_position(names, marked_name)) - 1) AS initial"
        )
        .groupBy(
            *alias_columns(
                member_name="substring(marked_name, 2)", json_type=json_type("initial")
            )
        )
        .agg(
            *alias_columns(
                messages="sum(messages)",
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
            )
        )
        .withColumn("declared", is_declared)
    )


def _with_member_lists(messages: DataFrame, payload: Column) -> DataFrame:
    """Return `logged_at`, the JSON keys (`names`) and values (`texts`) of each well-formed message.

    The arrays are reversed so that a lookup finds the last occurrence of a duplicate key.
    """
    parsed = with_json_object(messages, "members", payload, "map<string, string>")
    return parsed.filter("members IS NOT NULL").selectExpr(
        "logged_at",
        "reverse(map_keys(members)) AS names",
        "reverse(map_values(members)) AS texts",
    )


def _quality_status() -> Column:
    """Classify the `text` value of `field_name`. A `place` of 0 means the field is absent."""
    field = F.col("field_name")
    is_finite = F.abs(parse_double("text")) < float("inf")
    parsed_status = (
        F.when(field == "symbol", F.when(F.col("text") != "", "good"))
        .when(
            field == "timestamp", F.when(F.isnotnull(parse_timestamp("text")), "good")
        )
        .when(field == "rank", F.when(F.isnotnull(parse_int("text")), "good"))
        .otherwise(F.get(F.lit(["non_finite", "good"]), is_finite.cast("int")))
    )
    missing_status = F.when(F.col("place") == 0, "absent").when(
        F.isnull("text"), "nulls"
    )
    return F.coalesce(missing_status, parsed_status, F.lit("unreadable"))
