"""Ingestion health metrics for polling, publishing and the topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    MINUTE,
    micros,
    micros_between,
    parse_duration,
    period_start,
)
from tickloom.operators.neighbours import with_neighbours
from tickloom.operators.ordering import Ordering
from tickloom.operators.projection import alias_columns
from tickloom.operators.ranking import exact_percentiles
from tickloom.operators.skew import Skew
from tickloom.schemas import MESSAGE_ID_FIELDS, PRICE_FIELDS, TIME_FIELDS
from tickloom.transforms.polls import POLL_FAILED, parse_assets
from tickloom.transforms.quotes import (
    QUOTE_KEY,
    filter_timestamped_quotes,
    with_json_fields,
    with_parsed_quote,
    with_quote_time,
)

LATENESS_LIMITS = ("10s", "1m", "10m", "1h", "6h", "1d")


def delivery_counts(reports: DataFrame) -> DataFrame:
    """Count delivered and failed sends per producer and hour, with the most frequent error."""
    hour_start = period_start("reported_at", HOUR).alias("hour_start")
    failed_count = "coalesce(sum(sends) FILTER (WHERE error IS NOT NULL), 0)"
    return (
        reports.select("report_id", "producer_id", hour_start, "error")
        .distinct()
        .groupBy("producer_id", "hour_start", "error")
        .agg(*alias_columns(sends="count(*)"))
        .groupBy("producer_id", "hour_start")
        .agg(
            *alias_columns(
                delivered=f"sum(sends) - {failed_count}",
                failed=failed_count,
                failure_rate=f"{failed_count} / sum(sends)",
                top_error="(min(struct(-sends, error)) FILTER (WHERE error IS NOT NULL)).error",
            )
        )
    )


def poll_health(polls: DataFrame) -> DataFrame:
    """Report failed and unusable polls, listed assets and the longest gap per producer and hour."""
    outcomes = polls.select(
        "poll_id",
        "producer_id",
        "polled_at",
        *alias_columns(failed=POLL_FAILED, assets=F.array_size(parse_assets(["id"]))),
    ).distinct()
    counts = {
        "polls": "count(*)",
        "failed": "count_if(failed)",
        "unusable": "count_if(NOT failed AND assets IS NULL)",
        "assets": "coalesce(sum(assets), 0)",
    }
    per_timestamp = outcomes.groupBy("producer_id", "polled_at").agg(
        *alias_columns(**counts)
    )
    slices = Skew.of(polls, F.col("polled_at")).slices
    with_previous = with_neighbours(
        per_timestamp,
        Ordering.by_time(["producer_id"], "polled_at", slices),
        lambda window: {"previous_at": F.lag("polled_at").over(window)},
    )
    gap = F.coalesce(
        micros_between("previous_at", "polled_at"), F.expr("if(polls > 1, 0L, NULL)")
    )
    return with_previous.groupBy(
        "producer_id", period_start("polled_at", HOUR).alias("hour_start")
    ).agg(
        *alias_columns(
            **{name: f"sum({name})" for name in counts}, longest_wait_micros=F.max(gap)
        )
    )


def partition_audit(messages: DataFrame) -> DataFrame:
    """Report missing offsets, key skew and key/payload symbol mismatches per partition."""
    key_stats = (
        with_json_fields(messages, ["symbol"])
        .groupBy("partition_no", "key")
        .agg(
            *alias_columns(
                uses="count(*)", mismatches="count_if(key <> cast(symbol AS binary))"
            )
        )
        .groupBy("partition_no")
        .agg(
            *alias_columns(
                null_keys="sum(if(key IS NULL, uses, 0))",
                top_key_messages="max(if(key IS NULL, 0, uses))",
                key_mismatches="sum(mismatches)",
            )
        )
    )
    return _offset_coverage(messages).join(key_stats, "partition_no")


def ingest_lag(messages: DataFrame, late_after: timedelta = 10 * MINUTE) -> DataFrame:
    """Compute exact percentiles of the lag from quote time to arrival in the topic, by arrival hour."""
    lags = _with_lag(messages).select(
        period_start("logged_at", HOUR).alias("hour_start"), "lag"
    )
    percentiles = {
        "p50_micros": 50,
        "p95_micros": 95,
        "p99_micros": 99,
        "max_micros": 100,
    }
    counts = alias_columns(
        messages="sum(occurrences)",
        early="sum(if(lag < 0, occurrences, 0))",
        late=f"sum(if(lag > {micros(late_after)}, occurrences, 0))",
    )
    return exact_percentiles(lags, ["hour_start"], "lag", percentiles, *counts)


def lateness_tradeoff(
    messages: DataFrame, limits: Sequence[str] = LATENESS_LIMITS
) -> DataFrame:
    """Measure the data loss under each candidate lateness limit, by day of a quote's first arrival.

    A message is rejected if its absolute lag exceeds the limit. A quote is lost only if all of its
    copies are rejected.
    """
    thresholds = [micros(parse_duration(limit)) for limit in limits]
    rejected_counts = {
        f"beyond_{i}": f"count_if(abs(lag) > {threshold})"
        for i, threshold in enumerate(thresholds)
    }
    per_quote = (
        filter_timestamped_quotes(with_json_fields(messages, TIME_FIELDS))
        .withColumn("lag", micros_between("quote_time", "logged_at"))
        .groupBy(*QUOTE_KEY)
        .agg(
            *alias_columns(
                day="cast(min(logged_at) AS date)", copies="count(*)", **rejected_counts
            )
        )
    )
    loss_metrics = [
        F.struct(
            *alias_columns(
                lateness=F.lit(limit),
                messages="sum(copies)",
                set_aside=f"sum({rejected_col})",
                quotes="count(*)",
                quotes_lost=f"count_if({rejected_col} = copies)",
            )
        )
        for limit, rejected_col in zip(limits, rejected_counts)
    ]
    by_day = per_quote.groupBy("day").agg(F.array(*loss_metrics).alias("costs"))
    return by_day.selectExpr("day", "inline(costs)")


def message_resends(messages: DataFrame) -> DataFrame:
    """Report resent and repriced quotes and the longest resend delay, by hour of first arrival.

    The longest delay determines how long deduplication state must be retained.
    """
    per_quote = (
        filter_timestamped_quotes(with_parsed_quote(messages, PRICE_FIELDS))
        .groupBy(*QUOTE_KEY)
        .agg(
            *alias_columns(
                copies="count(*)",
                first_at="min(logged_at)",
                last_at="max(logged_at)",
                repriced="min(priceUsd) <> max(priceUsd)",
            )
        )
    )
    delay = F.when(F.col("copies") > 1, micros_between("first_at", "last_at"))
    return per_quote.groupBy(period_start("first_at", HOUR).alias("hour_start")).agg(
        *alias_columns(
            quotes="count(*)",
            resent="count_if(copies > 1)",
            repriced="count_if(repriced)",
            extra_messages="sum(copies - 1)",
            longest_delay_micros=F.max(delay),
        )
    )


def producer_clocks(
    messages: DataFrame, reports: DataFrame, tolerance: timedelta = 10 * MINUTE
) -> DataFrame:
    """Measure clock skew between quote times and the broker's clock, per producer and day.

    Messages have no producer ID, so it is joined from the delivery reports. A quote is `ahead` or
    `behind` if its time differs from `logged_at` by more than `tolerance`.
    """
    producers = (
        reports.filter("error IS NULL")
        .select(*MESSAGE_ID_FIELDS, "producer_id")
        .distinct()
    )
    lags = (
        _with_lag(messages)
        .join(producers, list(MESSAGE_ID_FIELDS))
        .selectExpr("producer_id", "cast(logged_at AS date) AS day", "lag")
    )
    counts = alias_columns(
        messages="sum(occurrences)",
        ahead=f"sum(if(lag < {-micros(tolerance)}, occurrences, 0))",
        behind=f"sum(if(lag > {micros(tolerance)}, occurrences, 0))",
    )
    median = {"median_lag_micros": 50}
    return exact_percentiles(lags, ["producer_id", "day"], "lag", median, *counts)


def _with_lag(messages: DataFrame) -> DataFrame:
    """Keep messages with a valid quote time and add `lag`, the microseconds until `logged_at`."""
    timestamped = with_quote_time(with_json_fields(messages, ["timestamp"])).filter(
        "quote_time IS NOT NULL"
    )
    return timestamped.withColumn("lag", micros_between("quote_time", "logged_at"))


def _offset_coverage(messages: DataFrame) -> DataFrame:
    """Compute the offset range and gaps per partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. A contiguous range starts at
    every set bit whose preceding bit, in the same word or the previous one, is clear.
    """
    bitmap_words = messages.groupBy(
        "partition_no", F.shiftright("offset_no", 6).alias("word_no")
    ).agg(
        *alias_columns(
            bits="bit_or(shiftleft(1L, int(offset_no & 63)))",
            lowest="min(offset_no)",
            highest="max(offset_no)",
        )
    )
    with_previous = with_neighbours(
        bitmap_words,
        Ordering(["partition_no"], ["word_no"], F.shiftright("word_no", 16)),
        lambda window: {"before": F.lag(F.struct("word_no", "bits")).over(window)},
    )
    carry = "if(before.word_no = word_no - 1 AND before.bits < 0, 1L, 0L)"
    return with_previous.groupBy("partition_no").agg(
        *alias_columns(
            messages="sum(bit_count(bits))",
            first_offset="min(lowest)",
            last_offset="max(highest)",
            missing_offsets="max(highest) - min(lowest) + 1 - sum(bit_count(bits))",
            gaps=f"sum(bit_count(bits & ~(shiftleft(bits, 1) | {carry}))) - 1",
        )
    )
