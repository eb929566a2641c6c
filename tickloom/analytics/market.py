"""Market-wide analytics: top movers, leaderboards, tier rollups and a cap-weighted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite, is_positive
from tickloom.functions.times import DAY, HOUR
from tickloom.operators.projection import alias_columns
from tickloom.operators.ranking import top_per_group
from tickloom.storage import materialize
from tickloom.transforms.prices import compute_period_closes, with_previous_period
from tickloom.transforms.quotes import filter_priced_quotes, filter_timestamped_quotes


def daily_top_movers(quotes: DataFrame, count: int = 5) -> DataFrame:
    """Return each day's top `count` gainers and losers relative to the previous day's close."""
    closes = compute_period_closes(filter_priced_quotes(quotes), DAY, ["priceUsd"])
    changes = (
        with_previous_period(closes, previous_close="priceUsd")
        .selectExpr(
            "cast(period_start AS date) AS day",
            "symbol",
            "priceUsd AS close",
            "100 * (priceUsd / previous_close - 1) AS change_percent",
        )
        .filter("change_percent <> 0")
        .withColumn("side", F.expr("if(change_percent > 0, 'gainer', 'loser')"))
    )
    sort_order = [F.abs("change_percent").desc(), "symbol"]
    return top_per_group(changes, ["day", "side"], sort_order, count).select(
        "day", "side", "place", "symbol", "close", "change_percent"
    )


def cap_leaderboard(quotes: DataFrame, count: int = 20) -> DataFrame:
    """Return each hour's top `count` assets by market cap, with dominance and previous-hour rank.

    To avoid a full sort per hour, a leader's previous rank is computed by counting the assets
    ranked at or above it, which takes `count` comparisons per asset.
    """
    valid_quotes = filter_timestamped_quotes(quotes.filter(is_positive("marketCapUsd")))
    caps = materialize(
        compute_period_closes(valid_quotes, HOUR, ["marketCapUsd"]).drop("quote_time"),
        "caps",
    )
    leaders = top_per_group(
        caps, ["period_no"], [F.desc("marketCapUsd"), "symbol"], count
    )
    totals = caps.groupBy("period_no").agg(*alias_columns(total="sum(marketCapUsd)"))

    previous_hour_keys = leaders.selectExpr("symbol", "period_no - 1 AS period_no")
    previous_caps = (
        caps.join(previous_hour_keys, ["symbol", "period_no"])
        .groupBy("period_no")
        .agg(
            *alias_columns(
                rivals="collect_list(struct(symbol AS leader, marketCapUsd AS cap))"
            )
        )
    )
    previous_ranks = (
        caps.join(previous_caps, "period_no")
        .selectExpr("period_no", "symbol", "marketCapUsd", "inline(rivals)")
        .filter("marketCapUsd > cap OR (marketCapUsd = cap AND symbol <= leader)")
        .groupBy(*alias_columns(period_no="period_no + 1", symbol="leader"))
        .agg(*alias_columns(previous_place="int(count(*))"))
    )
    return (
        leaders.join(totals, "period_no")
        .join(previous_ranks, ["period_no", "symbol"], "left")
        .selectExpr(
            "period_start AS hour_start",
            "place",
            "symbol",
            "marketCapUsd",
            "marketCapUsd / total AS dominance",
            "previous_place",
        )
    )


def market_rollup(quotes: DataFrame) -> DataFrame:
    """Aggregate market cap, volume and breadth by day and rank tier, with totals as tier 'all'."""
    metric_cols = ["marketCapUsd", "volumeUsd24Hr", "changePercent24Hr"]
    for name in metric_cols:
        quotes = quotes.filter(is_finite(name))
    tier = """CASE WHEN rank > 20 THEN 'rest' WHEN rank > 10 THEN 'top_20'
                   WHEN rank > 0 THEN 'top_10' ELSE 'unranked' END"""
    return (
        compute_period_closes(
            filter_timestamped_quotes(quotes), DAY, [*metric_cols, "rank"]
        )
        .selectExpr("*", f"explode(array({tier}, 'all')) AS tier")
        .groupBy(*alias_columns(day="cast(period_start AS date)"), "tier")
        .agg(
            *alias_columns(
                assets="count(*)",
                market_cap="sum(marketCapUsd)",
                volume="sum(volumeUsd24Hr)",
                turnover="try_divide(sum(volumeUsd24Hr), sum(marketCapUsd))",
                advancers="count_if(changePercent24Hr > 0)",
                decliners="count_if(changePercent24Hr < 0)",
            )
        )
    )


def market_concentration(quotes: DataFrame) -> DataFrame:
    """Measure daily market concentration from closing market caps.

    `herfindahl` is the sum of the squared market shares. Its inverse, `effective_assets`, is the
    number of equally sized assets that would give the same concentration.
    """
    valid_quotes = filter_timestamped_quotes(quotes.filter(is_positive("marketCapUsd")))
    return (
        compute_period_closes(valid_quotes, DAY, ["marketCapUsd"])
        .groupBy(*alias_columns(day="cast(period_start AS date)"))
        .agg(
            *alias_columns(
                assets="count(*)",
                largest_symbol="min(struct(-marketCapUsd, symbol)).symbol",
                largest_share="max(marketCapUsd) / sum(marketCapUsd)",
                herfindahl="try_divide(sum(pow(marketCapUsd, 2)), pow(sum(marketCapUsd), 2))",
            )
        )
        .selectExpr("*", "try_divide(1, herfindahl) AS effective_assets")
    )


def cap_weighted_index(
    quotes: DataFrame,
    base_level: float = 100.0,
    ratio_bounds: tuple[float, float] = (0.7, 1.4),
) -> DataFrame:
    """Compute an hourly chain-linked, cap-weighted index from assets quoted in consecutive hours.

    Hourly price ratios outside `ratio_bounds` are excluded as bad prices. The unpartitioned window
    processes only one row per hour.
    """
    valid_quotes = filter_priced_quotes(quotes.filter(is_positive("marketCapUsd")))
    closes = compute_period_closes(valid_quotes, HOUR, ["priceUsd", "marketCapUsd"])
    return (
        with_previous_period(closes, previous_price="priceUsd", weight="marketCapUsd")
        .withColumn("ratio", F.expr("priceUsd / previous_price"))
        .filter(F.col("ratio").between(*ratio_bounds))
        .groupBy(*alias_columns(hour_start="period_start"))
        .agg(
            *alias_columns(
                members="count(*)", growth="sum(ratio * weight) / sum(weight)"
            )
        )
        .withColumn(
            "level", base_level * F.product("growth").over(Window.orderBy("hour_start"))
        )
    )
