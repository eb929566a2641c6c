"""Cross-asset and market-wide analytics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import comovement, market, sketches
from tickloom.analytics.comovement import STRONG_CORRELATION
from tickloom.plans.defaults import LEAD_SYMBOL
from tickloom.sources.tables import Tables, read_table


def daily_top_movers(
    spark: SparkSession, tables: Tables, *, count: int = 5
) -> DataFrame:
    """Return the top `count` gainers and losers for each day.

    Each daily close is compared with the previous day's, so assets missing either are excluded.
    """
    return market.daily_top_movers(read_table(spark, tables, "quote_archive"), count)


def market_cap_leaderboard(
    spark: SparkSession, tables: Tables, *, count: int = 20
) -> DataFrame:
    """Return the top `count` assets by market cap per hour, with dominance and previous rank.

    `dominance` is the asset's share of the total market cap quoted in that hour. `previous_place`
    may exceed `count`, which shows how far a new entrant has moved up.
    """
    return market.cap_leaderboard(read_table(spark, tables, "quote_archive"), count)


def market_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate market cap, volume and breadth per day and rank tier.

    This shows whether a move is broad or confined to the largest assets. Each asset's last quote of
    the day counts toward its tier ('top_10', 'top_20', 'rest' or 'unranked') and the 'all' total.
    """
    return market.market_rollup(read_table(spark, tables, "quote_archive"))


def market_concentration(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure daily market cap concentration across assets.

    `effective_assets` is the inverse Herfindahl index: the number of equally sized assets that
    would give the same concentration.
    """
    return market.market_concentration(read_table(spark, tables, "quote_archive"))


def cap_weighted_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute an hourly cap-weighted market index with a base value of 100.

    Each hour's `growth` uses only assets also quoted in the previous hour, so new listings do not
    move the index. Hourly price ratios outside 0.7 to 1.4 are excluded as bad data.
    """
    return market.cap_weighted_index(read_table(spark, tables, "quote_archive"))


def approx_change_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute approximate daily quantiles of 24-hour price changes over all timestamped quotes.

    The five quantiles, from `p01` to `p99`, describe the range of typical moves for that day.
    """
    return sketches.change_quantiles(read_table(spark, tables, "quote_archive"))


def cross_rates(
    spark: SparkSession, tables: Tables, *, base: str = LEAD_SYMBOL
) -> DataFrame:
    """Convert each price to units of the base asset to remove the common market trend.

    Each quote is matched to the latest base price as of its timestamp. `rate` is null if that price
    is more than five minutes old.
    """
    return comovement.cross_rates(read_table(spark, tables, "quote_archive"), base)


def beta_to_lead(
    spark: SparkSession, tables: Tables, *, lead: str = LEAD_SYMBOL
) -> DataFrame:
    """Regress each asset's hourly returns on those of the benchmark asset `lead`.

    `beta` is the asset's sensitivity to the benchmark, and `r_squared` is the share of variance
    explained. Assets need at least 24 hourly returns that overlap with the benchmark's.
    """
    return comovement.beta_to_lead(read_table(spark, tables, "quote_archive"), lead)


def correlated_pairs(
    spark: SparkSession, tables: Tables, *, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Find all highly correlated asset pairs, which offer little diversification.

    Correlation is computed on each pair's hourly returns and requires at least 24 overlapping hours.
    """
    return comovement.correlated_pairs(
        read_table(spark, tables, "quote_archive"), threshold
    )


def correlation_groups(
    spark: SparkSession, tables: Tables, *, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Group assets into connected components, using highly correlated pairs as edges.

    Returns one row per asset, with its group's alphabetically first symbol and size. An asset that
    is not in any correlated pair forms a singleton group.
    """
    return comovement.correlation_groups(
        read_table(spark, tables, "quote_archive"), threshold
    )
