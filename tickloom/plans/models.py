"""Models trained on the quote archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, clusters, factors, forecast
from tickloom.plans.defaults import FORECAST_CUTOFF
from tickloom.sources.tables import Tables, read_table


def volatility_forecast(
    spark: SparkSession, tables: Tables, *, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return the predicted and actual magnitude of each hourly return from `cutoff` onward.

    Volatility clustering makes the magnitude of returns predictable even when their direction is
    not. The model is trained on data before `cutoff`, and its error is logged against a baseline.
    """
    return forecast.forecast_volatility(
        read_table(spark, tables, "quote_archive"), cutoff
    ).rows


def return_band_forecast(
    spark: SparkSession, tables: Tables, *, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return the prediction interval and actual value of each hourly return from `cutoff` onward.

    The interval from `p10` to `p90` should cover 80% of returns. The model is trained on data
    before `cutoff`, and its loss is logged against a baseline.
    """
    return forecast.forecast_return_bands(
        read_table(spark, tables, "quote_archive"), cutoff
    ).rows


def asset_clusters(spark: SparkSession, tables: Tables, *, count: int = 5) -> DataFrame:
    """Cluster assets into `count` peer groups by size, liquidity and price movement.

    An asset's peers are a better benchmark than the overall market. Returns one row per asset, with
    its three features and `cluster_no`, a label with no meaningful order.
    """
    return clusters.cluster_assets(read_table(spark, tables, "quote_archive"), count)


def market_factors(spark: SparkSession, tables: Tables, *, count: int = 3) -> DataFrame:
    """Compute the top `count` common factors of hourly returns and each asset's exposure to them.

    Returns one row per asset and factor. `explained` is the factor's share of total variance, and
    `loading` is the asset's exposure to that factor.
    """
    return factors.compute_market_factors(
        read_table(spark, tables, "quote_archive"), count
    )


def quote_anomaly_scores(
    spark: SparkSession,
    tables: Tables,
    *,
    threshold: float = anomalies.ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute a multivariate anomaly score from each quote's price, volume, market cap and supply.

    This detects values that pass rule-based validation but are outliers for their asset. Returns
    one row per version of a timestamped quote, with its `score` in standard deviations and the top
    contributing feature in `main_figure`.
    """
    return anomalies.score_quotes(read_table(spark, tables, "quote_archive"), threshold)
