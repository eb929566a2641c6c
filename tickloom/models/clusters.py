"""Clustering of assets by market cap, liquidity and price movement."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite, is_positive
from tickloom.operators.projection import alias_columns
from tickloom.storage import materialize

PROFILE_FEATURES = {
    "log_cap": "avg(log10(marketCapUsd))",
    "log_turnover": "avg(log10(volumeUsd24Hr) - log10(marketCapUsd))",
    "abs_change": "avg(abs(changePercent24Hr))",
}


def build_asset_profiles(quotes: DataFrame) -> DataFrame:
    """Compute each asset's mean log market cap, log turnover and absolute daily change."""
    is_valid = is_positive("marketCapUsd") & is_positive("volumeUsd24Hr")
    valid_quotes = quotes.filter("symbol <> ''").filter(
        is_valid & is_finite("changePercent24Hr")
    )
    return valid_quotes.groupBy("symbol").agg(*alias_columns(**PROFILE_FEATURES))


def cluster_assets(
    quotes: DataFrame, num_clusters: int = 5, num_restarts: int = 8
) -> DataFrame:
    """Return asset profiles with a `cluster_no` from k-means on the standardised features.

    K-means only finds a local optimum, so the best of several seeded runs is kept.
    """
    profiles = materialize(build_asset_profiles(quotes), "asset-profiles")
    moments = profiles.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in PROFILE_FEATURES]
    ).first()
    if moments[0][0] is None:
        return profiles.withColumn("cluster_no", F.lit(0))
    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_FEATURES, moments)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_no"
        ).fit(features_df)

    with ThreadPoolExecutor(num_restarts) as pool:
        best_model = min(
            pool.map(fit, range(num_restarts)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(features_df).drop("features")
