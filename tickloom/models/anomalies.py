"""Multivariate anomaly detection for quotes, relative to each asset's own history.

A Gaussian model is fitted to each asset's log metrics, and a quote's score is its Mahalanobis
distance. Market cap is modelled relative to price times supply, which exposes metrics that look
normal in isolation but are inconsistent with the others. Outliers would inflate the covariance and
mask themselves, so only quotes near the asset's medians are used for fitting. All quotes are scored.

Each model is one row of aggregates and its 4 x 4 linear algebra uses column expressions, so an
asset's quotes never need to be shuffled to a single task. Column suffixes are feature indices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_positive
from tickloom.operators.lookup import lookup_join
from tickloom.operators.projection import alias_columns
from tickloom.storage import materialize
from tickloom.transforms.quotes import QUOTE_KEY, filter_timestamped_quotes

ANOMALY_THRESHOLD = 6.0

# Maps each metric to the SQL expression for its model feature.
METRIC_FEATURES = {
    "priceUsd": "ln(priceUsd)",
    "volumeUsd24Hr": "ln(volumeUsd24Hr)",
    "supply": "ln(supply)",
    "marketCapUsd": "ln(marketCapUsd) - ln(priceUsd) - ln(supply)",
}
# Change in the four features per unit increase in the log of a single metric.
_ERROR_EFFECTS = {
    "priceUsd": (1, 0, 0, -1),
    "volumeUsd24Hr": (0, 1, 0, 0),
    "supply": (0, 0, 1, -1),
    "marketCapUsd": (0, 0, 0, 1),
}

_FEATURE_INDICES = range(len(METRIC_FEATURES))
# Relative deviations below roughly this value are treated as noise.
_NOISE_FLOOR = 0.005
# Fit only on quotes within this many interdecile ranges of the median in every feature.
_INLIER_WIDTH = 2


def score_quotes(quotes: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return one row per distinct quote version, with `score`, `main_figure` and `anomalous`.

    `main_figure` is the single metric whose error best explains the score. A quote with a missing,
    non-finite or non-positive metric gets a null score, is flagged anomalous and reports that metric.
    """
    deduplicated = (
        filter_timestamped_quotes(quotes)
        .select(*QUOTE_KEY, *METRIC_FEATURES)
        .distinct()
    )
    versions = _with_features(materialize(deduplicated, "quote-versions"))
    models = _with_error_directions(
        _fit_gaussians(_filter_outliers(versions.filter("unusable IS NULL")))
    )
    scored = _with_score(_join_per_asset(versions, models, "left"))
    return scored.select(
        *QUOTE_KEY,
        *METRIC_FEATURES,
        "score",
        F.coalesce("unusable", "suspect").alias("main_figure"),
        F.coalesce(F.col("score") > threshold, F.lit(True)).alias("anomalous"),
    )


def _with_features(versions: DataFrame) -> DataFrame:
    """Add the `feature` columns and `unusable`, the first metric whose feature is null."""
    features = {
        f"feature{i}": F.when(is_positive(metric), F.expr(feature))
        for i, (metric, feature) in enumerate(METRIC_FEATURES.items())
    }
    invalid_metrics = [
        F.when(F.isnull(feature), metric)
        for feature, metric in zip(features, METRIC_FEATURES)
    ]
    return versions.withColumns(features).withColumn(
        "unusable", F.coalesce(*invalid_metrics)
    )


def _filter_outliers(df: DataFrame) -> DataFrame:
    """Drop rows that are extreme outliers for their asset in any feature."""
    bounds = {}
    for i in _FEATURE_INDICES:
        deciles = F.percentile_approx(f"feature{i}", [0.1, 0.5, 0.9], 1000)
        bounds[f"median{i}"] = deciles[1]
        bounds[f"reach{i}"] = _INLIER_WIDTH * (deciles[2] - deciles[0]) + _NOISE_FLOOR
    is_inlier = " AND ".join(
        f"abs(feature{i} - median{i}) <= reach{i}" for i in _FEATURE_INDICES
    )
    return _join_per_asset(
        df, df.groupBy("symbol").agg(*alias_columns(**bounds))
    ).filter(is_inlier)


def _fit_gaussians(df: DataFrame) -> DataFrame:
    """Compute each feature's `mean` and the Cholesky `factor` of the covariance matrix, per asset."""
    pairs = [(i, j) for i in _FEATURE_INDICES for j in range(i + 1)]
    means = {f"mean{i}": F.avg(f"feature{i}") for i in _FEATURE_INDICES}
    covariances = {
        f"covariance{i}{j}": F.covar_pop(f"feature{i}", f"feature{j}") for i, j in pairs
    }
    models = df.groupBy("symbol").agg(*alias_columns(**means, **covariances))
    for i, j in pairs:
        explained = sum(
            F.col(f"factor{i}{k}") * F.col(f"factor{j}{k}") for k in range(j)
        )
        residual = F.col(f"covariance{i}{j}") - explained
        entry = (
            F.sqrt(residual + _NOISE_FLOOR**2)
            if i == j
            else residual / F.col(f"factor{j}{j}")
        )
        models = models.withColumn(f"factor{i}{j}", entry)
    return models.drop(*covariances)


def _with_error_directions(models: DataFrame) -> DataFrame:
    """Add, for each metric, the whitened unit vector of an error in that metric alone."""
    signatures = {}
    for metric, effect in _ERROR_EFFECTS.items():
        direction = _whiten_sql([f"{change}D" for change in effect])
        for i in _FEATURE_INDICES:
            signatures[f"{metric}_signature{i}"] = (
                f"{direction[i]} / {_l2_norm_sql(direction)}"
            )
    return models.select("*", *alias_columns(**signatures))


def _with_score(df: DataFrame) -> DataFrame:
    """Add `score` and `suspect`, the metric whose correction would lower the score most."""
    whitened = _whiten_sql([f"feature{i} - mean{i}" for i in _FEATURE_INDICES])
    names = [f"surprise{i}" for i in _FEATURE_INDICES]

    def contribution(metric: str) -> Column:
        projection = " + ".join(
            f"surprise{i} * {metric}_signature{i}" for i in _FEATURE_INDICES
        )
        return F.struct(
            *alias_columns(share=f"abs({projection})", figure=F.lit(metric))
        )

    return df.select("*", *alias_columns(**dict(zip(names, whitened)))).select(
        "*",
        *alias_columns(
            score=_l2_norm_sql(names),
            suspect=F.greatest(*map(contribution, METRIC_FEATURES))["figure"],
        ),
    )


def _whiten_sql(vector: list[str]) -> list[str]:
    """Build SQL that whitens `vector` by forward substitution with the Cholesky factor."""
    components = []
    for i, entry in enumerate(vector):
        explained = "".join(
            f" - factor{i}{k} * {component}" for k, component in enumerate(components)
        )
        components.append(f"(({entry}{explained}) / factor{i}{i})")
    return components


def _l2_norm_sql(vector: list[str]) -> str:
    return f"sqrt({' + '.join(f'pow({entry}, 2)' for entry in vector)})"


def _join_per_asset(
    df: DataFrame, asset_stats: DataFrame, how: str = "inner"
) -> DataFrame:
    lookup_df = materialize(asset_stats, "asset-models")
    return lookup_join(df, lookup_df, ["symbol"], ["quote_time", *METRIC_FEATURES], how)
