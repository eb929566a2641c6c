"""Tests for the ML models, using holdout accuracy and exact solutions on small datasets."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.rows import START, time_at, create_df, make_quote, write_tables
from tickloom.models.anomalies import score_quotes
from tickloom.models.clusters import PROFILE_FEATURES, cluster_assets
from tickloom.models.factors import compute_market_factors
from tickloom.models.forecast import (
    BAND_QUANTILES,
    forecast_return_bands,
    forecast_volatility,
)
from tickloom.plans.defaults import FORECAST_CUTOFF
from tickloom.plans.shared_sql import RETURNS_CTE
from tickloom.schemas import QUOTE_SCHEMA
from tickloom.sources.tables import read_table


@pytest.fixture(scope="module")
def archive(spark, sample_dir):
    return read_table(spark, sample_dir, "quote_archive")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_returns(data_dir):
    return run_sql(f"WITH {RETURNS_CTE} FROM returns", data_dir).to_pandas()


def split_returns(data_dir):
    returns = reference_returns(data_dir)
    is_holdout = returns["hour_start"] >= FORECAST_CUTOFF
    return returns.loc[~is_holdout, "r"], returns[is_holdout].sort_values(
        ["symbol", "hour_start"]
    )


def test_volatility_forecast_beats_training_mean_baseline(archive, sample_dir):
    training, holdout = split_returns(sample_dir)
    forecast = forecast_volatility(archive, FORECAST_CUTOFF)
    rows = forecast.rows.toPandas().sort_values(["symbol", "hour_start"])
    assert rows["actual"].tolist() == pytest.approx(holdout["r"].abs().tolist())
    assert (rows["predicted"] >= 0).all()

    model_mse = ((rows["actual"] - rows["predicted"]) ** 2).mean()
    baseline_mse = ((rows["actual"] - training.abs().mean()) ** 2).mean()
    assert model_mse <= 0.95 * baseline_mse
    assert (forecast.model_loss, forecast.baseline_loss) == pytest.approx(
        (model_mse, baseline_mse)
    )


def test_return_bands_beat_pooled_quantile_baseline(archive, sample_dir):
    training, holdout = split_returns(sample_dir)
    forecast = forecast_return_bands(archive, FORECAST_CUTOFF)
    rows = forecast.rows.toPandas().sort_values(["symbol", "hour_start"])
    assert rows["actual"].tolist() == pytest.approx(holdout["r"].tolist())
    bands = rows[list(BAND_QUANTILES)].to_numpy()
    quantiles = np.array(list(BAND_QUANTILES.values()))
    assert (np.diff(bands) >= 0).all()

    def pinball_loss(predictions):
        errors = rows[["actual"]].to_numpy() - predictions
        return np.maximum(quantiles * errors, (quantiles - 1) * errors).mean()

    assert pinball_loss(bands) <= 0.99 * pinball_loss(np.quantile(training, quantiles))
    assert forecast.model_loss == pytest.approx(pinball_loss(bands))
    assert rows["actual"].between(rows["p10"], rows["p90"]).mean() == pytest.approx(
        0.8, abs=0.06
    )


@pytest.mark.parametrize("forecaster", [forecast_volatility, forecast_return_bands])
def test_forecast_has_no_lookahead_bias(archive, forecaster):
    hour = "2025-02-09T12"
    perturbed_price = F.when(F.col("timestamp") >= hour, F.col("priceUsd") * 1.09)
    original, perturbed = (
        forecaster(quotes, FORECAST_CUTOFF).rows.where(f"hour_start <= '{hour}:00:00'")
        for quotes in (
            archive,
            archive.withColumn("priceUsd", F.coalesce(perturbed_price, "priceUsd")),
        )
    )
    assert_rows_equal(perturbed.drop("actual"), collect_rows(original.drop("actual")))


def test_return_bands_are_independent_of_partitioning(spark):
    rng = np.random.default_rng(5)
    rows = [
        make_quote(f"s{i}", time_at(hours=hour), float(rng.lognormal(0, 0.01)))
        for i in range(300)
        for hour in range(-200, 1)
    ]

    def compute_bands(suffix: str):
        quotes = create_df(spark, rows, QUOTE_SCHEMA)
        renamed = quotes.withColumn("symbol", F.concat("symbol", F.lit(suffix)))
        return forecast_return_bands(renamed, START).rows.drop("symbol")

    assert_rows_equal(compute_bands(" elsewhere"), collect_rows(compute_bands("")))


@pytest.mark.parametrize("forecaster", [forecast_volatility, forecast_return_bands])
@pytest.mark.parametrize(
    "first_hour", [-1, -30], ids=["no training", "constant training"]
)
def test_forecasts_are_finite_with_empty_or_constant_training_data(
    spark, forecaster, first_hour
):
    rows = [make_quote("pegged", time_at(hours=hour)) for hour in range(first_hour, 3)]
    rows += [
        make_quote("new", time_at(0), 1e-300),
        make_quote("new", time_at(60), 1e300),
        make_quote("new", START, nan),
        {},
    ]
    forecast = forecaster(create_df(spark, rows, QUOTE_SCHEMA), START).rows.toPandas()
    assert (
        len(forecast) == 4 and np.isfinite(forecast.iloc[:, 2:].to_numpy(float)).all()
    )


def min_clustering_cost(points: np.ndarray, restarts: int = 300) -> float:
    rng, best_cost = np.random.default_rng(0), inf
    for _ in range(restarts):
        centroids = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(20):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        best_cost = min(best_cost, distances.min(axis=1).sum())
    return best_cost


def test_clustering_cost_is_close_to_best_kmeans_restart(spark, data_dir):
    result = cluster_assets(read_table(spark, data_dir, "quote_archive"))
    profiles_sql = """
        SELECT symbol, avg(log10(marketCapUsd)), avg(log10(volumeUsd24Hr / marketCapUsd)),
               avg(abs(changePercent24Hr))
        FROM quote_archive
        WHERE symbol <> '' AND isfinite(changePercent24Hr + marketCapUsd + volumeUsd24Hr)
          AND marketCapUsd > 0 AND volumeUsd24Hr > 0 GROUP BY symbol"""
    assert_rows_equal(
        result.drop("cluster_no"), collect_rows(run_sql(profiles_sql, data_dir))
    )

    assets = result.toPandas()
    features = assets[list(PROFILE_FEATURES)].to_numpy()
    labels = assets["cluster_no"].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == k].mean(axis=0) for k in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 1.3 * min_clustering_cost(
        points
    )


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_few_distinct_profiles_get_separate_clusters(spark, profiles):
    market_caps = [10.0] * 50 + [10.0 ** (i + 1) for i in range(profiles)]
    rows = [
        make_quote(
            f"s{i}", None, marketCapUsd=cap, volumeUsd24Hr=cap, changePercent24Hr=0.1
        )
        for i, cap in enumerate(market_caps)
    ]
    assets = cluster_assets(create_df(spark, rows, QUOTE_SCHEMA)).toPandas()
    assert len(assets) == len(market_caps)
    assert assets["cluster_no"].nunique() == profiles
    assert len(assets.groupby(["log_cap", "cluster_no"])) == profiles


def assert_optimal_factors(factors, returns):
    matrix = returns.pivot(index="hour_start", columns="symbol", values="r").fillna(0)
    loadings = factors.pivot(index="symbol", columns="factor_no", values="loading")
    assert list(loadings.index) == list(matrix.columns) and list(loadings.columns) == [
        1,
        2,
        3,
    ]
    assert (loadings.T @ loadings).to_numpy() == pytest.approx(np.eye(3), abs=1e-6)

    sum_squares = (matrix**2).to_numpy().sum() or 1
    explained = factors.groupby("factor_no")["explained"].first().to_numpy()
    assert explained == pytest.approx(
        ((matrix @ loadings) ** 2).sum().to_numpy() / sum_squares, abs=1e-9
    )
    assert (np.diff(explained) <= 0).all()
    max_explained = (
        np.linalg.svd(matrix, compute_uv=False)[:3] ** 2
    ).sum() / sum_squares
    assert explained.sum() >= 0.999 * max_explained


def test_factors_match_dense_svd(spark, data_dir):
    factors = compute_market_factors(read_table(spark, data_dir, "quote_archive"))
    assert_optimal_factors(factors.toPandas(), reference_returns(data_dir))


def test_factors_converge_or_raise_on_long_noisy_history(spark, tmp_path):
    random_walks = np.exp(
        np.random.default_rng(1).normal(0, 0.01, (90, 1100)).cumsum(axis=1)
    )
    rows = [
        make_quote(f"s{i}", time_at(hours=hour), price)
        for (i, hour), price in np.ndenumerate(random_walks)
    ]
    tables_dir = write_tables(tmp_path, quote_archive=rows)
    archive = read_table(spark, tables_dir, "quote_archive")
    assert_optimal_factors(
        compute_market_factors(archive).toPandas(), reference_returns(tables_dir)
    )
    with pytest.raises(RuntimeError, match="after 2 passes"):
        compute_market_factors(archive, max_passes=2)


@pytest.mark.parametrize(
    "moves",
    [[0, 0, 0], [0.01, 0.02, 0.03, 0.04], [0, 0, 0, 0.05]],
    ids=["no movement", "one hour", "only a later asset moves"],
)
def test_factor_basis_is_completed_for_rank_deficient_returns(spark, tmp_path, moves):
    rows = [
        make_quote(f"s{i}", time_at(hours=hour), 1 + hour * move)
        for i, move in enumerate(moves)
        for hour in (0, 1)
    ]
    factors = compute_market_factors(create_df(spark, rows, QUOTE_SCHEMA)).toPandas()
    assert_optimal_factors(
        factors, reference_returns(write_tables(tmp_path, quote_archive=rows))
    )


def test_factors_are_empty_with_fewer_than_three_assets(spark):
    rows = [
        make_quote(symbol, time_at(hours=hour), 1.0 + hour)
        for symbol in "ab"
        for hour in range(5)
    ]
    assert compute_market_factors(create_df(spark, rows, QUOTE_SCHEMA)).isEmpty()


def test_flags_exactly_the_injected_anomalies(spark):
    rng, rows = np.random.default_rng(1), []
    for symbol, base_price in (("large", 2e4), ("small", 1e-3)):
        for minute in range(300):
            price = base_price * rng.lognormal(0, 0.1)
            volume = 1e6 * rng.lognormal(0, 0.3)
            metrics = {
                "volumeUsd24Hr": volume,
                "supply": 1e7,
                "marketCapUsd": price * 1e7,
            }
            rows.append(make_quote(symbol, time_at(minute), price, **metrics))
    anomalies = {
        3: ("priceUsd", 1000),
        50: ("volumeUsd24Hr", 100),
        310: ("supply", 1.2),
        320: ("volumeUsd24Hr", -1),
        330: ("marketCapUsd", nan),
    }
    for i, (metric, multiplier) in anomalies.items():
        rows[i][metric] *= multiplier
    # This market cap is in the normal range but inconsistent with the quote's price and supply.
    rows[100]["marketCapUsd"] *= 1.08

    single_quote = make_quote(
        "lone", START, volumeUsd24Hr=1.0, supply=1.0, marketCapUsd=1.0
    )
    scores = score_quotes(
        create_df(spark, [*rows, rows[0], single_quote, {}], QUOTE_SCHEMA)
    ).toPandas()
    assert len(scores) == len(rows) + 1
    flagged = {
        (row.symbol, row.quote_time.isoformat()): row.main_figure
        for row in scores[scores["anomalous"]].itertuples()
    }
    assert flagged.pop((rows[100]["symbol"], rows[100]["timestamp"]))
    assert flagged == {
        (rows[i]["symbol"], rows[i]["timestamp"]): metric
        for i, (metric, _) in anomalies.items()
    }
