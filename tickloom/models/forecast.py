"""Volatility and quantile forecasts for each asset's next hourly return.

Features use only the asset's earlier hours, and models are fitted only on hours before a cutoff.
Hours at or after the cutoff are forecast and serve as the held-out test set.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import time_literal
from tickloom.operators.projection import alias_columns
from tickloom.operators.ranking import exact_percentiles
from tickloom.storage import materialize
from tickloom.transforms.prices import RETURN_LIMIT, compute_hourly_returns

log = logging.getLogger(__name__)

BAND_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Returns of at least this magnitude are jumps. Most are bad prices that revert the next hour.
_JUMP_THRESHOLD = 0.8 * RETURN_LIMIT
_VOLATILITY_FEATURES = (
    "calm_6",
    "calm_24",
    "calm_168",
    "jump_rate",
    "open_jump_size",
    "is_new",
)
_RIDGE_PENALTY = 1e-6
_MIN_SCALE = 1e-6
_QUANTILE_BINS_PER_UNIT = 1_000_000


@dataclass(frozen=True)
class Forecast:
    """Predictions with the mean loss of the model and of a constant baseline (None if empty)."""

    rows: DataFrame
    model_loss: float | None
    baseline_loss: float | None


def forecast_volatility(quotes: DataFrame, cutoff: datetime) -> Forecast:
    """Predict absolute returns from their rolling means over several horizons (Corsi's HAR model).

    The loss is the squared error, and the baseline is the mean absolute training return.
    """
    train_df, test_df = _build_train_test_features(quotes, cutoff)
    predicted = F.greatest(
        _fit_linear_regression(train_df, "abs(log_return)", _VOLATILITY_FEATURES),
        F.lit(0.0),
    )
    (baseline,) = train_df.selectExpr("coalesce(avg(abs(log_return)), 0)").first()
    predictions = test_df.select(
        "symbol",
        "hour_start",
        *alias_columns(actual="abs(log_return)", predicted=predicted),
    )
    actual = F.col("actual")
    return _evaluate(
        "mean squared error",
        predictions,
        (actual - F.col("predicted")) ** 2,
        (actual - baseline) ** 2,
    )


def forecast_return_bands(
    quotes: DataFrame, cutoff: datetime, quantiles: Mapping[str, float] = BAND_QUANTILES
) -> Forecast:
    """Predict return quantiles with a location-scale model and a shared residual distribution.

    The loss is the pinball loss, and the baseline is the pooled training quantiles.
    """
    train_df, test_df = _build_train_test_features(quotes, cutoff)
    location = _fit_linear_regression(train_df, "log_return", ["open_jump"])
    train_df = train_df.withColumn("surprise", F.col("log_return") - location)
    scale = F.greatest(
        _fit_linear_regression(train_df, "abs(surprise)", _VOLATILITY_FEATURES),
        F.lit(_MIN_SCALE),
    )

    levels = list(quantiles.values())
    measures = alias_columns(shape=F.col("surprise") / scale, pooled="log_return")
    residual_quantiles, pooled_quantiles = _compute_quantiles(
        train_df.select(*measures), levels
    )
    bands = {
        name: location + scale * offset
        for name, offset in zip(quantiles, residual_quantiles)
    }
    predictions = test_df.select(
        "symbol", "hour_start", *alias_columns(actual="log_return", **bands)
    )
    return _evaluate(
        "mean pinball loss",
        predictions,
        _pinball_loss(levels, [F.col(name) for name in quantiles]),
        _pinball_loss(levels, pooled_quantiles),
    )


def _build_train_test_features(
    quotes: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build hourly return features, split into train (before `cutoff`) and test sets.

    `calm_N` is the mean absolute value of the last N returns, excluding jumps. `open_jump` is the
    previous hour's jump, unless it reversed the jump before it.
    """
    asset_window = "PARTITION BY symbol ORDER BY period_no"
    over_preceding = (
        f"OVER ({asset_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    is_non_jump = f"abs(log_return) < {_JUMP_THRESHOLD}D"
    running_totals = alias_columns(
        returns=f"count(*) {over_preceding}",
        calm_returns=f"count_if({is_non_jump}) {over_preceding}",
        calm_size=f"coalesce(sum(if({is_non_jump}, abs(log_return), 0)) {over_preceding}, 0)",
    )

    def rolling_sum(total_col: str, periods: int) -> str:
        """Build SQL that differences a running total, since a sliding frame would re-sum per row."""
        return f"({total_col} - lag({total_col}, {periods}, 0) OVER ({asset_window}))"

    def non_jump_mean(periods: int) -> str:
        return f"try_divide({rolling_sum('calm_size', periods)}, {rolling_sum('calm_returns', periods)})"

    def lagged_jump(hours_ago: int) -> str:
        lag_period = f"lag(period_no, {hours_ago}) OVER ({asset_window})"
        lag_return = f"lag(log_return, {hours_ago}) OVER ({asset_window})"
        return f"if({lag_period} = period_no - {hours_ago} AND abs({lag_return}) >= {_JUMP_THRESHOLD}D, {lag_return}, 0)"

    non_jump_rate = (
        f"try_divide({rolling_sum('calm_returns', 168)}, {rolling_sum('returns', 168)})"
    )
    features = alias_columns(
        **{
            f"calm_{periods}": f"coalesce({non_jump_mean(periods)}, 0)"
            for periods in (6, 24, 168)
        },
        jump_rate=f"coalesce(1 - {non_jump_rate}, 0)",
        is_new=f"double({non_jump_mean(168)} IS NULL)",
        open_jump=f"if({lagged_jump(1)} * {lagged_jump(2)} < 0, 0, {lagged_jump(1)})",
    )
    df = compute_hourly_returns(quotes).select("*", *running_totals)
    df = df.select("symbol", "hour_start", "log_return", *features)
    df = materialize(
        df.withColumn("open_jump_size", F.abs("open_jump")), "return-features"
    )
    is_training = F.col("hour_start") < time_literal(cutoff)
    return df.filter(is_training), df.filter(~is_training)


def _fit_linear_regression(
    train_df: DataFrame, target: str, features: Sequence[str]
) -> Column:
    """Fit `target` by least squares and return the prediction expression; zero if there is no data."""
    if train_df.isEmpty():
        return F.lit(0.0)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    examples = assembler.transform(train_df.withColumn("label", F.expr(target)))
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = [f"({weight!r}D * {name})" for weight, name in zip(weights, features)]
    return F.expr(" + ".join([f"({model.intercept!r}D)", *terms]))


def _compute_quantiles(
    measures: DataFrame, levels: Sequence[float]
) -> list[list[float]]:
    """Compute each column's quantiles to six decimal places; zeros if there are no rows.

    Uses exact counts rather than an approximate sketch. A sketch depends on partitioning, which
    would let future quotes leak into a forecast.
    """
    binned = measures.unpivot([], measures.columns, "measure", "value").selectExpr(
        "measure", f"bigint(rint(value * {_QUANTILE_BINS_PER_UNIT})) AS step"
    )
    percentiles = {f"level_{i}": 100 * level for i, level in enumerate(levels)}
    quantiles_by_measure = {
        measure: [bin_index / _QUANTILE_BINS_PER_UNIT for bin_index in bins]
        for measure, *bins in exact_percentiles(
            binned, ["measure"], "step", percentiles
        ).collect()
    }
    return [
        quantiles_by_measure.get(measure, [0.0] * len(levels))
        for measure in measures.columns
    ]


def _pinball_loss(
    levels: Sequence[float], predictions: Sequence[Column | float]
) -> Column:
    errors = [F.col("actual") - prediction for prediction in predictions]
    return sum(F.greatest(q * e, (q - 1) * e) for q, e in zip(levels, errors)) / len(
        levels
    )


def _evaluate(
    loss_name: str, predictions: DataFrame, model_loss: Column, baseline_loss: Column
) -> Forecast:
    forecast = Forecast(
        predictions, *predictions.agg(F.avg(model_loss), F.avg(baseline_loss)).first()
    )
    log.info(
        "%s: model %s, baseline %s",
        loss_name,
        forecast.model_loss,
        forecast.baseline_loss,
    )
    return forecast
