"""Common factors of hourly returns, from a truncated SVD of the hours-by-assets matrix.

There are far more assets than hours, so the matrix stays partitioned by asset and subspace
iteration (Halko, Martinsson and Tropp 2011) runs over the hour dimension. The driver holds only a
basis of a few dozen vectors, each with one entry per hour.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.comovement import return_series
from tickloom.operators.correlation import unpack_series
from tickloom.operators.projection import alias_columns
from tickloom.storage import materialize

_SCHEMA = "symbol string, factor_no int, loading double, explained double"
_OVERSAMPLING = 61
_CELLS_PER_CHUNK = 4_000_000
# Components below this fraction of the total sum of squares are treated as rounding error.
_EPSILON = 1e-9


def compute_market_factors(
    quotes: DataFrame,
    num_factors: int = 3,
    tolerance: float = 1e-3,
    max_passes: int = 300,
) -> DataFrame:
    """Compute each asset's `loading` on the top factors, and each factor's `explained` ratio.

    Missing returns are zero-filled and the data is not centred. The result is empty if there are
    fewer assets than factors. Iteration stops once each residual, which bounds the eigenvalue error,
    is within `tolerance` relative to its eigenvalue. Raises if not converged after `max_passes`.
    """
    series = materialize(return_series(quotes), "return-series")
    hourly_stats = (
        series.selectExpr(
            "inline(arrays_zip(positions, values)) AS (hour_no, log_return)"
        )
        .groupBy("hour_no")
        .agg(*alias_columns(squares="sum(log_return * log_return)"))
        .collect()
    )
    hours = np.sort(np.array([row.hour_no for row in hourly_stats], dtype=np.int64))
    total_sum_squares = sum(row.squares for row in hourly_stats)
    first_assets = series.orderBy("name").limit(num_factors).toPandas()
    if len(first_assets) < num_factors:
        return series.sparkSession.createDataFrame([], _SCHEMA)

    eigenpairs = _compute_top_eigenpairs(
        series, hours, num_factors, tolerance, max_passes
    )
    eigenvalues, explained_squares, eigenvectors = eigenpairs
    rank = int(np.count_nonzero(eigenvalues > _EPSILON * total_sum_squares))
    weights = np.zeros((len(hours), num_factors))
    weights[:, :rank] = eigenvectors[:, :rank] / np.sqrt(eigenvalues[:rank])
    explained_ratio = np.zeros(num_factors)
    explained_ratio[:rank] = explained_squares[:rank] / total_sum_squares

    # If the rank is below the number of factors, the remaining factors explain nothing. Pad with
    # arbitrary unit vectors orthogonal to the real factors; these only need the first few assets.
    first_loadings = unpack_series(first_assets, hours) @ weights[:, :rank]
    padding = np.linalg.qr(np.hstack([first_loadings, np.eye(num_factors)]))[0]
    padding[:, :rank] = 0
    padding_by_asset = pd.DataFrame(padding, index=first_assets["name"])

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _iter_chunks(batches, hours):
            chunk_padding = padding_by_asset.reindex(
                chunk["name"], fill_value=0.0
            ).to_numpy()
            yield pd.DataFrame(
                {
                    "symbol": np.repeat(chunk["name"].to_numpy(), num_factors),
                    "factor_no": np.tile(
                        np.arange(1, num_factors + 1, dtype=np.int32), len(chunk)
                    ),
                    "loading": (
                        unpack_series(chunk, hours) @ weights + chunk_padding
                    ).ravel(),
                    "explained": np.tile(explained_ratio, len(chunk)),
                }
            )

    return series.mapInPandas(compute_loadings, _SCHEMA)


def _compute_top_eigenpairs(
    series: DataFrame, hours: np.ndarray, k: int, tolerance: float, max_passes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the top `k` eigenpairs of the hours-by-hours Gram matrix.

    Returns eigenvalues, explained sums of squares and eigenvectors, sorted by those sums descending.
    """
    product = np.random.default_rng(0).standard_normal((len(hours), k + _OVERSAMPLING))
    for _ in range(max_passes):
        basis = np.linalg.qr(product)[0]
        product = _multiply_gram_matrix(series, hours, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1][:k]
        eigenvectors = eigenvectors[:, ::-1][:, :k]
        residuals = np.linalg.norm(
            product @ eigenvectors - basis @ eigenvectors * eigenvalues, axis=0
        )
        scales = np.maximum(
            eigenvalues, _EPSILON * eigenvalues[0] + np.finfo(float).tiny
        )
        if (residuals <= tolerance * scales).all():
            explained_squares = eigenvalues + residuals**2 / scales
            order = np.argsort(-explained_squares, kind="stable")
            return (
                eigenvalues[order],
                explained_squares[order],
                basis @ eigenvectors[:, order],
            )
    raise RuntimeError(
        f"the factors are not within {tolerance} after {max_passes} passes"
    )


def _multiply_gram_matrix(
    series: DataFrame, hours: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix by `basis`, summing per-partition partial products by column."""

    def compute_partial_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        product = np.zeros_like(basis)
        for chunk in _iter_chunks(batches, hours):
            returns = unpack_series(chunk, hours)
            product += returns.T @ (returns @ basis)
        yield pd.DataFrame(
            {"column_no": range(basis.shape[1]), "entries": list(product.T)}
        )

    columns = (
        series.mapInPandas(
            compute_partial_product, "column_no bigint, entries array<double>"
        )
        .groupBy("column_no")
        .agg(Summarizer.sum(array_to_vector(F.col("entries"))))
        .collect()
    )
    return np.column_stack([entries.toArray() for _, entries in sorted(columns)])


def _iter_chunks(
    batches: Iterator[pd.DataFrame], hours: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Yield chunks of packed series that are small enough to unpack into a dense matrix."""
    chunk_size = max(1, _CELLS_PER_CHUNK // len(hours))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield batch.iloc[start : start + chunk_size]
