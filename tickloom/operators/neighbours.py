"""Window expressions that look a fixed number of rows back or ahead."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.ordering import SLICE_COLUMN, Ordering


def with_neighbours(
    df: DataFrame,
    ordering: Ordering,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    reach: int = 1,
) -> DataFrame:
    """Add `build_columns(window)` as if the window spanned each entire series.

    The expressions may lag or lead by at most `reach` rows. Interior rows are computed within their
    slice. Rows within `reach` of a slice boundary are computed per key, using the first and last
    `2 * reach` rows of every slice, which include all of their neighbours.
    """
    if ordering.is_whole:
        return df.withColumns(dict(build_columns(ordering.in_series())))
    slice_window = ordering.in_slice()
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(slice_window)
    with_depth = ordering.spread(ordering.sliced(df)).withColumn(
        "slice_depth",
        F.least(row_number, F.count("*").over(full_slice_window) - row_number + 1),
    )
    interior_rows = with_depth.withColumns(dict(build_columns(slice_window))).filter(
        f"slice_depth > {reach}"
    )
    boundary_rows = (
        with_depth.filter(f"slice_depth <= {2 * reach}")
        .withColumns(dict(build_columns(ordering.in_series())))
        .filter(f"slice_depth <= {reach}")
    )
    return interior_rows.unionByName(boundary_rows).drop(SLICE_COLUMN, "slice_depth")
