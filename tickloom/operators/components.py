"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in few iterations even for long chains, and never exceeds the initial edge count.
"""

from pyspark.sql import DataFrame

from tickloom.operators.projection import alias_columns
from tickloom.storage import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` in an edge list to `root`, its component's smallest node. Omits the roots."""
    edges = df.filter(f"{src_col} <> {dst_col}").select(
        *alias_columns(
            high=f"greatest({src_col}, {dst_col})", low=f"least({src_col}, {dst_col})"
        )
    )
    edges = materialize(edges.distinct(), "component-edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "component-edges")
    return edges.select(*alias_columns(node="high", root="low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour.

    Both join inputs must be materialized for Spark to split partitions skewed by high-degree nodes.
    """
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = edges.join(
        materialize(min_neighbours, "smallest-neighbours"), "low", "left"
    )
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*alias_columns(smallest="min(low)"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        *alias_columns(unsettled="bool_or(is_high) AND count(*) > 1")
    )
    return nodes.filter("unsettled").isEmpty()
