"""Small helpers for writing projections and aggregations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_text import framed_object, parse_framed


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword name, for use in `select` and `agg`."""
    return [
        (
            F.expr(f"{column} AS `{name}`")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating them in downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate, so expensive work such as parsing would run several times per row. Wrapping the
    expressions in a generator blocks that pushdown, while filters on other columns still reach
    the scan.
    """
    computed = F.explode(F.array(F.struct(*alias_columns(**columns)))).alias("computed")
    output_columns = dict.fromkeys([*df.columns, *columns])
    return df.select("*", computed).selectExpr(
        *[f"computed.{name}" if name in columns else name for name in output_columns]
    )


def with_json_object(
    df: DataFrame, name: str, text: Column, object_type: str
) -> DataFrame:
    """Add `parse_json_object(text, object_type)`, parsed once per row and unpacked with codegen."""
    framed_df = df.withColumn(name, parse_framed(text, object_type))
    return with_columns_once(framed_df, {name: framed_object(F.col(name))})
