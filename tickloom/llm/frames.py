"""DataFrame transformations shared by several corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import sanitize_text


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `id` (cast to long) and `text` to avoid collisions with intermediate columns."""
    return docs.select(
        docs[id_col].cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )


def with_running_sums(
    df: DataFrame,
    key_col: str,
    slice_col: str,
    order_cols: Sequence[str],
    **values: Column
) -> DataFrame:
    """Add a running sum per key for each of `values`, without sending a whole key to one task.

    Rows are ordered by `slice_col`, then `order_cols`. Each slice is summed independently, and only
    the slice totals are combined per key. `df` is read twice. `key_col` and `slice_col` must not
    contain nulls.
    """
    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy(slice_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = Window.partitionBy(key_col, slice_col).orderBy(*order_cols)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_totals = df.groupBy(key_col, slice_col).agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    preceding_totals = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in values
        )
    )
    joined = df.join(
        slice_totals.select(key_col, slice_col, preceding_totals.alias("carried")),
        [key_col, slice_col],
    )
    running_sums = {
        name: F.col("carried")[name] + F.sum(v).over(running_window)
        for name, v in values.items()
    }
    return joined.withColumns(running_sums).drop("carried")
