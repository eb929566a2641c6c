"""Count, mean, minimum and maximum over sliding time windows, in linear time.

Spark recomputes a sliding range frame for every row, which is quadratic for a dense series. This
module splits time into blocks as wide as the window, so each window is the tail of one block plus
the head of the next. Each value emits two events: one at its own timestamp and an expiry one window
later. The head is then a running aggregate over preceding values, and the tail a running aggregate
over following expiries. Nothing is subtracted, so expired outliers leave no floating-point error.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import epoch_micros, floor_div, from_epoch_micros
from tickloom.operators.ordering import Ordering, TimeSlices
from tickloom.operators.projection import alias_columns
from tickloom.operators.running import Running, WindowFrame, with_running_aggregates

# Sort order for events with the same timestamp.
_EXPIRY, _VALUE, _PROBE = 0, 1, 2


def compute_trailing_stats(
    series_df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    width: int | str,
    slices: TimeSlices | None,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Aggregate `value` over trailing windows of `width` microseconds, including the end time.

    Windows end at the rows of `probes`, which must be distinct and contain the keys and `time`.
    Without `probes`, they end at the rows of `series_df`, which must then be unique per key and
    time. `width` is a number or the name of a key column. Returns the keys, `time`, `value` (null
    for probes), `values`, `mean`, `low` and `high`.
    """
    events_df = series_df.withColumn("moment", epoch_micros(time)).selectExpr(
        *keys,
        f"{value} AS amount",
        f"stack(2, {_VALUE}, moment, {_EXPIRY}, moment + {width}) AS (kind, moment)",
    )
    if probes is not None:
        probe_events_df = probes.select(
            *keys, *alias_columns(kind=F.lit(_PROBE), moment=epoch_micros(time))
        )
        events_df = events_df.unionByName(probe_events_df, allowMissingColumns=True)
    events_df = events_df.withColumn(
        "block_no", F.coalesce(floor_div("moment", width), F.lit(0))
    )

    aggregates = {}
    for part, kind, frame in (
        ("head", _VALUE, WindowFrame.UP_TO),
        ("tail", _EXPIRY, WindowFrame.AFTER),
    ):
        amount = F.expr(f"CASE WHEN kind = {kind} THEN amount END")
        aggregates[f"{part}_count"] = Running.sum(
            F.isnotnull(amount).cast("bigint"), frame
        )
        aggregates[f"{part}_sum"] = Running.sum(amount, frame)
        aggregates[f"{part}_low"] = Running.min(amount, frame)
        aggregates[f"{part}_high"] = Running.max(amount, frame)

    time_cols = [F.col("moment")]
    if slices and slices.cuts is not None:
        # A hot period of values produces a hot period of expiries one window later.
        time_cols.append(F.expr(f"moment - {width}"))
    ordering = Ordering.by_moments(
        [*keys, "block_no"], ["moment", "kind"], slices, *time_cols
    )
    count_expr = "head_count + coalesce(tail_count, 0)"
    output_filter = f"kind = {_VALUE if probes is None else _PROBE}"
    return with_running_aggregates(
        events_df, ordering, output_filter, **aggregates
    ).select(
        *keys,
        *alias_columns(
            **{time: from_epoch_micros("moment"), value: "amount"},
            values=count_expr,
            mean=f"try_divide(coalesce(head_sum, 0) + coalesce(tail_sum, 0), {count_expr})",
            low="least(head_low, tail_low)",
            high="greatest(head_high, tail_high)",
        ),
    )
