"""Point downsampling for charts and for storage beyond the retention period."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite, is_positive
from tickloom.functions.times import (
    EPOCH,
    HOUR,
    epoch_micros,
    in_range,
    micros,
    period_start,
)
from tickloom.operators.projection import alias_columns
from tickloom.schemas import MEASUREMENT, NUMERIC_FIELDS, POINT_KEY


def downsample_prices(
    points: DataFrame,
    start: datetime,
    stop: datetime,
    num_buckets: int = 100,
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Select each asset's first, last, lowest and highest price point per equal-width time bucket.

    A line chart that is `num_buckets` pixels wide looks the same with these as with all points (M4,
    Jugel et al. 2014). Price ties go to the earliest point.
    """
    elapsed = (epoch_micros("point_time") - micros(start - EPOCH)).cast("decimal(20)")
    bucket_no = F.call_function(
        "div", elapsed * num_buckets, F.lit(micros(stop - start))
    ).cast("int")
    point = "struct(point_time, priceUsd)"
    m4_points = f"""array(
        min({point}),
        max({point}),
        min(struct(priceUsd, {point} AS point)).point,
        min(struct(-priceUsd, {point} AS point)).point)"""
    return (
        points.filter(F.col("measurement") == measurement)
        .filter(is_positive("priceUsd") & in_range("point_time", start, stop))
        .groupBy("symbol", bucket_no.alias("slice_no"))
        .agg(*alias_columns(corners=m4_points))
        .selectExpr("symbol", "slice_no", "inline(array_distinct(corners))")
        .select("symbol", "point_time", "slice_no", "priceUsd")
    )


def hourly_field_summaries(points: DataFrame) -> DataFrame:
    """Compute count, min, max, mean, first and last of finite values per series, field and hour."""
    return (
        points.withColumn("hour_start", period_start("point_time", HOUR))
        .unpivot(
            [*POINT_KEY, "hour_start"], list(NUMERIC_FIELDS), "field_name", "value"
        )
        .filter(is_finite("value"))
        .groupBy("measurement", "symbol", "field_name", "hour_start")
        .agg(
            *alias_columns(
                points="count(*)",
                min_value="min(value)",
                max_value="max(value)",
                mean_value="avg(value)",
                first_value="min_by(value, point_time)",
                last_value="max_by(value, point_time)",
            )
        )
    )
