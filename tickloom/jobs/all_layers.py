"""End-to-end pipeline run, from landed polls to the dashboard and the document collection."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, in_range
from tickloom.jobs.serving import refresh_collection
from tickloom.operators.projection import alias_columns
from tickloom.sinks.collection import Collection
from tickloom.streaming.archiver import Archiver
from tickloom.streaming.job import AVAILABLE_NOW_TRIGGER, supervise_queries
from tickloom.streaming.publisher import Publisher
from tickloom.streaming.speed_layer import SpeedLayer
from tickloom.transforms.quotes import with_json_fields


def run_all_layers(
    polls: DataFrame,
    publisher: Publisher,
    archiver: Archiver,
    speed_layer: SpeedLayer,
    collection: Collection,
    now: datetime,
) -> DataFrame:
    """Process all available polls through every layer and return per-asset counts for each.

    The archive and the point store consume the topic concurrently, with separate checkpoints.
    """
    spark = publisher.spark
    messages = publisher.catch_up(polls)
    supervise_queries(
        [
            query
            for consumer in (archiver, speed_layer)
            for query in consumer.start(
                publisher.topic.stream(spark), trigger=AVAILABLE_NOW_TRIGGER
            )
        ]
    )
    documents = refresh_collection(spark, archiver.path, collection)
    return layer_counts(messages, archiver.read(), documents, speed_layer.read(), now)


def layer_counts(
    messages: DataFrame,
    archive: DataFrame,
    documents: DataFrame,
    points: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return each asset's row count per store and its dashboard metrics for the last hour.

    Rows with a null symbol are grouped under the empty string.
    """
    last_hour_time = F.when(
        in_range("point_time", now - HOUR, now), F.col("point_time")
    )
    stores = {
        "messages": with_json_fields(messages, ["symbol"]).select("symbol"),
        "archived": archive.select("symbol"),
        "documents": documents.select("symbol"),
        "points": points.select("symbol", last_hour_time.alias("shown_at"), "priceUsd"),
    }
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [df.withColumn("store", F.lit(name)) for name, df in stores.items()],
    )
    return combined.groupBy(*alias_columns(symbol="coalesce(symbol, '')")).agg(
        *alias_columns(
            **{name: f"count_if(store = '{name}')" for name in stores},
            last_hour_points="count(shown_at)",
            last_price="max_by(priceUsd, shown_at)",
        )
    )
