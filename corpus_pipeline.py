"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the session, the previous stage's output, and the table directory described in
`tickloom.llm.queries`. All stages except the last preserve their input columns.
Empty input produces empty output at every stage.

    python corpus_pipeline.py /data/tables /data/tokens
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import Decontaminator
from tickloom.llm.near_duplicates import NearDuplicateDetector
from tickloom.llm.queries import (
    TOXICITY_THRESHOLD,
    load_default_encoding,
    build_default_pii_detector,
    read_corpus_table,
)
from tickloom.llm.toxicity import ToxicityModel
from tickloom.storage import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already set.

    With Spark's default of 64 MB, each task uses several times that outside the executor heap.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, "4m"))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Each row is scored on its text alone. Null text is treated as an empty string.
    """
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(
        ToxicityModel.fit(corpus, labels).score("text") < TOXICITY_THRESHOLD
    )


@_with_arrow_batch_limit
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one row per repeated id.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return NearDuplicateDetector(shingle=5, percent=75).drop(docs)


@_with_arrow_batch_limit
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item from `sf_dir`. Null and empty texts are kept."""
    return Decontaminator(read_corpus_table(spark, sf_dir, "benchmark")).drop(docs)


@_with_arrow_batch_limit
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`, preserving all rows and nulls."""
    redacted = build_default_pii_detector(spark).redacted("text")
    docs = docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@_with_arrow_batch_limit
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, `n_tokens`, and whether decoding restores the text.

    Null text is treated as an empty string.
    """
    round_trip = load_default_encoding(spark).round_trip("text").alias("trip")
    return docs.select("doc_id", "text", round_trip).selectExpr(
        "doc_id",
        "trip.ids AS token_ids",
        "bigint(size(trip.ids)) AS n_tokens",
        "trip.decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", "false"
    )
    with builder.getOrCreate() as spark:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
