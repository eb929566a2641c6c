"""Queries that apply the corpus operators to a directory of Parquet tables.

| table           | columns used                      |
| --------------- | --------------------------------- |
| `documents`     | `doc_id`, `text`                  |
| `labels`        | `doc_id`, `toxic`                 |
| `benchmark`     | `item_id`, `text`                 |
| `pages`         | `page_id`, `url`                  |
| `conversations` | `conv_id`, `turn`, `role`, `text` |

Where an operator returns texts or token ids, the query returns their SHA-256, which is enough to
compare two runs. `queries_sql` has reference implementations of the queries expressible in SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.bpe import BytePairEncoding, read_ranks
from tickloom.llm.chats import format_chats
from tickloom.llm.decontamination import Decontaminator
from tickloom.llm.near_duplicates import NearDuplicateDetector
from tickloom.llm.personal_data import BASE_KINDS, PiiDetector
from tickloom.llm.personal_examples import generate_synthetic_examples
from tickloom.llm.shape_tagger import ShapeTagger
from tickloom.llm.sharding import assign_shards
from tickloom.llm.substrings import deduplicate_substrings
from tickloom.llm.toxicity import ToxicityModel
from tickloom.llm.urls import Rule, classify_urls

URL_RULES = (
    Rule("com", "/", allow=True),
    Rule("example.com", "/en/", allow=False),
    Rule("www.example.com", "/en/", allow=True),
    Rule("net", "/es/", allow=False),
    Rule("net", "/fr/", allow=False),
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5
RECORD_HEADER_BYTES = 16


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def build_default_pii_detector(spark: SparkSession) -> PiiDetector:
    """Build a PII detector from the regex patterns and a tagger trained on synthetic examples."""
    return PiiDetector(ShapeTagger.fit(generate_synthetic_examples(spark)))


def load_default_encoding(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairEncoding:
    """Load the multilingual vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairEncoding(read_ranks(spark, f"{directory}/{RANK_FILE}"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to language models trained from them."""
    pages = read_corpus_table(spark, tables, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "accept_probability"
    )


def document_shards(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus_table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
    )
    return assign_shards(records, F.col("size"), F.col("digest"), shards=shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's validated PII regex matches, and list them with the tagger's spans."""
    docs = read_corpus_table(spark, tables, "documents")
    with_spans = docs.select(
        "doc_id", build_default_pii_detector(spark).spans("text").alias("spans")
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return with_spans.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity, training on 80% of the labels and holding out the rest."""
    docs, labels = (
        read_corpus_table(spark, tables, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    score = ToxicityModel.fit(docs, labels.filter(~held_out)).score("text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove from each document any 20-word sequence that occurs earlier in the corpus."""
    deduplicated = deduplicate_substrings(
        read_corpus_table(spark, tables, "documents"), window=20
    )
    return deduplicated.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop(
        "kept_text"
    )


def rendered_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Render each conversation that is neither a prefix nor a later duplicate of another."""
    return format_chats(read_corpus_table(spark, tables, "conversations"))


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    docs = read_corpus_table(spark, tables, "documents")
    return NearDuplicateDetector(shingle=5, percent=75).components(docs)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find benchmark items that appear in a document with up to 20% of their words edited."""
    benchmark = read_corpus_table(spark, tables, "benchmark")
    return Decontaminator(benchmark).leaks(
        read_corpus_table(spark, tables, "documents")
    )


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document into byte-level BPE tokens, and decode them again."""
    docs = read_corpus_table(spark, tables, "documents")
    return docs.select(
        "doc_id", load_default_encoding(spark).round_trip("text").alias("trip")
    ).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("trip.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
