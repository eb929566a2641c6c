"""Tests for corpus queries against reference SQL and empty tables, and for the end-to-end pipeline.

The insults and PII in the pipeline's documents are synthetic.
"""

from random import Random

import pytest

import corpus_pipeline
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import random_text, with_clashing_columns, write_corpus
from tickloom.llm import queries, queries_sql
from tickloom.storage import materialize

REFERENCE_SQL = {
    queries.repeated_passages: queries_sql.DEDUPLICATED_TEXTS,
    queries.rendered_chats: queries_sql.MAXIMAL_CHATS,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
}
QUERIES_WITHOUT_SQL = [
    queries.url_verdicts,
    queries.document_shards,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.token_round_trip,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), REFERENCE_SQL[query], sample_dir)


@pytest.mark.parametrize("query", [*REFERENCE_SQL, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = Random(1)
    benchmark_text = random_text(rng, 30)
    original = random_text(rng, 90)
    clean = {doc_id: random_text(rng, 50) for doc_id in range(60)}
    clean |= {
        100: original,
        101: None,
        102: "",
        103: random_text(rng, 50_000),
        None: "no id",
    }
    toxic = {
        doc_id: f"{random_text(rng, 50)} blorfing snargwit" for doc_id in range(60, 81)
    }
    duplicates = {200: original, 201: f"{original} again"}
    leaked = {300: f"{random_text(rng, 70)} {benchmark_text}"}
    pii = {400: "write to jo@mail.example.org now"}
    redacted = {400: "write to [EMAIL] now"}
    data_dir = write_corpus(
        tmp_path,
        documents=[
            *(clean | toxic | duplicates | leaked | pii).items(),
            (100, original),
        ],
        labels=[(doc_id, int(doc_id in toxic)) for doc_id in range(80)],
        benchmark=[(0, benchmark_text)],
    )
    expected_by_stage = [
        [*(clean | duplicates | leaked | pii).items(), (100, original)],
        (clean | leaked | pii).items(),
        (clean | pii).items(),
        (clean | redacted).items(),
    ]

    docs_df = with_clashing_columns(
        queries.read_corpus_table(spark, data_dir, "documents")
    )
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(docs_df.select("doc_id", "text"), expected)
    assert docs_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    decoded = queries.load_default_encoding(spark).decode("token_ids").cast("string")
    expected = [(doc_id, text or "", True) for doc_id, text in expected_by_stage[-1]]
    assert_rows_equal(tokens_df.select("doc_id", decoded, "round_trips"), expected)
