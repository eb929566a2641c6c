"""Test that operators that shuffle return the same rows when shuffle files are lost mid-run."""

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.outages import losing_shuffle_files
from tickloom.llm import queries

SHUFFLE_QUERIES = [
    queries.url_verdicts,
    queries.document_shards,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.rendered_chats,
    queries.near_duplicate_components,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_results_unchanged_after_shuffle_file_loss(spark, sample_dir, query):
    expected = collect_rows(query(spark, sample_dir))
    with losing_shuffle_files(spark):
        assert_rows_equal(query(spark, sample_dir), expected)
