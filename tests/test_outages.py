"""Test that jobs return exact results when shuffle files are lost during execution."""

import pytest

from tests.compare import assert_matches_sql
from tests.outages import losing_shuffle_files
from tickloom.plans import archive, archive_sql, layers, layers_sql, points, points_sql

REFERENCE_SQL = {
    layers.publish_quotes_job: layers_sql.PUBLISHED_MESSAGES,
    layers.speed_layer_job: layers_sql.STREAMED_POINTS,
    points.points_upsert: points_sql.UPSERTED_POINTS,
    archive.supply_history: archive_sql.SUPPLY_HISTORY,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_shuffle_file_loss_does_not_change_results(
    spark, sample_dir, slice_assets, query
):
    slice_assets("6h", busy_rows=500)
    with losing_shuffle_files(spark):
        assert_matches_sql(query(spark, sample_dir), REFERENCE_SQL[query], sample_dir)
