import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.rows import write_tables
from tickloom.operators.skew import BUSY_ROWS_SETTING, SLICE_WIDTH_SETTING


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with daylight saving to expose time zone bugs."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def slice_assets(spark):
    """Configure skew handling for one test: slice assets over `busy_rows` rows by `width`."""

    def configure(width: str, busy_rows: int = 0) -> None:
        spark.conf.set(SLICE_WIDTH_SETTING, width)
        spark.conf.set(BUSY_ROWS_SETTING, busy_rows)

    yield configure
    spark.conf.unset(SLICE_WIDTH_SETTING)
    spark.conf.unset(BUSY_ROWS_SETTING)
