"""Shared SparkSession and data directory fixtures."""

import os

import pytest

from fareground.session import local_session
from tests.awkward_data import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(4, settings)
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def nothing_is_left_on_the_executors(spark):
    """Assert that no test leaves active streams or persisted RDDs, whose blocks are lost if an executor fails."""
    yield
    assert not spark.streams.active
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables with realistic sizes and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables in which nearly every row is an edge case."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
