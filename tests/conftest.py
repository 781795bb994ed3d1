"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from chainhouse.session import build_session
from tests.awkward_chain import generate_edge_case_tables
from tests.rows import write_data_folder


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone other than UTC or CET, since results must not depend on it."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small dataset in which nearly every row is an edge case and return its directory."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def configure(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.getAll.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so that groups span multiple tasks, as they do at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
