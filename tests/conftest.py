"""Session-scoped fixtures for the shared SparkSession and test data directories."""

import os

import pytest

from tests import awkward_tables
from wardcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(data_dir)
    return str(data_dir)
