"""Shared fixtures for the Spark session and input data directories."""

import os
import uuid
from pathlib import Path

import pytest

from rosterlake.session import build_session
from rosterlake.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.builders import write_input_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample data for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(tmp_path):
    """Return an empty data lake with database names unique to the test."""
    return Lake.at(
        str(tmp_path / "lake"), catalog_prefix=f"test_{uuid.uuid4().hex[:8]}"
    )
