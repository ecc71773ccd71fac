"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from careloom.session import get_session
from careloom.sources.sinks import Workspace
from tests.fake_models import CallLog
from tests.helpers import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root():
    """Return the folder containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture
def data(spark, tmp_path):
    """Create a data folder of empty tables for a test to populate."""
    return DataFolder(spark, tmp_path / "data")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "output 100%"))


@pytest.fixture
def calls(tmp_path):
    return CallLog(tmp_path / "calls")
