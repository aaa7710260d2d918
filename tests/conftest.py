"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from playledger.session import build_session
from playledger.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


def data_folder(scale_factor):
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def wide_spark(spark):
    """Create a session with no partition coalescing or auto-broadcast to mimic large-data plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def small_data():
    """Return the directory of the smallest sample dataset."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory of a sample dataset large enough for model evaluation."""
    return data_folder("sf0.01")


@pytest.fixture
def warehouse(spark):
    """Create an empty warehouse."""
    return Warehouse.scratch(spark)
