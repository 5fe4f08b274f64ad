"""Shared fixtures: a local Spark session and test datasets."""

import os
import time
from itertools import count
from pathlib import Path

import pytest

from coverbook.operators.skew import HOT_KEY_ROWS_SETTING
from coverbook.session import create_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_raw
from tests.support.settings import settings

# Force large-table query plans on small data: disable broadcast joins, treat every frequent key
# as hot, and keep partitions small enough that its rows are spread across multiple tasks.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512b",
    HOT_KEY_ROWS_SETTING: "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() converts timestamps to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = create_session(
        "coverbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run a test with both small-table and large-table query plans."""
    with settings(spark, LARGE_TABLE_SETTINGS if request.param == "large" else {}):
        yield


def sample(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_sample():
    return sample("sf0.001")


@pytest.fixture(scope="session")
def medium_sample():
    return sample("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return sample("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def raw(tmp_path):
    """Factory that writes raw tables and returns their base path: ``raw(policies=[policy(1)])``."""
    counter = count()
    return lambda **tables: write_raw(tmp_path / f"raw-{next(counter)}", **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
