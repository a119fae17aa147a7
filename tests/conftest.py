"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from searoom.session import build_session
from tests.rough_seas import write_edge_case_data_set

pytest.register_assert_rewrite("tests.comparing")


def data_set(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data sets sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Use a time zone with a half-hour offset and DST to verify that results don't depend on the time zone.
    conf = {
        "spark.master": "local[8]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("searoom-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_set("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return data_set("sf0.1")


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data_set(tmp_path_factory.mktemp("rough"))
