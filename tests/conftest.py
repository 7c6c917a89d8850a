"""Shared fixtures: a SparkSession, history data directories and a fresh warehouse per test."""

import os
from pathlib import Path

import pytest

from tests.odd_history import write_empty_history, write_edge_case_history
from tests.support import settings
from tillmart.session import get_or_create_session
from tillmart.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the samples {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_history():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_history():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_history(tmp_path_factory):
    return write_edge_case_history(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_history(tmp_path_factory):
    return write_empty_history(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins so jobs use their large-table query plans."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
