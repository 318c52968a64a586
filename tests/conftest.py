"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from sonolake import Lake, build_session
from tests import odd_tables
from tests.support import get_test_data_folder, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="made_up,sf0.01",
        help="Folders below TEST_DATA_DIR to compare results on; made_up is the tests' own",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual session time zone, since results must not depend on it.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up(spark, tmp_path_factory) -> Path:
    """Write small synthetic tables that cover edge cases and return their folder."""
    return write_tables(
        tmp_path_factory.mktemp("made_up"), odd_tables.build_input_tables()
    )


@pytest.fixture(scope="session")
def tables(request) -> Path:
    """Return the input folder of each dataset selected with ``--tables``."""
    if request.param == "made_up":
        return request.getfixturevalue("made_up")
    return get_test_data_folder(request.param)


@pytest.fixture
def lake(spark, made_up, tmp_path) -> Lake:
    """Return a ``Lake`` over the synthetic tables with an empty output folder."""
    return Lake(spark, made_up, tmp_path / "output")


@pytest.fixture
def default_batches(spark) -> None:
    """Reset the Arrow batch size limit to Spark's default, as earlier jobs may have changed it."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
