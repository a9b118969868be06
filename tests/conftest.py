"""Shared pytest fixtures for the Spark session and test data."""

import contextlib
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from carelake.operators.joins import BROADCAST_LIMIT_SETTING
from carelake.session import create_local_session
from carelake.storage.lake import Lake
from tests.helpers import session_settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session that simulates cluster conditions.

    Python workers start outside the repository and cannot import the package, failed tasks
    are retried, and the session time zone is not UTC.
    """
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = create_local_session(task_attempts=2)
    session.sparkContext.setLogLevel("OFF")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]).resolve()


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(params=["broadcast", "shuffle"])
def join_strategy(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test twice: with default settings, and with broadcast joins disabled."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings if request.param == "shuffle" else {}):
        yield request.param
