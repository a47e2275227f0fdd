"""Shared fixtures for the Spark session and the test archives."""

import os
from pathlib import Path

import pytest

from forgelens.session import CHECKPOINT_DIR, build_session, sql_settings
from forgelens.sources.store import Store
from tests.awkward_archive import build_edge_case_archive


def pytest_addoption(parser):
    parser.addoption(
        "--archive",
        default="awkward",
        help="what whole queries are checked on: 'awkward', a seed for another such archive, or a sample's name",
    )


@pytest.fixture(scope="session")
def spark():
    """Yield a session in a time zone with daylight saving, to catch results that depend on the time zone."""
    session = build_session(
        "forgelens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample archives."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return build_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def archive(request, tmp_path_factory) -> str:
    name = request.config.getoption("--archive", "awkward")
    if name == "awkward":
        return request.getfixturevalue("awkward_archive")
    if name.isdecimal():
        return build_edge_case_archive(
            tmp_path_factory.mktemp("awkward"), seed=int(name)
        )
    return str(request.getfixturevalue("data_root") / name)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stored_steps(spark, tmp_path):
    """Set a per-test checkpoint directory and yield a function that lists the intermediate tables in it."""
    with sql_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with sql_settings(spark, {CHECKPOINT_DIR: str(tmp_path / "shared")}):
            yield lambda: set(tmp_path.glob("shared/*/step-*"))
