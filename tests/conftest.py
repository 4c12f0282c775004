"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tabflow.session import build_session
from tests.support.awkward import add_edge_case_rows
from tests.support.compare import connect
from tests.support.running import lowered_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Test data is tiny, so the higher JIT compilation tiers never pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tabflow-tests", "local[*]", options)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return a directory with the smallest sample tables plus synthetic edge-case releases."""
    output_dir = tmp_path_factory.mktemp("awkward")
    add_edge_case_rows(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def sample_db(sample_dir):
    with connect(sample_dir) as database:
        yield database


@pytest.fixture
def awkward_db(awkward_dir):
    with connect(awkward_dir) as database:
        yield database


@pytest.fixture
def tiny_tasks(spark):
    with lowered_limits(spark):
        yield
