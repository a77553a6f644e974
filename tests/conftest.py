"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.session import build_session


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ledgerlens-tests-")
    session = build_session(
        master="local[4]",
        app_name="ledgerlens-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.driver.memory": "4g", "spark.checkpoint.dir": checkpoints, "spark.eventLog.enabled": "true",
            "spark.eventLog.compress": "false", "spark.eventLog.dir": f"file:{tempfile.mkdtemp(prefix='ledgerlens-events-')}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
