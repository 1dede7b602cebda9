"""Shared fixtures: a local Spark session and the stored test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01, sf0.1 and odd
table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from feedscope.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return root


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("feedscope-tests", master="local[*]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")
