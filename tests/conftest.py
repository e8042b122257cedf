"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from driftwatch.session import build_session
    checkpoints = tempfile.mkdtemp(prefix="driftwatch-tests-", dir="/tmp")
    session = build_session("driftwatch-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
