"""Shared fixtures: one local Spark session per test run, data folders from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from chartsmith.session import make_session


@pytest.fixture(scope="session")
def spark():
    session = make_session("local[4]", shuffle_partitions=4, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chartsmith-tests-"))
    yield session
    session.stop()


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the small odd copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch(spark) -> str:
    from chartsmith.session import fresh_dir
    return fresh_dir(spark, "test")
