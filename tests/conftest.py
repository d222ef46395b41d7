"""Shared fixtures: one local session for the suite and the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from tradeloom.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1; deliberately no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tradeloom-tests-")
    session = build_session(
        app_name="tradeloom-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": scratch},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
