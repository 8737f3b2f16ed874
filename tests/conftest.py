"""Shared fixtures: one local session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="marketlens-test-")
    session = build_session("local[4]", app="marketlens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints,
                                   "spark.sql.autoBroadcastJoinThreshold": "10485760"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return f"{data_root()}/sf0.001"
