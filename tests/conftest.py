"""Shared fixtures: a local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd-rows copy), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from martlake.session import build_session

    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session("martlake-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(ckpt)})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
