"""Shared fixtures: one local session, the input folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from aeolus.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="aeolus-test-ckpt-")
    session = build_session("local[*]", app_name="aeolus-tests", shuffle_partitions=8,
                            extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="aeolus-test-")
