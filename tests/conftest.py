"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from weekcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="weekcast-tests")
    session.sparkContext.setLogLevel("ERROR")
    try:
        configured = session.conf.get("spark.checkpoint.dir", None)
    except Exception:
        configured = None
    if not configured and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys (a sibling of the scale folders)."""
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder below the session's shared folder."""
    from weekcast.session import job_dir

    return job_dir(spark, "tests", fresh=True)
