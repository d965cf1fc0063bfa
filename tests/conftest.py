"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from ionlake.session import CHECKPOINT_CONF, local_session

    s = local_session(cores="*", shuffle_partitions=8, app_name="ionlake-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get(CHECKPOINT_CONF, None):
        d = tempfile.mkdtemp(prefix="ionlake-tests-")
        s.conf.set(CHECKPOINT_CONF, d)
        s.sparkContext.setCheckpointDir(d)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ionlake-run-")
