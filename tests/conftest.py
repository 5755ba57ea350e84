"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the scale-factor subfolders comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from leadlens.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="leadlens-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leadlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
