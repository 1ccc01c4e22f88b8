"""Shared fixtures: one local Spark session per test run, and the folder of
test tables taken from the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest

from dockstat.session import build_session, ensure_work_root


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="dockstat-warehouse-")
    session = build_session("local[*]", app_name="dockstat-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    ensure_work_root(session, tempfile.mkdtemp(prefix="dockstat-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
