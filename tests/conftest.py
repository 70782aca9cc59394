"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from peoplelake.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    warehouse = os.path.join(tempfile.mkdtemp(prefix="peoplelake-test-warehouse-"), "spark-warehouse")
    session = build_session("local[4]", app_name="peoplelake-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g", "spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="peoplelake-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's stored tables."""
    return tempfile.mkdtemp(prefix="peoplelake-test-")
