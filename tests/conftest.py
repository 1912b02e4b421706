"""Shared fixtures: one local Spark session for the whole test run, and the
folder of landed test tables named by the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest

from storeline.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_root():
    # A fresh scratch folder for this test run's checkpoints and tables.
    return tempfile.mkdtemp(prefix="storeline-tests-")


@pytest.fixture(scope="session")
def spark(scratch_root):
    session = build_session("local[4]", "storeline-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.sql.warehouse.dir": os.path.join(scratch_root, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch_root, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
