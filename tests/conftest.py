"""Shared fixtures: one local Spark session and the data folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from waitlens.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="waitlens-tests-")
    session = build_session("local[8]", "waitlens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    """A new folder per test for written outputs."""
    return tempfile.mkdtemp(prefix="waitlens-out-")
