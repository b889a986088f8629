"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerloom.plans import runs

# Python workers import the package from the repository, wherever the tests are started.
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def written(spark, data_root) -> dict[str, str]:
    """Cleaned sales lines and demographics as Spark writes them, by folder, for statements that read them."""
    paths = {}
    for folder in ("odd", "sf0.001"):
        paths[folder] = tempfile.mkdtemp(prefix="ledgerloom-silver-")
        for name in ("silver_sales", "silver_demographics"):
            getattr(runs, name)(spark, os.path.join(data_root, folder)).write.parquet(f"{paths[folder]}/{name}")
    return paths


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerloom-test-")
