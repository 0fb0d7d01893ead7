"""Shared Spark session and data locations for the tests.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders and the ``odd`` folder of nulls and repeats.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
TESTS = Path(__file__).resolve().parent
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))
# Python workers start from the Spark JVM, which inherits this environment:
# let them import test helpers that the tests send as functions.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (str(ROOT), str(TESTS), os.environ.get("PYTHONPATH", "")) if p
)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ingestkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="ingestkit-warehouse-"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ingestkit-checkpoints-"))
    yield session
    session.stop()


def rows_of(df, order=None):
    """Collected rows as tuples, sorted for order-free comparison."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
