"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` must name the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and the small ``odd`` copy with nulls and repeats, when present).
"""

from __future__ import annotations

import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
TESTS = Path(__file__).resolve().parent
for path in (str(REPO), str(TESTS)):
    if path not in sys.path:
        sys.path.insert(0, path)
# Collected timestamps are rendered in the process's zone; keep it UTC like the session.
os.environ["TZ"] = "UTC"
time.tzset()
# Python workers start in their own processes; they must import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(REPO), os.environ.get("PYTHONPATH", "")]))


def data_root() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="panewise-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("panewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.local.dir", f"{scratch}/local")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def tables_dirs() -> list[str]:
    """The scale used by the checks plus the odd copy, when it is there."""
    dirs = [data_root() / "sf0.01"]
    odd = data_root() / "odd"
    if not odd.is_dir():
        odd = data_root().parent / "odd"
    if odd.is_dir():
        dirs.append(odd)
    return [str(d) for d in dirs]


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="panewise-run-")
