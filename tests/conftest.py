"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    """A folder of input tables below TEST_DATA_DIR (``sf0.001``, ``sf0.01``, ``odd``, ...)."""
    base = data_dir()
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(base.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def normalized(rows, digits: int = 9) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, NaN as None, arrays as tuples."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def rows_match(a, b, digits: int = 9) -> bool:
    return normalized(a, digits) == normalized(b, digits)
