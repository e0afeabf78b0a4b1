"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from touchline.session import league_session


@pytest.fixture(scope="session")
def spark():
    session = league_session(
        "touchline-tests", master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="touchline-warehouse-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
