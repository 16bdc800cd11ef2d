"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from quadloom.session import create_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared scratch")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Use a zone with daylight saving time to catch results that depend on the session zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(spark) -> str:
    """Path to the sample tables at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny(spark) -> str:
    """Path to sample tables small enough to verify cell by cell in plain Python."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["tiny", "awkward"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)
