"""Shared Spark configuration fixtures for the text operator tests."""

import pytest


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that even small shuffles run as multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
