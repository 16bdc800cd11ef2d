"""Helpers for reading shuffle metrics from a DataFrame's executed plan."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def count_shuffled_tiles(df: DataFrame) -> int:
    """Execute ``df`` and count the shuffle records written that contain tile data."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange" and "cell_type" in node.schema().catalogString():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total
