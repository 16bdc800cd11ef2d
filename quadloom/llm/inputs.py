"""Readers for text corpus tables and tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quadloom import storage


def load_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(
        storage.join_path(os.fspath(directory), f"{name}.parquet")
    )


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    with storage.open_file(
        storage.join_path(directory or os.environ["TOKENIZER_DIR"], name)
    ) as file:
        return file.read()
