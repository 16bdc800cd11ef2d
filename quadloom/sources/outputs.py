"""Output writers that are safe to rerun or retry. Previous output is never deleted."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom import storage
from quadloom.batches import Row, build_schema, flat_map
from quadloom.session import materialize, qualify_path, write_and_read

PNG_TILE_PATH = "{layer}/{zoom}-{tile_col}-{tile_row}.png"


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next ``version=<n>`` of a table, and return a scan of that version."""
    return write_and_read(df, next_version_path(qualify_path(df.sparkSession, folder)))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed version of a table written by ``publish``."""
    version_path = latest_version_path(qualify_path(spark, folder))
    if version_path is None:
        raise FileNotFoundError(f"no table has been published in {folder}")
    return spark.read.parquet(version_path)


def next_version_path(folder: str) -> str:
    """Return the path for the next version, numbered above all others, committed or not."""
    return storage.join_path(
        folder, f"version={max(_list_versions(folder), default=0) + 1}"
    )


def latest_version_path(folder: str) -> str | None:
    """Return the path of the latest version with a ``_SUCCESS`` marker, or None."""
    for version in sorted(_list_versions(folder), reverse=True):
        version_path = storage.join_path(folder, f"version={version}")
        if storage.exists(storage.join_path(version_path, "_SUCCESS")):
            return version_path
    return None


def append_batch(
    df: DataFrame, folder: str, batch_id: int, key_cols: Sequence[str]
) -> None:
    """Append a micro-batch idempotently: a replay skips keys already written for that batch."""
    spark = df.sparkSession
    partition_path = storage.join_path(qualify_path(spark, folder), f"batch={batch_id}")
    if storage.exists(partition_path):
        df = df.join(
            spark.read.schema(df.schema).parquet(partition_path),
            list(key_cols),
            "left_anti",
        )
    df.write.mode("append").parquet(partition_path)


def read_batches(spark: SparkSession, folder: str, schema_ddl: str) -> DataFrame:
    """Read all rows written by ``append_batch``, using ``schema_ddl`` plus a ``batch`` column."""
    folder = qualify_path(spark, folder)
    schema = f"{schema_ddl}, batch bigint"
    if not storage.exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def write_images(
    images_df: DataFrame, folder: str, path_template: str, keep_content: bool = False
) -> DataFrame:
    """Write images with ``write_files``, building each ``path`` from ``path_template``."""
    return write_files(
        images_df.withColumn("path", fill_template(path_template)), folder, keep_content
    )


def fill_template(template: str) -> Column:
    """Build a string column by substituting columns into a template like ``{layer}/{zoom}.png``."""
    parts = []
    for literal, col_name, _, _ in Formatter().parse(template):
        parts += [
            F.lit(literal),
            *([F.col(col_name).cast("string")] if col_name else []),
        ]
    return F.concat(*parts)


def write_files(df: DataFrame, folder: str, keep_content: bool = False) -> DataFrame:
    """Write each row's ``content`` to its relative ``path`` under ``folder``, on the executors.

    Each write is atomic and overwrites any existing file. Rows with null content write nothing.
    Returns the rows materialized, so that later actions do not repeat the writes.
    """
    with writing_files(df, folder, keep_content) as written_df:
        return materialize(written_df)


@contextmanager
def writing_files(
    df: DataFrame, folder: str, keep_content: bool = False
) -> Iterator[DataFrame]:
    """Yield a DataFrame that writes each row's file when an action runs inside the context."""
    folder = qualify_path(df.sparkSession, folder)
    output_cols = [name for name in df.columns if keep_content or name != "content"]
    with storage.TemporaryFolder(folder, "_drafts") as staging_dir:

        def write_row(row: Row):
            if row["content"] is not None:
                staging_path = storage.join_path(staging_dir, uuid.uuid4().hex)
                storage.write_file(
                    safe_join_path(folder, row["path"]), row["content"], staging_path
                )
            yield row

        yield flat_map(df, write_row, build_schema(df, output_cols))


def safe_join_path(folder: str, relative_path: str) -> str:
    """Join an untrusted relative path to ``folder``, escaping ``..`` to prevent path traversal."""
    segments = (
        "%2E%2E" if segment == ".." else segment
        for segment in relative_path.split("/")
        if segment
    )
    return storage.join_path(folder, *segments)


def _list_versions(folder: str) -> list[int]:
    matches = (
        re.fullmatch(r"version=([0-9]+)", name) for name in storage.list_names(folder)
    )
    return [int(match[1]) for match in matches if match]
