"""Session settings, shared scratch space and intermediate tables."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession

from quadloom import storage

# Runtime settings tuned for wide rows that contain tiles. Each applies only if the session has
# not already set it.
_TILE_SETTINGS = {
    # A 256x256 band is 512 KiB as doubles; the default batch of 4,096 rows would be gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    # Small Arrow batches let the JVM and Python run concurrently, and limit decoded batch size.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(768 << 10),
    # Cells compress so well that even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(384 << 10),
}

_prepared_sessions: weakref.WeakSet = weakref.WeakSet()
_wide_row_sessions: weakref.WeakSet = weakref.WeakSet()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def create_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` to inherit it from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    if (master or "").startswith("local") and os.name == "posix":
        defaults["spark.python.unix.domain.socket.enabled"] = "true"
    builder = SparkSession.builder.appName("quadloom").config(
        map=defaults | (settings or {})
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate(), wide_rows=False
    )


def configure_session(spark: SparkSession, wide_rows: bool = True) -> SparkSession:
    """Distribute this package to the executors and set parallelism defaults, once per session.

    Batch sizes are session-wide in Spark. They are lowered on the first call with ``wide_rows``,
    so a session that only reads logs, points or keys keeps Spark's defaults.
    """
    if wide_rows and spark not in _wide_row_sessions:
        set_defaults(spark, _TILE_SETTINGS)
        _wide_row_sessions.add(spark)
    if spark not in _prepared_sessions:
        cores = spark.sparkContext.defaultParallelism
        parallelism_settings = {
            "spark.sql.shuffle.partitions": (
                cores if _is_local(spark) else max(200, 4 * cores)
            ),
            "spark.sql.files.minPartitionNum": 3 * cores,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        }
        set_defaults(
            spark,
            parallelism_settings
            | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"},
        )
        _distribute_package(spark)
        _prepared_sessions.add(spark)
    return spark


def set_defaults(spark: SparkSession, settings: dict[str, str | int]) -> None:
    """Apply each setting unless the session has already set it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a raster stage, based on ``spark.sql.shuffle.partitions``.

    Local mode is capped at two per core: these stages stream their rows, so more only add overhead.
    """
    num_partitions = int(
        configure_session(spark).conf.get("spark.sql.shuffle.partitions")
    )
    if _is_local(spark):
        return min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
    return num_partitions


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` into exactly ``task_count`` partitions.

    Adaptive query execution would coalesce partitions by size, but these rows are small and
    expensive to process: a file name, a window to decode, a sparse tile to render.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def qualify_path(spark: SparkSession, folder: str | os.PathLike) -> str:
    """Return the path with its file system scheme, so that every task resolves it the same way."""
    folder = os.fspath(folder)
    if storage.has_scheme(folder):
        return folder
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused location in the shared folder that ``spark.checkpoint.dir`` names."""
    return storage.join_path(_get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table on shared storage and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss, and allows column pruning in
    later stages.
    """
    spark = df.sparkSession
    parent_folder = _temporary_folder.get() or _get_shared_folder(spark)
    return write_and_read(
        df, storage.join_path(parent_folder, f"table-{uuid.uuid4().hex}")
    )


def materialize_durable(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but the table outlives any enclosing ``temporary_tables`` block."""
    return write_and_read(df, new_scratch_folder(df.sparkSession, "result"))


def write_and_read(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created inside the block."""
    with storage.TemporaryFolder(_get_shared_folder(spark), "temporary") as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quadloom-"))
        folder = sc.getCheckpointDir()
    return qualify_path(spark, folder)


def _distribute_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, unless it was already submitted as a zip."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = new_scratch_folder(spark, package_dir.name) + ".zip"
    storage.write_file(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(quote(zip_path, safe="/:@"))
    _contexts_with_package.add(spark.sparkContext)
