"""List, stream and write the input GeoTIFF files of a delivery directory.

A file table has ``file_id``, ``layer``, the ``path`` to report and the ``location`` to read.
Where files overlap, the smallest ``file_id`` takes precedence.

A directory may contain a Parquet table ``_manifest`` with ``file_id``, ``layer``, ``path`` and
the file's relative ``name``. The manifest defines precedence and avoids listing millions of
files. Without one, every non-empty file is included, its layer is its top-level directory or else
its file name, and its id is a hash of its path, so precedence is arbitrary but deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom import storage
from quadloom.session import configure_session, qualify_path
from quadloom.sources.outputs import writing_files

_MANIFEST_FOLDER = "_manifest"
_MANIFEST_SCHEMA = "file_id bigint, layer string, path string, name string"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_files(
    spark: SparkSession, input_dir: str, layer: str | None = None
) -> DataFrame:
    """Return a directory's file table without opening the files; ``layer`` overrides all layers."""
    return _load_file_table(
        configure_session(spark).read, qualify_path(spark, input_dir), layer
    )


def watch_files(
    spark: SparkSession, input_dir: str, layer: str | None = None
) -> DataFrame:
    """Return a directory's file table as a streaming DataFrame that picks up new files."""
    return _load_file_table(
        configure_session(spark).readStream, qualify_path(spark, input_dir), layer
    )


def deliver_files(files_df: DataFrame, output_dir: str) -> str:
    """Write each row's ``content`` to a delivery directory and return the directory's path.

    Files are named by id because paths may not be unique. They are appended to the manifest once
    all have been written.
    """
    output_dir = qualify_path(files_df.sparkSession, output_dir)
    file_name_sql = "concat(file_id div 10000, '/', file_id, '.tif')"
    output_df = files_df.selectExpr(
        "file_id", "layer", "path AS given", f"{file_name_sql} AS path", "content"
    )
    with writing_files(output_df, output_dir) as written_df:
        manifest_df = written_df.toDF("file_id", "layer", "path", "name")
        manifest_df.write.mode("append").parquet(
            storage.join_path(output_dir, _MANIFEST_FOLDER)
        )
    return output_dir


def _load_file_table(reader, input_dir: str, layer: str | None) -> DataFrame:
    manifest_path = storage.join_path(input_dir, _MANIFEST_FOLDER)
    if storage.exists(manifest_path):
        entries_df = reader.schema(_MANIFEST_SCHEMA).parquet(manifest_path)
        location = F.concat(F.lit(storage.join_path(input_dir, "")), "name")
        files_df = entries_df.select(
            "file_id", "layer", "path", location.alias("location")
        )
    else:
        binary_reader = reader.format("binaryFile").schema(_LISTING_SCHEMA)
        entries_df = binary_reader.option("recursiveFileLookup", "true").load(input_dir)
        depth = len([segment for segment in input_dir.split("/") if segment])
        relative_path_sql = f"regexp_replace(path, '^([^/]+/+){{0,{depth}}}', '')"
        files_df = entries_df.selectExpr(
            f"xxhash64({relative_path_sql}) >>> 1 AS file_id",
            f"regexp_replace({relative_path_sql}, '/.*|[.][^./]*$', '') AS layer",
            f"{relative_path_sql} AS path",
            "path AS location",
        )
    return files_df if layer is None else files_df.withColumn("layer", F.lit(layer))
