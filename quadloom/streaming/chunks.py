"""Streaming jobs that track layer bounds and source image completeness from valid chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quadloom import storage
from quadloom.functions.grid import check_zoom_range, union_extent
from quadloom.operators.metadata import with_key_bounds
from quadloom.operators.tiles import checksum_bands, select_first_bands
from quadloom.schema import CHUNK_KEY, WEB_MERCATOR
from quadloom.sources.outputs import append_batch, publish, read_batches, read_published
from quadloom.streaming.feed import for_each_batch, drop_nearby_duplicates

_COMPLETE_SOURCE_SCHEMA = (
    "source_id bigint, layer string, chunks bigint, first_decoded_at timestamp_ntz, "
    "last_decoded_at timestamp_ntz, n bigint, total double"
)


def track_layer_bounds(
    chunks: DataFrame, job_dir: str, min_zoom: int, max_zoom: int
) -> DataStreamWriter:
    """Publish each layer's extent and key bounds after every batch. State is one row per layer."""
    check_zoom_range(min_zoom, max_zoom)
    by_layer = chunks.filter(F.col("crs") == WEB_MERCATOR).groupBy("layer")
    extents = by_layer.agg(
        union_extent().alias("extent"), F.max("decoded_at").alias("last_decoded_at")
    )

    def publish_bounds(batch: DataFrame, _: int) -> None:
        publish(
            with_key_bounds(batch, min_zoom, max_zoom),
            storage.join_path(job_dir, "bounds"),
        )

    return for_each_batch(extents, publish_bounds, job_dir, "complete")


def read_layer_bounds(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the latest bounds published by ``track_layer_bounds``."""
    return read_published(spark, storage.join_path(job_dir, "bounds"))


def emit_complete_sources(chunks: DataFrame, job_dir: str) -> DataStreamWriter:
    """Append each source once, in the micro-batch that completes its image.

    Chunks are reduced to checksums first, so the state store holds only chunk keys and running
    aggregates per source. There is no watermark, so late chunks are never dropped.
    """
    chunk_checksums = checksum_bands(
        select_first_bands(chunks),
        *CHUNK_KEY,
        "layer",
        "decoded_at",
        F.expr("bigint(tile.cols) * tile.rows AS cells"),
        F.expr("bigint(source_cols) * source_rows AS image_cells"),
    )
    deduplicated = drop_nearby_duplicates(chunk_checksums, CHUNK_KEY).dropDuplicates(
        CHUNK_KEY
    )
    progress = deduplicated.groupBy("source_id", "layer").agg(
        F.count("*").alias("chunks"),
        F.min("decoded_at").alias("first_decoded_at"),
        F.max("decoded_at").alias("last_decoded_at"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.expr("sum(cells) = max(image_cells) AS complete"),
    )

    def append_complete_sources(updated_sources: DataFrame, batch_id: int) -> None:
        complete_sources = updated_sources.filter("complete").drop("complete")
        append_batch(
            complete_sources,
            storage.join_path(job_dir, "complete"),
            batch_id,
            ["source_id"],
        )

    return for_each_batch(progress, append_complete_sources, job_dir, "update")


def read_complete_sources(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the sources emitted so far, each with the ``batch`` that completed it."""
    return read_batches(
        spark, storage.join_path(job_dir, "complete"), _COMPLETE_SOURCE_SCHEMA
    )
