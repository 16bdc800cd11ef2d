"""Queries that backfill the streaming jobs by replaying the tables in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadloom import storage
from quadloom.operators.tiles import checksum_bands, filter_valid_chunks
from quadloom.operators.updates import last_update_id
from quadloom.queries.catalog import copy_catalog
from quadloom.queries.inputs import (
    load_request_log,
    load_palettes,
    load_tiles,
    resolve_output_folder,
)
from quadloom.schema import KEY_BOUNDS, LEVEL_KEY, TILE_KEY
from quadloom.sources.catalog import Catalog
from quadloom.sources.delivery import deliver_files, watch_files
from quadloom.sources.tables import load_table
from quadloom.streaming import chunks, requests
from quadloom.streaming.catalog import (
    stream_files_to_catalog,
    stream_updates_to_catalog,
)
from quadloom.streaming.feed import backfill, run_available_now, split_into_batches


def stream_ingest_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest GeoTIFFs as they arrive in a watched folder, and report the resulting zoom-15 tiles."""
    folder = resolve_output_folder(spark, output, "file-stream")
    catalog = Catalog(spark, folder)
    landing_folder = storage.join_path(folder, "incoming")
    for batch in split_into_batches(
        load_table(spark, tables, "geotiff_files"), "modified_at"
    ):
        deliver_files(batch, landing_folder)
        run_available_now(
            stream_files_to_catalog(watch_files(spark, landing_folder), catalog, folder)
        )
    return checksum_bands(catalog.read(), *TILE_KEY).drop("zoom", "band")


def stream_tile_updates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the change feed into a copy of the catalog, and report the updated tiles."""
    catalog = copy_catalog(spark, tables, output)

    def build_job(stream: DataFrame):
        return stream_updates_to_catalog(stream, catalog, catalog.folder)

    backfill(
        load_table(spark, tables, "tile_updates"),
        "update_id",
        catalog.folder,
        build_job,
    )
    updated_tiles = catalog.read(origins=True).filter("origin IS NOT NULL")
    checksums = checksum_bands(
        updated_tiles, *TILE_KEY, last_update_id().alias("last_update_id")
    )
    return checksums.select(
        *TILE_KEY, "band", "last_update_id", "n", "total", "weighted"
    )


def stream_layer_bounds(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream all chunks, and return each layer's final extent and key bounds at zooms 15 to 18."""
    folder = resolve_output_folder(spark, output, "bounds-stream")

    def build_job(stream: DataFrame):
        return chunks.track_layer_bounds(filter_valid_chunks(stream), folder, 15, 18)

    backfill(
        load_table(spark, tables, "raster_chunks"), "decoded_at", folder, build_job
    )
    bounds = chunks.read_layer_bounds(spark, folder)
    return bounds.select(*LEVEL_KEY, "extent.*", *KEY_BOUNDS, "last_decoded_at")


def stream_complete_sources(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream all chunks, and return the sources that were emitted as complete."""
    folder = resolve_output_folder(spark, output, "source-stream")

    def build_job(stream: DataFrame):
        return chunks.emit_complete_sources(filter_valid_chunks(stream), folder)

    backfill(
        load_table(spark, tables, "raster_chunks"), "decoded_at", folder, build_job
    )
    return chunks.read_complete_sources(spark, folder).drop("batch")


def stream_serve_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Serve the streamed request log from the stored tiles, and return one response per request."""
    folder = resolve_output_folder(spark, output, "answer-stream")
    tiles = copy_catalog(spark, tables).read()
    palettes = load_palettes(spark, tables)

    def build_job(stream: DataFrame):
        return requests.serve_requests(stream, tiles, palettes, folder)

    backfill(load_request_log(spark, tables), "request_id", folder, build_job)
    return requests.read_answers(spark, folder).select(
        "request_id", "status", "color_sum"
    )


def stream_request_traffic(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count requests and misses per hour and level from the streamed request log."""
    folder = resolve_output_folder(spark, output, "traffic-stream")
    tiles = load_tiles(spark, tables)

    def build_job(stream: DataFrame):
        return requests.count_traffic(stream, tiles, folder)

    backfill(load_request_log(spark, tables), "request_id", folder, build_job)
    return requests.read_traffic(spark, folder)
