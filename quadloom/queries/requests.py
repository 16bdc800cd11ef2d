"""Queries that analyse the map server's request log and serve the requested tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom.functions.summaries import band_checksums
from quadloom.operators import lookup, requests
from quadloom.operators.attributes import level_metadata
from quadloom.operators.tiles import checksum_bands, select_first_bands
from quadloom.plans import serving
from quadloom.queries.inputs import (
    load_chunks,
    load_files,
    load_request_log,
    load_palettes,
    load_tiles,
    resolve_output_folder,
)
from quadloom.schema import TILE_KEY, WEB_MERCATOR
from quadloom.session import materialize
from quadloom.sources.outputs import publish
from quadloom.sources.tables import load_table


def parse_tile_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse each request's status and key. Write bad-zoom and unmatched requests to ``output``."""
    parsed_requests = requests.parse_requests(load_request_log(spark, tables))
    rejected_requests = parsed_requests.filter(
        F.col("status").isin("bad_zoom", "unmatched")
    )
    folder = resolve_output_folder(spark, output, "rejected")
    publish(rejected_requests.select("request_id", "path", "status").distinct(), folder)
    return parsed_requests.select(
        "request_id", "layer", "status", "zoom", "tile_row", "tile_col"
    ).distinct()


def requests_in_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid requests within the declared key bounds of their level."""
    metadata = level_metadata(load_table(spark, tables, "catalog_attributes"))
    in_bounds = requests.filter_requests_in_bounds(
        _load_valid_requests(spark, tables), metadata
    )
    return in_bounds.select("request_id", *TILE_KEY).distinct()


def tile_footprints(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ground extent of each requested tile and the layout of its zoom."""
    footprints = requests.compute_tile_footprints(_load_valid_requests(spark, tables))
    return footprints.select("zoom", "tile_col", "tile_row", "layout.*", "extent.*")


def approx_tile_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct tile and viewer counts per layer, by day and overall."""
    return requests.estimate_demand(_load_valid_requests(spark, tables))


def lookup_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each requested key with its request count and band-0 checksums (null if not stored)."""
    request_counts = materialize(
        requests.count_requests_per_key(_load_valid_requests(spark, tables))
    )
    requested_tiles = lookup.lookup_tiles(
        select_first_bands(load_tiles(spark, tables)), request_counts
    )
    return requested_tiles.select(
        *request_counts.columns, F.inline_outer(band_checksums("tile"))
    ).drop("band")


def serve_tiles_from_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Serve every request from the stored tiles and write the PNG images to ``output``."""
    inputs = (
        load_tiles(spark, tables),
        load_request_log(spark, tables),
        load_palettes(spark, tables),
    )
    responses = serving.serve_from_tiles(
        *inputs, resolve_output_folder(spark, output, "images")
    )
    return responses.selectExpr(
        "request_id", "status", "width", "color_sum", "color_weighted AS weighted"
    )


def serve_tiles_on_demand(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Serve every request directly from the chunks and write the images to ``output``."""
    chunks = load_chunks(spark, tables, WEB_MERCATOR)
    inputs = chunks, load_request_log(spark, tables), load_palettes(spark, tables)
    folder = resolve_output_folder(spark, output, "images")
    return _report_cut_tiles(serving.serve_on_demand(*inputs, folder))


def serve_tiles_from_geotiffs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Serve every request directly from the Web Mercator GeoTIFFs, using embedded colour maps."""
    folder = resolve_output_folder(spark, output, "images")
    inputs = load_files(spark, tables), load_request_log(spark, tables)
    return _report_cut_tiles(serving.serve_from_files(*inputs, folder))


def export_tiles_jpeg(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cut every requested tile from the chunks and write it as a greyscale JPEG."""
    chunks = load_chunks(spark, tables, WEB_MERCATOR)
    keys = requests.get_requested_keys(_load_valid_requests(spark, tables))
    folder = resolve_output_folder(spark, output, "jpeg-tiles")
    exported_tiles = serving.export_requested_tiles(chunks, keys, folder)
    checksum_cols = "red_sum AS grey_sum", "rgb_weighted div 3 AS weighted"
    return exported_tiles.selectExpr(*TILE_KEY, "path", *checksum_cols, "content")


def prerender_hot_tiles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Render each layer's ten most requested stored tiles into a cache folder."""
    inputs = (
        load_tiles(spark, tables),
        load_request_log(spark, tables),
        load_palettes(spark, tables),
    )
    hot_tiles = serving.prerender_hot_tiles(
        *inputs, resolve_output_folder(spark, output, "cache"), count=10
    )
    return hot_tiles.select(
        "layer", "rank", *TILE_KEY[1:], "requests", "path", "color_sum"
    )


def serve_ancestor_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Serve requests for missing tiles by upsampling band 0 of an ancestor tile."""
    request_counts = requests.count_requests_per_key(
        _load_valid_requests(spark, tables)
    )
    upsampled_tiles = lookup.upsample_from_ancestors(
        select_first_bands(load_tiles(spark, tables)), request_counts
    )
    return checksum_bands(upsampled_tiles, *TILE_KEY, "from_zoom", "requests").drop(
        "band"
    )


def _report_cut_tiles(responses: DataFrame) -> DataFrame:
    checksum_cols = "n", "color_sum", "color_weighted AS weighted"
    return responses.selectExpr("request_id", "status", "media_type", *checksum_cols)


def _load_valid_requests(spark: SparkSession, tables: str) -> DataFrame:
    return requests.parse_valid_requests(load_request_log(spark, tables))
