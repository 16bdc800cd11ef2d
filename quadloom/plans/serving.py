"""Serve tile requests in bulk. Each tile is rendered once, however often it is requested."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadloom import storage
from quadloom.functions.color import render_for_web, render_jpeg
from quadloom.functions.grid import extent_to_keys, within_bounds
from quadloom.operators.attributes import level_headers
from quadloom.operators.coloring import render_tiles
from quadloom.operators.joins import broadcast_if_small, lookup_join
from quadloom.operators.lookup import (
    first_key_per_level,
    most_requested_keys,
    filter_tiles_by_keys,
)
from quadloom.operators.metadata import layer_extents
from quadloom.operators.requests import (
    count_requests_per_key,
    parse_requests,
    get_requested_keys,
    parse_valid_requests,
)
from quadloom.operators.tiles import select_first_bands
from quadloom.operators.tiling import (
    join_keys_to_chunks,
    cut_tiles,
    materialize_footprints,
)
from quadloom.schema import LEVEL_KEY, TILE_KEY, WEB_MERCATOR
from quadloom.session import materialize, temporary_tables
from quadloom.sources import geotiff
from quadloom.sources.catalog import Catalog
from quadloom.sources.outputs import PNG_TILE_PATH, publish, write_images


def serve_from_tiles(
    tiles: DataFrame, request_log: DataFrame, palettes: DataFrame, folder: str
) -> DataFrame:
    """Serve a request log from stored tiles; see ``answer_requests`` for the result.

    The PNG images are published to ``folder``, with the same layer and tile key as the responses.
    """
    requests, keys = _materialize_requests(request_log)
    requested_tiles = filter_tiles_by_keys(tiles, keys).select(*TILE_KEY, "tile")
    images = publish(
        render_tiles(requested_tiles, palettes).dropDuplicates(TILE_KEY), folder
    )
    return answer_requests(requests, images)


def serve_on_demand(
    chunks: DataFrame, request_log: DataFrame, palettes: DataFrame, folder: str
) -> DataFrame:
    """Serve a request log from band 0 of untiled imagery, as PNG if there is a palette, else JPEG.

    Like ``serve_from_tiles``, but a key outside its layer's extent is ``out_of_bounds``.
    """
    (requests, keys), footprints = _materialize_requests(
        request_log
    ), materialize_footprints(chunks)
    with temporary_tables(request_log.sparkSession):
        tiles = cut_tiles(select_first_bands(chunks), keys, footprints=footprints)
        images = publish(render_tiles(tiles, palettes, render_for_web), folder)
    return _mark_out_of_bounds(answer_requests(requests, images), footprints)


def serve_from_files(
    files: DataFrame, request_log: DataFrame, folder: str
) -> DataFrame:
    """Serve a request log like ``serve_on_demand``, from the Web Mercator GeoTIFFs in a file table.

    Requested keys are joined to the header extents, so only the required files are decoded. Headers
    also provide each layer's bounds and colour map, the latter from the first file that has one.
    Files found to be unusable contribute no cells and are listed in ``_quarantine``.
    """
    (requests, keys), validated = _materialize_requests(request_log), materialize(
        geotiff.validate_headers(files)
    )
    headers = validated.filter(
        (F.col("status") == "ok") & (F.col("crs") == WEB_MERCATOR)
    )
    footprints = headers.selectExpr(
        "*", "file_id AS source_id", "0 AS chunk_col", "0 AS chunk_row"
    )
    with temporary_tables(request_log.sparkSession):
        keys = materialize(keys)
        required_file_ids = (
            join_keys_to_chunks(footprints, keys)
            .selectExpr("source_id AS file_id")
            .distinct()
        )
        chunks, corrupt_files = geotiff.materialize_chunks(
            headers.join(required_file_ids, "file_id"), bands=[0]
        )
        publish(
            geotiff.get_unusable_files(validated, corrupt_files),
            storage.join_path(folder, "_quarantine"),
        )
        palettes = materialize(
            geotiff.read_layer_palettes(headers.filter("has_color_map"))
        )
        images = publish(
            render_tiles(cut_tiles(chunks, keys), palettes, render_for_web), folder
        )
    return _mark_out_of_bounds(answer_requests(requests, images), headers)


def deduplicate_requests(request_log: DataFrame) -> DataFrame:
    """Return the distinct requests in a batch or streaming log, with parsed ``status`` and key."""
    return (
        parse_requests(request_log).select("request_id", "status", *TILE_KEY).distinct()
    )


def answer_requests(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Join requests to their images, excluding ``content``, and mark each ``invalid``, ``missing`` or ``ok``."""
    responses = lookup_join(requests, images.drop("content"), TILE_KEY, "left")
    status_expr = "if(status <> 'valid', 'invalid', if(width IS NULL, 'missing', 'ok'))"
    return responses.withColumn("status", F.expr(status_expr))


def export_requested_tiles(
    chunks: DataFrame, keys: DataFrame, folder: str
) -> DataFrame:
    """Render band 0 for the distinct ``keys`` and write ``<layer>-<zoom>-<row>-<column>.jpg``.

    Returns one row per file. Keys not covered by any chunk are published to ``_not_covered``.
    """
    keys = materialize(keys)
    images = render_tiles(
        cut_tiles(select_first_bands(chunks), keys), render=render_jpeg
    )
    path_template = "{layer}-{zoom}-{tile_row}-{tile_col}.jpg"
    written = write_images(images, folder, path_template, keep_content=True)
    publish(
        keys.join(written, TILE_KEY, "left_anti"),
        storage.join_path(folder, "_not_covered"),
    )
    return written


def prerender_hot_tiles(
    tiles: DataFrame,
    request_log: DataFrame,
    palettes: DataFrame,
    folder: str,
    count: int = 10,
) -> DataFrame:
    """Write each layer's most requested stored tiles to ``<layer>/<zoom>-<column>-<row>.png``."""
    hot_keys = most_requested_keys(
        count_requests_per_key(parse_valid_requests(request_log)), tiles, count
    )
    hot_tiles = tiles.select(*TILE_KEY, "tile").join(
        broadcast_if_small(hot_keys), TILE_KEY
    )
    images = render_tiles(hot_tiles, palettes).dropDuplicates(TILE_KEY)
    return write_images(images, folder, PNG_TILE_PATH)


def preview_level(
    catalog: Catalog, zoom: int, folder: str, layers: Collection[str] | None = None
) -> DataFrame:
    """Write band 0 of each layer's first tile at ``zoom`` to ``<layer>-<zoom>-first.png``.

    Returns one row per file, with its level's number of ``tiles``, ``header`` and attribute
    ``names``.
    """
    first_keys = broadcast_if_small(first_key_per_level(catalog.read(layers, zoom)))
    images = render_tiles(
        select_first_bands(catalog.fetch(first_keys).drop("origin")).join(
            first_keys, TILE_KEY
        )
    )
    written = write_images(images, folder, "{layer}-{zoom}-first.png")
    headers = level_headers(catalog.attributes().filter(F.col("zoom") == zoom))
    return written.join(headers.drop("status"), LEVEL_KEY, "left")


def _materialize_requests(request_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the deduplicated requests and return them with the tile keys of the valid ones."""
    requests = materialize(deduplicate_requests(request_log))
    return requests, get_requested_keys(requests.filter("status = 'valid'"))


def _mark_out_of_bounds(responses: DataFrame, footprints: DataFrame) -> DataFrame:
    is_in_bounds = within_bounds(
        extent_to_keys("extent", "zoom"), "tile_col", "tile_row"
    )
    is_out_of_bounds = (F.col("status") == "missing") & ~F.coalesce(
        is_in_bounds, F.lit(False)
    )
    return (
        responses.join(broadcast_if_small(layer_extents(footprints)), "layer", "left")
        .withColumn(
            "status",
            F.when(is_out_of_bounds, "out_of_bounds").otherwise(F.col("status")),
        )
        .select(responses.columns)
    )
