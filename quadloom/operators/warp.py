"""Resample and reproject whole source images chunk by chunk, without seam artifacts.

Every operator returns a chunk table, so its result can be buffered, tiled or warped further.
Results do not depend on how the input was chunked. Invalid chunks are filtered out, so the input
does not need to be validated first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.batches import Row, build_schema
from quadloom.functions.crs import is_allowed_crs
from quadloom.functions.grid import check_zoom_range
from quadloom.operators.borders import pad_chunks
from quadloom.operators.joins import lookup_join
from quadloom.operators.merge import mosaic
from quadloom.operators.tiles import filter_valid_chunks
from quadloom.operators.tiling import validate_resample_method, salt_large_chunks
from quadloom.raster.fragment import Fragment, ChunkPlacement
from quadloom.raster.projections import BUILT_IN_CRS, Geographic, Projection
from quadloom.raster.sampling import Grid, Patch
from quadloom.raster.tile import Tile
from quadloom.schema import (
    CHUNK_KEY,
    EDGE_TOLERANCE,
    HALF_WORLD_METRES,
    TILE_SIZE,
    WEB_MERCATOR,
)

_LAYER_CHUNK_KEY = [*CHUNK_KEY, "layer"]


def resample_nearest(
    chunks: DataFrame, factor: int = 2, chunk_size: int = TILE_SIZE
) -> DataFrame:
    """Downsample each image to 1/``factor`` of its columns and rows, preserving its extent.

    Each output cell takes the value of the source cell under its centre. Output chunks are
    ``chunk_size`` cells square and padded with nodata beyond the image. Empty chunks are dropped.
    """
    if factor < 1:
        raise ValueError(f"the factor must be at least 1, got {factor}")

    def downsample_chunk(row: Row):
        tile, extent = row["tile"], row["extent"]
        cols = row["source_cols"]
        rows = row["source_rows"]
        new_cols = max(1, cols // factor)
        new_rows = max(1, rows // factor)
        cell_width = (extent["xmax"] - extent["xmin"]) / tile.cols
        cell_height = (extent["ymax"] - extent["ymin"]) / tile.rows
        xmin = extent["xmin"] - row["x_off"] * cell_width
        ymax = extent["ymax"] + row["y_off"] * cell_height
        span_x = chunk_size * cell_width * cols / new_cols
        span_y = chunk_size * cell_height * rows / new_rows
        cells = tile.dense()
        for chunk_row, y, ys in _map_nearest_indices(
            row["y_off"], tile.rows, rows, new_rows, chunk_size
        ):
            for chunk_col, x, xs in _map_nearest_indices(
                row["x_off"], tile.cols, cols, new_cols, chunk_size
            ):
                sampled_cells = cells.take(ys, axis=1).take(xs, axis=2)
                partial_tile = Tile(
                    chunk_size, chunk_size, tile.cell_type, sampled_cells, x, y
                )
                if partial_tile.has_values():
                    west = xmin + chunk_col * span_x
                    north = ymax - chunk_row * span_y
                    bounds = west, north - span_y, west + span_x, north
                    key = row["source_id"], chunk_col, chunk_row, row["layer"]
                    yield key, Fragment(
                        partial_tile,
                        place=ChunkPlacement(row["crs"], new_cols, new_rows, bounds),
                    )

    merged = mosaic(
        filter_valid_chunks(chunks),
        downsample_chunk,
        build_schema(chunks, _LAYER_CHUNK_KEY),
    )
    return _to_chunk_table(merged, chunk_size)


def resample_bilinear(
    chunks: DataFrame, cell_sizes: float | Sequence[float], chunk_size: int = TILE_SIZE
) -> DataFrame:
    """Interpolate each image to square cells of each ``cell_size``, in the units of its own CRS.

    The output grid starts at the image's north-west corner, and values are not rounded. All cell
    sizes share a single halo exchange. Empty chunks are dropped.
    """
    sizes = sorted({float(size) for size in np.atleast_1d(cell_sizes)})
    if not sizes or sizes[0] <= 0:
        raise ValueError(f"cell sizes must be positive, got {cell_sizes}")

    def interpolate_chunk(row: Row):
        patch = Patch.of_chunk(row["tile"], row["extent"], None, halo=1)
        xmin, ymax = row["corner"].values()
        for size in sizes:
            grid = Grid(None, xmin, ymax, size, chunk_size)
            cols = math.ceil(
                row["source_cols"] * patch.cell_width / size - EDGE_TOLERANCE
            )
            rows = math.ceil(
                row["source_rows"] * patch.cell_height / size - EDGE_TOLERANCE
            )
            for chunk_col, chunk_row, tile in patch.tiles(
                grid, "bilinear", row["part"], row["parts"]
            ):
                placement = ChunkPlacement(
                    row["crs"], cols, rows, grid.tile_extent(chunk_col, chunk_row)
                )
                key = row["source_id"], chunk_col, chunk_row, row["layer"], size
                yield key, Fragment(
                    tile.with_cells(tile.cells, "float64"), place=placement
                )

    tile_count = _extent_area() / (sizes[0] * chunk_size) ** 2
    valid_chunks = filter_valid_chunks(chunks)
    corners = _compute_image_corners(valid_chunks)
    with_corners = lookup_join(
        pad_chunks(valid_chunks, 1),
        corners.drop("count"),
        ["source_id"],
        counts=corners,
    )
    salted = salt_large_chunks(with_corners, tile_count, chunks)
    key_schema = build_schema(chunks, _LAYER_CHUNK_KEY, "cell_size double")
    return _to_chunk_table(mosaic(salted, interpolate_chunk, key_schema), chunk_size)


def reproject(
    chunks: DataFrame,
    zoom: int,
    method: str = "bilinear",
    tile_size: int = TILE_SIZE,
    projections: Mapping[str, Projection] | None = None,
) -> DataFrame:
    """Reproject each source onto the Web Mercator grid at ``zoom``, with one chunk per tile.

    Each cell centre is inverse-projected and sampled in the source, so a cell is interpolated
    only once and tiling the result just copies values. Empty tiles are dropped.
    ``projections`` adds coordinate systems by name; chunks whose CRS is neither listed there nor
    built in are filtered out.
    """
    validate_resample_method(method)
    check_zoom_range(zoom, zoom)
    crs_registry = BUILT_IN_CRS | dict(projections or {})
    grid = Grid.for_zoom(zoom, tile_size)
    halo = int(method == "bilinear")

    def warp_chunk(row: Row):
        patch = Patch.of_chunk(
            row["tile"], row["extent"], crs_registry[row["crs"]], halo
        )
        for tile_col, tile_row, tile in patch.tiles(
            grid, method, row["part"], row["parts"]
        ):
            tile = tile.with_cells(tile.cells, "float64" if halo else None)
            placement = ChunkPlacement(
                WEB_MERCATOR, grid.size, grid.size, grid.tile_extent(tile_col, tile_row)
            )
            yield (row["source_id"], tile_col, tile_row, row["layer"]), Fragment(
                tile, place=placement
            )

    chunks = chunks.filter(is_allowed_crs("crs", crs_registry))
    is_geographic = F.col("crs").isin(
        [crs for crs in crs_registry if crs_registry[crs] == Geographic()]
    )
    world_area = F.when(is_geographic, 360.0**2).otherwise((2 * HALF_WORLD_METRES) ** 2)
    tile_count = F.least(_extent_area() / world_area, F.lit(1)) * 4.0**zoom
    valid_chunks = filter_valid_chunks(chunks).select(
        *_LAYER_CHUNK_KEY, "x_off", "y_off", "crs", "extent", "tile"
    )
    salted = salt_large_chunks(
        pad_chunks(valid_chunks, halo) if halo else valid_chunks, tile_count, chunks
    )
    return _to_chunk_table(
        mosaic(salted, warp_chunk, build_schema(chunks, _LAYER_CHUNK_KEY)), tile_size
    )


def _extent_area() -> Column:
    return F.expr("(extent.xmax - extent.xmin) * (extent.ymax - extent.ymin)")


def _compute_image_corners(chunks: DataFrame) -> DataFrame:
    """Return each source's chunk ``count`` and north-west ``corner``.

    The corner is derived from the chunks nearest to it. Distant chunks would amplify
    floating-point error, and neighbouring chunks would then compute different output grids.
    """
    xmin = "extent.xmin - x_off * ((extent.xmax - extent.xmin) / tile.cols)"
    ymax = "extent.ymax + y_off * ((extent.ymax - extent.ymin) / tile.rows)"
    corner_expr = f"""struct(min(struct(x_off, {xmin} AS x)).x AS xmin,
                         min(struct(y_off, {ymax} AS y)).y AS ymax) AS corner"""
    return chunks.groupBy("source_id").agg(
        F.expr(corner_expr), F.count("*").alias("count")
    )


def _map_nearest_indices(
    offset: int, length: int, size: int, new_size: int, chunk_size: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (output chunk index, offset in it, source indices) along one axis of a source chunk."""

    def first_output_index(source_index: int) -> int:
        return min(
            new_size, max(0, -((size - 2 * new_size * source_index) // (2 * size)))
        )

    if size < 1:
        return
    start = first_output_index(offset)
    end = first_output_index(offset + length)
    while start < end:
        chunk_index, chunk_offset = divmod(start, chunk_size)
        stop = min(end, (chunk_index + 1) * chunk_size)
        yield chunk_index, chunk_offset, (2 * np.arange(start, stop) + 1) * size // (
            2 * new_size
        ) - offset
        start = stop


def _to_chunk_table(merged: DataFrame, chunk_size: int) -> DataFrame:
    return merged.selectExpr(
        "* EXCEPT (origin, place)",
        f"bigint(chunk_col) * {chunk_size} AS x_off",
        f"bigint(chunk_row) * {chunk_size} AS y_off",
        "place.*",
    )
