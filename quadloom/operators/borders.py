"""Halo exchange: pad each chunk or tile with the adjacent cells of its neighbours."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadloom.batches import Row, build_schema, map_groups, map_partitions
from quadloom.operators.tiles import select_first_bands
from quadloom.raster.tile import Tile
from quadloom.schema import LEVEL_KEY, PACKED_TILE_SCHEMA, TILE_KEY

# Chunks are shuffled into square groups of this many per side, so only strips that cross a group
# boundary are replicated, and group size does not grow with the image.
_CHUNK_GROUP_SIDE = 4


def pad_chunks(
    chunks: DataFrame,
    width: int,
    image_key: Sequence[str] = ("source_id",),
    postprocess: Callable[[Tile, np.ndarray], Row] | None = None,
    result_schema: str = f"tile {PACKED_TILE_SCHEMA}",
) -> DataFrame:
    """Pad each ``tile`` by ``width`` cells from chunks with the same ``image_key``, in one shuffle.

    Chunks are positioned by ``chunk_col``, ``chunk_row``, ``x_off`` and ``y_off``. Duplicate chunks
    are dropped, and other columns are unchanged. If given, ``postprocess`` receives each padded tile
    and a mask of the cells covered by a chunk, and returns the ``result_schema`` columns that
    replace the tile.
    """
    if width < 1:
        raise ValueError(f"the border must be at least one cell wide, got {width}")
    key_cols = [*image_key, "chunk_col", "chunk_row", "x_off", "y_off"]
    passthrough_cols = [name for name in chunks.columns if name != "tile"]

    def emit_strips(rows: Iterator[Row]) -> Iterator[Row]:
        seen = set()
        for row in rows:
            key = tuple(row[name] for name in key_cols)
            if key in seen:
                continue
            seen.add(key)
            tile = row["tile"]
            for group_x, is_owner_x, west, east in _halo_slices(
                row["chunk_col"], tile.cols, width
            ):
                for group_y, is_owner_y, north, south in _halo_slices(
                    row["chunk_row"], tile.rows, width
                ):
                    is_owner = is_owner_x and is_owner_y
                    yield (row if is_owner else dict(zip(key_cols, key))) | {
                        "square_x": group_x,
                        "square_y": group_y,
                        "own": is_owner,
                        "tile": tile.crop(west, north, east, south),
                    }

    def pad_group(_: Row, rows: Iterator[Row]) -> Iterator[Row]:
        group_rows = list(
            {(row["chunk_col"], row["chunk_row"]): row for row in rows}.values()
        )
        for row in group_rows:
            if row["own"]:
                padded, coverage_mask = _assemble_padded_tile(row, group_rows, width)
                yield row | (
                    postprocess(padded, coverage_mask)
                    if postprocess
                    else {"tile": padded}
                )

    strip_schema = f"square_x int, square_y int, own boolean, tile {PACKED_TILE_SCHEMA}"
    strips = map_partitions(
        chunks, emit_strips, build_schema(chunks, passthrough_cols, strip_schema)
    )
    group_key = [*image_key, "square_x", "square_y"]
    return map_groups(
        strips,
        group_key,
        pad_group,
        build_schema(chunks, passthrough_cols, result_schema),
    )


def buffer_chunks(chunks: DataFrame, width: int = 1) -> DataFrame:
    """Pad each chunk with its neighbours' border cells, so that interpolation leaves no seams.

    Added cells are NoData outside the image or where the neighbour is missing. The offsets and
    the extent are updated to describe the padded chunk.
    """
    dx = f"{width} * (extent.xmax - extent.xmin) / (tile.cols - {2 * width})"
    dy = f"{width} * (extent.ymax - extent.ymin) / (tile.rows - {2 * width})"
    extent = f"""struct(extent.xmin - {dx} AS xmin, extent.ymin - {dy} AS ymin,
                        extent.xmax + {dx} AS xmax, extent.ymax + {dy} AS ymax)"""
    return pad_chunks(chunks, width).withColumns(
        {
            "x_off": F.col("x_off") - width,
            "y_off": F.col("y_off") - width,
            "extent": F.expr(extent),
        }
    )


def fill_gaps(tiles: DataFrame, steps: int = 8) -> DataFrame:
    """Fill small NoData gaps in band 0 of stored levels iteratively, across tile borders.

    In each step, a NoData cell takes the mean of its valid 4-connected neighbours. Locations with
    no tile are never filled. Values propagate one cell per step, so a single halo exchange of width
    ``steps`` is enough. ``filled`` counts the cells that gained a value.
    """

    def fill_tile(padded: Tile, coverage_mask: np.ndarray) -> Row:
        interior = np.s_[1 + steps : -1 - steps, 1 + steps : -1 - steps]
        band = np.pad(padded.cells[0], 1, constant_values=np.nan)
        missing_before = np.isnan(band[interior]).sum()
        cells, stride = band.ravel(), band.shape[1]
        gaps = np.flatnonzero(np.isnan(band) & np.pad(coverage_mask, 1))
        for _ in range(steps):
            neighbours = cells[gaps + np.array([[-stride], [-1], [1], [stride]])]
            counts = (~np.isnan(neighbours)).sum(axis=0)
            fillable = counts > 0
            if not fillable.any():
                break
            cells[gaps[fillable]] = (
                np.nansum(neighbours[:, fillable], axis=0) / counts[fillable]
            )
            gaps = gaps[~fillable]
        n_filled = missing_before - np.isnan(band[interior]).sum()
        return {"filled": n_filled, "tile": Tile.of(band[interior][None], "float64")}

    chunks = select_first_bands(tiles).selectExpr(
        *LEVEL_KEY,
        "tile_col AS chunk_col",
        "tile_row AS chunk_row",
        "bigint(tile_col) * tile.cols AS x_off",
        "bigint(tile_row) * tile.rows AS y_off",
        "tile",
    )
    filled = pad_chunks(
        chunks, steps, LEVEL_KEY, fill_tile, f"filled bigint, tile {PACKED_TILE_SCHEMA}"
    )
    return filled.drop("x_off", "y_off").toDF(*TILE_KEY, "filled", "tile")


def _halo_slices(
    index: int, length: int, width: int
) -> Iterator[tuple[int, bool, int, int]]:
    """Yield ``(group, is_owner, start, stop)`` for each group along one axis that needs the chunk."""
    owner_group = index // _CHUNK_GROUP_SIDE
    radius = -(-width // length)
    first_chunk = index - radius if index < 0 else max(index - radius, 0)
    for group in range(
        first_chunk // _CHUNK_GROUP_SIDE, (index + radius) // _CHUNK_GROUP_SIDE + 1
    ):
        start = length - width if group > owner_group else 0
        yield group, group == owner_group, start, (
            width if group < owner_group else length
        )


def _assemble_padded_tile(
    row: Row, group_rows: list[Row], width: int
) -> tuple[Tile, np.ndarray]:
    tile = row["tile"]
    cols = tile.cols + 2 * width
    rows = tile.rows + 2 * width
    cells = np.full((tile.band_count, rows, cols), np.nan)
    coverage_mask = np.zeros((rows, cols), bool)
    for chunk in group_rows:
        x = chunk["x_off"] - row["x_off"] + width
        y = chunk["y_off"] - row["y_off"] + width
        west = max(x, 0)
        east = min(x + chunk["tile"].cols, cols)
        north = max(y, 0)
        south = min(y + chunk["tile"].rows, rows)
        if west < east and north < south:
            overlap = chunk["tile"].read(west - x, north - y, east - x, south - y)
            cells[:, north:south, west:east] = overlap
            coverage_mask[north:south, west:east] = True
    return Tile.of(cells, tile.cell_type), coverage_mask
