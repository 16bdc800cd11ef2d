"""Cell-wise tile transformations. Each accepts a packed or unpacked tile and returns it packed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column

from quadloom.batches import tile_udf
from quadloom.raster.tile import Tile, mask_missing
from quadloom.schema import CELL_TYPES, INTEGER_TYPES, PACKED_TILE_SCHEMA

OVERFLOW_MODES = ("wrap", "clamp")


def pack(tile: Column | str) -> Column:
    """Convert a tile to packed form without changing its cell values."""

    def pack_tile(tile: Tile) -> Tile:
        return tile

    return tile_udf(pack_tile, PACKED_TILE_SCHEMA, tile)


def select_bands(tile: Column | str, bands: Sequence[int]) -> Column:
    """Select bands by zero-based index in the given order; return null if any does not exist."""

    def take_bands(tile: Tile) -> Tile | None:
        return (
            tile.with_cells(tile.cells[list(bands)])
            if max(bands) < tile.band_count
            else None
        )

    return tile_udf(take_bands, PACKED_TILE_SCHEMA, tile)


def set_nodata(tile: Column | str, value: float) -> Column:
    """Treat cells equal to ``value`` as missing."""

    def mask_value(tile: Tile) -> Tile:
        return tile.with_cells(mask_missing(tile.cells, value))

    return tile_udf(mask_value, PACKED_TILE_SCHEMA, tile)


def map_cells(
    tile: Column | str,
    function: Callable[[np.ndarray], np.ndarray],
    cell_type: str = "float64",
) -> Column:
    """Apply ``function`` to the values of every band and convert the result to ``cell_type``.

    The function receives a tile's values as one NumPy array and returns one number per value.
    Missing cells are skipped and stay missing; non-finite results also become missing.
    """
    _check_cell_type(cell_type)

    def map_values(tile: Tile) -> Tile:
        valid = ~np.isnan(tile.cells)
        cells = np.full(tile.cells.shape, np.nan)
        cells[valid] = function(tile.cells[valid])
        return _convert_tile(tile.with_cells(mask_missing(cells)), cell_type)

    return tile_udf(map_values, PACKED_TILE_SCHEMA, tile)


def convert_cell_type(
    tile: Column | str, cell_type: str, overflow: str = "wrap"
) -> Column:
    """Cast cell values to ``cell_type``.

    Integer types truncate toward zero. Out-of-range values then ``wrap`` around or ``clamp`` to
    the range, depending on ``overflow``; float32 always clamps. No value becomes missing.
    """
    _check_cell_type(cell_type)
    if overflow not in OVERFLOW_MODES:
        raise ValueError(f"overflow must be one of {OVERFLOW_MODES}, got {overflow!r}")

    def convert(tile: Tile) -> Tile:
        return _convert_tile(tile, cell_type, overflow)

    return tile_udf(convert, PACKED_TILE_SCHEMA, tile)


def wrap_overflow(tile: Column | str) -> Column:
    """Wrap computed values into the range of the tile's integer type; float tiles are unchanged."""

    def wrap(tile: Tile) -> Tile:
        return (
            _convert_tile(tile, tile.cell_type)
            if tile.cell_type in INTEGER_TYPES
            else tile
        )

    return tile_udf(wrap, PACKED_TILE_SCHEMA, tile)


def count_out_of_range(tile: Column | str, cell_type: str) -> Column:
    """Count the values in each band that ``convert_cell_type`` would wrap or clamp."""
    _check_cell_type(cell_type)
    low, high = _value_range(cell_type)

    def count_overflows(tile: Tile) -> np.ndarray:
        cells = np.trunc(tile.cells) if cell_type in INTEGER_TYPES else tile.cells
        return ((cells < low) | (cells > high)).sum(axis=(1, 2))

    return tile_udf(count_overflows, "array<bigint>", tile)


def _convert_tile(tile: Tile, cell_type: str, overflow: str = "wrap") -> Tile:
    low, high = _value_range(cell_type)
    cells = tile.cells
    if cell_type == "float32":
        cells = np.clip(cells, low, high).astype(np.float32).astype(np.float64)
    elif cell_type in INTEGER_TYPES and overflow == "clamp":
        cells = np.clip(np.trunc(cells), low, high)
    elif cell_type in INTEGER_TYPES:
        cells, modulus = np.trunc(cells), high - low + 1
        cells -= np.floor(cells / modulus) * modulus
        cells -= (cells > high) * modulus
    return tile.with_cells(cells, cell_type)


def _value_range(cell_type: str) -> tuple[float, float]:
    limits = np.iinfo(cell_type) if cell_type in INTEGER_TYPES else np.finfo(cell_type)
    return float(limits.min), float(limits.max)


def _check_cell_type(cell_type: str) -> None:
    if cell_type not in CELL_TYPES:
        raise ValueError(
            f"the cell type must be one of {CELL_TYPES}, got {cell_type!r}"
        )
