"""In-memory tile representation and its packed binary serialization."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from quadloom.schema import INTEGER_TYPES

# The header holds the window (x, y, width, height), the NumPy dtype code of the stored values and
# a flag for the validity bitmask. The optional mask and the values follow, band by band, row by row.
_HEADER = struct.Struct("<4i3s?")
EMPTY_TILE_BYTES = _HEADER.size

_STORAGE_RANGES = [
    (code, float(type_info(code).min), float(type_info(code).max))
    for type_info, codes in ((np.iinfo, "|u1 |i1 <u2 <i2 <u4 <i4"), (np.finfo, "<f4"))
    for code in codes.split()
]


@dataclass(slots=True, eq=False)
class Tile:
    """A grid of ``cols`` by ``rows`` cells that stores only a rectangular window.

    ``cells`` is a float64 array of shape (bands, rows, columns) at offset (``x``, ``y``). NaN
    marks a missing cell, and every cell outside the window is missing, so processing cost scales
    with the window rather than the full tile size.
    """

    cols: int
    rows: int
    cell_type: str
    cells: np.ndarray
    x: int = 0
    y: int = 0

    @classmethod
    def of(cls, cells: np.ndarray, cell_type: str) -> Tile:
        """Create a tile with the same dimensions as ``cells``."""
        return cls(cells.shape[2], cells.shape[1], cell_type, cells)

    @classmethod
    def blank(cls, cols: int, rows: int, cell_type: str, band_count: int = 1) -> Tile:
        """Create a tile with all cells missing."""
        return cls(cols, rows, cell_type, np.empty((band_count, 0, 0)))

    @property
    def band_count(self) -> int:
        return self.cells.shape[0]

    @property
    def box(self) -> tuple[int, int, int, int]:
        """Window bounds as (west, north, east, south); east and south are exclusive."""
        return (
            self.x,
            self.y,
            self.x + self.cells.shape[2],
            self.y + self.cells.shape[1],
        )

    def has_values(self) -> bool:
        return np.count_nonzero(np.isnan(self.cells)) < self.cells.size

    def with_cells(self, cells: np.ndarray, cell_type: str | None = None) -> Tile:
        """Return a tile with the same window and the given cells."""
        return Tile(
            self.cols, self.rows, cell_type or self.cell_type, cells, self.x, self.y
        )

    def crop(self, west: int, north: int, east: int, south: int) -> Tile:
        """Return a tile of the same size with every cell outside the given bounds missing."""
        x0, y0, x1, y1 = self.box
        west = max(west, x0)
        north = max(north, y0)
        east = min(east, x1)
        south = min(south, y1)
        if west >= east or north >= south:
            return Tile.blank(self.cols, self.rows, self.cell_type, self.band_count)
        cells = self.cells[:, north - y0 : south - y0, west - x0 : east - x0]
        return Tile(self.cols, self.rows, self.cell_type, cells, west, north)

    def read(self, west: int, north: int, east: int, south: int) -> np.ndarray:
        """Return the cells in the given bounds as a NaN-padded array. Callers must not mutate it."""
        if (west, north, east, south) == self.box:
            return self.cells
        cells = np.full((self.band_count, south - north, east - west), np.nan)
        cropped = self.crop(west, north, east, south)
        if cropped.cells.size:
            x0, y0, x1, y1 = cropped.box
            cells[:, y0 - north : y1 - north, x0 - west : x1 - west] = cropped.cells
        return cells

    def dense(self) -> np.ndarray:
        """Return the full tile as a dense array."""
        return self.read(0, 0, self.cols, self.rows)

    def rounded(self) -> Tile:
        """Round values half up for integer cell types; return other tiles unchanged.

        The extra 1e-6 prevents floating-point error from rounding an exact half down.
        """
        if self.cell_type not in INTEGER_TYPES:
            return self
        return self.with_cells(np.floor(self.cells + 0.500001))

    def pack(self) -> dict:
        """Serialize the tile to a ``schema.PACKED_TILE_SCHEMA`` struct."""
        valid = ~np.isnan(self.cells)
        valid_count = np.count_nonzero(valid)
        x = self.x
        y = self.y
        values = self.cells.ravel() if valid_count == valid.size else self.cells[valid]
        if 0 < valid_count < valid.size // 2:
            any_band_valid = valid.any(axis=0)
            (xs,), (ys,) = (
                any_band_valid.any(axis=0).nonzero(),
                any_band_valid.any(axis=1).nonzero(),
            )
            valid = valid[:, ys[0] : ys[-1] + 1, xs[0] : xs[-1] + 1]
            x = x + xs[0]
            y = y + ys[0]
        mask = np.packbits(valid).tobytes() if 0 < valid_count < valid.size else b""
        window = (x, y, valid.shape[2], valid.shape[1]) if valid_count else (0, 0, 0, 0)
        stored_values = _downcast_lossless(values)
        header = _HEADER.pack(*window, stored_values.dtype.str.encode(), bool(mask))
        return {
            "cols": self.cols,
            "rows": self.rows,
            "cell_type": self.cell_type,
            "band_count": self.band_count,
            "cells": header + mask + stored_values.tobytes(),
        }

    @classmethod
    def unpack(
        cls, cols: int, rows: int, cell_type: str, band_count: int, cells: bytes
    ) -> Tile:
        """Deserialize a tile from the fields of a ``schema.PACKED_TILE_SCHEMA`` struct."""
        x, y, width, height, dtype_code, has_mask = _HEADER.unpack_from(cells)
        cell_count = band_count * height * width
        mask_bytes = (cell_count + 7) // 8 if has_mask else 0
        values = np.frombuffer(
            cells, dtype_code.decode(), offset=_HEADER.size + mask_bytes
        )
        if values.size == cell_count:
            window = values.astype(np.float64)
        else:
            mask = np.frombuffer(cells, np.uint8, mask_bytes, _HEADER.size)
            window = np.full(cell_count, np.nan)
            window[np.unpackbits(mask, count=cell_count).view(bool)] = values
        return cls(
            cols, rows, cell_type, window.reshape(band_count, height, width), x, y
        )


def mask_missing(samples: np.ndarray, nodata: float | None = None) -> np.ndarray:
    """Cast samples to float64, replacing infinite and ``nodata`` values with NaN."""
    cells = samples.astype(np.float64)
    if samples.dtype.kind == "f":
        cells[np.isinf(cells)] = np.nan
    if nodata is not None:
        cells[cells == nodata] = np.nan
    return cells


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    if not values.size:
        return values.astype(np.uint8)
    min_value = float(values.min())
    max_value = float(values.max())
    codes = [
        code
        for code, type_min, type_max in _STORAGE_RANGES
        if type_min <= min_value and max_value <= type_max
    ]
    integer_codes = (
        codes[:-1] if min_value.is_integer() and max_value.is_integer() else []
    )
    for code in integer_codes[:1] + codes[-1:]:
        downcast = values.astype(code)
        if not np.count_nonzero(downcast != values):
            return downcast
    return values.astype("<f8", copy=False)
