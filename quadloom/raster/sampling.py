"""Resample a patch of a source image at the cell centres of a target grid."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quadloom.raster.projections import (
    Projection,
    WebMercator,
    transform,
    transform_grid,
)
from quadloom.raster.tile import Tile
from quadloom.schema import EDGE_TOLERANCE, HALF_WORLD_METRES

# An interpolated cell is missing if the total weight of its valid source cells is below this.
_MIN_WEIGHT = 1e-6
_OUTLINE_STEPS = np.linspace(0, 1, 17)

Box = tuple[int, int, int, int]


@dataclass(frozen=True)
class Grid:
    """A grid of square cells and tiles with a north-west origin and ``size`` cells per side."""

    projection: Projection | None
    xmin: float
    ymax: float
    cell_size: float
    tile_size: int
    size: float = math.inf

    @classmethod
    def for_zoom(cls, zoom: int, tile_size: int) -> Grid:
        size = tile_size << zoom
        return cls(
            WebMercator(),
            -HALF_WORLD_METRES,
            HALF_WORLD_METRES,
            2 * HALF_WORLD_METRES / size,
            tile_size,
            size,
        )

    def tile_extent(self, col: int, row: int) -> tuple[float, float, float, float]:
        span = self.cell_size * self.tile_size
        west = self.xmin + col * span
        east = self.xmin + (col + 1) * span
        return west, self.ymax - (row + 1) * span, east, self.ymax - row * span


@dataclass
class Patch:
    """A window of a source image, padded with ``halo`` cells from its neighbours.

    Only points in the patch's interior are sampled, so patches of one image never overlap in the
    output. The halo allows interpolation up to the edge. (``xmin``, ``ymax``) is the corner of the
    cell with index 0, and (``x``, ``y``) is the index of the patch's first interior cell.
    """

    cells: np.ndarray
    cell_type: str
    projection: Projection | None
    xmin: float
    ymax: float
    cell_width: float
    cell_height: float
    halo: int = 0
    x: int = 0
    y: int = 0

    @classmethod
    def of_chunk(
        cls, tile: Tile, extent: dict, projection: Projection | None, halo: int = 0
    ) -> Patch:
        """Create a patch whose interior covers ``extent``; ``tile`` includes the halo."""
        cell_width = (extent["xmax"] - extent["xmin"]) / (tile.cols - 2 * halo)
        cell_height = (extent["ymax"] - extent["ymin"]) / (tile.rows - 2 * halo)
        upper_left = extent["xmin"], extent["ymax"]
        return cls(
            tile.dense(),
            tile.cell_type,
            projection,
            *upper_left,
            cell_width,
            cell_height,
            halo,
        )

    @property
    def cols(self) -> int:
        return self.cells.shape[2] - 2 * self.halo

    @property
    def rows(self) -> int:
        return self.cells.shape[1] - 2 * self.halo

    def tiles(
        self, grid: Grid, method: str, split_index: int = 0, num_splits: int = 1
    ) -> Iterator[tuple[int, int, Tile]]:
        """Yield (column, row, tile) for each non-empty resampled tile in the given split.

        Candidate tiles are assigned round-robin to ``num_splits`` splits.
        """
        tile_size = grid.tile_size
        for box in self._reach(grid):
            cols = range(box[0] // tile_size, (box[2] - 1) // tile_size + 1)
            rows = range(box[1] // tile_size, (box[3] - 1) // tile_size + 1)
            for index in range(split_index, len(cols) * len(rows), num_splits):
                col = cols[index % len(cols)]
                row = rows[index // len(cols)]
                tile = self.tile(grid, method, col, row, box)
                if tile.has_values():
                    yield col, row, tile

    def tile(
        self, grid: Grid, method: str, col: int, row: int, box: Box | None = None
    ) -> Tile:
        """Resample one tile of the grid using ``method``, clipped to ``box`` if given."""
        size = grid.tile_size
        west = col * size
        north = row * size
        east = (col + 1) * size
        south = (row + 1) * size
        if box:
            west = max(west, box[0])
            north = max(north, box[1])
            east = min(east, box[2])
            south = min(south, box[3])
        xs = grid.xmin + np.arange(west + 0.5, east) * grid.cell_size
        ys = grid.ymax - np.arange(north + 0.5, south) * grid.cell_size
        xs, ys = transform_grid(xs, ys, grid.projection, self.projection)
        u = (xs - self.xmin) / self.cell_width - self.x
        v = (self.ymax - ys) / self.cell_height - self.y
        resample = self._bilinear if method == "bilinear" else self._nearest
        if u.ndim == 1:
            x0, x1 = (u + EDGE_TOLERANCE).searchsorted((0, self.cols)).tolist()
            y0, y1 = (v + EDGE_TOLERANCE).searchsorted((0, self.rows)).tolist()
            if x0 == x1 or y0 == y1:
                return Tile.blank(size, size, self.cell_type, len(self.cells))
            cells = resample(u[x0:x1], v[y0:y1])
            west = west + x0
            north = north + y0
        else:
            in_bounds = (u >= -EDGE_TOLERANCE) & (u + EDGE_TOLERANCE < self.cols)
            in_bounds &= (v >= -EDGE_TOLERANCE) & (v + EDGE_TOLERANCE < self.rows)
            cells = resample(np.where(in_bounds, u, 0), np.where(in_bounds, v, 0))
            cells[:, ~in_bounds] = np.nan
        return Tile(
            size, size, self.cell_type, cells, west - col * size, north - row * size
        )

    def _reach(self, grid: Grid) -> Iterator[Box]:
        """Yield bounding boxes, in grid cells, that cover every cell centre inside the patch."""
        xmin = self.xmin + self.x * self.cell_width
        ymax = self.ymax - self.y * self.cell_height
        xmax = xmin + self.cols * self.cell_width
        ymin = ymax - self.rows * self.cell_height
        margin, wrap_offsets = 1.0, (0,)
        if grid.projection != self.projection:
            xs = xmin + _OUTLINE_STEPS * (xmax - xmin)
            ys = ymin + _OUTLINE_STEPS * (ymax - ymin)
            xs, ys = transform(
                xs[None, :], ys[:, None], self.projection, grid.projection
            )
            is_curvilinear = xs.shape == ys.shape
            xs = xs[np.isfinite(xs)]
            ys = ys[np.isfinite(ys)]
            if not (xs.size and ys.size):
                return
            # Unwrap x: polar projections can put the two sides of a meridian 360 degrees apart.
            if is_curvilinear and np.ptp(xs) > HALF_WORLD_METRES:
                unwrapped_xs = xs - 2 * HALF_WORLD_METRES * np.round(
                    (xs - xs[0]) / (2 * HALF_WORLD_METRES)
                )
                xs = unwrapped_xs if np.ptp(unwrapped_xs) < HALF_WORLD_METRES else xs
            xmin = xs.min()
            ymin = ys.min()
            xmax = xs.max()
            ymax = ys.max()
            if is_curvilinear:
                # A projected edge can bulge between sample points, and can cross the antimeridian.
                margin += max(xmax - xmin, ymax - ymin) / grid.cell_size / 100
                wrap_offsets = 0, -grid.size, grid.size
        north = max((grid.ymax - ymax) / grid.cell_size - margin, 0)
        south = min((grid.ymax - ymin) / grid.cell_size + margin, grid.size)
        for offset in wrap_offsets:
            west = max((xmin - grid.xmin) / grid.cell_size + offset - margin, 0)
            east = min((xmax - grid.xmin) / grid.cell_size + offset + margin, grid.size)
            if west < east and north < south:
                yield math.floor(west), math.floor(north), math.ceil(east), math.ceil(
                    south
                )

    # ``u`` and ``v`` are fractional cell coordinates in the patch's interior: 1-D (per column and
    # per row) when the grids are axis-aligned, otherwise 2-D (per target cell).

    def _nearest(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        cols = (u + EDGE_TOLERANCE).astype(np.intp) + self.halo
        rows = (v + EDGE_TOLERANCE).astype(np.intp) + self.halo
        if u.ndim == 1:
            return self.cells.take(rows, axis=1).take(cols, axis=2)
        return self.cells[:, rows, cols]

    def _bilinear(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        west, north = np.floor(u - 0.5), np.floor(v - 0.5)
        east_weight = u - 0.5 - west
        south_weight = v - 0.5 - north
        cols = west.astype(np.intp) + self.halo
        rows = north.astype(np.intp) + self.halo
        x, y = cols.min(), rows.min()
        cells = self.cells[:, y : rows.max() + 2, x : cols.max() + 2]
        # Interpolate the values and the validity mask together; their ratio excludes missing cells.
        valid = ~np.isnan(cells)
        stacked = np.concatenate([np.where(valid, cells, 0), valid])
        if u.ndim == 1:
            sums = _interpolate_axis(
                _interpolate_axis(stacked, rows - y, south_weight[:, None], 1),
                cols - x,
                east_weight,
                2,
            )
        else:
            stride = stacked.shape[2]
            flat = stacked.reshape(len(stacked), -1)
            flat_indexes = (rows - y) * stride + cols - x
            sums = _interpolate_axis(flat, flat_indexes, east_weight, 1) * (
                1 - south_weight
            )
            sums += (
                _interpolate_axis(flat, flat_indexes + stride, east_weight, 1)
                * south_weight
            )
        values = sums[: len(cells)]
        weights = sums[len(cells) :]
        weights[weights < _MIN_WEIGHT] = np.nan
        # Clamp to the source range so floating-point error cannot change a constant image.
        values = np.maximum(
            values / weights, np.fmin.reduce(cells, (1, 2), keepdims=True)
        )
        return np.minimum(
            values, np.fmax.reduce(cells, (1, 2), keepdims=True), out=values
        )


def _interpolate_axis(
    cells: np.ndarray, indexes: np.ndarray, next_weight: np.ndarray, axis: int
) -> np.ndarray:
    result = cells.take(indexes, axis)
    next_values = cells.take(indexes + 1, axis)
    result *= 1 - next_weight
    next_values *= next_weight
    result += next_values
    return result
