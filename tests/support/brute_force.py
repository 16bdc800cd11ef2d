"""Pure-Python, per-cell reference implementations. A sparse grid maps (x, y) to a value."""

from __future__ import annotations

import cmath
import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

H, R = 20037508.342789244, 6378137.0
_NEIGHBOR_OFFSETS = ((0, -1), (-1, 0), (1, 0), (0, 1))

SparseGrid = dict[tuple[int, int], float]


def band_to_grid(band: np.ndarray, x_offset: int = 0, y_offset: int = 0) -> SparseGrid:
    return {
        (x_offset + i, y_offset + j): float(v)
        for (j, i), v in np.ndenumerate(band)
        if math.isfinite(v)
    }


def project_from_lon_lat(crs: str, lon: float, lat: float) -> tuple[float, float]:
    if crs == "EPSG:4326":
        return lon, lat
    if crs == "EPSG:3857":
        return R * math.radians(lon), R * math.log(
            math.tan(math.pi / 4 + math.radians(lat) / 2)
        )
    epsg = int(crs[5:])
    n = 1 / 595.514447126
    sin_lat = math.sin(math.radians(lat))
    e = 2 * math.sqrt(n) / (1 + n)
    dlon = math.radians(lon - (6 * (epsg % 100) - 183))
    t = math.sinh(math.atanh(sin_lat) - e * math.atanh(e * sin_lat))
    w = complex(
        math.atan2(t, math.cos(dlon)), math.atanh(math.sin(dlon) / math.sqrt(1 + t * t))
    )
    coefficients = (
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
        61 * n**3 / 240 - 103 * n**4 / 140,
        49561 * n**4 / 161280,
    )
    s = w + sum(a * cmath.sin(2 * k * w) for k, a in enumerate(coefficients, 1))
    s *= 0.9996 * R * (1 + n**2 / 4 + n**4 / 64) / (1 + n)
    return 500_000 + s.imag, s.real + (10_000_000 if epsg > 32700 else 0)


def project_from_mercator(crs: str, x: float, y: float) -> tuple[float, float]:
    if crs == "EPSG:3857":
        return x, y
    lat = math.degrees(2 * math.atan(math.exp(y / R)) - math.pi / 2)
    return project_from_lon_lat(crs, math.degrees(x / R), lat)


def unproject_to_lon_lat(crs: str, x: float, y: float) -> tuple[float, float]:
    """Invert the projection. UTM is solved iteratively so it relies only on the forward formula."""
    if crs == "EPSG:4326":
        return x, y
    if crs == "EPSG:3857":
        return project_from_mercator("EPSG:4326", x, y)
    lon, lat = 6 * int(crs[-2:]) - 183.0, 0.0
    for _ in range(40):
        easting, northing = project_from_lon_lat(crs, lon, lat)
        lon += (x - easting) / (111_320 * math.cos(math.radians(lat)))
        lat += (y - northing) / 111_320
    return lon, lat


def mercator_cell_size(
    crs: str, xmin: float, xmax: float, ymax: float, cols: int
) -> float:
    west, east = (
        project_from_lon_lat("EPSG:3857", *unproject_to_lon_lat(crs, x, ymax))
        for x in (xmin, xmax)
    )
    return math.dist(west, east) / cols


def select_zoom_level(cell_size: float) -> int:
    return next((z for z in range(31) if 0.95 * 2 * H / (256 * 2**z) <= cell_size), 30)


@dataclass
class SourceBand:
    """One band of a georeferenced image. ``present`` holds all its cells, including nodata."""

    plane: SparseGrid
    present: set[tuple[int, int]]
    crs: str
    xmin: float
    ymax: float
    cell_width: float
    cell_height: float

    def sample(self, x: float, y: float, method: str) -> float | None:
        u = (x - self.xmin) / self.cell_width
        v = (self.ymax - y) / self.cell_height
        cell = math.floor(u + 1e-6), math.floor(v + 1e-6)
        if cell not in self.present or method == "nearest":
            return self.plane.get(cell)
        total = weight_sum = 0.0
        for j in (math.floor(v - 0.5), math.floor(v - 0.5) + 1):
            for i in (math.floor(u - 0.5), math.floor(u - 0.5) + 1):
                if (i, j) in self.plane:
                    weight = (1 - abs(u - 0.5 - i)) * (1 - abs(v - 0.5 - j))
                    total = total + weight * self.plane[i, j]
                    weight_sum = weight_sum + weight
        return total / weight_sum if weight_sum >= 1e-6 else None

    def warp(self, zoom: int, tile_size: int, method: str) -> SparseGrid:
        """Reproject the band onto the Web Mercator grid at the given zoom level."""
        grid_size = tile_size << zoom
        cell_size = 2 * H / grid_size
        cols, rows = (max(axis) + 1 for axis in zip(*self.present))
        corners = [
            project_from_lon_lat("EPSG:3857", *unproject_to_lon_lat(self.crs, x, y))
            for x in (self.xmin, self.xmin + cols * self.cell_width)
            for y in (self.ymax, self.ymax - rows * self.cell_height)
        ]
        xs, ys = zip(*(((x + H) / cell_size, (H - y) / cell_size) for x, y in corners))
        warped = {}
        for j in range(max(int(min(ys)) - 3, 0), min(int(max(ys)) + 4, grid_size)):
            for i in (i % grid_size for i in range(int(min(xs)) - 3, int(max(xs)) + 4)):
                centre = project_from_mercator(
                    self.crs, -H + (i + 0.5) * cell_size, H - (j + 0.5) * cell_size
                )
                if (value := self.sample(*centre, method)) is not None:
                    warped[i, j] = value
        return warped


def rounded(grid: SparseGrid) -> SparseGrid:
    return {cell: float(math.floor(value + 0.500001)) for cell, value in grid.items()}


def wrap_to_cell_type(grid: SparseGrid, cell_type: str) -> SparseGrid:
    if cell_type.startswith("float"):
        return grid
    min_value = np.iinfo(cell_type).min
    modulus = 2 ** np.iinfo(cell_type).bits
    return {
        cell: (value - min_value) % modulus + min_value for cell, value in grid.items()
    }


def downsample_by_two(grid: SparseGrid, method: str = "bilinear") -> SparseGrid:
    blocks = defaultdict(list)
    for (x, y), value in grid.items():
        if method == "bilinear" or x % 2 == y % 2 == 1:
            blocks[x // 2, y // 2].append(value)
    return {cell: sum(values) / len(values) for cell, values in blocks.items()}


def compute_tile_checksums(
    grid: SparseGrid, tile_size: int = 256
) -> dict[tuple[int, int], tuple[int, float, float]]:
    """Return the ``n``, ``total`` and ``weighted`` checksums of each non-empty tile."""
    checksums = defaultdict(lambda: (0, 0.0, 0.0))
    for (x, y), value in grid.items():
        n, total, weighted = checksums[x // tile_size, y // tile_size]
        position = y % tile_size * tile_size + x % tile_size + 1
        checksums[x // tile_size, y // tile_size] = (
            n + 1,
            total + value,
            weighted + value * position,
        )
    return dict(checksums)


def weighted_sum(values: np.ndarray) -> float:
    return float(np.nansum(values.ravel() * np.arange(1.0, values.size + 1)))


def dilate_grid(
    grid: SparseGrid, present: set[tuple[int, int]], steps: int
) -> SparseGrid:
    for _ in range(steps):
        previous, grid = grid, dict(grid)
        for x, y in present - previous.keys():
            neighbor_values = [
                previous[x + i, y + j]
                for i, j in _NEIGHBOR_OFFSETS
                if (x + i, y + j) in previous
            ]
            if neighbor_values:
                grid[x, y] = sum(neighbor_values) / len(neighbor_values)
    return grid


def find_connected_regions(grid: SparseGrid) -> list[list[tuple[int, int]]]:
    """Return the 4-connected regions of equal value.

    Each region is a list of cells that starts with its first cell in row-major order.
    """
    regions, unvisited = [], dict(grid)
    for start in sorted(grid, key=lambda cell: cell[::-1]):
        if start in unvisited:
            value, region = unvisited.pop(start), [start]
            for x, y in region:
                for neighbor in ((x + i, y + j) for i, j in _NEIGHBOR_OFFSETS):
                    if unvisited.get(neighbor) == value:
                        del unvisited[neighbor]
                        region.append(neighbor)
            regions.append(region)
    return regions


def compute_cell_color(band_values, palette: dict[int, int] | None) -> int:
    """Return a cell's packed RGBA color from its band values, where NaN means nodata."""
    if palette:
        return palette.get(band_values[0], 0)
    channels = list(band_values[:4]) if len(band_values) >= 3 else [band_values[0]] * 3
    if all(math.isnan(value) for value in channels):
        return 0
    clamped = [
        0 if math.isnan(value) else min(max(int(value), 0), 255) for value in channels
    ]
    return int.from_bytes(bytes([*clamped, 255][:4]))


def compute_tile_colors(
    cells: np.ndarray, palette: dict[int, int] | None = None
) -> np.ndarray:
    rows = cells.transpose(1, 2, 0).tolist()
    return np.array(
        [
            [compute_cell_color(band_values, palette) for band_values in row]
            for row in rows
        ]
    )


def unpack_rgba_channels(colors: np.ndarray) -> np.ndarray:
    return np.stack([colors >> shift & 255 for shift in (24, 16, 8, 0)])
